"""Incrementally update the repair crawl's snapshot, raw index and page log from a stream of captures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from rollbook.jobs.page_journal import CRAWL_ORDER, PageJournal, build_public_exports
from rollbook.operators import crawl
from rollbook.operators.crawl import PAGE
from rollbook.schemas import INT, LONG, SNAPSHOT, TEXT, TIME, schema
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.snapshots import SnapshotTable
from rollbook.sources.store import KeyedTable
from rollbook.sources.tables import read_optional
from rollbook.streaming.batches import run_batches

RAW_INDEX = schema(
    capture_id=LONG,
    captured_at=TIME,
    run_id=LONG,
    run_month=TEXT,
    query_letter=TEXT,
    page=INT,
    pos=INT,
    name=TEXT,
    license=TEXT,
    detail_url=TEXT,
)
_COUNTERS = dict.fromkeys(
    ["page", "expected_total_pages", "indexed_count", "retry_count"], INT
)
PAGE_LOG = schema(
    run_id=LONG,
    run_month=TEXT,
    query_letter=TEXT,
    **_COUNTERS,
    status=TEXT,
    capture_id=LONG,
)


class IndexTables:
    """Output tables of the index stream and their micro-batch update logic.

    Each batch reads only the journal entries near its own pages and, from the three tables, the data due to be merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stored_df: DataFrame,
        site: Site = DEFAULT_SITE,
    ):
        self.stored = stored_df
        self.journal = PageJournal(spark, output, crawl.REPAIR_CRAWL, site)
        make_monthly_table = partial(
            KeyedTable, spark, writer="stream", split_by="run_month"
        )
        self.log = make_monthly_table(f"{output}/page_log", PAGE_LOG, CRAWL_ORDER)
        self.raw_index = make_monthly_table(
            f"{output}/raw_index", RAW_INDEX, ["capture_id", "pos", "run_month"]
        )
        self.snapshot = SnapshotTable(spark, f"{output}/snapshot", writer="stream")

    def page_log(self) -> DataFrame:
        return self.log.read()

    def apply(self, attempts_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``parse_attempts`` rows."""
        revision = self.journal.revise(
            self.journal.attempts.append(attempts_df, batch_id)
        )
        records_df = revision.records()
        months = revision.months
        log_df = crawl.quality_log(revision.changes.select(*PAGE, "new.*"))
        self.journal.keep(
            revision,
            partial(self.log.update, log_df, batch_id, isnull("status"), months),
            partial(
                self.raw_index.update, records_df, batch_id, col("is_gone"), months
            ),
            partial(self.snapshot.record, records_df, batch_id, months, self.stored),
        )


def stream_index_snapshot(
    captures: DataFrame,
    output: str,
    stored_snapshot: str | None = None,
    every: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Update ``snapshot``, ``raw_index`` and ``page_log`` to match a batch run over all captures received so far."""
    spark = captures.sparkSession
    tables = IndexTables(
        spark, output, read_optional(spark, stored_snapshot, SNAPSHOT), site
    )
    run_batches(
        crawl.parse_attempts(captures, crawl.REPAIR_CRAWL, site),
        output,
        tables.apply,
        every,
    )
    return tables.snapshot.read() if tables.snapshot.exists() else tables.stored


def stream_crawl_exports(
    captures: DataFrame,
    output: str,
    every: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Maintain ``page_log`` and ``raw_index`` as plain CSV; a late capture rewrites only the affected part of each.

    Each export lists its files in ``current_files.txt``. Return the union of both exports, read back from storage and
    tagged with ``export_name``.
    """
    spark = captures.sparkSession
    journal = PageJournal(spark, output, crawl.REPAIR_CRAWL, site)
    exports = build_public_exports(spark, output)

    def process_batch(attempts_df: DataFrame, batch_id: int) -> None:
        revision = journal.revise(journal.attempts.append(attempts_df, batch_id))
        journal.keep(revision, partial(journal.export, revision, *exports.values()))

    def read_export(name: str) -> DataFrame:
        return (
            exports[name]
            .store.read()
            .fillna("")
            .select(lit(name).alias("export_name"), "*")
        )

    run_batches(
        crawl.parse_attempts(captures, crawl.REPAIR_CRAWL, site),
        output,
        process_batch,
        every,
    )
    log_df = read_export("page_log").withColumns(
        {name: col(name).cast(INT) for name in _COUNTERS}
    )
    return log_df.unionByName(read_export("raw_index"), allowMissingColumns=True)
