"""Index the captured listing pages of a crawl.

A run first parses the new captures and commits them to a journal in a single write. Every other output is
derived from that journal step and written at most once. As a result, the next run recovers from a failure
at any point, no page is appended twice, and late-arriving captures correct earlier output.
"""

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, named_struct, size, zeroifnull

from rollbook import filesystem, schemas
from rollbook.jobs.page_journal import CRAWL_ORDER, Export, PageJournal, Revision
from rollbook.jobs.result import JobResult, finish_job
from rollbook.operators import crawl as crawls
from rollbook.operators import snapshots
from rollbook.operators.captures import exclude_known_captures
from rollbook.operators.crawl import PAGE, CrawlConfig, index_records
from rollbook.operators.dedup import first_per_key
from rollbook.schemas import INDEX_COLUMNS, INT, LONG, TEXT, schema
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.formats import CSV
from rollbook.sources.snapshots import SnapshotTable
from rollbook.sources.store import Store
from rollbook.sources.tables import InputReader, read_optional

CURSORS = schema(run_id=LONG, letter=TEXT, page=INT)
RECORD_ORDER = [*CRAWL_ORDER, "pos"]

_LOG_COLUMNS = ["run_id", "run_month", "query_letter", "page", "expected_total_pages"]
_LOG_COLUMNS += ["indexed_count", "retry_count", "status", "capture_id"]


def _link_coverage(visits: DataFrame, *keep: str) -> DataFrame:
    return visits.select(
        *PAGE, "detail_links", size("records").alias("parsed_licenses"), *keep
    )


def _report_metrics(crawl: CrawlConfig) -> dict[str, Column]:
    """Return the per-visit expression to sum for each metric in the job report."""
    metrics = {"pages": lit(1), "records": size("records")}
    if crawl.retries:
        metrics["detail_links"] = col("detail_links")
        metrics |= {
            f"{status}_pages": (col("status") == status).cast(INT)
            for status in ("weak", "failed")
        }
    return metrics


class IndexOutput:
    """The output tables of an index job. The snapshot may be stored outside the output directory."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        crawl: CrawlConfig,
        snapshot: str | None = None,
        site: Site = DEFAULT_SITE,
        compress: bool = False,
        journal: PageJournal | None = None,
    ):
        self.journal = journal or PageJournal(spark, output_dir, crawl, site)
        self.cursors = Store(spark, f"{output_dir}/cursors", CURSORS)
        self.totals = Store(
            spark,
            f"{output_dir}/totals",
            schema(**dict.fromkeys(_report_metrics(crawl), LONG)),
        )
        spec = (
            (schemas.ROUTES, snapshots.ROUTE_KEY)
            if crawl.retries
            else (schemas.SNAPSHOT, snapshots.LICENSE_KEY)
        )
        path = snapshot or f"{output_dir}/snapshot"
        writer = f"index_{self.journal.attempts.origin()}"
        self.snapshot = SnapshotTable(spark, path, *spec, writer)

        raw_columns = [
            name
            for name in INDEX_COLUMNS
            if crawl.all_letters or name != "query_letter"
        ]
        create_export = partial(Export.at, spark, file_format=CSV.gzipped(compress))
        self.exports = [
            create_export(f"{output_dir}/raw_index", raw_columns, index_records)
        ]
        if crawl.retries:
            coverage_columns = [*PAGE, "detail_links", "parsed_licenses"]
            self.exports.append(
                create_export(
                    f"{output_dir}/page_log", _LOG_COLUMNS, crawls.quality_log
                )
            )
            self.exports.append(
                create_export(
                    f"{output_dir}/link_coverage", coverage_columns, _link_coverage
                )
            )

    def derived_stores(self) -> list[Store]:
        stores = (
            self.journal.pages.store,
            self.cursors,
            self.totals,
            self.snapshot.rows.store,
        )
        return [*stores, *(export.store for export in self.exports)]


def first_sightings(records: DataFrame) -> DataFrame:
    """Deduplicate records by license, keeping the first in crawl order."""
    return first_per_key(records, ["license"], RECORD_ORDER)


def _crawl_position(letter: Column | str, page: Column | str) -> Column:
    return named_struct(lit("letter"), letter, lit("page"), page)


def _parse_stop_position(stop_at: str) -> Column:
    if not (match := re.fullmatch("([A-Z])(?::([0-9]{1,9}))?", stop_at)):
        raise ValueError(
            f"Cannot stop at {stop_at!r}: give a capital letter and optionally a page, such as S or S:4"
        )
    return _crawl_position(lit(match[1]), lit(int(match[2] or 1)))


def _update_totals(out: IndexOutput, revision: Revision) -> None:
    metrics = _report_metrics(out.journal.crawl)
    deltas = revision.changes.selectExpr("stack(2, 1, new, -1, old) AS (sign, visit)")
    visits = deltas.filter("visit IS NOT NULL").select("sign", "visit.*")
    terms = out.totals.read(revision.step).union(
        visits.select(*(col("sign") * value for value in metrics.values()))
    )
    out.totals.replace(
        terms.agg(*(zeroifnull(F.sum(name)).alias(name) for name in metrics)),
        revision.step,
    )


def _advance_cursors(out: IndexOutput, revision: Revision) -> None:
    out.cursors.replace(
        crawls.advance_cursors(out.cursors.read(revision.step), revision.visits("new")),
        revision.step,
    )


def _publish_pending_steps(out: IndexOutput, seed: DataFrame) -> None:
    """Write any missing outputs for the committed journal steps."""
    for revision in out.journal.revisions_owed_to(out.derived_stores()):
        out.journal.keep(
            revision,
            partial(out.journal.export, revision, *out.exports),
            partial(
                out.snapshot.record,
                revision.records(),
                revision.step,
                revision.months,
                seed,
            ),
            partial(_update_totals, out, revision),
            partial(_advance_cursors, out, revision),
        )


def index_crawl(
    spark: SparkSession,
    crawl: CrawlConfig,
    captures: str,
    output: str,
    stored_snapshot: str | None = None,
    stop_at: str | None = None,
    site: Site = DEFAULT_SITE,
    snapshot: str | None = None,
    compress: bool = False,
    journal: PageJournal | None = None,
) -> JobResult:
    """Incrementally index a crawl's captures into ``output``. The result table is the raw index.

    ``snapshot`` is the table to update in place and may be shared by several jobs; by default it is stored
    under ``output``. If it does not exist yet, it is seeded from the read-only ``stored_snapshot``.
    ``stop_at``, such as ``S:4``, defers that letter's page and all subsequent pages to a later run.
    ``compress`` gzips the CSV files. Callers that derive additional tables from the journal
    in ``output`` pass it as ``journal`` to share the cached results of its latest step.
    """
    if other_modes := set(filesystem.list_names(spark, f"{output}/journal")) - {
        crawl.mode
    }:
        raise ValueError(
            f"{output} holds the raw index of the {min(other_modes)} crawl; share only the snapshot"
        )
    open_output = partial(
        IndexOutput, spark, output, crawl, snapshot, site, compress, journal
    )
    out = open_output()
    reader = InputReader(spark, output)
    pages = crawls.filter_crawl_captures(
        reader.read("captures", captures, schemas.LISTING_CAPTURES), crawl
    )
    seed = read_optional(spark, stored_snapshot, out.snapshot.schema)
    if stop_at:
        pages = pages.filter(
            _crawl_position("query_letter", "page") < _parse_stop_position(stop_at)
        )

    if is_rerun := out.journal.attempts.exists():
        _publish_pending_steps(out, seed)
        months = [month for (month,) in pages.select("run_month").distinct().collect()]
        pages = exclude_known_captures(pages, out.journal.attempts.read(only=months))
    if not (is_rerun and pages.isEmpty()):
        out.journal.attempts.append(crawls.parse_attempts(pages, crawl, site))
        _publish_pending_steps(open_output(), seed)
    report = out.totals.read().first().asDict() | reader.report
    return finish_job(
        f"index {crawl.mode}", index_records(out.journal.visits()), report
    )


def index_one_letter(
    spark: SparkSession,
    captures: str,
    output: str,
    stored_snapshot: str | None = None,
    site: Site = DEFAULT_SITE,
    snapshot: str | None = None,
) -> JobResult:
    """Index the letter-A crawl into a raw index and the monthly snapshot, pairing names and links by position."""
    return index_crawl(
        spark,
        crawls.SINGLE_LETTER_CRAWL,
        captures,
        output,
        stored_snapshot,
        None,
        site,
        snapshot,
    )


def index_all_letters(
    spark: SparkSession,
    captures: str,
    output: str,
    stored_snapshot: str | None = None,
    stop_at: str | None = None,
    site: Site = DEFAULT_SITE,
    snapshot: str | None = None,
) -> JobResult:
    """Index the A-Z crawl into a raw index and the monthly snapshot, resuming where an earlier run stopped."""
    return index_crawl(
        spark,
        crawls.ALL_LETTERS_CRAWL,
        captures,
        output,
        stored_snapshot,
        stop_at,
        site,
        snapshot,
    )


def index_with_repair(
    spark: SparkSession,
    captures: str,
    output: str,
    stop_at: str | None = None,
    site: Site = DEFAULT_SITE,
    compress: bool = False,
    *,
    journal: PageJournal | None = None,
) -> JobResult:
    """Index the crawl with retries: keep one attempt per page, log its quality, and record every route."""
    return index_crawl(
        spark,
        crawls.REPAIR_CRAWL,
        captures,
        output,
        None,
        stop_at,
        site,
        None,
        compress,
        journal,
    )


def monthly_update(
    spark: SparkSession,
    captures: str,
    output: str,
    stored_snapshot: str | None = None,
    site: Site = DEFAULT_SITE,
    snapshot: str | None = None,
) -> JobResult:
    """Refresh the monthly snapshot from the browser crawl's pages that contain results, parsed block by block."""
    return index_crawl(
        spark,
        crawls.MONTHLY_CRAWL,
        captures,
        output,
        stored_snapshot,
        None,
        site,
        snapshot,
    )


def update_shared_snapshot(
    spark: SparkSession,
    captures: str,
    output: str,
    snapshot: str,
    stored_snapshot: str | None = None,
    site: Site = DEFAULT_SITE,
) -> JobResult:
    """Run the letter-A, A-Z and monthly jobs sequentially against one snapshot, each with its own output directory.

    Later jobs take precedence, so a late-arriving capture for an earlier job does not overwrite their rows.
    """
    reports = {}
    for crawl in (
        crawls.SINGLE_LETTER_CRAWL,
        crawls.ALL_LETTERS_CRAWL,
        crawls.MONTHLY_CRAWL,
    ):
        job_dir = f"{output}/{crawl.mode}"
        reports[crawl.mode] = index_crawl(
            spark, crawl, captures, job_dir, stored_snapshot, None, site, snapshot
        ).report
    return finish_job(
        "update shared snapshot", SnapshotTable(spark, snapshot).read(), reports
    )
