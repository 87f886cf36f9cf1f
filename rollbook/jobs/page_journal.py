"""The journal of parsed captures and its derived outputs, shared by the batch and streaming index jobs.

For each page, the journal retains only the two attempts that can still be selected. Each step unions these candidates
with its newly parsed attempts and reruns the selection. A late-arriving attempt can therefore supersede a weak page,
a late first page updates the search's page count, and no capture is parsed twice. Journal files are sorted by run,
letter and page, so a step reads only the ranges around the pages it can affect. It then commits its changes in a
single write, from which all other outputs are derived.
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    first,
    format_string,
    inline,
    isnotnull,
    left,
    lit,
    lpad,
    regexp_replace,
    spark_partition_id,
    stack,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from rollbook.operators import crawl as crawls
from rollbook.operators.crawl import PAGE, SEARCH_KEY, CrawlConfig, index_records
from rollbook.operators.pruning import prune_by_keys, prune_by_ranges
from rollbook.operators.skew import salted_join
from rollbook.runtime import broadcast_if_small, run_concurrently, write_scratch_table
from rollbook.schemas import (
    ATTEMPTS,
    FLAG,
    INDEX_COLUMNS,
    INT,
    LONG,
    TEXT,
    TIME,
    schema,
)
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.formats import (
    CSV,
    PARTITION_COLUMN,
    PARTITION_DIR_COLUMN,
    FileFormat,
)
from rollbook.sources.store import KeyedTable, Store

CRAWL_ORDER = ["run_month", "run_id", "query_letter", "page"]

# Per-page state: the candidate attempts, the search's page count, and the export partition (slice).
_PAGE_STATE = schema(
    contenders=ArrayType(
        StructType([field for field in ATTEMPTS if field.name not in PAGE])
    ),
    total_pages=INT,
    slice=TEXT,
)
_PAGES = StructType(
    [*(ATTEMPTS[name] for name in PAGE), *schema(place=TEXT), *_PAGE_STATE]
)

# The last three fields apply only to crawls with retries.
_VISIT = schema(
    total_pages=INT,
    capture_id=LONG,
    captured_at=TIME,
    records=ATTEMPTS["records"].dataType,
    detail_links=INT,
    retry_count=INT,
    status=TEXT,
)
_CHANGES = StructType([*_PAGES, *schema(had_slice=FLAG, old=_VISIT, new=_VISIT)])

_LAST_PAGE = 2**31 - 1

# At this many attempts per step or more, avoiding a shuffle outweighs the cost of an extra Spark job.
_LARGE_STEP_THRESHOLD = 10_000


class Export(NamedTuple):
    """A CSV export. ``rows_of`` converts visits to export rows, preserving ``CRAWL_ORDER`` and the given column."""

    store: Store
    rows_of: Callable[[DataFrame, str], DataFrame]

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        transform: Callable,
        file_format: FileFormat = CSV,
    ) -> "Export":
        return cls(
            Store(
                spark,
                path,
                schema(**dict.fromkeys(columns, TEXT)),
                file_format,
                split_by=PARTITION_COLUMN,
            ),
            transform,
        )

    def write(
        self, visits: DataFrame, stale_partitions: Sequence[str], step: int
    ) -> None:
        """Write one file per partition of ``visits``, sorted in crawl order, replacing ``stale_partitions``."""
        visits = visits.withColumnRenamed(PARTITION_COLUMN, PARTITION_DIR_COLUMN)
        df = self.rows_of(visits, PARTITION_DIR_COLUMN).repartition(
            PARTITION_DIR_COLUMN
        )
        if "pos" in df.columns:
            # Shuffle records only for record-level exports, and do so while they are still nested in their visits.
            df = self.rows_of(
                visits.repartition(PARTITION_DIR_COLUMN), PARTITION_DIR_COLUMN
            )
        sort_columns = [name for name in (*CRAWL_ORDER, "pos") if name in df.columns]
        sorted_df = df.sortWithinPartitions(PARTITION_DIR_COLUMN, *sort_columns).select(
            *self.store.schema.names, PARTITION_DIR_COLUMN
        )
        self.store.replace_slices(sorted_df, step, stale_partitions)


def build_public_exports(spark: SparkSession, output: str) -> dict[str, Export]:
    """Build the repair crawl's public page log and raw index exports, which omit all IDs."""
    log_columns = (
        "run_month",
        "query_letter",
        "page",
        "expected_total_pages",
        "indexed_count",
        "retry_count",
        "status",
    )
    return {
        "page_log": Export.at(
            spark, f"{output}/page_log", log_columns, crawls.quality_log
        ),
        "raw_index": Export.at(
            spark, f"{output}/raw_index", INDEX_COLUMNS, index_records
        ),
    }


class Revision(NamedTuple):
    """The change set of a step: the ``old`` and ``new`` visit of each changed page. Either may be null."""

    step: int
    months: list[str]
    changes: DataFrame

    def visits(self, version: str) -> DataFrame:
        return self.changes.filter(col(version).isNotNull()).select(
            *PAGE, PARTITION_COLUMN, f"{version}.*"
        )

    def records(self, *extra_columns: str) -> DataFrame:
        """Return the index records added or deleted by this step, with deletions flagged by ``is_gone``."""
        changed = self._replace(
            changes=self.changes.filter("NOT old.capture_id <=> new.capture_id")
        )
        added = index_records(changed.visits("new"), *extra_columns).withColumn(
            "is_gone", lit(False)
        )
        if not self.step:
            return added
        return added.unionByName(
            index_records(changed.visits("old"), *extra_columns).withColumn(
                "is_gone", lit(True)
            )
        )


def _page_sort_key(page: Column) -> Column:
    """Build a string key that sorts by run, search letter and page number."""
    return concat_ws(
        " ", lpad(F.hex("run_id"), 16, "0"), "query_letter", lpad(F.hex(page), 8, "0")
    )


def _get_affected_ranges(new_attempts: DataFrame) -> DataFrame:
    """Return sort key ranges per search: page 1 and the span of attempted pages, or all pages if page 1 is among them."""
    bounds = new_attempts.groupBy("run_id", "query_letter").agg(
        F.min("page").alias("first"), F.max("page").alias("last")
    )
    last_page = when(col("first") == 1, _LAST_PAGE).otherwise(col("last"))
    return bounds.select(
        stack(lit(2), *map(_page_sort_key, (lit(1), lit(1), col("first"), last_page)))
    )


def _choose_slice_count(n_attempts: int) -> int:
    """Choose a step's partition count so that both count and size grow with the square root of its attempts."""
    return math.isqrt(n_attempts) // 6 + 1


class PageJournal:
    """Logs each step's input in ``attempts`` and the resulting updates to ``pages`` in ``changes``.

    Committed steps are immutable, so results for the latest step are cached and shared by downstream tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        crawl: CrawlConfig,
        site: Site = DEFAULT_SITE,
    ):
        self.spark = spark
        self.crawl = crawl
        self.site = site
        base_dir = f"{base_dir}/journal/{crawl.mode}"
        self.attempts = Store(
            spark, f"{base_dir}/attempts", ATTEMPTS, split_by="run_month"
        )
        self.changes = Store(spark, f"{base_dir}/changes", _CHANGES)
        layout = {"split_by": "run_month", "sorted_by": "place", "rows_per_page": 16}
        self.pages = KeyedTable(spark, f"{base_dir}/visits", _PAGES, PAGE, **layout)
        self._revised: dict[int, Revision] = {}
        self._exported: dict[int, tuple[DataFrame, list[str]]] = {}

    @cached_property
    def _visit(self) -> Column:
        return crawls.selected_visit_struct(
            col("contenders"), col("total_pages"), self.crawl, self.site
        )

    @cached_property
    def _known_visit(self) -> Column:
        return crawls.selected_visit_struct(
            col("known.contenders"), col("known.total_pages"), self.crawl, self.site
        )

    def _visits(self, pages: DataFrame) -> DataFrame:
        return pages.select(*PAGE, PARTITION_COLUMN, inline(array(self._visit))).filter(
            "total_pages IS NOT NULL"
        )

    def visits(self, before: int | None = None) -> DataFrame:
        """Return each page with its selected capture and ``records``, either currently or before the given step."""
        return self._visits(self.pages.read(before))

    def _known(
        self, new_attempts: DataFrame, step: int, months: Collection[str]
    ) -> DataFrame:
        """Read the state of the affected pages before ``step``. May include other pages from the same searches."""

        def prune(df: DataFrame) -> DataFrame:
            pruned = prune_by_ranges(df, "place", _get_affected_ranges(new_attempts))
            searches = new_attempts.select(SEARCH_KEY).distinct()
            return salted_join(
                pruned, searches, SEARCH_KEY, "left_semi", salt_by=["page"]
            )

        existing = self.pages.read_some(prune, step, months)
        return write_scratch_table(existing) if step else existing

    def _changes(
        self, new_attempts: DataFrame, step: int, month_counts: dict[str, int]
    ) -> DataFrame:
        """Return the pages whose state the new attempts change, assigning first-time visits to new partitions."""
        existing = self._known(new_attempts, step, month_counts)
        candidates = existing.select(
            *PAGE, struct(*_PAGE_STATE.names).alias("known"), inline("contenders")
        )
        attempts = new_attempts.unionByName(candidates, allowMissingColumns=True)
        pages = crawls.select_candidate_attempts(
            attempts,
            self.crawl,
            self.site,
            first("known", ignorenulls=True).alias("known"),
        )
        totals = crawls.get_search_totals(attempts).select(*SEARCH_KEY, "total_pages")
        if sum(month_counts.values()) >= _LARGE_STEP_THRESHOLD:
            # Materialize the totals so Spark knows their size and can broadcast them instead of shuffling the pages.
            totals = write_scratch_table(totals)
        pages = salted_join(pages, totals, SEARCH_KEY, "left", salt_by=["page"])
        changed_pages = pages.filter(
            "NOT (contenders <=> known.contenders AND total_pages <=> known.total_pages)"
        )

        month = left(regexp_replace("run_month", "[^0-9A-Za-z-]", "_"), lit(16))
        new_partition = format_string(
            "%s_%06d_%05d", month, lit(step), spark_partition_id()
        )
        is_expected = col("page") <= col("total_pages")
        layout_columns = {
            "place": _page_sort_key(col("page")),
            PARTITION_COLUMN: coalesce("known.slice", when(is_expected, new_partition)),
        }
        partitioned = changed_pages.repartitionByRange(
            _choose_slice_count(sum(month_counts.values())), *CRAWL_ORDER
        )
        change_columns = {
            "had_slice": isnotnull("known.slice"),
            "old": self._known_visit,
            "new": self._visit,
        }
        return partitioned.withColumns(layout_columns | change_columns).select(
            _CHANGES.names
        )

    def revise(self, step: int) -> Revision:
        """Idempotently commit and return a step's changes. Call ``keep`` before revising the next step."""
        if step not in self._revised:
            new_attempts = self.attempts.read_step(step).filter("page >= 1")
            month_counts = dict(new_attempts.groupBy("run_month").count().collect())
            if not self.changes.has_step(step):
                self.changes.append(
                    self._changes(new_attempts, step, month_counts), step
                )
            self._revised = {
                step: Revision(
                    step,
                    list(month_counts),
                    self.changes.read_step(step).filter("NOT old <=> new"),
                )
            }
        return self._revised[step]

    def revisions_owed_to(self, stores: Sequence[Store]) -> Iterator[Revision]:
        """Call ``revise`` for each step missing from any store. Also repair file lists left by an interrupted run."""
        last_steps = [store.last_step() for store in stores]
        for store, last_step in zip(stores, last_steps):
            if last_step is not None:
                store.list_files()
        first_pending_step = min(
            0 if last_step is None else last_step + 1 for last_step in last_steps
        )
        return map(
            self.revise, range(first_pending_step, self.attempts.last_step() + 1)
        )

    def keep(self, revision: Revision, *downstream_writes: Callable[[], None]) -> None:
        """Apply a revision to ``pages`` concurrently with its downstream writes."""
        step = revision.step
        update_pages = partial(
            self.pages.update, self.changes.read_step(step), step, only=revision.months
        )
        run_concurrently(self.spark, update_pages, *downstream_writes)

    def export(self, revision: Revision, *exports: Export) -> None:
        """Append a step's new partitions to the exports and rewrite the partitions that contain changed pages."""
        if revision.step not in self._exported:
            self._exported = {revision.step: self._visits_to_export(revision)}
        visits, stale_partitions = self._exported[revision.step]
        run_concurrently(
            self.spark,
            *(
                partial(export.write, visits, stale_partitions, revision.step)
                for export in exports
            ),
        )

    def _visits_to_export(self, revision: Revision) -> tuple[DataFrame, list[str]]:
        """Return the visits in a step's new and changed partitions, and the names of the partitions to replace."""
        visits = revision.visits("new")
        stale_partitions = []
        if revision.step:
            stale_partitions_df = (
                revision.changes.filter("had_slice").select(PARTITION_COLUMN).distinct()
            )
            stale_partitions = [name for (name,) in stale_partitions_df.collect()]
        if stale_partitions:
            pages = self.pages.read_some(
                lambda df: prune_by_keys(df, PARTITION_COLUMN, stale_partitions_df),
                revision.step,
                revision.months,
            )
            changed_keys = broadcast_if_small(revision.changes.select(PAGE))
            unchanged = pages.filter(col(PARTITION_COLUMN).isin(stale_partitions)).join(
                changed_keys, PAGE, "left_anti"
            )
            visits = write_scratch_table(
                visits.unionByName(self._visits(unchanged), allowMissingColumns=True),
                "zstd",
            )
        return visits, stale_partitions
