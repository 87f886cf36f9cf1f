"""A profile change feed that corrects existing entries when records arrive late."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    max_by,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from rollbook.operators.dedup import last_per_key
from rollbook.operators.history import FETCH_ORDERING, content_array
from rollbook.operators.pruning import prune_by_keys
from rollbook.operators.records import FETCH_ORDER, filter_valid_records
from rollbook.operators.skew import salted_join
from rollbook.runtime import run_concurrently, write_scratch_table
from rollbook.schemas import INT, LONG, TEXT, TIME, schema
from rollbook.sources.formats import parquet_with_page_row_limit, with_partition_dir
from rollbook.sources.store import KeyedTable, Store
from rollbook.streaming.batches import run_batches

FETCH_LOG = schema(
    license=TEXT,
    fetched_at=TIME,
    record_id=LONG,
    content=ArrayType(TEXT),
    batch=LONG,
    month=TEXT,
)
LATEST_FETCHES = schema(license=TEXT, latest=FETCH_LOG, months=ArrayType(TEXT))
CHANGE_FEED = schema(
    record_id=LONG,
    license=TEXT,
    change_type=TEXT,
    changed_at=TIME,
    previous_id=LONG,
    n_changed=INT,
)


def _get_months_to_scan(late_licenses: DataFrame) -> list[str]:
    """Return the log partitions that may contain the fetch before or after a late one. Collects one row per month."""

    def with_adjacent_months(month: Column) -> Column:
        previous_month = array_max(
            F.filter("months", lambda logged_month: logged_month < month)
        )
        next_month = array_min(
            F.filter("months", lambda logged_month: logged_month > month)
        )
        return array(previous_month, month, next_month)

    months_to_scan = array_intersect(
        "months", flatten(transform("new_months", with_adjacent_months))
    )
    return [
        month
        for (month,) in late_licenses.select(explode(months_to_scan))
        .distinct()
        .collect()
    ]


class ChangeTables:
    """Maintains the change feed, the fetch log, and each license's latest fetch and list of months with fetches.

    An in-order record is compared only with the latest fetch. The log is read only for late records, and only for
    the surrounding months. It is stored as a table rather than per-key streaming state because one license's history
    may not fit on an executor. The log and latest fetches are sorted by license, so a batch can skip unrelated data.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.fetches = Store(
            spark,
            f"{output}/fetches",
            FETCH_LOG,
            parquet_with_page_row_limit(),
            split_by="month",
        )
        self.latest = KeyedTable(
            spark,
            f"{output}/latest_fetches",
            LATEST_FETCHES,
            ["license"],
            sorted_by="license",
        )
        self.feed = KeyedTable(
            spark, f"{output}/change_feed", CHANGE_FEED, ["record_id"]
        )

    def _licenses(self, new_fetches: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate the batch to one row per license and join each license's previous state."""
        batch_summary = new_fetches.groupBy("license").agg(
            F.min("fetched_at").alias("since"),
            max_by(struct(*FETCH_LOG.names), struct(*FETCH_ORDER)).alias("newest"),
            collect_set("month").alias("new_months"),
        )
        previous_state = self.latest.look_up(
            new_fetches.select("license").distinct(), before=batch_id
        )
        return write_scratch_table(
            batch_summary.join(previous_state, "license", "left")
        )

    def _affected(
        self, new_fetches: DataFrame, licenses: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the batch's fetches, plus at least the previous and next fetch of each."""
        late_licenses = licenses.filter(col("since") <= col("latest.fetched_at"))
        fetch_log = self.fetches.read(
            batch_id, months := _get_months_to_scan(late_licenses) if batch_id else ()
        )
        candidates = new_fetches.unionByName(
            prune_by_keys(fetch_log, "license", late_licenses) if months else fetch_log
        )
        latest = licenses.filter(col("latest").isNotNull()).select("latest.*", "since")
        history = salted_join(
            candidates, licenses.select("license", "since"), ["license"]
        ).unionByName(latest)
        # Fetches before ``since`` share a null deduplication key, so only the latest of them is kept.
        dedup_key = when(col("fetched_at") >= col("since"), col("record_id"))
        keyed_history = history.withColumn("slot", dedup_key).drop("since")
        return last_per_key(keyed_history, ["license", "slot"], FETCH_ORDER).drop(
            "slot"
        )

    def _update_latest(self, licenses: DataFrame, batch_id: int) -> None:
        months = array_union(coalesce("months", "new_months"), "new_months")
        self.latest.update(
            licenses.withColumns(
                {"latest": greatest("latest", "newest"), "months": months}
            ),
            batch_id,
        )

    def _update_feed(
        self, new_fetches: DataFrame, licenses: DataFrame, batch_id: int
    ) -> None:
        # A feed entry depends on its record and the previous one, so it changes only if either is new.
        affected = FETCH_ORDERING.slice(self._affected(new_fetches, licenses, batch_id))
        with_previous = FETCH_ORDERING.last_before(
            affected, "previous", ["content", "batch"]
        )
        is_first = col("previous").isNull()
        is_in_batch = col("batch") == batch_id
        is_unchanged = col("content").eqNullSafe(col("previous.content"))
        differences = array_remove(
            zip_with("content", "previous.content", lambda new, old: new != old), False
        )
        entries = with_previous.filter(
            when(is_in_batch, ~is_unchanged).otherwise(
                col("previous.batch") == batch_id
            )
        ).withColumns(
            {
                "change_type": when(is_first, "new").otherwise("changed"),
                "changed_at": col("fetched_at"),
                "previous_id": col("previous.record_id"),
                "n_changed": when(is_first, 0).otherwise(size(differences)),
            }
        )
        self.feed.update(entries, batch_id, deleted=is_unchanged)

    def apply(self, records: DataFrame, batch_id: int) -> None:
        month = substring(col("fetched_at").cast("string"), 1, 7)
        derived_cols = {
            "content": content_array(),
            "batch": lit(batch_id).cast(LONG),
            "month": month,
        }
        fetches = with_partition_dir(
            filter_valid_records(records)
            .withColumns(derived_cols)
            .select(FETCH_LOG.names),
            "month",
        )
        self.fetches.append(
            fetches.sortWithinPartitions("by_month", "license"), batch_id
        )
        new_fetches = self.fetches.read_step(batch_id)
        licenses = self._licenses(new_fetches, batch_id)
        run_concurrently(
            new_fetches.sparkSession,
            partial(self._update_latest, licenses, batch_id),
            partial(self._update_feed, new_fetches, licenses, batch_id),
        )


def stream_profile_changes(
    records: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain ``change_feed``: each license's first detail record and every record that differs from the previous."""
    tables = ChangeTables(records.sparkSession, output)
    run_batches(records, output, tables.apply, every)
    return tables.feed.read()
