"""Build and merge monthly snapshots of licenses, with their names and first and last seen times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from rollbook.operators.dedup import last_per_key

# The month is part of both keys, so first_seen resets every month.
# The license comes first because Spark sorts fastest when the leading column has high cardinality.
LICENSE_KEY = ["license", "run_month"]
ROUTE_KEY = [*LICENSE_KEY, "query_letter", "detail_url"]

CAPTURE_ORDER = ["captured_at", "capture_id", "pos"]
FEED_ORDER = ["seen_at", "seq"]

# Row provenance: the writer's rank, then the capture and the position within it.
RANK_COLUMN = "writer_rank"
SOURCE_ORDER = [RANK_COLUMN, "capture_id", "pos"]


def build_snapshot(
    updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build a snapshot from ``updates`` alone. The first column of ``order_by`` must be their timestamp."""
    time_column = order_by[0]
    columns = dict.fromkeys(
        ["run_month", "license", "name", "detail_url", *keys, *order_by]
    )
    latest = last_per_key(
        updates.select(*columns),
        keys,
        order_by,
        first_seen=F.min(time_column),
        last_seen=F.max(time_column),
    )
    return latest.drop(*order_by)


def merge_snapshots(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str], only_new: bool = False
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, overwriting all but ``first_seen`` even if the existing row is more recent.

    With ``only_new``, existing rows without an update are omitted. Both sides have one row per key,
    so the join cannot be skewed.
    """
    value_columns = [name for name in updates.columns if name not in keys]
    joined = updates.select(*keys, struct(*value_columns).alias("new")).join(
        existing.select(*keys, struct(*value_columns).alias("stored")),
        list(keys),
        "left" if only_new else "full",
    )
    preferred = coalesce("new", "stored")
    merged = {name: preferred[name] for name in value_columns} | {
        "first_seen": coalesce("stored.first_seen", "new.first_seen")
    }
    return joined.withColumns(merged).select(updates.columns)


def merge_ranked_sources(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows into one snapshot, as if they were upserted in order of writer rank and then capture order."""
    first_write = when(isnotnull("first_seen"), struct(RANK_COLUMN, "first_seen"))
    order_by = [RANK_COLUMN, "last_seen", *SOURCE_ORDER[1:]]
    latest = last_per_key(df, keys, order_by, _first=F.min(first_write))
    return latest.withColumn("first_seen", col("_first.first_seen")).drop(
        "_first", *SOURCE_ORDER
    )
