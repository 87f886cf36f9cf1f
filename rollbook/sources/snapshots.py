"""A monthly snapshot table that multiple jobs, streams and feeds can update sequentially."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rollbook.operators import snapshots
from rollbook.operators.skew import salted_join
from rollbook.operators.snapshots import LICENSE_KEY, RANK_COLUMN, SOURCE_ORDER
from rollbook.schemas import LONG, SNAPSHOT, schema
from rollbook.sources.store import KeyedTable


class SnapshotTable:
    """Merge-on-read table that stores each crawl's records separately and merges them into one row per key.

    A crawl can therefore add or retract a page without reading any other, regardless of the month's size, and a
    late-arriving page gets the same position as if it had arrived on time. Crawls are ranked in order of their first
    write. Base rows, which are the seed rows and those overwritten by a feed, rank below all crawls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType = SNAPSHOT,
        keys: Sequence[str] = LICENSE_KEY,
        writer: str = "",
    ):
        self.schema, self.keys = table_schema, list(keys)
        storage_schema = StructType(
            [*table_schema, *schema(**dict.fromkeys(SOURCE_ORDER, LONG))]
        )
        self.rows = KeyedTable(
            spark,
            path,
            storage_schema,
            [*keys, *SOURCE_ORDER],
            writer=writer,
            split_by="run_month",
        )

    def exists(self) -> bool:
        return self.rows.exists()

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Return one row per key, optionally restricted to the months in ``only``."""
        df = self.rows.read(only=only)
        return (
            snapshots.merge_ranked_sources(df, self.keys)
            if self.rows.store.writers()
            else df.drop(*SOURCE_ORDER)
        )

    def record(
        self,
        records_df: DataFrame,
        step: int,
        months: Collection[str],
        seed_df: DataFrame,
    ) -> None:
        """Upsert a crawl's index records and delete those flagged ``is_gone``. Initialize a new table from ``seed_df``."""
        store = self.rows.store
        rank = [*store.writers(), store.writer].index(store.writer) + 1
        source_columns = {
            RANK_COLUMN: lit(rank).cast(LONG),
            "pos": col("pos").cast(LONG),
        }
        timestamp_columns = dict.fromkeys(
            ["first_seen", "last_seen"], col("captured_at")
        )
        updates_df = records_df.withColumns(source_columns | timestamp_columns).select(
            *self.rows.schema.names, "is_gone"
        )
        if not self.exists():
            updates_df = updates_df.unionByName(_reset_source_metadata(seed_df))
        self.rows.update(updates_df, step, col("is_gone"), months)

    def overwrite(self, updates_df: DataFrame, seed_df: DataFrame) -> None:
        """Upsert one row per key, replacing all existing values for that key except ``first_seen``."""
        if not self.exists():
            return self.rows.update(
                _reset_source_metadata(
                    snapshots.merge_snapshots(seed_df, updates_df, self.keys)
                )
            )
        months = [
            month for (month,) in updates_df.select("run_month").distinct().collect()
        ]
        existing_df = salted_join(
            self.rows.read(only=months),
            updates_df.select(self.keys),
            self.keys,
            "left_semi",
        )
        merged_df = snapshots.merge_snapshots(
            snapshots.merge_ranked_sources(existing_df, self.keys),
            updates_df,
            self.keys,
            only_new=True,
        )
        tombstones_df = existing_df.filter(col(RANK_COLUMN) > 0).withColumn(
            "is_gone", lit(True)
        )
        self.rows.update(
            _reset_source_metadata(merged_df).unionByName(tombstones_df),
            deleted=col("is_gone"),
            only=months,
        )


def _reset_source_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {**dict.fromkeys(SOURCE_ORDER, lit(0).cast(LONG)), "is_gone": lit(False)}
    )
