"""Skew-resistant running aggregates and row numbering.

A window partitioned by key sorts all of a hot key's rows in one task. Here the table is instead range
partitioned into roughly equal sizes, so a hot key spans several partitions. Windows run within each
partition, and a table with one row per partition carries their state across partition boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from rollbook.runtime import broadcast_if_small, materialize, write_scratch_table

_SLICE, _CARRY = "_slice", "_carry"


@dataclass(frozen=True)
class Ordering:
    """Running aggregates over rows grouped by ``keys`` and sorted by ``order``. Keys must not be null."""

    keys: Sequence[str]
    order: Sequence[str]

    def slice(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Range partition ``df`` and add the partition ID column that the other methods require.

        Range boundaries are sampled, so the result is materialised to keep them stable for downstream
        reads. Put expensive per-row work in ``transform``, where the sampling pass does not repeat it.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(
            (transform(partitioned) if transform else partitioned).withColumn(
                _SLICE, spark_partition_id()
            )
        )

    def max_before(
        self, partitioned: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the maximum non-null ``value`` over the preceding rows in each row's group."""
        # Keys ascend across partitions, so the maximum (keys, value) belongs to the only group that can continue.
        tail = F.max(when(value.isNotNull(), struct(*self.keys, value.alias(_CARRY))))
        preceding_partitions = Window.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        tails = partitioned.groupBy(_SLICE).agg(tail.alias("tail"))
        carries = tails.withColumn(
            "tail", F.max("tail").over(preceding_partitions)
        ).select(_SLICE, "tail.*")
        rows = partitioned.withColumn(
            output_col, F.max(value).over(self._earlier_rows())
        )
        return self._with_carry(rows, carries, output_col, greatest(output_col, _CARRY))

    def last_before(
        self,
        partitioned: DataFrame,
        output_col: str,
        columns: Sequence[str],
        among: Column | None = None,
    ) -> DataFrame:
        """Add a struct of the order columns and ``columns`` from the last preceding row matching ``among``, if set."""
        row = struct(*self.order, *columns)
        return self.max_before(
            partitioned, output_col, row if among is None else when(among, row)
        )

    def sum_before(
        self, partitioned: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the sum of ``value`` over the preceding rows in each row's group, or 0 for the first row."""
        # Only a partition's last group can continue into the next partition.
        sums = partitioned.groupBy(_SLICE, *self.keys).agg(F.sum(value).alias(_CARRY))
        tails = (
            sums.groupBy(_SLICE)
            .agg(F.max(struct(*self.keys, _CARRY)).alias("tail"))
            .select(_SLICE, "tail.*")
        )
        carries = tails.select(
            lead(_SLICE).over(Window.orderBy(_SLICE)).alias(_SLICE),
            *self.keys,
            F.sum(_CARRY)
            .over(Window.partitionBy(*self.keys).orderBy(_SLICE))
            .alias(_CARRY),
        )
        rows = partitioned.withColumn(
            output_col, F.sum(value).over(self._earlier_rows())
        )
        return self._with_carry(
            rows, carries, output_col, zeroifnull(output_col) + zeroifnull(_CARRY)
        )

    def _earlier_rows(self) -> WindowSpec:
        return (
            Window.partitionBy(_SLICE, *self.keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _with_carry(
        self, rows: DataFrame, carries: DataFrame, output_col: str, combined: Column
    ) -> DataFrame:
        """Broadcast join ``carries``, which has one row per partition regardless of the number of rows or groups."""
        return (
            rows.join(broadcast(carries), [_SLICE, *self.keys], "left")
            .withColumn(output_col, combined)
            .drop(_CARRY)
        )


def add_row_numbers(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Sort ``df`` by ``order`` and add consecutive zero-based row numbers without a single-partition shuffle."""
    id_columns = {
        _SLICE: spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    rows = materialize(df.orderBy(*order).withColumns(id_columns))

    # Compute one offset per partition so that its IDs continue from where the previous partition ended.
    # The offsets are computed eagerly so that downstream actions do not recount the partitions.
    partition_stats = sorted(
        rows.groupBy(_SLICE).agg(count("*"), F.min(output_col)).collect()
    )
    offsets = [0] * (partition_stats[-1][_SLICE] + 1 if partition_stats else 1)
    n_preceding = 0
    for partition_id, n_rows, first_id in partition_stats:
        offsets[partition_id] = n_preceding - first_id
        n_preceding += n_rows
    return rows.withColumn(
        output_col, col(output_col) + lit(offsets)[col(_SLICE)]
    ).drop(_SLICE)


def add_row_numbers_presorted(
    df: DataFrame, order: Sequence[str], chunk_col: str, output_col: str
) -> DataFrame:
    """Number rows like ``add_row_numbers`` but skip the full sort, for input in presorted chunks such as files.

    Within a partition, rows with the same ``chunk_col`` value must be contiguous, follow each other as they do in
    ``order``, and differ only in the last ``order`` column. Only one row per chunk is sorted, and the input is not
    shuffled as long as the per-chunk offsets are small enough to broadcast.
    """
    id_columns, (*leading_cols, last_col) = {
        _SLICE: spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }, order
    rows = write_scratch_table(df.withColumns(id_columns))

    aggregates = (
        F.min(last_col).alias(last_col),
        count("*").alias("_rows"),
        F.min(output_col).alias("_first"),
    )
    chunk_stats = rows.groupBy(_SLICE, chunk_col, *leading_cols).agg(*aggregates)
    offset = (
        F.sum("_rows").over(Window.orderBy(*order, "_first"))
        - col("_rows")
        - col("_first")
    )
    offsets = write_scratch_table(
        chunk_stats.select(_SLICE, chunk_col, offset.alias("_shift"))
    )
    joined = rows.join(broadcast_if_small(offsets), [_SLICE, chunk_col])
    return joined.withColumn(output_col, col(output_col) + col("_shift")).drop(
        _SLICE, "_shift"
    )
