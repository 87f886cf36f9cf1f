"""One row per key, and audits of the keys that have more.

Rows are chosen by aggregation and not by a window, so each task reduces its share of a hot key to
one row before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rollbook.functions.text import quoted
from rollbook.operators.skew import salted_join
from rollbook.runtime import write_scratch_table

SPLIT_COLUMN = "_part"

# A key with more rows is hot, and is not gathered in one task to be counted.
_MAX_COLLECTED_ROWS = 10_000


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    pick: Callable,
    totals: dict[str, Column],
) -> DataFrame:
    row = struct(*(quoted(name) for name in df.columns if name not in keys))
    grouped = df.groupBy(*map(quoted, keys)).agg(
        pick(row, struct(*order)).alias("_row"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return grouped.select(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        ),
        *totals,
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **totals: Column
) -> DataFrame:
    """Each key's first row in ``order``, taken whole, plus any aggregates named in ``totals``."""
    return _deduplicate_by_key(df, keys, order, min_by, totals)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **totals: Column
) -> DataFrame:
    """Each key's last row in ``order``, taken whole, plus any aggregates named in ``totals``."""
    return _deduplicate_by_key(df, keys, order, max_by, totals)


def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("group_size"))


def _range_partition_with_group_size(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame, position: str
) -> DataFrame:
    """The rows with their ``group_size``, from one shuffle into ranges of the keys and ``PART``.

    An ordinary key is one part, whose rows are counted where they meet. A hot key takes its size from ``sizes``
    beforehand and has a part for each position, so it spreads over as many ranges as it fills.
    """
    size = col("group_size")
    # Once stored, the hot keys show how few they are, and can go to the rows instead of the rows to them.
    hot = write_scratch_table(
        sizes.filter(size > _MAX_COLLECTED_ROWS).hint("rebalance")
    )
    part = when(size.isNotNull(), col(position))
    ranged = (
        salted_join(df, hot, keys, "left")
        .repartitionByRange(*keys, part)
        .withColumn(SPLIT_COLUMN, part)
    )
    in_order = Window.partitionBy(*keys, SPLIT_COLUMN).orderBy(position)
    n_rows = count("*").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return ranged.withColumn("group_size", coalesce(size, n_rows))


def duplicate_rows(
    df: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
    position: str | None = None,
) -> DataFrame:
    """Every row whose non-null key occurs more than once, with its ``group_size``.

    Rows that are wanted in the order of their keys and a ``position`` also get the column ``PART``. A sort by the keys,
    ``PART`` and the position gives that order without shuffling them again.
    """
    sizes = group_sizes(df, keys) if sizes is None else sizes
    is_repeated = col("group_size") > 1
    columns = [*map(quoted, df.columns), "group_size"]
    if position is None:
        return salted_join(df, sizes.filter(is_repeated), keys).select(columns)
    keyed = df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    return (
        _range_partition_with_group_size(keyed, keys, sizes, position)
        .filter(is_repeated)
        .select(*columns, SPLIT_COLUMN)
    )


def duplicate_metrics(size: Column) -> list[Column]:
    """Aggregates over one row per key, where ``size`` is the key's number of rows and may be 0."""
    return [
        coalesce(F.sum(size), lit(0)).alias("total_rows"),
        count_if(size > 0).alias("unique_licenses"),
        count_if(size > 1).alias("duplicate_groups"),
        coalesce(F.sum(when(size > 1, size)), lit(0)).alias("duplicate_rows"),
    ]
