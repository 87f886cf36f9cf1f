"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which
excludes the common case of joining a DataFrame to an aggregate of itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from rollbook.functions.text import quoted
from rollbook.runtime import fits_broadcast, get_shuffle_partitions

# Caps the broadcast at this many keys, with two numbers each. Any key beyond the cap holds under
# 1/20,000 of the rows and is joined unsalted, so the cap never affects results.
_MAX_HOT_KEYS = 20_000

_KEY_HASH = "_key_hash"
_PARTS = "_parts"
_SALT = "_salt"
_SIDE = "_side"


def _salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_part: int,
    salt_by: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides: a hot key's left rows are spread across salt buckets and its right rows replicated to each."""
    key_hash = xxhash64(*keys).alias(_KEY_HASH)
    row_count = col("count")
    hot_key_counts = (
        left.groupBy(key_hash)
        .count()
        .filter(row_count > rows_per_part)
        .orderBy(row_count.desc(), _KEY_HASH)
    )
    num_buckets = least(
        ceil(row_count / rows_per_part),
        lit(4 * get_shuffle_partitions(left.sparkSession)),
    )
    hot_keys = broadcast(
        hot_key_counts.limit(_MAX_HOT_KEYS).select(_KEY_HASH, num_buckets.alias(_PARTS))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys, _KEY_HASH, "left")
            .withColumn(_SALT, salt)
            .drop(_KEY_HASH, _PARTS)
        )

    # The salt is a deterministic function of the row, so a retried task assigns the same buckets.
    salted = with_salt(
        left, zeroifnull(pmod(xxhash64(*map(quoted, salt_by or left.columns)), _PARTS))
    )
    return salted, with_salt(
        right, expr(f"explode(sequence(0, coalesce({_PARTS}, 1) - 1))")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_part: int = 10_000,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)`` when only the left side is skewed.

    The right side is broadcast if it is under the session's broadcast threshold. Otherwise, an extra pass
    over the left side finds the hot keys, and only those are salted. The salt is a hash of the whole row,
    or of the ``salt_by`` columns, which is cheaper for wide rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the repeated right rows more than once"
        )
    if fits_broadcast(right):
        return left.join(right, list(keys), how)
    salted, replicated = _salt_hot_keys(left, right, keys, rows_per_part, salt_by)
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def cogroup_with_headers(
    df: DataFrame,
    headers: DataFrame,
    keys: Sequence[str],
    rows_per_part: int,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Cluster ``df`` by key, with each group directly preceded by its row from ``headers``.

    Columns missing from either side are null. Use this instead of a join when a header is too wide to repeat on
    every row. A hot key is split into several groups, each with a copy of the header.
    """
    salted, replicated = _salt_hot_keys(df, headers, keys, rows_per_part, salt_by)
    combined = replicated.unionByName(
        salted.withColumn(_SIDE, lit(1)), allowMissingColumns=True
    )
    repartitioned = combined.repartition(
        get_shuffle_partitions(df.sparkSession), *keys, _SALT
    )
    return repartitioned.sortWithinPartitions(
        *keys, _SALT, asc_nulls_first(_SIDE)
    ).drop(_SALT, _SIDE)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_part: int = 500
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on the same key.

    The cost is quadratic in a key's row count rather than proportional to its size in bytes. Hot keys are therefore
    salted at a low threshold, and the partition count is fixed so that Spark does not coalesce the small partitions.
    """
    salted, replicated = _salt_hot_keys(left, right, keys, rows_per_part)
    repartitioned = salted.repartition(
        get_shuffle_partitions(left.sparkSession), *keys, _SALT
    )
    return repartitioned.join(replicated.hint("merge"), [*keys, _SALT]).drop(_SALT)
