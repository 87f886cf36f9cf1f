"""Cheap pre-filters that keep every row with a matching key, plus a few false positives. Follow with an exact join.

Range predicates are pushed down to the Parquet reader, which skips most of a table whose files are sorted by that key.
A Bloom filter skips nothing at the scan, but handles any number of keys and drops rows before parsing or shuffling.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rollbook.functions.arrays import let
from rollbook.runtime import estimate_size_bytes

# Planning one range costs about as much as scanning this many bytes, so the range limit scales with table size.
_BYTES_PER_RANGE = 128 << 10
_ALWAYS_AFFORDED = 256
_MAX_RANGES = 8192
# Above that limit, ranges are merged into a few that are cheap to evaluate per row; above the collect limit, into one.
_FEW_RANGES, _MAX_COLLECTED_RANGES = 32, 20_000
_GAP_BYTES = 32

# At this load, a block of eight 64-bit words has a false positive rate of about 1 in 200.
_WORDS_PER_BLOCK, _KEYS_PER_BLOCK = 8, 40
# Caps the broadcast filter at about 200 MB. Above 80 million keys, the false positive rate rises instead.
_MAX_BLOCKS = 2_000_000


def _coalesce_ranges(
    ranges: Sequence[tuple[bytes, bytes]], max_ranges: int
) -> list[tuple[bytes, bytes]]:
    """Merge ``ranges`` into at most ``max_ranges`` sorted, disjoint ranges, preserving the widest gaps."""

    def prefix_to_int(bound: bytes) -> int:
        return int.from_bytes(bound[:_GAP_BYTES].ljust(_GAP_BYTES, b"\0"))

    lows, highs = zip(*sorted(ranges))
    highs = list(accumulate(highs, max))
    gaps = (i for i in range(1, len(lows)) if lows[i] > highs[i - 1])
    splits = heapq.nlargest(
        max_ranges - 1,
        gaps,
        lambda i: prefix_to_int(lows[i]) - prefix_to_int(highs[i - 1]),
    )
    return [
        (lows[start], highs[end - 1])
        for start, end in pairwise([0, *sorted(splits), len(lows)])
    ]


def _build_range_predicate(column: str, ranges: Sequence[tuple[bytes, bytes]]) -> str:
    """Build a SQL predicate that checks a column against sorted ranges using binary search."""
    mid = len(ranges) // 2
    low, high = (f"string(X'{bound.hex()}')" for bound in ranges[mid])
    if not mid:
        return (
            f"{column} = {low}"
            if low == high
            else f"{column} >= {low} AND {column} <= {high}"
        )
    below = _build_range_predicate(column, ranges[:mid])
    above = _build_range_predicate(column, ranges[mid:])
    if len(ranges) > _FEW_RANGES:
        return f"({column} < {low} AND {below} OR {column} >= {low} AND {above})"
    return (
        f"({column} < {low} AND {below} OR {above})"
        if mid > 3
        else f"({below} OR {above})"
    )


def prune_by_ranges(df: DataFrame, column: str, ranges: DataFrame) -> DataFrame:
    """Keep rows whose string ``column`` falls in any of ``ranges`` (low, high).

    If there are too many ranges they are merged, so rows in the gaps between them may also be kept.
    """
    bounds = (
        ranges.toDF("low", "high")
        .dropna()
        .selectExpr("binary(low) AS low", "binary(high) AS high")
    )
    collected = bounds.coalesce(1).take(_MAX_COLLECTED_RANGES + 1)
    if len(collected) > _MAX_COLLECTED_RANGES:
        collected = bounds.agg(F.min("low"), F.max("high")).collect()
    if not collected:
        return df.limit(0)
    merged = _coalesce_ranges(collected, len(collected))
    if len(merged) > min(
        max(estimate_size_bytes(df) // _BYTES_PER_RANGE, _ALWAYS_AFFORDED), _MAX_RANGES
    ):
        merged = _coalesce_ranges(merged, _FEW_RANGES)
    in_range = expr(_build_range_predicate(column, merged))
    if len(merged) > _FEW_RANGES:
        # A lambda excludes the filter from whole-stage codegen, whose output would be too large for the JVM to compile.
        in_range &= let(col(column), isnotnull)
    return df.filter(in_range)


def prune_by_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Apply ``prune_by_ranges``, treating each value of ``keys[column]`` as a single-value range."""
    return prune_by_ranges(df, column, keys.select(column, column))


def with_bloom_filter_flag(
    rows: DataFrame, keys: DataFrame, key: str, name: str, n_keys: int | None = None
) -> DataFrame:
    """Add a boolean column ``name`` that is true if ``key`` occurs in the persisted ``keys``, with rare false positives.

    Uses a split-block Bloom filter (Putze, Sanders and Singler, WEA 2007): each key sets one bit in every word
    of one block. The blocks are built by an aggregation and broadcast, so ``rows`` is not shuffled.
    The keys are counted to size the filter unless ``n_keys`` is given.
    """
    keys = keys.select(col(key).cast(rows.schema.toNullable()[key].dataType))
    n_blocks = min(
        math.ceil((keys.count() if n_keys is None else n_keys) / _KEYS_PER_BLOCK) or 1,
        _MAX_BLOCKS,
    )
    block_id = pmod(xxhash64(lit("block"), key), lit(n_blocks))
    # Each word takes its bit offset from a different six bits of the same hash.
    offsets = (
        shiftright(xxhash64(key), 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    )
    one = lit(1).cast("long")
    masks = {
        f"_word_{word}": call_function("shiftleft", one, offset)
        for word, offset in enumerate(offsets)
    }
    blocks = keys.groupBy(block_id.alias("_block")).agg(
        *(bit_or(mask).alias(word) for word, mask in masks.items())
    )
    all_bits_set = reduce(
        and_, (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    joined = rows.join(broadcast(blocks), block_id == col("_block"), "left")
    return joined.withColumn(name, all_bits_set.eqNullSafe(True)).drop("_block", *masks)


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, n_keys: int | None = None
) -> DataFrame:
    """Keep only the rows flagged by ``with_bloom_filter_flag``."""
    return (
        with_bloom_filter_flag(rows, keys, key, "_is_possible", n_keys)
        .filter("_is_possible")
        .drop("_is_possible")
    )
