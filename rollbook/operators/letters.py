"""Overlap and coverage analysis of the searches for the 26 query letters.

The letters that return a license fit in one integer bitmask, and licenses with the same bitmask are
interchangeable. The index is therefore aggregated once to counts per bitmask, which all later steps use.
"""

from collections.abc import Mapping, Sequence
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    char,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    upper,
)

from rollbook.functions.fields import is_letter
from rollbook.functions.text import cleaned
from rollbook.runtime import materialize

_LETTER_BITS = range(len(ascii_uppercase))


def _bit_to_letter(bit: Column) -> Column:
    return char(bit + ord("A"))


def _count_by_letter_bitmask(index: DataFrame) -> DataFrame:
    """Return ``(letters, licenses)``: each bitmask of query letters and the number of licenses that have it."""
    rows = index.select(
        cleaned("license").alias("license"),
        upper(cleaned("query_letter")).alias("letter"),
    )
    return (
        rows.filter((col("license") != "") & is_letter("letter"))
        .groupBy("license")
        .agg(expr("bit_or(shiftleft(1, ascii(letter) - ascii('A')))").alias("letters"))
        .groupBy("letters")
        .agg(count("*").alias("licenses"))
    )


def _licenses_per_letter() -> Column:
    """Return an aggregate expression that builds an array of license counts, one per letter."""
    return array(
        *(expr(f"sum(licenses * bit_get(letters, {bit}))") for bit in _LETTER_BITS)
    )


def overlap(index: DataFrame) -> DataFrame:
    """Compute the shared license count and Jaccard index for each pair of letters with a license in common."""
    letter_counts = (
        _count_by_letter_bitmask(index)
        .withColumn("a", explode(sequence(lit(_LETTER_BITS[0]), lit(_LETTER_BITS[-1]))))
        .filter(bit_get("letters", "a") == 1)
        .groupBy("a")
        .agg(F.sum("licenses").alias("n_a"), _licenses_per_letter().alias("shared"))
    )
    pairs = letter_counts.select(
        "a", "n_a", posexplode("shared").alias("b", "n_shared")
    )

    # A letter's largest overlap is with itself, so the maximum per b is b's total license count.
    pairs = pairs.withColumn("n_b", F.max("n_shared").over(Window.partitionBy("b")))
    return pairs.filter((col("a") < col("b")) & (col("n_shared") > 0)).select(
        _bit_to_letter(col("a")).alias("letter_a"),
        _bit_to_letter(col("b")).alias("letter_b"),
        "n_a",
        "n_b",
        "n_shared",
        (col("n_shared") / (col("n_a") + col("n_b") - col("n_shared"))).alias(
            "jaccard"
        ),
    )


def _first_covering_step(order: Sequence[int]) -> Column:
    """Return the zero-based position of the first letter in ``order`` that is set in the row's bitmask."""
    when_clauses = " ".join(
        f"WHEN bit_get(letters, {bit}) = 1 THEN {step}"
        for step, bit in enumerate(order)
    )
    return expr(f"CASE {when_clauses} END").alias("step")


def _refine_order(
    order: list[int], counts_by_step: Mapping[int, Sequence[int]]
) -> list[int]:
    """Keep the prefix of ``order`` that is already greedy and sort the remaining letters by marginal gain."""
    for step, current_bit in enumerate(order):
        gains = [
            sum(counts[bit] for i, counts in counts_by_step.items() if i >= step)
            for bit in _LETTER_BITS
        ]
        remaining = sorted(order[step:], key=lambda bit: (-gains[bit], bit))
        if remaining[0] != current_bit and gains[remaining[0]] > 0:
            return order[:step] + remaining
    return order


def greedy_set_cover(index: DataFrame) -> DataFrame:
    """Order the letters so that each one adds the most licenses not yet covered.

    Each iteration validates every step of a candidate order in one pass and collects at most 26 x 26
    counts. It finalises at least one more step, and usually several.
    """
    bitmask_counts = materialize(_count_by_letter_bitmask(index))
    letter_counts = _licenses_per_letter()
    order, previous_order = list(_LETTER_BITS), None
    while order != previous_order:
        counts_by_step = dict(
            bitmask_counts.groupBy(_first_covering_step(order))
            .agg(letter_counts)
            .collect()
        )
        order, previous_order = _refine_order(order, counts_by_step), order

    # The unpartitioned window covers at most 26 rows, one per letter that adds new licenses.
    steps = bitmask_counts.groupBy(_first_covering_step(order)).agg(
        F.sum("licenses").alias("n_new")
    )
    step_window = Window.orderBy("step")
    n_covered = F.sum("n_new").over(step_window)
    n_licenses = F.sum("n_new").over(
        step_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return steps.select(
        (col("step") + 1).alias("step_no"),
        _bit_to_letter(get(lit(order), "step")).alias("query_letter"),
        "n_new",
        n_covered.alias("n_covered"),
        (n_covered / n_licenses).alias("coverage"),
    )
