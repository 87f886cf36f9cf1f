"""Exact similarity joins.

Each string generates signatures such that two similar strings are guaranteed to share one. Only strings
that share a signature are compared, so every qualifying pair is found without a cross join.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from rollbook.operators.skew import many_to_many_join, salted_join
from rollbook.runtime import materialize, get_shuffle_partitions

_MAX_EDITS = 2

# Caps the size of the broadcast token counts. Rarer tokens are treated as equally rare, which does not affect results.
_MAX_RANKED_TOKENS = 500_000

# Larger sets use single-token signatures: they have enough rare tokens to be selective, and too many token pairs.
_MAX_SIZE_FOR_PAIRS = 150

# Columns holding the 64-bit words of a set's bitmap.
_BITMAP_COLUMNS = ("bits_0", "bits_1")


def _segment_deletion_signatures(
    texts: DataFrame, num_segments: int, shifted: bool, least_growth: int = 0
) -> DataFrame:
    """Generate signatures by hashing each string with every pair of its segments deleted.

    With ``shifted``, also generate the signatures of each shorter string it could have been edited from, for every
    way of distributing two edits over the two segments. A negative ``least_growth`` includes longer strings too.
    """
    length_deltas = range(-_MAX_EDITS, _MAX_EDITS + 1) if shifted else [0]
    variants = {
        (
            first,
            second,
            first_delta if second > first + 1 else 0,
            first_delta + second_delta,
        )
        for first, second in combinations(range(num_segments), 2)
        for first_delta in length_deltas
        for second_delta in length_deltas
        if abs(first_delta) + abs(second_delta) <= _MAX_EDITS
        and first_delta + second_delta >= least_growth
    }
    variant_rows = expr(
        f"inline(array({', '.join(f'struct{variant}' for variant in sorted(variants))}))"
    )
    exploded = texts.select(
        "*", variant_rows.alias("first", "second", "shift", "growth")
    )
    text = col("text")
    first = col("first")
    second = col("second")
    length = F.length(text) - col("growth")

    def segment_start(segment: Column) -> Column:
        return floor(length * segment / num_segments).cast("int")

    prefix = left(text, segment_start(first))
    middle = substr(
        text,
        segment_start(first + 1) + col("shift") + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = substr(text, segment_start(second + 1) + col("growth") + 1)
    signature = xxhash64(length, first, second, prefix, middle, suffix)
    return exploded.filter(length >= 0).select(
        *texts.columns, signature.alias("signature")
    )


def self_join_within_two_edits(
    texts: DataFrame, group: Sequence[str], num_segments: int = 5
) -> DataFrame:
    """Return ``(*group, text_a, text_b, distance)`` for distinct strings in a group within edit distance 2.

    ``texts`` must have distinct ``(*group, text)`` rows. Two edits affect at most two segments of the shorter
    string, so all other segments must appear in the longer one (based on Li et al., PassJoin, VLDB 2012). A higher
    ``num_segments`` gives more signatures per string and fewer false positives; string length affects neither.
    """
    texts = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), *texts.columns
    )
    shorter = _segment_deletion_signatures(
        texts, num_segments, shifted=False
    ).withColumnRenamed("text", "text_a")
    longer = _segment_deletion_signatures(
        texts, num_segments, shifted=True
    ).withColumnRenamed("text", "text_b")
    text_a, text_b = col("text_a"), col("text_b")
    return (
        many_to_many_join(shorter, longer, [*group, "signature"])
        .filter((F.length(text_a) < F.length(text_b)) | (text_a < text_b))
        .select(
            *group,
            text_a,
            text_b,
            levenshtein(text_a, text_b, _MAX_EDITS).alias("distance"),
        )
        .filter(col("distance") > 0)
        .distinct()
    )


def join_within_two_edits(
    queries: DataFrame, targets: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return ``(sought, known, distance)`` for each query and target string within edit distance 2.

    Each input is a single column of distinct strings. Uses the same signatures as ``self_join_within_two_edits``;
    the more expensive shifted signatures are generated only for ``queries``.
    """
    queries, targets = (
        df.toDF("text").repartition(get_shuffle_partitions(df.sparkSession), "text")
        for df in (queries, targets)
    )
    index = _segment_deletion_signatures(targets, num_segments, shifted=False).toDF(
        "known", "signature"
    )
    probes = _segment_deletion_signatures(
        queries, num_segments, shifted=True, least_growth=-_MAX_EDITS
    ).toDF("sought", "signature")
    return (
        many_to_many_join(index, probes, ["signature"])
        .select(
            "sought",
            "known",
            levenshtein("sought", "known", _MAX_EDITS).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )


def _sort_tokens_by_frequency(token_sets: DataFrame) -> DataFrame:
    """Sort each set's ``tokens`` by ascending global frequency and add a bitmap in which each token flips one bit."""
    tokens = token_sets.select("id", explode("tokens").alias("token")).withColumn(
        "hash", xxhash64("token")
    )
    counts = (
        tokens.groupBy("hash")
        .count()
        .orderBy(desc("count"), "hash")
        .limit(_MAX_RANKED_TOKENS)
    )
    ranked = tokens.join(broadcast(counts), "hash", "left")
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    mask = call_function(
        "shiftleft", lit(1).cast("long"), col("hash").bitwiseAND(63).cast("int")
    )
    word_index = pmod(shiftright("hash", 6), lit(len(_BITMAP_COLUMNS)))
    bitmap = (
        bit_xor(when(word_index == i, mask).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    )
    return ranked.groupBy("id").agg(sorted_tokens.alias("tokens"), *bitmap)


def _min_overlap(share: Fraction, size: Column) -> Column:
    return ceil(size.cast("long") * share.numerator / share.denominator).cast("int")


def _prefix_signatures(
    token_sets: DataFrame, side: str, overlap: Fraction, min_size_ratio: Fraction
) -> DataFrame:
    """Generate signatures from each set's rarest tokens, given the fraction ``overlap`` that a match must share.

    ``left_<side>`` is an upper bound on the overlap of two sets if this is the first signature they share.
    """
    size = F.size("tokens")
    prefix = F.slice("tokens", 1, size - _min_overlap(overlap, size) + 2)
    exploded = token_sets.select("*", posexplode(prefix).alias("pos", "token"))

    # The smaller set of a pair determines whether they join on a token pair or a single token.
    min_match_size = _min_overlap(min_size_ratio, size)
    preceding_tokens = F.slice(
        "tokens",
        1,
        when(min_match_size <= _MAX_SIZE_FOR_PAIRS, col("pos")).otherwise(0),
    )
    single_token = when(
        (min_match_size == 1) | (size > _MAX_SIZE_FOR_PAIRS), array("token")
    ).otherwise(array())
    return exploded.withColumn(
        "partner", explode(concat(preceding_tokens, single_token))
    ).select(
        xxhash64("partner", "token").alias("signature"),
        col("id").alias(f"id_{side}"),
        size.alias(f"size_{side}"),
        (size - col("pos") + 1).alias(f"left_{side}"),
        *(col(name).alias(f"{name}_{side}") for name in _BITMAP_COLUMNS),
    )


def jaccard_self_join(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(id_a, id_b, similarity)`` for all pairs of sets with Jaccard similarity of at least ``threshold``.

    ``token_sets`` has one row per ``id`` with its distinct ``tokens``. Similar sets must share two of their
    rarest tokens (prefix filtering, based on Wang, Li and Feng, SIGMOD 2012), so tokens common to all sets
    generate no candidates. In a large table even rare tokens co-occur by chance, so the join also applies a
    bitmap filter (Sandes, Teodoro and Melo, Information Systems 2020): the Hamming distance of two bitmaps is
    at most the size of the sets' symmetric difference. This drops spurious candidates before they are
    materialized or shuffled. ``id_a`` is the lower id.
    """
    if not Fraction(1, 2) <= threshold <= 1:
        raise ValueError("The threshold must lie between 1/2 and 1")
    sorted_sets = materialize(_sort_tokens_by_frequency(token_sets))
    smaller = _prefix_signatures(
        sorted_sets, "a", 2 * threshold / (1 + threshold), Fraction(1)
    )
    larger = _prefix_signatures(sorted_sets, "b", threshold, threshold)

    size_a, size_b = col("size_a"), col("size_b")
    required_overlap = _min_overlap(threshold / (1 + threshold), size_a + size_b)
    hamming_distance = sum(
        bit_count(col(f"{name}_a").bitwiseXOR(col(f"{name}_b")))
        for name in _BITMAP_COLUMNS
    )
    candidates = materialize(
        many_to_many_join(smaller, larger, ["signature"])
        .filter(hamming_distance <= size_a + size_b - 2 * required_overlap)
        .filter((size_a < size_b) | ((size_a == size_b) & (col("id_a") < col("id_b"))))
        .filter(least("size_a", "left_a", "left_b") >= required_overlap)
        .select("id_a", "id_b", "size_a", "size_b")
        .distinct()
    )
    for side in "ab":
        tokens = sorted_sets.drop(*_BITMAP_COLUMNS).toDF(f"id_{side}", f"tokens_{side}")
        candidates = salted_join(candidates, tokens, [f"id_{side}"])
    intersection_size = F.size(array_intersect("tokens_a", "tokens_b"))
    return candidates.filter(intersection_size >= required_overlap).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        (intersection_size / (size_a + size_b - intersection_size)).alias("similarity"),
    )
