"""Document fingerprinting with closed syncmers (Edgar, PeerJ 2021).

A k-mer is a sequence of k consecutive tokens. It is a closed syncmer if its first or last s-mer has the minimum hash
among its s-mers. This depends only on the k-mer itself, so edits elsewhere neither add nor remove it, and any k - s
consecutive k-mers include one. Two texts that share 2k - s - 1 consecutive tokens therefore share an anchor.

The functions on texts and fingerprints are column expressions and require no shuffle.
"""

from collections.abc import Callable
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    exists,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from rollbook.functions.arrays import let
from rollbook.functions.text import or_empty
from rollbook.llm.columns import fields, split_tokens, window_starts, with_struct_fields
from rollbook.operators.dedup import first_per_key
from rollbook.operators.skew import salted_join
from rollbook.runtime import write_scratch_table

# Scripts written without spaces: Thai, Lao, Japanese and Chinese. Each of their characters is a token.
_UNSPACED_SCRIPTS = r"[\x{0E00}-\x{0EFF}\x{3000}-\x{9FFF}]"

# Longer runs without a space are not treated as words in any script, and are also split into characters.
_MAX_WORD_LENGTH = 32

# Sufficient for comparing two documents. Corpus-wide search uses all 64 bits.
_FINGERPRINT_BITS = 40


def _combine_at_offset(
    left: Column, right: Column, offset: int, combine: Callable
) -> Column:
    """Return ``combine(left[i], right[i + offset])`` for every i where ``i + offset`` is a valid index of ``right``."""
    length = greatest(size(right) - offset, lit(0))
    return zip_with(
        F.slice(left, 1, length),
        F.slice(right, offset + 1, length),
        lambda a, b: combine(a, b),
    )


def _rolling_hashes(tokens: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` tokens."""
    hashes = tokens if width > 1 else transform(tokens, lambda token: xxhash64(token))
    for offset in range(1, width):
        hashes = _combine_at_offset(hashes, tokens, offset, xxhash64)
    return hashes


def _rolling_minima(values: Column, width: int) -> Column:
    """Compute the minimum of each sliding window of ``width`` values by recursive doubling."""
    if width == 1:
        return values
    half_window_minima = _rolling_minima(values, width - width // 2)
    return let(
        half_window_minima,
        lambda minima: _combine_at_offset(minima, minima, width // 2, least),
    )


def _tokenize(text: Column | str) -> Column:
    def is_long(word: Column) -> Column:
        return (octet_length(word) > _MAX_WORD_LENGTH) & (
            F.length(word) > _MAX_WORD_LENGTH
        )

    def split_long_words(words: Column) -> Column:
        word_tokens = transform(
            words,
            lambda word: when(is_long(word), split(word, "")).otherwise(array(word)),
        )
        return when(exists(words, is_long), flatten(word_tokens)).otherwise(words)

    return let(split_tokens(text, _UNSPACED_SCRIPTS), split_long_words)


def extract_anchors(text: Column | str, k: int = 8, s: int = 2) -> Column:
    """Return ``(position, hash)`` for each closed syncmer in the text, in order. Positions are zero-based token offsets.

    A k-mer also qualifies if its first or last s-mer ties for the minimum hash. Text too short to contain a closed
    syncmer gets one anchor covering all its tokens, and null or blank text gets none.
    """
    if not 0 < s < k:
        raise ValueError("Closed syncmers need 0 < s < k")

    def find_closed_syncmers(smers: Column) -> Column:
        is_closed = _combine_at_offset(
            _combine_at_offset(smers, smers, k - s, least),
            _rolling_minima(smers, k - s + 1),
            0,
            eq,
        )
        starts = let(
            is_closed,
            lambda flags: F.filter(window_starts(flags, 1), lambda start: flags[start]),
        )
        smer_offsets = sorted({*range(0, k - s, s), k - s})
        return transform(
            starts,
            lambda start: fields(
                position=start, hash=xxhash64(*(smers[start + i] for i in smer_offsets))
            ),
        )

    def build_anchors(tokens: Column) -> Column:
        fallback = array(fields(position=lit(0), hash=xxhash64(tokens)))
        syncmers = let(_rolling_hashes(tokens, s), find_closed_syncmers)
        return let(
            syncmers,
            lambda anchors: when(
                (size(anchors) == 0) & (size(tokens) > 0), fallback
            ).otherwise(anchors),
        )

    return let(_tokenize(text), build_anchors)


def fingerprint(text: Column | str, k: int = 8, s: int = 2) -> Column:
    """Serialize the text's anchors, in order, as space-separated ``position:hash`` pairs with hexadecimal hashes."""

    def format_anchor(anchor: Column) -> Column:
        truncated_hash = F.hex(
            shiftrightunsigned(anchor["hash"], 64 - _FINGERPRINT_BITS)
        )
        return concat(anchor["position"].cast("string"), lit(":"), truncated_hash)

    return concat_ws(" ", transform(extract_anchors(text, k, s), format_anchor))


def _parse_fingerprint(serialized: Column | str, side: int) -> Column:
    def parse_anchor(anchor: Column) -> Column:
        position, hex_hash = (substring_index(anchor, ":", count) for count in (1, -1))
        return fields(
            hash=xxhash64(hex_hash), side=lit(side), position=position.cast("int")
        )

    return transform(array_remove(split(or_empty(serialized), " "), ""), parse_anchor)


def fingerprint_similarity(
    left: Column | str,
    right: Column | str,
    min_drift: int = 32,
    drift_ratio: float = 0.05,
) -> Column:
    """Compute a position-aware Jaccard similarity, from 0 to 1, over the distinct anchors of two fingerprints.

    A shared anchor's shift is the difference in tokens between its first positions in the two texts. It counts as a
    match if that shift is close to the median shift: within ``min_drift`` tokens, or ``drift_ratio`` of the longer text.
    An added preface or scattered edits therefore barely lower the score, but reordered passages do not match. Two empty
    fingerprints have a similarity of 1.
    """

    def deduplicate_anchors(anchors: Column) -> Column:
        def is_duplicate(anchor: Column, previous: Column) -> Column:
            return anchor["hash"].eqNullSafe(previous["hash"]) & (
                anchor["side"] == previous["side"]
            )

        return F.filter(
            anchors, lambda anchor, i: ~is_duplicate(anchor, get(anchors, i - 1))
        )

    def compute_score(anchors: Column) -> Column:
        def compute_shift(anchor: Column, i: Column) -> Column:
            previous = get(anchors, i - 1)
            return when(
                anchor["hash"] == previous["hash"],
                anchor["position"] - previous["position"],
            )

        def count_aligned(alignment: Column) -> Column:
            def count_within_drift(median: Column) -> Column:
                return size(
                    F.filter(
                        alignment.shifts,
                        lambda shift: F.abs(shift - median) <= alignment.drift,
                    )
                )

            medians = (
                get(alignment.shifts, shiftright(size(alignment.shifts) - offset, 1))
                for offset in (0, 1)
            )
            return array_max(
                transform(array_distinct(array(*medians)), count_within_drift)
            )

        shifts = sort_array(array_compact(transform(anchors, compute_shift)))
        drift = greatest(drift_ratio * array_max(anchors["position"]), lit(min_drift))
        n_aligned = let(fields(shifts=shifts, drift=drift), count_aligned)
        return coalesce(
            let(n_aligned, lambda count: try_divide(count, size(anchors) - count)),
            lit(1.0),
        )

    return let(
        let(
            sort_array(
                concat(_parse_fingerprint(left, 0), _parse_fingerprint(right, 1))
            ),
            deduplicate_anchors,
        ),
        compute_score,
    )


def fingerprint_documents(
    docs: DataFrame,
    text: str = "text",
    output_col: str = "fingerprint",
    **syncmer_params: int
) -> DataFrame:
    """Add or replace the column ``output_col`` with the ``fingerprint`` of the column ``text``.

    All rows are preserved, including duplicates and rows with nulls. Texts are never truncated, and null or empty text
    gets an empty fingerprint. Empty input returns an empty result.
    """
    return with_struct_fields(
        docs, fields(**{output_col: fingerprint(text, **syncmer_params)})
    )


def find_duplicate_passages(
    docs: DataFrame, k: int = 8, s: int = 2, min_anchors: int = 2
) -> DataFrame:
    """Find passages in ``docs`` (doc_id, text) that also appear in a document with a smaller ID.

    Each anchor is joined to its first occurrence in the corpus, so a passage in n documents costs n matches rather than
    all pairs. Matches with the same source and position shift are grouped into one row: doc_id, source_id, first_token,
    last_token, source_first_token and n_anchors. Duplicate rows count once, rows with a null ID or no tokens are
    dropped, and other columns are ignored.
    """
    anchors = write_scratch_table(
        docs.filter("doc_id IS NOT NULL").select(
            "doc_id", inline(extract_anchors("text", k, s))
        )
    )
    first_occurrences = first_per_key(
        anchors, ["hash"], ["doc_id", "position"], last_id=F.max("doc_id")
    )
    sources = first_occurrences.filter("doc_id < last_id").selectExpr(
        "hash", "doc_id AS source_id", "position AS source_position"
    )
    matches = salted_join(anchors, sources, ["hash"]).filter("source_id < doc_id")
    shift = (col("position") - col("source_position")).alias("shift")
    passages = matches.groupBy("doc_id", "source_id", shift).agg(
        F.min("position").alias("first_token"),
        (F.max("position") + k - 1).alias("last_token"),
        F.min("source_position").alias("source_first_token"),
        count_distinct("position").alias("n_anchors"),
    )
    return passages.filter(col("n_anchors") >= min_anchors).drop("shift")
