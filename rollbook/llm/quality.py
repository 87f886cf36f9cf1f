"""Quality filtering using text heuristics and importance weights over hashed n-grams.

The weights follow DSIR (Xie, Santurkar, Ma and Liang, NeurIPS 2023): unigrams and bigrams are hashed into
buckets, one multinomial is fitted to the trusted documents and another to the raw corpus, and a document's score is
the mean log ratio of the two over its n-grams. Filtering uses a fixed threshold, with no resampling. The trusted
documents should cover every desired language and style, since anything they lack scores low.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    zip_with,
)

from rollbook.functions.arrays import let
from rollbook.functions.text import or_empty
from rollbook.llm.columns import (
    fields,
    split_tokens,
    split_words,
    window_starts,
    with_struct_fields,
)
from rollbook.runtime import broadcast_if_small, write_scratch_table

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 31


def _tokenize(text: Column | str) -> Column:
    """Split text into words and runs of punctuation. Case is preserved because it is a quality signal."""
    return split_tokens(text, r"\p{Punct}+")


def _next_tokens(tokens: Column | str) -> Column:
    """Return the tokens shifted left by one position, padded with '' at the end."""
    return F.slice(array_append(tokens, ""), 2, size(tokens))


def _ngram_buckets(
    token: Column, next_token: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return the hash buckets of the unigram and bigram starting at ``token``."""
    return pmod(F.hash(token), n_buckets), pmod(F.hash(token, next_token), n_buckets)


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, n_buckets: int = 16_384, smoothing: float = 2.0
) -> list[float]:
    """Return each bucket's log probability ratio between the trusted documents and all of ``docs`` (doc_id, text).

    A document is trusted if its doc_id is in ``trusted``. Raw counts are scaled to the trusted total before
    ``smoothing`` is added to both sides, so sparse buckets get log ratios near 0, and all are 0 if there is no trusted
    text. All rows, including duplicates, are counted in one pass, and at most ``n_buckets`` rows are collected.
    """
    trusted_ids = broadcast_if_small(
        write_scratch_table(
            trusted.select("doc_id").distinct().withColumn("trusted", lit(True))
        )
    )
    labeled = docs.select("doc_id", "text").join(trusted_ids, "doc_id", "left")
    tokenized = labeled.select("trusted", _tokenize("text").alias("token"))
    token_pairs = tokenized.select(
        "trusted",
        inline(arrays_zip("token", _next_tokens("token"))).alias("token", "follower"),
    )
    buckets = array(*_ngram_buckets(col("token"), col("follower"), n_buckets))
    ngrams = token_pairs.select("trusted", explode(buckets).alias("bucket"))
    bucket_counts = (
        ngrams.groupBy("bucket")
        .agg(F.count("trusted").alias("target"), F.count("*").alias("raw"))
        .collect()
    )

    scale = sum(row.target for row in bucket_counts) / max(
        sum(row.raw for row in bucket_counts), 1
    )
    # Leave the scored n-gram out of its own raw count; otherwise every rare word would penalize its document.
    log_ratios = {
        bucket: math.log((target + smoothing) / ((raw - 1) * scale + smoothing))
        for bucket, target, raw in bucket_counts
    }
    return [round(log_ratios.get(bucket, 0.0), 6) for bucket in range(n_buckets)]


def mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    """Return the text's mean log-likelihood ratio per n-gram, or 0 if it has no n-grams."""

    def compute_mean(tokens: Column, lookup_table: Column) -> Column:
        def score_ngrams(token: Column, next_token: Column) -> Column:
            unigram_bucket, bigram_bucket = _ngram_buckets(
                token, next_token, len(log_ratios)
            )
            return lookup_table[unigram_bucket] + lookup_table[bigram_bucket]

        total = aggregate(
            zip_with(tokens, _next_tokens(tokens), score_ngrams),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        return total / greatest(2.0 * size(tokens), lit(1.0))

    # A single JSON string that Spark constant-folds into an array is far cheaper to plan than one literal per bucket.
    log_ratio_array = from_json(lit(json.dumps(list(log_ratios))), "array<double>")
    return let(
        log_ratio_array,
        lambda lookup_table: let(
            _tokenize(text), lambda tokens: compute_mean(tokens, lookup_table)
        ),
    )


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also order them by that key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *(key(get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    Each window's hash and position are packed into a long, and sorting these rules out most windows cheaply. The
    remaining candidates are compared as text, so hash collisions cannot affect the count.
    """

    def get_window(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_WINDOW_WORDS)]

    def pack_window(pos: Column) -> Column:
        return shiftleft(F.hash(*get_window(pos)).cast("long"), _POSITION_BITS) + pos

    def unpack_window(packed: Column) -> Column:
        pos = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return fields(text=concat_ws(" ", *get_window(pos)), at=pos)

    packed_windows = transform(window_starts(words, _WINDOW_WORDS), pack_window)
    candidates = _filter_duplicate_keys(
        packed_windows, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeat_starts = _filter_duplicate_keys(
        transform(candidates, unpack_window), lambda candidate: candidate["text"]
    )["at"]
    return size(
        array_distinct(
            flatten(
                transform(
                    repeat_starts, lambda pos: sequence(pos, pos + _WINDOW_WORDS - 1)
                )
            )
        )
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = or_empty(text)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, _SYMBOL_PATTERN, "")),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return fields(**{name: count.cast("long") for name, count in counts.items()})

    return let(split_words(text), compute_metrics)


def quality_assessment(
    text: Column,
    log_ratios: Sequence[float],
    threshold: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> Column:
    """Return a struct of the ``text_metrics`` fields plus base_failed, kept and log_ratio.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of them
    are in repeated three-word windows. It is kept if it passes the rules and its log_ratio is at least ``threshold``.
    """

    def apply_rules(signals: Column) -> Column:
        metric_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        counts = {name: signals["measures"][name] for name in metric_names}
        is_repetitive = (
            100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < min_words) | is_repetitive
        is_kept = ~base_failed & (signals["log_ratio"] >= threshold)
        return fields(
            **counts,
            base_failed=base_failed,
            kept=is_kept,
            log_ratio=signals["log_ratio"],
        )

    return let(
        fields(measures=text_metrics(text), log_ratio=mean_log_ratio(text, log_ratios)),
        apply_rules,
    )


def assess_quality(
    docs: DataFrame, trusted: DataFrame, **thresholds: float
) -> DataFrame:
    """Add the ``quality_assessment`` fields to ``docs`` (doc_id, text), replacing any columns with the same names.

    Texts are not truncated. Null or empty text has no words and fails. A score equal to the threshold passes.
    Duplicate rows and rows with a null doc_id are assessed like any other. Empty input returns an empty result.
    """
    return with_struct_fields(
        docs,
        quality_assessment(col("text"), fit_log_ratios(docs, trusted), **thresholds),
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, **thresholds: float
) -> DataFrame:
    """Filter ``docs`` to the rows that ``assess_quality`` marks as kept, leaving the schema unchanged."""
    return docs.filter(
        quality_assessment(col("text"), fit_log_ratios(docs, trusted), **thresholds)[
            "kept"
        ]
    )
