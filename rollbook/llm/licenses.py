"""License detection using an exact set containment join between text blocks and notice templates.

The join follows PPJoin (Xiao, Wang, Lin and Yu, WWW 2008). Tokens are ordered by corpus frequency, rarest first.
A block is a candidate for a template only if it has enough tokens (length filter), shares a token with the
template's prefix (prefix filter), and has enough tokens remaining after that one (positional filter). Candidate
pairs are then verified by computing their exact overlap.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rollbook.functions.arrays import let
from rollbook.functions.text import or_empty
from rollbook.llm.columns import ascii_lower, row_key, split_words, window_starts
from rollbook.llm.license_templates import KEY_PHRASES, TEMPLATES, Template
from rollbook.operators.dedup import last_per_key
from rollbook.runtime import write_scratch_table

# Word separators: all non-alphanumeric ASCII characters.
_PUNCTUATION_AND_CONTROLS = r"\x00-\x1F\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SEPARATORS = f" {_PUNCTUATION_AND_CONTROLS}"
# Split blocks at blank lines or after lines that end a sentence, so a line-wrapped notice stays in one block.
_BLOCK_END = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"


def _words(text: str) -> list[str]:
    return re.findall(f"[^{_SEPARATORS}]+", text.encode().lower().decode())


def _tokenize_blocks(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return each block's distinct tokens from the template vocabulary. Other tokens cannot add to an overlap."""
    blocks = posexplode(split(ascii_lower(col("text")), _BLOCK_END)).alias(
        "block_no", "block"
    )
    vocab_tokens = F.filter(
        split_words("block", _PUNCTUATION_AND_CONTROLS),
        lambda word: word.isin(*vocabulary),
    )
    exploded = docs.select(row_key().alias("key"), blocks)
    return exploded.select(
        "key", "block_no", array_distinct(vocab_tokens).alias("tokens")
    )


def _sort_vocabulary_by_frequency(
    blocks: DataFrame, vocabulary: Sequence[str]
) -> list[str]:
    """Sort the vocabulary by descending block frequency. Collects at most one row per template token."""
    counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda token: (-counts.get(token, 0), token))


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[Template],
    min_overlaps: Sequence[int],
    token_order: Sequence[str],
) -> DataFrame:
    """Build an index with one row per prefix token of each template. Rarer tokens have higher ranks."""
    rank_by_token = {token: rank for rank, token in enumerate(token_order, 1)}
    rows = []
    for template_no, (template, min_overlap) in enumerate(zip(templates, min_overlaps)):
        ranks = sorted(
            {rank_by_token[word] for word in _words(template.text)}, reverse=True
        )
        rows.append(
            struct(
                *map(
                    lit,
                    (template_no, template.family, template.label, min_overlap, ranks),
                )
            )
        )
    table = (
        spark.range(1)
        .select(inline(array(*rows)))
        .toDF("template_no", "family", "label", "needed", "template")
    )
    prefix = F.slice("template", 1, size("template") - col("needed") + 1)
    return table.select("*", posexplode(prefix).alias("template_position", "rank"))


def _find_template_matches(
    docs: DataFrame, templates: Sequence[Template], threshold: float
) -> DataFrame:
    token_sets = [set(_words(template.text)) for template in templates]
    if not (0 < threshold <= 1 and token_sets and all(token_sets)):
        raise ValueError(
            "A scan needs templates that have words, and a threshold above 0 and at most 1"
        )
    min_overlaps = [
        math.ceil(Fraction(str(threshold)) * len(tokens)) for tokens in token_sets
    ]
    vocabulary = sorted(set().union(*token_sets))
    blocks = write_scratch_table(_tokenize_blocks(docs, vocabulary))
    token_order = _sort_vocabulary_by_frequency(blocks, vocabulary)

    ranks = sort_array(
        transform(
            "tokens", lambda token: array_position(lit(token_order), token).cast("int")
        ),
        False,
    )
    ranked = blocks.filter(size("tokens") >= min(min_overlaps)).select(
        "key", "block_no", ranks.alias("block")
    )
    prefix = F.slice("block", 1, size("block") - min(min_overlaps) + 1)
    probes = ranked.select("*", posexplode(prefix).alias("block_position", "rank"))

    # Safe to broadcast: the index size is bounded by the number of template words, regardless of corpus size.
    index = broadcast(
        _build_prefix_index(docs.sparkSession, templates, min_overlaps, token_order)
    )
    length_filter = size("block") >= col("needed")
    tokens_left = least(
        size("block") - col("block_position"),
        size("template") - col("template_position"),
    )
    candidates = probes.join(index, "rank").filter(
        length_filter & (tokens_left >= col("needed"))
    )

    # A pair appears once per shared prefix token. Keep only the rarest token's row to deduplicate without a shuffle.
    shared = array_intersect("block", "template")
    verified = candidates.filter(
        (array_max(shared) == col("rank")) & (size(shared) >= col("needed"))
    )
    metrics = size(shared).alias("overlap"), (size(shared) / size("template")).alias(
        "containment"
    )
    return verified.select(
        "key", "block_no", "template_no", "family", "label", *metrics
    )


def match_templates(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.9
) -> DataFrame:
    """Find every block of ``docs.text`` that contains at least ``threshold`` of a template's distinct words.

    Returns doc_id, block_no and template_no (both zero-based), family, label, overlap and containment. Null and
    empty texts match nothing, duplicate rows produce duplicate matches, and other columns are ignored.
    """
    return (
        _find_template_matches(docs, templates, threshold)
        .select("key.doc_id", "*")
        .drop("key")
    )


def _find_phrase_matches(text: Column, phrases: Mapping[str, str]) -> Column:
    """Return an array of ``(start, label)``, one for each occurrence of a phrase as consecutive words."""
    empty_matches = array().cast("array<struct<start:bigint,label:string>>")

    def match_phrase(words: Column, phrase: list[str], label: str) -> Column:
        starts = F.filter(
            window_starts(words, len(phrase)),
            lambda pos: reduce(
                and_,
                (words[pos + offset] == word for offset, word in enumerate(phrase)),
            ),
        )
        return transform(
            starts,
            lambda pos: struct(
                pos.cast("long").alias("start"), lit(label).alias("label")
            ),
        )

    def match_all_phrases(words: Column) -> Column:
        return concat(
            empty_matches,
            *(
                match_phrase(words, _words(phrase), label)
                for phrase, label in phrases.items()
            ),
        )

    # Few texts contain any phrase, so a regex prefilter lets most of them skip the word-by-word scan.
    prefilter_pattern = "(?i)" + "|".join(
        f"[{_SEPARATORS}]++".join(_words(phrase)) for phrase in phrases
    )
    matches = let(
        split_words(ascii_lower(text), _PUNCTUATION_AND_CONTROLS), match_all_phrases
    )
    return when(text.rlike(prefilter_pattern), matches).otherwise(empty_matches)


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = KEY_PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Detect the licenses in each row of ``docs`` (doc_id, text) by key phrase and template matching.

    n_base is the number of key phrase matches, first_word and last_word are the zero-based word offsets of the first
    and last match, and base_labels lists their labels. labels also includes, for each block and template family, the
    match with the highest containment; ties are broken by larger overlap, then by earlier template. score is the
    highest containment of any template match, or 0 if there is none.

    Returns one row per input row, including duplicates and rows with a null id. Texts are never truncated, null is
    treated as empty, other columns are ignored, and empty input produces an empty result.
    """
    order_by = ["containment", "overlap", -col("template_no")]
    best_matches = last_per_key(
        _find_template_matches(docs, templates, threshold),
        ["key", "block_no", "family"],
        order_by,
    )
    doc_matches = best_matches.groupBy("key").agg(
        collect_set("label").alias("matched"), F.max("containment").alias("score")
    )

    text = or_empty("text")
    n_words = size(split_words(text, _PUNCTUATION_AND_CONTROLS)).cast("long")
    base = docs.select(
        row_key().alias("key"),
        n_words.alias("n_words"),
        _find_phrase_matches(text, phrases).alias("places"),
    )
    return base.join(write_scratch_table(doc_matches), "key", "left").select(
        "key.doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        _join_distinct_labels(col("places.label")).alias("base_labels"),
        _join_distinct_labels(
            concat("places.label", coalesce("matched", array()))
        ).alias("labels"),
        coalesce("score", lit(0.0)).alias("score"),
    )
