"""Group rare spelling variants under their common form, using an exact similarity join at edit distance one.

The join uses asymmetric signatures (Qin, Wang, Lu, Xiao and Lin, SIGMOD 2011). The shorter word of a pair is split into
two disjoint chunks, and a single edit leaves one of them intact. That chunk is then a positional gram of the other
word, shifted by at most one. The shift is known: zero for the first chunk and the length difference for the second.
Only the grams at these positions therefore need to be shuffled.

Common prefixes and suffixes cause skewed buckets. Words that match on one chunk must have their edit in the other, so
an oversized bucket is split recursively until it is small or its words differ in a single position. No pair is missed.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    overlay,
    shiftright,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.llm.columns import ascii_lower, fields, split_words
from rollbook.operators.skew import salted_join
from rollbook.runtime import write_scratch_table

# ASCII letters and the upper quarter of Latin-1, as the body of a regex character class.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Edit distance takes quadratic time, so longer segments are halved before they are compared.
_MAX_COMPARED_LENGTH = 256


@dataclass(frozen=True)
class VariantRule:
    """Thresholds for word length, word count and the frequency ratio of a form to its variants.

    ``bucket_rows`` only affects performance, not results.
    """

    min_length: int = 6
    min_count: int = 5
    min_ratio: int = 5
    bucket_rows: int = 128

    def __post_init__(self):
        if self.min_ratio <= 1:
            raise ValueError(
                "A form must be commoner than its variants, or forms could lead in a circle"
            )


def explode_words(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return ``(doc_id, word)`` for every maximal run of ``letters`` in the full text, with A-Z lowercased."""
    return docs.select(
        "doc_id",
        explode(split_words(ascii_lower(col("text")), f"^ {letters}")).alias("word"),
    )


def _excess_length() -> Column:
    """Return the length difference between a row's word and the chunked words in its bucket."""
    return when(col("is_chunked"), 0).otherwise(col("shift"))


def _bucket_key_columns() -> list[Column]:
    """Return the bucket key: the position of the unmatched segment and the chunks or grams around it."""
    matched = overlay(
        "word", lit(""), col("start") + 1, col("size") + _excess_length()
    ).alias("matched")
    return [col("shift"), col("start"), col("size"), matched]


def _split_unmatched_segment(rows: DataFrame) -> DataFrame:
    """Expand each row into two, each with one half of the unmatched segment moved into the bucket key."""
    start = col("start")
    size = col("size")
    half = shiftright("size", 1)
    halves = array(
        fields(start=start + half, size=size - half), fields(start=start, size=half)
    )
    split_rows = rows.select("word", "n", "is_chunked", "shift", inline(halves))
    return split_rows.withColumn("bucket", xxhash64(*_bucket_key_columns()))


def _find_oversized_buckets(rows: DataFrame, max_bucket_rows: int) -> DataFrame:
    """Return the buckets that can still be split and have too many rows or multiple words with long segments."""
    has_multiple_words = F.min(xxhash64("word")) != F.max(xxhash64("word"))
    is_oversized = (count("*") > max_bucket_rows) | (
        (F.max("size") > _MAX_COMPARED_LENGTH) & has_multiple_words
    )
    buckets = (
        rows.filter("size > 1").groupBy("bucket").agg(is_oversized.alias("is_crowded"))
    )
    return write_scratch_table(buckets.filter("is_crowded").select("bucket"))


def _verified_pairs(rows: DataFrame) -> DataFrame:
    """Join chunks to grams within each bucket and keep the pairs whose unmatched segments are one edit apart."""
    segment = substring("word", col("start") + 1, col("size") + _excess_length()).alias(
        "part"
    )
    signatures = rows.select(
        "bucket", *_bucket_key_columns(), "word", "n", segment, "is_chunked"
    )
    grams = signatures.filter("NOT is_chunked").withColumnsRenamed(
        {"word": "other", "n": "other_n", "part": "other_part"}
    )
    candidates = signatures.filter("is_chunked").join(
        grams, ["bucket", "shift", "start", "size", "matched"]
    )
    is_ordered = (col("shift") == 1) | (col("part") < col("other_part"))
    return candidates.filter(
        is_ordered & (levenshtein("part", "other_part") == 1)
    ).select("word", "n", "other", "other_n")


def find_pairs_one_edit_apart(
    words: DataFrame, max_bucket_rows: int = VariantRule.bucket_rows
) -> DataFrame:
    """Return ``(word, n, other, other_n)`` once for each pair of the distinct ``words`` (word, n) at edit distance one.

    An edit inserts, deletes or substitutes a code point. A word has at most about 2 * length * alphabet size such
    neighbours, regardless of the vocabulary size.
    """
    roles = [
        fields(is_chunked=lit(is_chunked), shift=lit(shift))
        for is_chunked in (True, False)
        for shift in (0, 1)
    ]
    rows = words.select("word", "n", inline(array(*roles)))
    rows = _split_unmatched_segment(
        rows.withColumns(
            {"start": lit(0), "size": length("word") - _excess_length()}
        ).filter("size >= 0")
    )
    finalized_dfs = []
    while not (oversized := _find_oversized_buckets(rows, max_bucket_rows)).isEmpty():
        finalized_dfs.append(salted_join(rows, oversized, ["bucket"], "left_anti"))
        rows = _split_unmatched_segment(
            write_scratch_table(
                salted_join(rows, oversized, ["bucket"], "left_semi").drop("bucket")
            )
        )
    return _verified_pairs(
        reduce(DataFrame.unionByName, finalized_dfs, rows)
    ).distinct()


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for each row of ``forms`` (word, form). Pointer jumping doubles the hops on each pass."""
    roots = forms.toDF("word", "root")
    while True:
        next_hops = salted_join(roots, roots.toDF("root", "further"), ["root"], "left")
        next_hops = write_scratch_table(next_hops)
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return roots
        roots = next_hops.select("word", coalesce("further", "root").alias("root"))


def group_variants(
    occurrences: DataFrame, rule: VariantRule = VariantRule()
) -> DataFrame:
    """Return word, form, root, n, n_near and form_n for each sufficiently long and frequent word in ``occurrences``.

    n is the word's row count and n_near is its number of neighbours at edit distance one. The most frequent neighbour
    (ties broken by code point order) becomes the word's form if its count is at least ``min_ratio`` times n; otherwise
    form and form_n are null. The root is the last word in the chain of forms. Null words are skipped, and long words
    are compared without truncation.
    """
    eligible = occurrences.select("word").filter(length("word") >= rule.min_length)
    word_counts = eligible.groupBy("word").agg(count("*").alias("n"))
    words = write_scratch_table(word_counts.filter(col("n") >= rule.min_count))

    def build_edge(
        word_col: str, neighbour_col: str, neighbour_count_col: str
    ) -> Column:
        return fields(
            word=col(word_col),
            near=fields(rarity=-col(neighbour_count_col), word=col(neighbour_col)),
        )

    symmetric_edges = array(
        build_edge("word", "other", "other_n"), build_edge("other", "word", "n")
    )
    neighbours = find_pairs_one_edit_apart(words, rule.bucket_rows).select(
        inline(symmetric_edges)
    )
    top_neighbours = neighbours.groupBy("word").agg(
        count("*").alias("n_near"), F.min("near").alias("near")
    )
    has_form = -col("near.rarity") >= rule.min_ratio * col("n")
    with_forms = words.join(top_neighbours, "word", "left").select(
        "word",
        when(has_form, col("near.word")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(has_form, -col("near.rarity")).alias("form_n"),
    )
    with_forms = write_scratch_table(with_forms)
    with_roots = with_forms.join(
        _resolve_roots(with_forms.filter("form IS NOT NULL").select("word", "form")),
        "word",
        "left",
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def group_spellings(
    docs: DataFrame, rule: VariantRule = VariantRule(), letters: str = LATIN_LETTERS
) -> DataFrame:
    """Apply ``group_variants`` to the words in ``docs`` (doc_id, text).

    Null and empty texts produce no words, and long texts are not truncated. Every row is counted, including duplicates
    and rows with null ids. Other columns are ignored, and empty input returns an empty result.
    """
    return group_variants(explode_words(docs, letters), rule)
