"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits a few
centroids per language, so a language can span multiple scripts or styles. The centroid with the highest cosine
similarity determines the language. A text is rejected if its similarity is far below the baseline for training texts
of the same language and length.
"""

import math
import unicodedata
from collections.abc import Iterator
from itertools import compress, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    avg,
    col,
    count,
    inline,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rollbook.llm.batches import filter_rows, map_rows

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Unicode has no letters beyond this code point.
_MAX_LETTER_CODE_POINT = 0x33FFF
_OTHER, _MARK, _LETTER = range(3)
_TEXTS_PER_CENTROID = 20
_KMEANS_ITERATIONS = 8

Vector = tuple[np.ndarray, np.ndarray]


class LanguageModel(NamedTuple):
    """The model returned by ``fit_languages``. Its size depends on the number of languages, not the corpus size."""

    character_kinds: np.ndarray
    idf: np.ndarray
    # One column per centroid, and the language of each column.
    centroids: np.ndarray
    languages: list[str]
    # Per-language baseline: length classes and the mean cosine similarity of correctly classified texts in each.
    usual_cosines: dict[str, tuple[list[int], list[float]]]


def _build_character_kinds() -> np.ndarray:
    kinds = {"L": _LETTER, "M": _MARK}
    categories = (
        unicodedata.category(chr(code_point))
        for code_point in range(_MAX_LETTER_CODE_POINT + 2)
    )
    return np.array(
        [kinds.get(category[0], _OTHER) for category in categories], np.uint8
    )


def _ngram_counts(text: str | None, character_kinds: np.ndarray) -> Vector | None:
    """Return hash buckets and counts for the character 2- to 4-grams of the text's words, or None if no letters."""
    code_points = np.frombuffer(
        f" {text or ''} ".lower().encode("utf-32-le"), np.uint32
    )
    kinds = character_kinds.take(code_points, mode="clip")
    if kinds.max() != _LETTER:
        return None
    in_word = kinds != _OTHER
    keep_mask = np.concatenate(([True], in_word[1:] | in_word[:-1]))
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))[keep_mask]
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER)
    return np.unique(
        np.concatenate(hashes[1:]) >> (32 - _BUCKET_BITS), return_counts=True
    )


def _normalized_tfidf(counts: Vector, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts[1], dtype=np.float32)) * idf.take(counts[0])
    return weights / np.linalg.norm(weights)


def _find_nearest_centroid(
    text: str | None, model: LanguageModel
) -> tuple[str, float, float] | None:
    """Return the nearest centroid's language and cosine plus the text's log length, or None if it has no letters."""
    counts = _ngram_counts(text, model.character_kinds)
    if counts is None:
        return None
    log_length = math.log2(counts[1].sum())
    if not model.languages:
        return UNDETERMINED, 0.0, log_length
    cosines = _normalized_tfidf(counts, model.idf) @ model.centroids.take(
        counts[0], axis=0
    )
    best = int(cosines.argmax())
    return model.languages[best], min(round(float(cosines[best]), 5), 1.0), log_length


def _classify_text(
    text: str | None, model: LanguageModel, tolerance: float
) -> tuple[str, float, bool]:
    """Return the predicted language, its cosine similarity, and whether the text is rejected."""
    nearest = _find_nearest_centroid(text, model)
    if nearest is None:
        return UNDETERMINED, 0.0, True
    language, cosine, log_length = nearest
    lengths, baselines = model.usual_cosines.get(language, ([], []))
    return (
        language,
        cosine,
        bool(
            cosine < tolerance * np.interp(log_length, [0, *lengths], [0.0, *baselines])
        ),
    )


def _spherical_k_means(vectors: list[Vector], k: int) -> np.ndarray:
    """Return up to k unit centroids, one per row. Uses mutually distant initial centroids and drops empty clusters."""

    def compute_centroid(members: list[Vector]) -> np.ndarray:
        total = np.zeros(_N_BUCKETS, np.float32)
        for buckets, weights in members:
            total[buckets] += weights
        return total / np.linalg.norm(total)

    def compute_cosines(centroids: list[np.ndarray]) -> np.ndarray:
        centroid_matrix = np.stack(centroids, axis=1)
        return np.array(
            [
                weights @ centroid_matrix.take(buckets, axis=0)
                for buckets, weights in vectors
            ]
        )

    # Seed each additional centroid with the mean of the furthest vectors, so a single outlier cannot dominate it.
    centroids = [compute_centroid(vectors)]
    while len(centroids) < k:
        furthest = np.argsort(compute_cosines(centroids).max(axis=1), kind="stable")[
            : len(vectors) // k
        ]
        centroids.append(compute_centroid([vectors[index] for index in furthest]))
    for _ in range(_KMEANS_ITERATIONS):
        nearest = compute_cosines(centroids).argmax(axis=1)
        centroids = [
            compute_centroid(list(compress(vectors, nearest == cluster)))
            for cluster in np.unique(nearest)
        ]
    return np.stack(centroids)


def _fit_idf(
    labelled: DataFrame, n_texts: int, character_kinds: np.ndarray
) -> np.ndarray:
    def count_doc_frequencies(rows: Iterator[tuple]) -> Iterator[tuple]:
        frequencies = np.zeros(_N_BUCKETS, np.int64)
        for (text,) in rows:
            if counts := _ngram_counts(text, character_kinds):
                frequencies[counts[0]] += 1
        buckets = np.flatnonzero(frequencies)
        yield buckets, frequencies[buckets]

    partials = map_rows(
        labelled.select("text"),
        count_doc_frequencies,
        "bucket array<bigint>, n_texts array<bigint>",
    )
    totals = (
        partials.select(inline(arrays_zip("bucket", "n_texts")))
        .groupBy("bucket")
        .sum("n_texts")
        .toArrow()
    )
    frequencies = np.zeros(_N_BUCKETS)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + frequencies))).astype(np.float32)


def _sampling_key() -> Column:
    """Hash the text to a deterministic value in [0, 1), or null if it has no letters."""
    return when(
        col("text").rlike(r"\p{L}"), shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    )


def _sample_vectors(
    labelled: DataFrame, n_distinct: dict[str, int], limit: int, model: LanguageModel
) -> DataFrame:
    """Return vectors for the ``limit`` distinct texts with the lowest hashes in each language, grouped by language."""

    def vectorise(rows: Iterator[tuple]) -> Iterator[tuple]:
        for language, sampling_key, text in rows:
            if counts := _ngram_counts(text, model.character_kinds):
                yield language, sampling_key, counts[0].tobytes(), _normalized_tfidf(
                    counts, model.idf
                ).tobytes()

    # Downsample at the scan so only about twice the sample is shuffled. The margin allows for approximate counts.
    fractions = [2 * (limit + 50) / max(size, 1) for size in n_distinct.values()]
    fraction_by_lang = map_from_arrays(lit(list(n_distinct)), lit(fractions))
    keyed = labelled.select("lang", _sampling_key().alias("draw"), "text")
    texts = keyed.filter(col("draw") < fraction_by_lang[col("lang")]).distinct()
    vectors = map_rows(
        texts, vectorise, "lang string, draw double, buckets binary, weights binary"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = vectors.withColumn("rank", rank).filter(col("rank") <= limit)
    return sample.sortWithinPartitions("lang", "draw").select(
        "lang", "buckets", "weights"
    )


def _fit_centroids(
    sample: DataFrame, centroids_per_language: int
) -> tuple[np.ndarray, list[str]]:
    def cluster_by_language(rows: Iterator[tuple]) -> Iterator[tuple]:
        for language, group in groupby(rows, itemgetter(0)):
            vectors = [
                (np.frombuffer(row[1], np.uint32), np.frombuffer(row[2], np.float32))
                for row in group
            ]
            k = max(1, min(centroids_per_language, len(vectors) // _TEXTS_PER_CENTROID))
            for cluster_id, centroid in enumerate(_spherical_k_means(vectors, k)):
                yield language, cluster_id, centroid.tobytes()

    rows = sorted(
        map_rows(
            sample, cluster_by_language, "lang string, number int, centroid binary"
        ).collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(len(rows), _N_BUCKETS)
    return np.ascontiguousarray(centroids.T), [row.lang for row in rows]


def _fit_baseline_cosines(
    labelled: DataFrame, model: LanguageModel
) -> dict[str, tuple[list[int], list[float]]]:
    broadcast_model = labelled.sparkSession.sparkContext.broadcast(tuple(model))

    def score_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        local_model = LanguageModel(*broadcast_model.value)
        for language, text in rows:
            nearest = _find_nearest_centroid(text, local_model)
            if nearest and nearest[0] == language:
                yield language, round(nearest[2]), nearest[1]

    cosines = map_rows(
        labelled, score_texts, "lang string, length_class int, cosine double"
    )
    means = cosines.groupBy("lang", "length_class").agg(
        avg(col("cosine").cast("decimal(6, 5)")).cast("double")
    )
    baselines = {language: ([], []) for language in model.languages}
    for language, length_class, cosine in sorted(means.collect()):
        baselines[language][0].append(length_class)
        baselines[language][1].append(cosine)
    return baselines


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 1000,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a language model on the text and lang columns of ``docs``, ignoring rows where either is null.

    Centroids are fitted on at most ``texts_per_language`` distinct texts per language. Every language with a letter in
    any of its texts gets a centroid, regardless of duplicate rows. Document frequencies and the baseline cosines used
    for rejection are computed from all rows, including duplicates. Empty input produces a model with no languages.

    Each centroid adds 256 KB to the broadcast model, so more than ``max_languages`` labels raises a ValueError. This
    also catches a lang column that contains something other than language labels.
    """
    labelled = docs.select("lang", "text").dropna()
    aggregates = count("*").alias("n_rows"), approx_count_distinct(
        _sampling_key()
    ).alias("n_distinct")
    lang_stats = (
        labelled.groupBy("lang").agg(*aggregates).limit(max_languages + 1).collect()
    )
    if len(lang_stats) > max_languages:
        raise ValueError(
            f"The lang column holds more than max_languages = {max_languages} values"
        )
    kinds = _build_character_kinds()
    n_rows = sum(row.n_rows for row in lang_stats)
    model = LanguageModel(
        kinds, _fit_idf(labelled, n_rows, kinds), np.zeros((_N_BUCKETS, 0)), [], {}
    )
    if not lang_stats:
        return model
    sample = _sample_vectors(
        labelled,
        {row.lang: row.n_distinct for row in lang_stats},
        texts_per_language,
        model,
    )
    centroids, languages = _fit_centroids(sample, centroids_per_language)
    model = model._replace(centroids=centroids, languages=languages)
    return model._replace(usual_cosines=_fit_baseline_cosines(labelled, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Return doc_id, lang_pred, score and rejected for each row of ``docs``, based only on its full text.

    score is the cosine similarity to the nearest centroid; ties go to the language that sorts first. A text is rejected
    if its score is below ``tolerance`` times the baseline for that language and length, but keeps its predicted
    language. Null texts and texts with no letters are labelled 'und', score 0 and are rejected. A model with no
    languages labels every text 'und' and rejects only those texts. Duplicate rows and rows with a null id each produce
    an output row, other columns are ignored, and empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def classify_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        local_model = LanguageModel(*broadcast_model.value)
        return (
            (doc_id, *_classify_text(text, local_model, tolerance))
            for doc_id, text in rows
        )

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_rows(docs.select("doc_id", "text"), classify_rows, schema)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, preserving all columns."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return filter_rows(
        docs,
        "text",
        lambda text: not _classify_text(
            text, LanguageModel(*broadcast_model.value), tolerance
        )[2],
    )
