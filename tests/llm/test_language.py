import re
import zlib

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.language import drop_unidentified, fit_languages, identify_languages
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, load, rows_of


@pytest.fixture(scope="module")
def model(spark):
    # The language "aa" is written in two scripts.
    styles = [("aa", "aa"), ("cyrillic", "aa"), ("bb", "bb")]
    rows = [
        (n, random_text(n, 3 + n, style), lang)
        for n in range(80)
        for style, lang in styles
    ]
    invalid_rows = [
        (0, None, "cc"),
        (0, "123", "cc"),
        (0, random_text(0, 50, "greek"), None),
    ]
    return fit_languages(documents(spark, rows + invalid_rows), texts_per_language=100)


def test_held_out_accuracy(spark, data_dir):
    rows = rows_of(queries.language_id(spark, data_dir))
    docs_by_id = {row["doc_id"]: row for row in load(data_dir, "documents")}
    assert sorted(row["doc_id"] for row in rows) == sorted(docs_by_id)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    held_out = [row | docs_by_id[row["doc_id"]] for row in rows if row["held_out"]]
    held_out = [row for row in held_out if row["text"] and row["lang"]]
    assert sum(row["lang_pred"] == row["lang"] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row["rejected"] for row in held_out) <= 0.03 * len(held_out)


def test_each_script_of_a_language_gets_a_centroid(spark, model):
    docs = documents(
        spark,
        [
            (n, random_text(999, 80, style))
            for n, style in enumerate(["aa", "cyrillic"])
        ],
    )
    assert all(
        row["lang_pred"] == "aa" and row["score"] > 0.75
        for row in rows_of(identify_languages(docs, model))
    )


def test_edge_case_rows(spark, model):
    cases = [
        (1, random_text(500, 60, "bb"), "bb", False),
        (2, random_text(501, 200_000), "aa", False),
        (3, "kalo", "aa", False),
        (4, None, "und", True),
        (5, "", "und", True),
        (6, "12 ?! \u0301 ½ 😀", "und", True),
        *[(None, random_text(502, 30, "bb").upper(), "bb", False)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(n, text, "wrong") for n, text, *_ in cases]),
        "lang_pred",
        "rejected",
    )
    expected = [
        {"doc_id": n, "lang_pred": lang, "rejected": rejected}
        for n, _, lang, rejected in cases
    ]
    assert_same_rows(identify_languages(docs, model).drop("score"), expected)
    assert_same_rows(
        drop_unidentified(docs, model), docs.filter("doc_id IS NULL OR doc_id < 4")
    )


def test_unknown_language_is_rejected_but_still_gets_a_prediction(spark, model):
    [row] = rows_of(
        identify_languages(documents(spark, [(1, random_text(7, 60, "greek"))]), model)
    )
    assert row["rejected"] and row["lang_pred"] in ("aa", "bb")


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same text", "yy"), (2, "same text", "xx")])
    assert {
        row["lang_pred"]
        for row in rows_of(identify_languages(docs, fit_languages(docs)))
    } == {"xx"}


def test_language_with_heavily_duplicated_texts_is_learned_and_not_rejected(spark):
    unique_docs = documents(
        spark, [(n, random_text(n, 8, "greek"), "gg") for n in range(5)]
    )
    duplicated_docs = unique_docs.selectExpr(
        "*", "explode(sequence(1, 20000)) AS copy"
    ).drop("copy")
    varied_docs = documents(spark, [(n, random_text(n, 40), "aa") for n in range(50)])
    fitted_model = fit_languages(duplicated_docs.union(varied_docs))
    assert {*fitted_model.languages} == {"aa", "gg"} and drop_unidentified(
        unique_docs, fitted_model
    ).count() == 5
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(unique_docs.union(varied_docs), max_languages=1)


def dense_counts(text):
    normalized = " " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    counts = np.zeros(1 << 16)
    for start in range(len(normalized)):
        ngram_hash = 0
        for length, character in enumerate(normalized[start : start + 4], 1):
            ngram_hash = (ngram_hash ^ ord(character)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 16] += length > 1
    return counts


def test_scores_match_dense_tf_idf_nearest_centroid(spark):
    styles = ["aa", "bb", "greek"]
    rows = [
        (
            n,
            f"{random_text(n, 5 + n, lang)}, {random_text(n, n % 9, styles[n % 2])}!",
            lang,
        )
        for n, lang in enumerate(styles * 20)
    ]
    counts = np.array([dense_counts(text) for _, text, _ in rows])
    idf = 1 + np.log((1 + 45) / (1 + (counts[:45] > 0).sum(axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = np.array(
        [vectors[lang_index:45:3].sum(axis=0) for lang_index in range(3)]
    )
    cosines = vectors @ centroids.T / np.linalg.norm(centroids, axis=1)

    fitted_model = fit_languages(documents(spark, rows[:45]), centroids_per_language=1)
    actual = rows_of(
        identify_languages(documents(spark, rows), fitted_model).orderBy("doc_id")
    )
    assert [row["lang_pred"] for row in actual] == [
        styles[lang_index] for lang_index in cosines.argmax(axis=1)
    ]
    assert [row["score"] for row in actual] == pytest.approx(
        cosines.max(axis=1), abs=2e-5
    )


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    docs = queries.read_corpus_table(spark, small_dir, "documents")
    relabelled = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'zz', lang) AS lang"
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        queries.language_id(spark, str(tmp_path)), queries.language_id(spark, small_dir)
    )


def test_empty_table(spark):
    empty_model = fit_languages(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).count() == 0
    [row] = rows_of(identify_languages(documents(spark, [(1, "text")]), empty_model))
    assert (row["lang_pred"], row["rejected"]) == ("und", False)
