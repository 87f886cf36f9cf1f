import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from rollbook.llm import queries, queries_sql
from rollbook.llm.quality import assess_quality, drop_low_quality, text_metrics
from tests.llm.corpus import (
    documents,
    random_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, evaluate_expression, load, rows_of


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id long")


def test_text_metrics_match_sql(spark, data_dir, assert_native):
    result = queries.quality_rules(spark, data_dir)
    assert_same_rows(
        result.drop("kept", "log_ratio"),
        run_corpus_sql(data_dir, queries_sql.TEXT_MEASURES),
    )
    assert_native(result)


def test_held_out_accuracy(spark, data_dir):
    trusted_ids = queries.get_trusted_doc_ids(spark, data_dir).filter("doc_id % 2 = 0")
    rows = rows_of(
        assess_quality(
            queries.read_corpus_table(spark, data_dir, "documents"), trusted_ids
        ).drop("text")
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in load(data_dir, "labels")
        if row["doc_id"] % 2
    }
    held_out = [
        row
        for row in rows
        if labels.get(row["doc_id"]) is not None and not row["base_failed"]
    ]
    assert {row["kept"] for row in held_out} == {True, False}
    assert sum(row["kept"] == labels[row["doc_id"]] for row in held_out) >= 0.99 * len(
        held_out
    )


def test_log_ratio_matches_unhashed_counts(spark):
    texts = ["a b a b", "a b c", "c ### c ###", "b"]
    ngrams_by_doc = [
        [*words, *zip(words, [*words[1:], ""])] for words in map(str.split, texts)
    ]
    target_counts = Counter(ngrams_by_doc[0] + ngrams_by_doc[1])
    raw_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 2) / ((raw_counts[ngram] - 1) * scale + 2)
        )
        for ngram in raw_counts
    }
    expected = [
        sum(map(log_ratios.get, ngrams)) / len(ngrams) for ngrams in ngrams_by_doc
    ]
    result = assess_quality(
        documents(spark, list(enumerate(texts))), ids(spark, [0, 1, 1, None, 77])
    )
    assert [
        row["log_ratio"] for row in rows_of(result.orderBy("doc_id"))
    ] == pytest.approx(expected, abs=1e-5)


def test_text_metrics_on_random_text(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab😀\xa0#   \n\t\r", k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    for text, metrics in zip(
        texts, evaluate_expression(spark, texts, text_metrics(col("text")))
    ):
        words = text.encode().split()
        lines = [line for line in text.encode().split(b"\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeated_positions = {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
            for offset in range(3)
        }
        expected = (
            len(words),
            len(b"".join(words).decode()),
            text.count("#"),
            len(lines) - len({*lines}),
            len(repeated_positions),
        )
        assert tuple(metrics.values()) == expected


def test_edge_case_rows(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    cases = [
        (1, None, False),
        (2, "", False),
        (3, " ".join(distinct_words[:49]), False),
        (4, " ".join(distinct_words), True),
        (5, " ".join(distinct_words[:45] + distinct_words[:15]), True),
        (6, " ".join(distinct_words[:45] + distinct_words[:16]), False),
        (7, "same " * 100_000, False),
        (8, random_text(0, 100_000), True),
        *[(None, random_text(1, 60), True)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "trusted", "kept", "token"
    )
    # Without trusted documents every score is 0, exactly equal to this threshold.
    assessed = assess_quality(docs, ids(spark, []), threshold=0.0)
    assert_same_rows(
        assessed.select("doc_id", "kept"),
        [{"doc_id": doc_id, "kept": kept} for doc_id, _, kept in cases],
    )
    assert_same_rows(
        drop_low_quality(docs, ids(spark, [])),
        docs.filter("doc_id IS NULL OR doc_id IN (4, 5, 8)"),
    )


def test_empty_table(spark):
    assert assess_quality(documents(spark, []), ids(spark, [1])).count() == 0
