import random
from itertools import pairwise
from statistics import median_high, median_low

import pytest
from pyspark.sql.functions import array, col, expr, lit, size, struct

from rollbook.llm.fingerprints import (
    extract_anchors,
    find_duplicate_passages,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from rollbook.llm.neighbours import compare_with_edits, with_next_text
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import evaluate_expression, rows_of


def test_anchors_are_closed_syncmers(spark):
    text = random_text(0, 500) + " same" * 20
    hash_expr = expr(
        "transform(sequence(0, 518), i -> xxhash64(split(text, ' ')[i], split(text, ' ')[i + 1]))"
    )
    [smer_hashes] = evaluate_expression(spark, [text], hash_expr)
    [anchors] = evaluate_expression(spark, [text], extract_anchors("text"))
    expected = [
        pos
        for pos in range(513)
        if min(smer_hashes[pos : pos + 7]) in (smer_hashes[pos], smer_hashes[pos + 6])
    ]
    assert [anchor["position"] for anchor in anchors] == expected


@pytest.mark.parametrize("k, s", [(8, 2), (5, 1), (9, 4)])
def test_anchors_are_context_independent_with_bounded_gaps(spark, k, s):
    passage = random_text(1, 300)
    standalone, embedded = evaluate_expression(
        spark,
        [passage, f"{random_text(2, 37)}\n{passage} {random_text(3, 20)}"],
        extract_anchors("text", k, s),
    )
    realigned = [
        {**anchor, "position": anchor["position"] - 37}
        for anchor in embedded
        if 37 <= anchor["position"] <= 337 - k
    ]
    assert standalone == realigned
    assert max(b["position"] - a["position"] for a, b in pairwise(standalone)) <= k - s


def test_similarity_reflects_text_overlap(spark):
    words = random_text(4, 2000).split()
    texts = [
        " ".join(words[:n_shared] + random_text(5, 2000 - n_shared, "bb").split())
        for n_shared in (2000, 1000, 0)
    ]
    scores = evaluate_expression(
        spark,
        [*texts, None],
        fingerprint_similarity(fingerprint("text"), fingerprint(lit(texts[0]))),
    )
    assert scores == [1, pytest.approx(1 / 3, abs=0.03), 0, 0]
    assert evaluate_expression(
        spark, [None, " "], fingerprint_similarity(fingerprint("text"), lit(""))
    ) == [1, 1]


def brute_force_similarity(*fingerprints):
    parsed = (
        [anchor.split(":") for anchor in encoded.split()] for encoded in fingerprints
    )
    left, right = (
        {value: int(position) for position, value in reversed(anchors)}
        for anchors in parsed
    )
    offsets = [left[anchor] - right[anchor] for anchor in left if anchor in right]
    if not offsets:
        return float(left == right)
    tolerance = max(32, 0.05 * max(*left.values(), *right.values()))
    medians = median_low(offsets), median_high(offsets)
    n_aligned = max(
        sum(abs(offset - median) <= tolerance for offset in offsets)
        for median in medians
    )
    return n_aligned / (len(left) + len(right) - n_aligned)


def test_similarity_is_position_sensitive(spark):
    rng = random.Random(0)
    passages = [random_text(n, 200) for n in range(10)]
    texts = [
        " ".join(passages[::-1]),
        " ".join([random_text(99, 100), *passages]),
        " inserted ".join(passages),
    ]
    texts += [" ".join(rng.choices(passages, k=rng.randrange(8))) for _ in range(40)]
    fingerprint_cols = fingerprint("text"), fingerprint(lit(" ".join(passages)))
    actual = evaluate_expression(
        spark,
        texts,
        struct(
            fingerprint_similarity(*fingerprint_cols).alias("score"),
            array(*fingerprint_cols).alias("sides"),
        ),
    )
    assert [row["score"] for row in actual] == [
        brute_force_similarity(*row["sides"]) for row in actual
    ]
    assert (
        actual[0]["score"] < 0.1
        and actual[1]["score"] > 0.9
        and actual[2]["score"] > 0.9
    )


@pytest.mark.parametrize("first_letter", ["ក", "က", "ཀ", "a", "😀"])
def test_unspaced_text_of_any_script_has_many_anchors(spark, first_letter):
    text = "".join(
        chr(ord(first_letter) + offset)
        for offset in random.Random(0).choices(range(26), k=20_000)
    )
    similarity_to_edited = fingerprint_similarity(
        fingerprint("text"), fingerprint(lit(text[:-1] + "?"))
    )
    [actual] = evaluate_expression(
        spark, [text], array(size(extract_anchors("text")), similarity_to_edited)
    )
    assert actual[0] > 5000 and actual[1] > 0.99


def test_compares_documents_with_edited_text_and_next_document(
    spark, like_a_cluster, assert_native
):
    texts = [
        None,
        "",
        "a😀b",
        *[random_text(1, 80)] * 2,
        random_text(2, 50_000),
        *(random_text(n // 2, 60 + n) for n in range(60)),
    ]
    rows = [(2**62 + 3 * n, text) for n, text in enumerate(texts)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[20], rows[-1], (None, "no id")]),
        "slice",
        "edited",
        "next_text",
    )
    result = compare_with_edits(
        with_next_text(docs).withColumn("edited", expr("nullif(left(text, 200), '')"))
    )
    actual = sorted(rows_of(result), key=lambda row: (row["doc_id"], row["near_next"]))
    assert [row["doc_id"] for row in actual] == sorted(
        doc_id for doc_id, _ in [*rows, rows[20], rows[-1]]
    )
    for previous_row, row in pairwise([actual[-1], *actual]):
        assert row["near_next"] == brute_force_similarity(
            row["fingerprint"], previous_row["fingerprint"]
        )
        assert row["near_edited"] == brute_force_similarity(
            row["fingerprint"], row["edited_fingerprint"]
        )
    assert_native(result)
    assert compare_with_edits(
        with_next_text(docs.limit(0)).withColumn("edited", col("text"))
    ).isEmpty()


def test_edge_case_rows(spark, assert_native):
    unspaced_text = "".join(chr(0x4E00 + n * n % 997) for n in range(300))
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "other"),
        (None, "short"),
        (None, "short"),
        (5, unspaced_text),
    ]
    result = fingerprint_documents(
        with_conflicting_columns(
            documents(spark, [*rows, (6, random_text(6, 200_000))]), "fingerprint"
        )
    )
    anchors_by_id = {
        row["doc_id"]: row["fingerprint"].split() for row in rows_of(result)
    }
    assert (
        result.count() == 8
        and anchors_by_id[1] == anchors_by_id[2] == []
        and anchors_by_id[3] == anchors_by_id[None] != anchors_by_id[4]
    )
    assert len(anchors_by_id[5]) > 50 and len(anchors_by_id[6]) == pytest.approx(
        200_000 * 2 / 7, rel=0.05
    )
    assert_native(result)


def test_locates_duplicate_passages(spark, assert_native):
    passage = random_text(7, 60)
    rows = [
        (n, f"{random_text(100 + n, 10 * n)} {passage} {random_text(200 + n, 30)}")
        for n in range(1, 6)
    ]
    result = find_duplicate_passages(
        documents(
            spark,
            [*rows, rows[2], (None, passage), (9, random_text(9, 80)), (10, None)],
        )
    )
    matches = [row for row in rows_of(result) if row["n_anchors"] > 5]
    assert sorted((row["doc_id"], row["source_id"]) for row in matches) == [
        (n, 1) for n in range(2, 6)
    ]
    for row in matches:
        assert row["first_token"] - row["source_first_token"] == 10 * (
            row["doc_id"] - 1
        )
        assert row["last_token"] - row["first_token"] >= 48
    assert_native(result)


def test_empty_table(spark):
    assert (
        fingerprint_documents(documents(spark, [])).count()
        == find_duplicate_passages(documents(spark, [])).count()
        == 0
    )
