import random
import re
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import pytest

from rollbook.llm import queries, queries_sql, spelling
from rollbook.llm.spelling import (
    VariantRule,
    group_spellings,
    find_pairs_one_edit_apart,
)
from tests.llm.corpus import documents, run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows


def extract_words(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode())


def within_one_edit(left, right):
    if abs(len(left) - len(right)) > 1:
        return False
    pos = len(commonprefix([left, right]))
    return (
        left[pos + 1 :] in (right[pos:], right[pos + 1 :])
        or left[pos:] == right[pos + 1 :]
    )


def brute_force_corrections(occurrences, rule=VariantRule()):
    counts = Counter(word for word in occurrences if len(word) >= rule.min_length)
    counts = {word: n for word, n in counts.items() if n >= rule.min_count}
    neighbours = {word: [] for word in counts}
    corrections = {}
    rows = []
    for left, right in combinations(counts, 2):
        if within_one_edit(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    for word in filter(neighbours.get, counts):
        if (
            counts[
                best := min(neighbours[word], key=lambda other: (-counts[other], other))
            ]
            >= rule.min_ratio * counts[word]
        ):
            corrections[word] = best
    for word, n in counts.items():
        root, form = word, corrections.get(word)
        while root in corrections:
            root = corrections[root]
        rows.append(
            dict(
                word=word,
                form=form,
                root=root,
                n=n,
                n_near=len(neighbours[word]),
                form_n=counts.get(form),
            )
        )
    return rows


def test_sample_documents_match_sql(spark, data_dir, assert_native):
    result = queries.spelling_variants(spark, data_dir)
    assert_same_rows(result, run_corpus_sql(data_dir, queries_sql.SPELLING_VARIANTS))
    assert_native(result)


@pytest.mark.parametrize("bucket_rows", [2, 10_000])
def test_pairs_match_brute_force_regardless_of_bucket_size(
    spark, like_a_cluster, bucket_rows
):
    rng = random.Random(0)
    words = {
        "".join(rng.choices("aé😀", [4, 2, 1], k=rng.randint(0, 11)))
        for _ in range(1500)
    }
    result = find_pairs_one_edit_apart(
        spark.createDataFrame([(word, 1) for word in words], "word string, n long"),
        bucket_rows,
    )
    pairs = [tuple(sorted((row.word, row.other))) for row in result.collect()]
    assert sorted(pairs) == [
        pair for pair in combinations(sorted(words), 2) if within_one_edit(*pair)
    ]


def test_common_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    words = [
        ("understand" + "".join(suffix), 1) for suffix in product("abcdefgh", repeat=4)
    ]
    max_bucket_sizes = []
    verified_pairs = spelling._verified_pairs

    def spy_verified_pairs(rows):
        max_bucket_sizes.append(
            rows.groupBy("bucket").count().agg({"count": "max"}).first()[0]
        )
        return verified_pairs(rows)

    monkeypatch.setattr(spelling, "_verified_pairs", spy_verified_pairs)
    assert (
        find_pairs_one_edit_apart(
            spark.createDataFrame(words, "word string, n long")
        ).count()
        == len(words) * 4 * 7 // 2
    )
    assert max_bucket_sizes[0] <= VariantRule().bucket_rows


def test_resolves_long_correction_chains_to_root(spark):
    rule = VariantRule(min_count=1, min_ratio=2)
    words = [word for step in range(9) for word in ["letter" + "s" * step] * 2**step]
    expected = brute_force_corrections(words, rule)
    assert {row["root"] for row in expected} == {words[-1]}
    assert_same_rows(
        group_spellings(documents(spark, [(1, " ".join(words))]), rule), expected
    )


def test_edge_case_rows(spark):
    long_word = "".join(random.Random(0).choices("abc", k=20_000))
    # "colour" has two neighbours tied at exactly five times its count; "travel" has one just below that ratio.
    texts = [
        None,
        "",
        "Colour,COLOUR colour1colour_colour",
        "colours coloür " * 25,
        "travel " * 5,
        "travels " * 24,
    ]
    texts += [
        "ÉCOLES écoles short rarely " * 4,
        "ÉCOLES écoles short",
        f"{long_word} " * 25,
        f"{long_word[:-1]} " * 5,
    ]
    rows = [*enumerate(texts), (None, "twofold " * 3), (None, "twofold " * 3)]
    expected = brute_force_corrections(
        word for _, text in rows for word in extract_words(text)
    )
    corrections = {row["word"]: row["form"] for row in expected if row["form"]}
    assert (
        corrections == {"colour": "colours", long_word[:-1]: long_word}
        and len(expected) == 10
    )
    assert_same_rows(
        group_spellings(
            with_conflicting_columns(documents(spark, rows), "word", "n", "form")
        ),
        expected,
    )


def test_empty_table(spark):
    assert group_spellings(documents(spark, [])).count() == 0
