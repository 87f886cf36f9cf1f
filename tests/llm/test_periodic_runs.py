import hashlib
import random
from fractions import Fraction
from itertools import groupby

import pytest

from rollbook.llm import periodic_runs, queries
from rollbook.llm.periodic_runs import RunRule, find_runs, find_word_runs
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, load, rows_of


def brute_force_runs(words, rule=RunRule()):
    runs = []
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(lambda a, b: a == b, words, words[period:])):
            length = len(list(group)) + period
            if is_match and length >= max(rule.min_words, rule.min_repeats * period):
                run = words[start : start + length]
                if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                    runs.append((start, length, period))
            start += length - period
    return sorted(runs)


def brute_force_report(doc_id, words):
    runs = brute_force_runs(words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    start, length, period = min(
        runs,
        key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]),
        default=[None] * 3,
    )
    lines = "".join(
        "%d,%d,%d\n" % run for run in sorted(runs, key=lambda run: (run[0], run[2]))
    )
    collapsed = b" ".join(word for pos, word in enumerate(words) if pos not in dropped)
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": period and 1000 * length // period,
        "runs_sha256": hashlib.sha256(lines.encode()).hexdigest(),
        "collapsed_sha256": hashlib.sha256(collapsed).hexdigest(),
    }


def random_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    phrase = [
        word
        for _ in range(rng.randint(1, 2))
        for word in random_nested_repeats(rng, rng.randrange(depth))
    ]
    return (phrase * 7)[: rng.randint(1, 7 * len(phrase))]


@pytest.mark.parametrize("rule", [RunRule(), RunRule(0, 2), RunRule(20, 3)])
def test_runs_match_brute_force(rule, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_POSITIONS_PER_LEAF", 3)
    rng, fibonacci = random.Random(0), ["a", "ab"]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        *fibonacci,
        *(rng.choices("ab", [3, 1], k=length) for length in range(200)),
    ]
    texts += [
        random_nested_repeats(rng, 3) + random_nested_repeats(rng, 2)
        for _ in range(600)
    ]
    for words in texts:
        assert find_word_runs(words, rule) == brute_force_runs(words, rule)


def test_sample_documents_match_brute_force(spark, small_dir):
    docs = load(small_dir, "documents")
    expected = [
        brute_force_report(row["doc_id"], (row["text"] or "").encode().split())
        for row in docs
    ]
    assert_same_rows(queries.repeated_phrases(spark, small_dir), expected)


def test_edge_case_rows(spark):
    tied_runs = "x y " * 6 + "z " * 6
    nested_runs = "a a a a a a b " * 4
    texts = [
        None,
        "",
        " \n",
        "ha " * 5,
        "ha\t" * 6,
        "ha Ha ha ha ha ha",
        "é 😀 " * 7,
        tied_runs,
        nested_runs,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, tied_runs)]
    docs = with_conflicting_columns(
        documents(spark, rows), "runs", "collapsed", "start", "strongest"
    )
    expected = [
        brute_force_report(doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    assert [row["n_runs"] for row in expected] == [0, 0, 0, 0, 1, 0, 1, 2, 5, 1, 2]
    assert_same_rows(queries.summarize_periodic_runs(docs), expected)
    assert {
        row["collapsed"] for row in rows_of(find_runs(docs).filter("doc_id > 6"))
    } == {"x y z", "a b"}


def test_very_long_runs_in_single_document(spark):
    phrase = random_text(0, 20_000)
    text = "no " * 100_000 + f"START {phrase} " * 4 + "END " + "no " * 150_000
    (row,) = rows_of(find_runs(documents(spark, [(1, text)])))
    runs = [tuple(run.values()) for run in row["runs"]]
    assert runs == [(0, 100_000, 1), (100_000, 80_004, 20_001), (180_005, 150_000, 1)]
    assert row["collapsed"] == f"no START {phrase} END no"


def test_empty_table(spark):
    assert queries.summarize_periodic_runs(documents(spark, [])).count() == 0
