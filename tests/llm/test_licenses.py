import random
from fractions import Fraction

import pytest

from rollbook.llm import queries, queries_sql
from rollbook.llm.license_templates import Template
from rollbook.llm.licenses import match_templates, scan_licenses
from tests.llm.corpus import (
    documents,
    random_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of


def test_key_phrases_match_sql(spark, data_dir, assert_native):
    result = queries.license_scan(spark, data_dir)
    assert_same_rows(
        result.drop("labels", "score"),
        run_corpus_sql(data_dir, queries_sql.LICENSE_PHRASES),
    )
    assert_native(result)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)

    def sample_words(max_words):
        return rng.choices(
            [f"w{n}" for n in range(25)], range(1, 26), k=rng.randint(1, max_words)
        )

    templates = [
        Template("family", "label", " ".join(sample_words(14))) for _ in range(15)
    ]
    texts = [[sample_words(30) for _ in range(3)] for _ in range(60)]
    expected = [
        {
            "doc_id": doc_id,
            "block_no": block_no,
            "template_no": template_no,
            "overlap": len(template_tokens & {*block}),
        }
        for doc_id, blocks in enumerate(texts)
        for block_no, block in enumerate(blocks)
        for template_no, template_tokens in enumerate(
            {*template.text.split()} for template in templates
        )
        if Fraction(len(template_tokens & {*block}), len(template_tokens))
        >= Fraction(str(threshold))
    ]
    docs = documents(
        spark,
        [(n, "\n\n".join(map(" ".join, blocks))) for n, blocks in enumerate(texts)],
    )
    assert_same_rows(
        match_templates(docs, templates, threshold).select(*expected[0]), expected
    )


def test_labels_for_edge_case_rows(spark):
    wrapped_header = "# Redistribution and use in source and binary forms, with or\n# without modification, are permitted\n"
    cases = [
        (
            1,
            "Licensed under CC BY-NC-SA 4.0.",
            (8, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-sa", 1.0),
        ),
        (
            2,
            wrapped_header + "# provided that the following terms are met:",
            (21, 0, None, None, "", "bsd", 18 / 19),
        ),
        (
            3,
            "ALL\nrights_reserved; cc cc-by é cc byé",
            (9, 2, 0, 4, "cc-by,reserved", "cc-by,reserved", 1.0),
        ),
        (
            4,
            "Released under a cloud.\nThe MIT license.",
            (7, 0, None, None, "", "", 0.0),
        ),
        (
            5,
            random_text(0, 100_000) + ".\nReleased under the MIT License",
            (100_005, 0, None, None, "", "mit", 1.0),
        ),
        (6, None, (0, 0, None, None, "", "", 0.0)),
        (6, "", (0, 0, None, None, "", "", 0.0)),
        *[
            (
                None,
                "under the GNU General Public License version 3",
                (8, 1, 3, 3, "gpl", "gpl,gpl-3.0", 1.0),
            )
        ]
        * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]),
        "key",
        "block",
        "labels",
        "score",
    )
    result = scan_licenses(docs)
    assert_same_rows(
        result,
        [dict(zip(result.columns, (doc_id, *values))) for doc_id, _, values in cases],
    )


def test_ties_are_broken_by_template_order(spark):
    templates = [
        Template("family", "first", "a b"),
        Template("family", "second", "b a"),
    ]
    assert (
        rows_of(scan_licenses(documents(spark, [(1, "a b")]), templates))[0]["labels"]
        == "first"
    )


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
