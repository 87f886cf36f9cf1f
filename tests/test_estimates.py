"""Test sketches against exact counts, models against holdout labels, and greedy set cover against a Python loop."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rollbook.models import layouts, matcher, specialty, weak_pages
from rollbook.plans import monitoring, monitoring_sql
from rollbook.sources.tables import read_table
from tests import crawl_model, samples
from tests.support import assert_same_rows, at, create_df, load, rows_of, run_sql, save


@pytest.fixture
def tied_dir(tmp_path):
    rng = random.Random(0)
    rows = [
        {
            "license": str(rng.randrange(60)),
            "query_letter": rng.choice("ABCDEFGHIJKLMz?"),
        }
        for _ in range(130)
    ]
    save(tmp_path, "index_az", rows)
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["data_dir", "tied_dir"])
def test_letter_cover_matches_greedy_set_cover(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    licenses_by_letter = defaultdict(set)
    for row in run_sql(input_dir, monitoring_sql.LICENSES_BY_LETTER):
        licenses_by_letter[row["letter"]].add(row["license"])
    all_licenses, covered, expected = (
        set().union(*licenses_by_letter.values()),
        set(),
        [],
    )
    while covered != all_licenses:
        letter = max(
            sorted(licenses_by_letter),
            key=lambda candidate: len(licenses_by_letter[candidate] - covered),
        )
        step = {
            "step_no": len(expected) + 1,
            "query_letter": letter,
            "n_new": len(licenses_by_letter[letter] - covered),
        }
        covered |= licenses_by_letter[letter]
        expected.append(
            step
            | {"n_covered": len(covered), "coverage": len(covered) / len(all_licenses)}
        )
    assert_same_rows(monitoring.letter_cover(spark, input_dir), expected)


def test_distinct_license_estimates(spark, data_dir):
    groups = defaultdict(list)
    for row in filter(lambda row: row["license"], load(data_dir, "index_az")):
        month = row["run_month"]
        letter = row["query_letter"] or ""
        for key in [
            ("letter", month, letter),
            ("month", month, "ALL"),
            ("total", "ALL", "ALL"),
        ]:
            groups[key].append(row["license"])
    estimates = {
        row[:3]: row
        for row in monitoring.approx_distinct_licenses(spark, data_dir).collect()
    }
    assert estimates.keys() == groups.keys()
    for key, licenses in groups.items():
        assert estimates[key].n_rows == len(licenses)
        assert estimates[key].approx_licenses == pytest.approx(
            len(set(licenses)), rel=0.05, abs=3
        )


def test_page_size_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for kind in ("listing", "detail"):
        for capture in crawl_model.distinct(load(data_dir, f"{kind}_captures")):
            if capture["http_status"] == 200:
                groups[kind, capture["run_month"]].append(len(capture["html"] or ""))
    rows = monitoring.approx_page_size_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        sizes = np.array(groups[row[:2]])
        assert (row.n_pages, row.min_size, row.max_size) == (
            len(sizes),
            sizes.min(),
            sizes.max(),
        )
        for quantile, size in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert (
                size in sizes
                and (sizes <= size).mean() >= quantile - 0.01
                and (sizes < size).mean() <= quantile + 0.01
            )


def test_matcher_is_accurate_without_data_leakage(spark, data_dir):
    pairs_df = read_table(spark, data_dir, "review_pairs")
    records_df = read_table(spark, data_dir, "detail_records")
    scored_df = matcher.score_pairs(pairs_df, records_df)
    assert scored_df.count() == pairs_df.count()
    assert matcher.evaluate(scored_df)["holdout_accuracy"] >= 0.9

    flipped_df = pairs_df.withColumn(
        "same_person", col("same_person") != col("is_holdout")
    )
    masked_df = records_df.withColumns(
        dict.fromkeys(["license", "final_detail_url", "raw_text_snapshot"], lit(""))
    )
    assert_same_rows(
        matcher.score_pairs(flipped_df, masked_df).drop("same_person"),
        scored_df.drop("same_person"),
    )


def test_matcher_skips_unknown_records_and_handles_single_class_labels(spark):
    pairs = [
        {
            "pair_id": i,
            "left_id": 1,
            "right_id": i,
            "same_person": True,
            "is_holdout": False,
        }
        for i in (1, 2, 3)
    ]
    records_df = create_df(
        spark, "detail_records", [{"record_id": 1}, {"record_id": 2, "name": "A"}]
    )
    scored_df = matcher.score_pairs(create_df(spark, "review_pairs", pairs), records_df)
    assert {row.pair_id: row.predicted_same for row in scored_df.collect()} == {
        1: True,
        2: True,
    }


def test_specialty_beats_majority_class_baseline(spark, data_dir):
    predictions_df = specialty.predict(read_table(spark, data_dir, "detail_records"))
    rows = rows_of(predictions_df)
    report = specialty.evaluate(predictions_df)
    training_labels = {
        row["known_specialty"] for row in rows if not row["is_holdout"]
    } - {""}
    is_correct = [
        row["known_specialty"] == row["predicted_specialty"]
        for row in rows
        if row["is_holdout"] and row["known_specialty"]
    ]
    assert {row["predicted_specialty"] for row in rows} <= training_labels
    assert report["holdout_accuracy"] == pytest.approx(np.mean(is_correct))
    assert report["holdout_accuracy"] >= report["baseline_accuracy"] + 0.3


@pytest.mark.parametrize("label", ["", "Surgery"])
def test_specialty_never_predicts_holdout_only_label(spark, label):
    label_col = "specialty_entry_date_register_of_specialists"
    records = [
        {"record_id": 1, "license": "M1A", label_col: "Secret"},
        {"record_id": 2, "license": "M2Z", label_col: label},
    ]
    predictions_df = specialty.predict(create_df(spark, "detail_records", records))
    assert [row.predicted_specialty for row in predictions_df.collect()] == [label] * 2


def test_page_risk_ranks_bad_visits_higher(spark, data_root):
    predictions_df = weak_pages.predict(
        read_table(spark, f"{data_root}/sf0.1", "page_log")
    )
    rows = rows_of(predictions_df)
    bad_scores, good_scores = (
        np.array([row["risk"] for row in rows if row["is_bad"] == label])
        for label in (True, False)
    )
    auc = (np.sign(bad_scores[:, None] - good_scores[None, :]).mean() + 1) / 2
    assert auc >= 0.7
    assert weak_pages.evaluate(predictions_df)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_page_risk_has_no_leakage_from_current_or_future_visits(spark, data_dir):
    log = load(data_dir, "page_log")
    last_month = max(visit["run_month"] for visit in log)
    timestamps = sorted(
        visit["visited_at"] for visit in log if visit["run_month"] == last_month
    )
    cutoff = timestamps[len(timestamps) // 2]
    failure_fields = {"status": "failed", "indexed_count": 0, "retry_count": 4}
    modified_log = [
        (
            visit | failure_fields
            if visit["run_month"] == last_month and visit["visited_at"] >= cutoff
            else visit
        )
        for visit in log
    ]
    up_to_cutoff = col("log_id").isin(
        [
            v["log_id"]
            for v in log
            if v["run_month"] == last_month and v["visited_at"] <= cutoff
        ]
    )
    assert_same_rows(
        *(
            weak_pages.predict(create_df(spark, "page_log", rows))
            .filter(up_to_cutoff)
            .drop("is_bad")
            for rows in (log, modified_log)
        )
    )


def test_layout_clusters_match_page_templates(spark, data_dir):
    def detect_template(kind, html):
        return kind, next(
            (marker for marker in ("<dl>", "<table>", "<div class") if marker in html),
            "other",
        )

    pages = {
        (kind, capture["capture_id"]): capture["html"] or ""
        for kind in ("listing", "detail")
        for capture in load(data_dir, f"{kind}_captures")
        if capture["http_status"] == 200
    }
    rows = monitoring.cluster_page_layouts(spark, data_dir).collect()
    assert sorted((row.page_kind, row.capture_id) for row in rows) == sorted(pages)

    contingency = Counter(
        (
            row.layout_id,
            detect_template(row.page_kind, pages[row.page_kind, row.capture_id]),
        )
        for row in rows
    )
    contingency = {
        cell: count for cell, count in contingency.items() if cell[1][1] != "other"
    }
    for axis in (0, 1):
        max_counts = {
            cell[axis]: count
            for cell, count in sorted(contingency.items(), key=lambda item: item[1])
        }
        assert sum(max_counts.values()) / sum(contingency.values()) >= 0.95


def test_single_redesigned_page_forms_its_own_cluster(spark):
    pages = [
        samples.make_listing_page(range(size), last_page=size) for size in range(2, 9)
    ]
    pages += ["<main><section><h2>New look</h2></section></main>", None]
    rows = [
        {"capture_id": i, "http_status": 200, "captured_at": at(i), "html": html}
        for i, html in enumerate(pages)
    ]
    actual = (
        layouts.cluster_layouts(
            {"listing": create_df(spark, "listing_captures", rows * 2)}
        )
        .orderBy("capture_id")
        .collect()
    )
    assert [row.layout_pages for row in actual] == [7] * 7 + [1, 1]
    assert (actual[7].layout_tags, actual[7].layout_first_seen) == (
        "h2 main section",
        at(7),
    )
