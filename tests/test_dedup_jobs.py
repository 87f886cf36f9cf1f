"""Tests for the output files and reports of the deduplication jobs."""

import codecs
from collections import Counter

import pytest

from rollbook.jobs import dedup
from rollbook.plans import deduplication_sql
from rollbook.schemas import INDEX_AZ
from rollbook.sources.store import Store
from tests import samples
from tests.support import (
    current_files,
    read_csv_output,
    count_shuffled_rows,
    run_sql,
    save,
)


def has_byte_order_marks(spark, path):
    return {
        file.read_bytes().startswith(codecs.BOM_UTF8)
        for file in current_files(spark, path, "csv")
    }


def test_csv_feeds_merge_in_file_order_and_rerun_overwrites_output(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeff license ,name\r\nM2B,"B, FIRST"\r\nM2B,SECOND\r\nNA,BLANK\r\n', "utf-8"
    )
    (tmp_path / "az.csv").write_text(
        "name,license,query_letter\nLATER,M2B,B\nONLY,007,O\n,,X\n"
    )
    for _ in range(2):
        result = dedup.merge_and_dedupe(
            spark, f"{tmp_path}/a.csv", f"{tmp_path}/az.csv", str(tmp_path)
        )

    assert result.report == {
        "rows_per_feed": {"index_a": 3, "index_az": 3},
        "combined_rows": 6,
        "unique_licenses": 3,
    }
    registry = [
        (row["license"], row["name"], row["query_letter"])
        for row in read_csv_output(spark, tmp_path / "registry")
    ]
    assert sorted(registry) == [
        ("", "BLANK", ""),
        ("007", "ONLY", "O"),
        ("M2B", "B, FIRST", ""),
    ]
    assert len(read_csv_output(spark, tmp_path / "combined")) == 6
    assert has_byte_order_marks(spark, tmp_path / "registry") == {True}
    assert has_byte_order_marks(spark, tmp_path / "combined") == {True}


def test_rejects_feed_without_license_column(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("id,name\n1,ALPHA\n")
    with pytest.raises(
        ValueError, match="Missing column license; the input has id, name"
    ):
        dedup.duplicate_review(spark, f"{tmp_path}/feed.csv", str(tmp_path))


def test_deduplication_is_idempotent(spark, small_dir, tmp_path):
    first_result = dedup.dedup_keep_first(
        spark, f"{small_dir}/index_az.parquet", f"{tmp_path}/once"
    )
    second_result = dedup.dedup_keep_first(
        spark, f"{tmp_path}/once/unique_licenses", f"{tmp_path}/twice"
    )
    assert second_result.report == dict.fromkeys(
        ["raw_rows", "unique_licenses"], first_result.report["unique_licenses"]
    )
    first_rows, second_rows = (
        read_csv_output(spark, tmp_path / run / "unique_licenses")
        for run in ("once", "twice")
    )
    assert second_rows == first_rows
    assert has_byte_order_marks(spark, tmp_path / "once/unique_licenses") == {False}


def test_review_files_are_sorted_by_review_no(spark, like_a_cluster, tmp_path):
    result = dedup.duplicate_review(
        spark,
        save(tmp_path, "index_az", samples.random_index_records(500)),
        str(tmp_path),
    )
    expected = run_sql(
        tmp_path, deduplication_sql.DUPLICATE_REVIEW + " ORDER BY review_no"
    )
    assert len(current_files(spark, tmp_path / "duplicate_review", "csv")) > 1
    output_rows = read_csv_output(spark, tmp_path / "duplicate_review")
    assert [int(row["seq"]) for row in output_rows] == [row["seq"] for row in expected]
    report = result.report
    assert report["duplicate_rows"] == len(expected)
    assert (
        report["total_rows"] - report["unique_licenses"]
        == report["duplicate_rows"] - report["duplicate_groups"]
    )


@pytest.mark.parametrize("broadcast_threshold", ["4KB", "-1"])
def test_review_shuffles_once_and_splits_skewed_license_across_files(
    spark, like_a_cluster, tmp_path, broadcast_threshold
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    licenses = (
        ["M5"] * 12_000
        + [f"M{number % 900}" for number in range(1500)]
        + [None, "", " ", "é", "é", "É"]
    )
    rows = [
        {"seq": seq * 7919 % 20_011, "license": license_id}
        for seq, license_id in enumerate(licenses)
    ]
    rows += [rows[0], rows[-1], {"license": "M5"}, {"license": "M6"}]
    n_shuffled = count_shuffled_rows(
        lambda: dedup.duplicate_review(
            spark, save(tmp_path, "index_az", rows), str(tmp_path)
        )
    )

    sorted_keys = sorted((row["license"] or "", row.get("seq", -1)) for row in rows)
    group_sizes = Counter(license_id for license_id, _ in sorted_keys)
    duplicates = [
        (license_id, seq)
        for license_id, seq in sorted_keys
        if group_sizes[license_id] > 1
    ]
    output_rows = read_csv_output(spark, tmp_path / "duplicate_review")
    assert [
        (row["license"], int(row["seq"] or -1)) for row in output_rows
    ] == duplicates
    assert [int(row["group_size"]) for row in output_rows] == [
        group_sizes[license_id] for license_id, _ in duplicates
    ]
    assert [int(row["review_no"]) for row in output_rows] == list(
        range(len(duplicates))
    )
    assert list(output_rows[0]) == [*INDEX_AZ.names, "group_size", "review_no"]
    files = current_files(spark, tmp_path / "duplicate_review", "csv")
    assert max(file.read_bytes().count(b"\n") for file in files) < len(rows) / 4
    if broadcast_threshold != "-1":
        assert n_shuffled < 1.1 * len(rows)


def test_no_review_file_without_duplicates(spark, tmp_path):
    def run_review(*licenses):
        rows = [
            {"seq": seq, "license": license_id}
            for seq, license_id in enumerate(licenses)
        ]
        dedup.duplicate_review(
            spark, save(tmp_path, "index_az", rows, "".join(licenses)), str(tmp_path)
        )
        return current_files(spark, tmp_path / "duplicate_review", "csv")

    assert not run_review("a", "A")
    assert run_review("a", "a")
    assert not run_review("a", "b")
    assert not run_review()


def test_every_row_is_accepted_or_quarantined(spark, small_dir, tmp_path):
    source_path = f"{small_dir}/index_az.parquet"
    quarantine_df = dedup.validate_index(spark, source_path, str(tmp_path)).table
    combined_df = (
        Store(spark, f"{tmp_path}/accepted")
        .read()
        .unionByName(quarantine_df.drop("reasons"))
    )
    assert sorted(combined_df.collect()) == sorted(
        spark.read.parquet(source_path).collect()
    )
