"""Test ingestion of stored responses, profile refresh, and search completeness against the site's reported totals."""

import gzip
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook import cli
from rollbook.jobs import ingest, maintenance
from rollbook.operators.history import CONTENT_COLUMNS
from rollbook.plans import history_sql, indexing
from rollbook.schemas import TABLES
from rollbook.sources.store import read_output
from tests import crawl_model, page_model, samples
from tests.support import assert_same_rows, load, rows_of, run_sql, save


def test_load_responses_is_idempotent_and_quarantines_malformed_lines(
    spark, tmp_path, capsys
):
    captures_by_kind = {
        "listing": samples.random_listing_captures(30),
        "detail": samples.random_detail_captures(30),
    }
    # These lines are deliberately malformed.
    malformed_lines = ['{"capture_id": 1, "run_m', "{}", "[1]"]
    for kind, rows in captures_by_kind.items():
        (tmp_path / kind).mkdir()
        lines = [json.dumps(row, default=lambda ts: ts.isoformat()) for row in rows]
        (tmp_path / kind / "part.jsonl").write_text(
            "\n".join([*lines, "", *malformed_lines])
        )
    input_args = [
        "--listing-responses",
        f"{tmp_path}/listing",
        "--detail-responses",
        f"{tmp_path}/detail",
    ]
    for _ in range(2):
        cli.main(["load-responses", *input_args, "--output", f"{tmp_path}/out"])
        assert json.loads(capsys.readouterr().out) == {"unreadable_lines": 6}
    for kind, rows in captures_by_kind.items():
        null_row = dict.fromkeys(TABLES[f"{kind}_captures"].names)
        assert_same_rows(
            read_output(spark, f"{tmp_path}/out/{kind}_captures"),
            [null_row | row for row in rows],
        )
        quarantined_df = read_output(spark, f"{tmp_path}/out/unreadable_{kind}_lines")
        assert [row["line"] for row in rows_of(quarantined_df)] == malformed_lines
    with pytest.raises(FileNotFoundError, match="absent"):
        ingest.ingest_stored_responses(
            spark, f"{tmp_path}/listing", f"{tmp_path}/absent", f"{tmp_path}/out"
        )


def test_gzip_responses_load_into_zstd_scratch_and_output_tables(spark, tmp_path):
    rows = samples.random_detail_captures(30)
    folder = tmp_path / "responses"
    folder.mkdir()
    lines = "".join(
        json.dumps(row, default=lambda ts: ts.isoformat()) + "\n" for row in rows
    )
    (folder / "part.jsonl.gz").write_bytes(gzip.compress(lines.encode()))
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing = {*scratch_dir.rglob("*.parquet")}
    ingest._load_captures(
        spark, str(folder), f"{tmp_path}/out", "detail", TABLES["detail_captures"]
    )

    null_row = dict.fromkeys(TABLES["detail_captures"].names)
    assert_same_rows(
        read_output(spark, f"{tmp_path}/out/detail_captures"),
        [null_row | row for row in rows],
    )
    for files in (
        {*scratch_dir.rglob("*.parquet")} - existing,
        (tmp_path / "out/detail_captures").rglob("*.parquet"),
    ):
        assert {
            pq.read_metadata(file).row_group(0).column(0).compression for file in files
        } == {"ZSTD"}


def test_profile_refresh(spark, data_dir, tmp_path):
    stored_profiles = run_sql(
        data_dir,
        f"SELECT * EXCLUDE (profile_hash) FROM ({history_sql.CURRENT_PROFILES})",
    )
    expected = {
        row["license"]: row | {"outcome": "not_refreshed"} for row in stored_profiles
    }
    for key, capture in crawl_model.successful_captures_by_key(
        load(data_dir, "detail_captures")
    ).items():
        page = {
            name: page_model.clean(value)
            for name, value in page_model.profile(capture).items()
        }
        license_id = page["detail_license"]
        captured_at = capture["captured_at"]
        existing = expected.get(license_id)
        if (
            page["page_error_flag"] == "Y"
            or key != f"LIC::{license_id}"
            or (existing and existing["last_seen"] >= captured_at)
        ):
            continue
        content = {
            column: (page | {"name": page["detail_name"]})[field]
            for field, column in CONTENT_COLUMNS.items()
        }
        outcome = (
            "new"
            if not existing
            else "unchanged" if content.items() <= existing.items() else "changed"
        )
        row = existing or {
            "license": license_id,
            "first_seen": captured_at,
            "map_url": "",
        }
        row |= content | {
            "detail_url": page["final_detail_url"],
            "last_seen": captured_at,
            "outcome": outcome,
        }
        expected[license_id] = (
            row if outcome == "unchanged" else row | {"last_changed": captured_at}
        )

    job_args = spark, f"{data_dir}/detail_captures.parquet", str(tmp_path)
    result = maintenance.refresh_profiles(
        *job_args, f"{data_dir}/detail_records.parquet"
    )
    assert_same_rows(result.table.drop("profile_hash"), list(expected.values()))
    assert result.report["refused_pages"] > 0 and result.report["updated_profiles"] > 0
    assert maintenance.refresh_profiles(*job_args).report["updated_profiles"] == 0
    assert_same_rows(
        read_output(spark, f"{tmp_path}/profiles"), result.table.drop("outcome")
    )


def test_rejected_pages_are_retained_across_runs(spark, tmp_path):
    for run_no, ids in enumerate([(1, 2), (2, 3)]):
        pages = [
            {
                "capture_id": n,
                "record_key": f"LIC::M{n}A",
                "attempt": 1,
                "http_status": 200,
            }
            for n in ids
        ]
        maintenance.refresh_profiles(
            spark,
            save(tmp_path, "detail_captures", pages, f"run{run_no}"),
            f"{tmp_path}/out",
        )
    assert sorted(
        row.capture_id
        for row in read_output(spark, f"{tmp_path}/out/refused_pages").collect()
    ) == [1, 2, 3]


def test_search_completeness(spark, data_dir):
    captures = load(data_dir, "listing_captures")
    keys = ("run_id", "run_month", "query_letter")
    expected = []
    html_by_id = {row["capture_id"]: row["html"] for row in captures}
    log = crawl_model.build_quality_log(captures)
    for search in crawl_model.group_by_search(captures).values():
        if search["crawl_mode"] == "repair":
            body = " ".join(
                page_model.lines(
                    html_by_id[search["capture_id"]], outside=("head", "title")
                )
            )
            banner = re.search(
                "Displaying [0-9]+ - [0-9]+ of ([0-9]{1,9}) records", body
            )
            counts = [
                row["indexed_count"]
                for row in log
                if all(row[key] == search[key] for key in keys)
            ]
            metrics = {
                "n_announced": banner and int(banner[1]),
                "n_indexed": sum(counts),
                "n_unvisited": search["total_pages"] - len(counts),
                "shortfall": banner and int(banner[1]) - sum(counts),
                "pager_too_low": banner and int(banner[1]) > 10 * search["total_pages"],
            }
            expected.append(
                crawl_model.select_fields(search, *keys, "total_pages") | metrics
            )
    assert_same_rows(indexing.search_completeness(spark, data_dir), expected)
