"""Tests for detail enrichment and the full pipeline against the reference models, including restarts and failures."""

import codecs
import json
from operator import itemgetter

import pytest

from rollbook import DEFAULT_SITE, Site
from rollbook.jobs import dedup, details, index, registry
from rollbook.plans import details as queries
from rollbook.plans import details_sql
from tests import crawl_model, page_model, samples
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    current_files,
    load,
    read_csv_output,
    rows_of,
    run_sql,
    save,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("crowded")
    worklist = [
        {"row_index": i, "registration_no": f" M{i % 55:05d}A" if i % 4 else None}
        for i in range(90)
    ]
    done_keys = [
        {"record_key": "LIC::M00001A", "outcome": outcome}
        for outcome in ("failed", "success", "success")
    ]
    save(input_dir, "detail_worklist", worklist)
    save(input_dir, "done_keys", [*done_keys, {"record_key": "ROW::4"}])
    save(input_dir, "detail_captures", samples.random_detail_captures(400))
    save(input_dir, "listing_captures", samples.random_listing_captures(300))
    return str(input_dir)


@pytest.fixture(params=["data_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def expected_details(input_dir):
    captures_by_key = crawl_model.successful_captures_by_key(
        load(input_dir, "detail_captures")
    )
    worklist = {row["row_index"]: row for row in load(input_dir, "detail_worklist")}
    requests = {
        row["row_index"]: row for row in run_sql(input_dir, details_sql.LOOKUP_REQUESTS)
    }
    return [
        {
            name: "" if value is None else value
            for name, value in worklist[record["row_index"]].items()
        }
        | {"run_month": capture["run_month"], "scrape_status": "success"}
        | {"detail_post_url": "https://registry.example/detail"}
        | requests[record["row_index"]]
        | page_model.profile(capture)
        for record in run_sql(input_dir, details_sql.PENDING_RECORDS)
        if (capture := captures_by_key.get(record["record_key"]))
    ]


def expected_registry(input_dir, scratch_dir):
    """Return the expected output rows and the number of unique licenses in the index."""
    records = crawl_model.extract_repair_records(load(input_dir, "listing_captures"))
    latest_first = sorted(
        records, key=itemgetter(*index.CRAWL_ORDER, "pos"), reverse=True
    )
    earliest_by_key = {f"LIC::{record['license']}": record for record in latest_first}
    captures_by_key = crawl_model.successful_captures_by_key(
        load(input_dir, "detail_captures")
    )
    save(
        scratch_dir,
        "detail_records",
        [
            earliest_by_key[key] | page_model.profile(captures_by_key[key])
            for key in earliest_by_key.keys() & captures_by_key
        ],
    )
    mapped_rows = run_sql(
        scratch_dir,
        f"SELECT * EXCLUDE (record_id) FROM ({details_sql.MAPPED_PROFILES})",
    )
    return mapped_rows, len(earliest_by_key)


def test_detail_records(spark, folder):
    assert_same_rows(
        queries.enrich_with_details(spark, folder), expected_details(folder)
    )


def test_end_to_end_pipeline(spark, folder, tmp_path):
    assert_same_rows(
        queries.build_registry(spark, folder), expected_registry(folder, tmp_path)[0]
    )


@pytest.mark.parametrize("table", ["outcomes", "details_csv", "done_keys"])
def test_each_key_is_processed_exactly_once_across_failures(
    spark, crowded_dir, tmp_path, failing_write, table
):
    def run_job(captures_path):
        args = (
            f"{crowded_dir}/detail_worklist.parquet",
            captures_path,
            str(output_dir),
            f"{crowded_dir}/done_keys.parquet",
        )
        return details.enrich_with_details(spark, *args)

    output_dir = tmp_path / "out"
    all_captures_path = f"{crowded_dir}/detail_captures.parquet"
    first_batch = [
        capture
        for capture in load(crowded_dir, "detail_captures")
        if "2" in capture["record_key"]
    ]
    with failing_write(f"/{table}/"):
        run_job(save(tmp_path, "detail_captures", first_batch))
    result = run_job(all_captures_path)
    expected = expected_details(crowded_dir)
    assert_same_rows(result.table, expected)

    lines = [
        line
        for file in current_files(spark, output_dir / "details_jsonl", "json")
        for line in file.open("rb")
    ]
    assert_same_rows(list(map(json.loads, lines)), expected)
    csv_rows = read_csv_output(spark, output_dir / "details_csv")
    assert_same_rows(
        csv_rows, [row | {"row_index": str(row["row_index"])} for row in expected]
    )
    assert list(csv_rows[0]) == sorted(csv_rows[0])
    dead_letters = [
        row | {"row_index": int(row["row_index"])}
        for row in read_csv_output(spark, output_dir / "dead_letters")
    ]
    assert_same_rows(dead_letters, run_sql(crowded_dir, details_sql.DEAD_LETTERS))

    [progress] = run_sql(crowded_dir, details_sql.PROGRESS)
    get_totals = itemgetter("total_processed", "total_success", "total_failed")
    assert get_totals(result.report) == get_totals(progress)
    assert (
        details.DetailOutput(spark, str(output_dir)).done_keys.read().count()
        == progress["total_processed"]
    )

    mtimes_before = get_file_mtimes(output_dir)
    assert run_job(all_captures_path).report["processed_this_run"] == 0
    assert get_file_mtimes(output_dir) == mtimes_before


def test_pipeline_resumes_and_accounts_for_every_license(
    spark, crowded_dir, tmp_path, failing_write
):
    input_paths = (
        f"{crowded_dir}/{kind}_captures.parquet" for kind in ("listing", "detail")
    )
    args = (spark, *input_paths, f"{tmp_path}/out")
    output_dir = tmp_path / "out"
    with failing_write("/dead_letters/"):
        registry.build_registry(*args)
    report = registry.build_registry(*args).report

    expected, n_unique = expected_registry(crowded_dir, tmp_path)
    assert_same_rows(read_csv_output(spark, output_dir / "mapped_profiles"), expected)
    assert all(
        file.read_bytes().startswith(codecs.BOM_UTF8)
        for file in current_files(spark, output_dir / "mapped_profiles", "csv")
    )
    assert report["Raw Index"] == len(
        read_csv_output(spark, output_dir / "index/raw_index")
    )
    assert (
        report["After Dedup"]
        == n_unique
        == len(read_csv_output(spark, output_dir / "unique_licenses"))
    )
    assert report["dead_letters"] == len(
        read_csv_output(spark, output_dir / "details/dead_letters")
    )
    assert n_unique == len(expected) + report["dead_letters"] + report["still_pending"]


def test_jobs_can_be_chained_via_csv_outputs(spark, crowded_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    index.index_with_repair(
        spark, f"{crowded_dir}/listing_captures.parquet", output_dir
    )
    dedup.dedup_keep_first(spark, f"{output_dir}/raw_index", output_dir)
    details.enrich_with_details(
        spark,
        f"{output_dir}/unique_licenses",
        f"{crowded_dir}/detail_captures.parquet",
        output_dir,
    )
    result = details.map_profile_columns(spark, f"{output_dir}/details_csv", output_dir)
    assert_same_rows(result.table, expected_registry(crowded_dir, tmp_path)[0])


def test_handles_worklist_column_name_collisions(spark, crowded_dir, tmp_path):
    (tmp_path / "worklist.csv").write_text(
        "REGNO,error,Tel,a.b\nM00000A,mine,mine,dotted\n"
    )
    captures_path = f"{crowded_dir}/detail_captures.parquet"
    [row] = rows_of(
        details.enrich_with_details(
            spark, f"{tmp_path}/worklist.csv", captures_path, str(tmp_path)
        ).table
    )
    assert (row["post_regNo"], row["row_index"], row["error"], row["a.b"]) == (
        "M00000A",
        0,
        "mine",
        "dotted",
    )
    assert row["tel"] != "mine" and "Tel" not in row


def test_missing_worklist_or_license_column_raises_descriptive_error(
    spark, crowded_dir, tmp_path
):
    args = (
        spark,
        f"{tmp_path}/worklist.csv",
        f"{crowded_dir}/detail_captures.parquet",
        str(tmp_path),
    )
    with pytest.raises(FileNotFoundError, match="worklist.csv"):
        details.enrich_with_details(*args)
    (tmp_path / "worklist.csv").write_text("name\nALPHA\n")
    with pytest.raises(ValueError, match="No license column"):
        details.enrich_with_details(*args)


def test_retry_marks_recovered_keys_as_successful(spark, tmp_path):
    outcomes = {"a": "failed", "b": "failed", "c": "failed", "d": "success", "e": None}
    done_keys_path = save(
        tmp_path,
        "done_keys",
        [{"record_key": key, "outcome": outcome} for key, outcome in outcomes.items()],
    )
    attempts = [
        {"record_key": key, "attempt": 1, "http_status": status}
        for key, status in zip("abde", [200, 503, 503, 200])
    ]
    result = details.retry_dead_letters(
        spark,
        done_keys_path,
        save(tmp_path, "detail_captures", attempts),
        str(tmp_path),
    )
    assert result.report == {"recovered": 1, "failed": 1, "waiting": 1}
    updated_rows = rows_of(details.DetailOutput(spark, str(tmp_path)).done_keys.read())
    assert {row["record_key"]: row["outcome"] for row in updated_rows} == outcomes | {
        "a": "success"
    }


def test_custom_label_adds_output_column(spark, tmp_path):
    site = Site(labels={**DEFAULT_SITE.labels, "Languages": "languages"})
    capture = {
        "capture_id": 1,
        "record_key": "LIC::M1A",
        "attempt": 1,
        "http_status": 200,
    }
    captures_path = save(
        tmp_path, "detail_captures", [capture | {"html": "<dt>Languages<dd>Malay"}]
    )
    worklist_path = save(
        tmp_path, "detail_worklist", [{"row_index": 0, "registration_no": "M1A"}]
    )
    [row] = rows_of(
        details.enrich_with_details(
            spark, worklist_path, captures_path, str(tmp_path), site=site
        ).table
    )
    assert row["languages"] == "Malay"
