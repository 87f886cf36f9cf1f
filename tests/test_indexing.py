"""Test the index jobs against the reference crawl model, including resumption, failure recovery and idempotency."""

from collections import Counter
from operator import itemgetter

import pytest

from rollbook.jobs import index, maintenance
from rollbook.operators import crawl
from rollbook.plans import indexing, indexing_sql
from rollbook.schemas import INDEX_COLUMNS, SNAPSHOT
from tests import crawl_model, page_model, samples
from tests.crawl_model import select_fields
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    at,
    create_df,
    load,
    read_csv_output,
    rows_of,
    run_sql,
    save,
)

STORED_SNAPSHOT_ROWS = [
    dict(zip(SNAPSHOT.names, row))
    for row in [
        ("2026-01", "M00001A", "OLD", None, at(10**6), at(10**7)),
        ("2026-01", "M00002A", None, None, None, None),
        ("2025-01", "M00003A", None, None, None, None),
    ]
]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("crowded")
    save(folder, "listing_captures", samples.random_listing_captures(900))
    save(folder, "stored_snapshot", STORED_SNAPSHOT_ROWS)
    return str(folder)


@pytest.fixture(params=["data_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def captures(folder):
    return load(folder, "listing_captures")


def test_extract_page_counts(spark, folder, captures):
    assert_same_rows(
        indexing.extract_page_counts(spark, folder),
        list(crawl_model.group_by_search(captures).values()),
    )


def test_page_quality_log(spark, folder, captures):
    assert_same_rows(
        indexing.page_quality_log(spark, folder),
        crawl_model.build_quality_log(captures),
    )


def test_resolve_page_attempts(spark, folder, captures):
    captures_by_id = {capture["capture_id"]: capture for capture in captures}
    expected = [
        select_fields(selected, *index.CRAWL_ORDER, "capture_id", "captured_at")
        | {"status": row["status"], "parsed_licenses": row["indexed_count"]}
        | {"detail_links": len(page_model.find_detail_anchors(selected["html"]))}
        for row in crawl_model.build_quality_log(captures)
        if (selected := captures_by_id.get(row["capture_id"]))
    ]
    assert_same_rows(indexing.resolve_page_attempts(spark, folder), expected)


def test_index_one_letter(spark, folder, captures):
    updates = crawl_model.records(
        crawl_model.first_accepted_captures(captures, "letter_a"),
        page_model.by_position,
    )
    expected = crawl_model.snapshot(load(folder, "stored_snapshot"), updates)
    assert_same_rows(indexing.index_one_letter(spark, folder), expected)


def test_monthly_update(spark, folder, captures):
    accepted = crawl_model.first_accepted_captures(
        captures,
        "monthly",
        lambda c: any(page_model.detect_result_markers(c["html"]).values()),
    )
    expected = crawl_model.snapshot(
        load(folder, "stored_snapshot"),
        crawl_model.records(accepted, page_model.by_block),
    )
    assert_same_rows(indexing.monthly_update(spark, folder), expected)


def test_index_all_letters(spark, folder, captures):
    columns = "capture_id", "pos", "run_id", "page", *INDEX_COLUMNS
    expected = [
        select_fields(record, *columns)
        for record in crawl_model.extract_az_records(captures)
    ]
    assert_same_rows(indexing.index_all_letters(spark, folder), expected)


def test_index_with_repair(spark, folder, captures):
    assert_same_rows(
        indexing.index_with_repair(spark, folder), crawl_model.routes(captures)
    )


def test_repair_coverage_comparison(spark, folder, captures):
    get_key = itemgetter("run_month", "query_letter", "license")
    plain = set(map(get_key, crawl_model.extract_az_records(captures)))
    repair = set(map(get_key, crawl_model.extract_repair_records(captures)))
    plain_month_licenses = {key[::2] for key in plain}
    groups = {
        "n_both": plain & repair,
        "n_plain_only": plain - repair,
        "n_repair_only": repair - plain,
    }
    groups["n_recovered"] = {
        key for key in repair if key[::2] not in plain_month_licenses
    }
    counts = {name: Counter(key[:2] for key in group) for name, group in groups.items()}
    expected = [
        {"run_month": month, "query_letter": letter}
        | {name: count[month, letter] for name, count in counts.items()}
        for month, letter in {key[:2] for key in plain | repair}
    ]
    assert_same_rows(indexing.repair_gain(spark, folder), expected)


def assert_az_output_complete(spark, output, captures):
    records = crawl_model.extract_az_records(captures)
    assert_same_rows(
        read_csv_output(spark, f"{output}/raw_index"),
        [select_fields(row, *INDEX_COLUMNS) for row in records],
    )
    snapshot = index.IndexOutput(spark, output, crawl.ALL_LETTERS_CRAWL).snapshot
    assert_same_rows(
        snapshot.read(), crawl_model.snapshot(STORED_SNAPSHOT_ROWS, records)
    )


def test_resumed_run_matches_uninterrupted_run(
    spark, like_a_cluster, crowded_dir, tmp_path
):
    output = str(tmp_path)
    captures = load(crowded_dir, "listing_captures")
    job_args = (
        spark,
        f"{crowded_dir}/listing_captures.parquet",
        output,
        f"{crowded_dir}/stored_snapshot.parquet",
    )

    partial_result = index.index_all_letters(*job_args, stop_at="B:2")
    cursors = index.IndexOutput(spark, output, crawl.ALL_LETTERS_CRAWL).cursors
    assert_same_rows(
        cursors.read(),
        [{"run_id": run_id, "letter": "B", "page": 2} for run_id in (1, 2)],
    )

    assert (
        index.index_all_letters(*job_args).report["pages"]
        > partial_result.report["pages"]
    )
    assert_az_output_complete(spark, output, captures)

    mtimes_before = get_file_mtimes(output)
    index.index_all_letters(*job_args)
    assert get_file_mtimes(output) == mtimes_before


@pytest.mark.parametrize(
    "job", [index.index_one_letter, index.monthly_update, index.index_with_repair]
)
def test_rerun_writes_no_files(spark, crowded_dir, tmp_path, job):
    job_args = spark, f"{crowded_dir}/listing_captures.parquet", str(tmp_path)
    report = job(*job_args).report
    mtimes_before = get_file_mtimes(tmp_path)
    assert job(*job_args).report == report
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_late_pages_behind_the_cursor_are_indexed(spark, crowded_dir, tmp_path):
    output = f"{tmp_path}/out"
    captures = load(crowded_dir, "listing_captures")
    on_time = [
        capture
        for capture in captures
        if (capture["query_letter"], capture["page"]) not in [("A", 1), ("B", 2)]
    ]
    for path in (
        save(tmp_path, "listing_captures", on_time),
        f"{crowded_dir}/listing_captures.parquet",
    ):
        index.index_all_letters(
            spark, path, output, f"{crowded_dir}/stored_snapshot.parquet"
        )
    assert_az_output_complete(spark, output, captures)


@pytest.mark.parametrize("table", ["visits", "snapshot", "cursors"])
def test_rerun_recovers_from_failed_write(
    spark, crowded_dir, tmp_path, failing_write, table
):
    output = str(tmp_path)
    captures = load(crowded_dir, "listing_captures")
    job_args = spark, f"{crowded_dir}/listing_captures.parquet", output
    with failing_write(f"/{table}/"):
        index.index_with_repair(*job_args, stop_at="B:3")
    report = index.index_with_repair(*job_args).report

    log = crawl_model.build_quality_log(captures)
    expected_csv_rows = [
        {name: "" if value is None else str(value) for name, value in row.items()}
        for row in log
    ]
    assert_same_rows(read_csv_output(spark, tmp_path / "page_log"), expected_csv_rows)
    assert_same_rows(
        index.IndexOutput(spark, output, crawl.REPAIR_CRAWL).snapshot.read(),
        crawl_model.routes(captures),
    )
    assert (
        len(read_csv_output(spark, tmp_path / "link_coverage"))
        == report["pages"]
        == len(log)
    )
    assert len(read_csv_output(spark, tmp_path / "raw_index")) == sum(
        row["indexed_count"] for row in log
    )


def test_job_can_be_seeded_with_snapshot_from_another_job(spark, crowded_dir, tmp_path):
    path = f"{crowded_dir}/listing_captures.parquet"
    captures = load(crowded_dir, "listing_captures")
    index.index_one_letter(spark, path, f"{tmp_path}/a")
    index.index_all_letters(
        spark, path, f"{tmp_path}/az", stored_snapshot=f"{tmp_path}/a/snapshot"
    )

    seed_rows = crawl_model.records(
        crawl_model.first_accepted_captures(captures, "letter_a"),
        page_model.by_position,
    )
    expected = crawl_model.snapshot(
        crawl_model.snapshot([], seed_rows), crawl_model.extract_az_records(captures)
    )
    assert_same_rows(
        index.IndexOutput(
            spark, f"{tmp_path}/az", crawl.ALL_LETTERS_CRAWL
        ).snapshot.read(),
        expected,
    )
    sorted_rows = sorted(seed_rows, key=itemgetter(*index.CRAWL_ORDER, "pos"))
    assert read_csv_output(spark, tmp_path / "a/raw_index") == [
        select_fields(row, *INDEX_COLUMNS[:4]) for row in sorted_rows
    ]


def test_batched_and_replayed_upserts_match_single_upsert(spark, tmp_path):
    index_rows = sorted(
        samples.random_index_records(300), key=itemgetter("seen_at", "seq")
    )
    full_feed = save(tmp_path, "index_az", index_rows)
    seed_path = save(tmp_path, "stored_snapshot", STORED_SNAPSHOT_ROWS)
    first_batch, second_batch = (
        save(tmp_path, "index_az", part, f"part{len(part)}")
        for part in (index_rows[:100], index_rows[100:])
    )
    for feed in (first_batch, second_batch, full_feed):
        snapshot_df = maintenance.upsert_snapshot(
            spark, feed, str(tmp_path), seed_path
        ).table
        routes_df = maintenance.upsert_sightings(spark, feed, str(tmp_path)).table
        if feed != first_batch:
            assert_same_rows(
                snapshot_df, run_sql(tmp_path, indexing_sql.MERGED_SNAPSHOT)
            )
            assert_same_rows(routes_df, run_sql(tmp_path, indexing_sql.MERGED_ROUTES))


def test_invalid_cursor_falls_back_to_first_page(spark):
    # Synthetic state files, deliberately malformed.
    invalid_pages = [
        "0",
        "-1",
        '"4"',
        "4.5",
        "4.0",
        "true",
        "null",
        "2147483648",
        "[4]",
    ]
    invalid = [f'{{"letter": "S", "page": {page}}}' for page in invalid_pages]
    invalid += [
        f'{{"letter": {letter}, "page": 4}}'
        for letter in ['"s"', '"SS"', '"S\\n"', '["S"]', "null"]
    ]
    valid = '{"letter": "S", "page": 4}'
    invalid += [
        None,
        "",
        valid[:-1],
        f"[{valid}]",
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid}]",
        valid.replace('"', "'"),
    ]
    states = [valid, ' {"more": [1], "page": 4,\n"letter": "\\u0053"}\n', *invalid]
    runs_df = create_df(
        spark,
        "crawl_runs",
        [
            {"run_id": run_id, "state_json": state}
            for run_id, state in enumerate(states)
        ],
    )
    cursors = [
        (row["letter"], row["page"])
        for row in rows_of(crawl.parse_saved_cursors(runs_df).orderBy("run_id"))
    ]
    assert cursors == [("S", 4)] * 2 + [("A", 1)] * len(invalid)


def test_pending_pages(spark, tmp_path):
    cursors = {
        1: ("az", "X", 3),
        2: ("repair", "Z", 3),
        3: ("monthly", "Z", 1),
        4: ("az", "Z", 7),
        5: ("az", "Z", 2),
    }
    runs = [
        {
            "run_id": run_id,
            "crawl_mode": mode,
            "state_json": f'{{"letter": "{letter}", "page": {page}}}',
        }
        for run_id, (mode, letter, page) in cursors.items()
    ]
    log_rows = [(1, "X", 3), (1, "Z", 2), (2, "Z", 2), (4, "Z", 120_000)]
    capture = {
        "capture_id": 1,
        "run_id": 1,
        "query_letter": "X",
        "page": 1,
        "http_status": 200,
    }
    save(tmp_path, "crawl_runs", runs)
    save(
        tmp_path,
        "page_log",
        [
            dict(zip(["run_id", "query_letter", "expected_total_pages"], row))
            for row in log_rows
        ],
    )
    save(
        tmp_path,
        "listing_captures",
        [capture | {"html": samples.make_listing_page([], last_page=4)}],
    )

    expected = [
        (1, "X", 3, 4),
        (1, "X", 4, 4),
        (1, "Y", 1, None),
        (1, "Z", 1, 2),
        (1, "Z", 2, 2),
    ]
    expected += [(4, "Z", page, 120_000) for page in range(7, 120_001)]
    assert (
        sorted(
            tuple(row.values())
            for row in rows_of(indexing.pending_pages(spark, str(tmp_path)))
        )
        == expected
    )
