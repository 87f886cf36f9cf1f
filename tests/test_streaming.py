"""Check that streams match batch results despite out-of-order input, a failed write and a replayed micro-batch."""

from itertools import pairwise

import pytest

from rollbook.plans import details_sql
from rollbook.plans.shared_sql import FETCH_HISTORY
from rollbook.schemas import TABLES
from rollbook.sources.store import Store
from rollbook.streaming import changes, health, index, licenses, profiles
from rollbook.streaming.batches import read_file_stream
from tests import crawl_model, page_model, samples
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    at,
    create_df,
    read_csv_output,
    run_sql,
    save,
)


@pytest.fixture
def replay(spark, tmp_path, failing_write):
    """Stream four files, failing the second micro-batch's write to ``output_table`` and replaying the last batch."""

    def run_scenario(job, input_table, rows, output_table, **options):
        def run_stream():
            stream = read_file_stream(
                spark, f"{tmp_path}/arrivals", TABLES[input_table], files_per_batch=1
            )
            return job(stream, str(out_dir), **options)

        def write_input_files(*parts):
            for part in parts:
                save(tmp_path / "arrivals", input_table, rows[part::4], f"part{part}")

        out_dir = tmp_path / "out"
        write_input_files(0, 1)
        with failing_write(f"/{output_table}/000001"):
            run_stream()
        write_input_files(2, 3)
        run_stream()

        # Delete the last batch's commit file so that Spark treats the batch as incomplete and replays it.
        mtimes_before = get_file_mtimes(out_dir / output_table)
        for commit_file in (out_dir / "checkpoint/commits").glob("*3*"):
            commit_file.unlink()
        result = run_stream()
        assert (out_dir / "checkpoint/commits/3").exists() and get_file_mtimes(
            out_dir / output_table
        ) == mtimes_before
        # The RocksDB state store writes .changelog files; the default on-heap store would write .delta files.
        state_suffixes = {
            file.suffix for file in (out_dir / "checkpoint/state").rglob("*")
        }
        assert ".delta" not in state_suffixes and (
            ".changelog" in state_suffixes or not state_suffixes
        )
        return result

    return run_scenario


def test_index_snapshot(spark, tmp_path, replay):
    captures = samples.random_listing_captures(400, seed=1)
    stored_rows = [
        {"run_month": "2026-02", "license": f"M{number:05d}A", "name": "OLD"}
        for number in range(0, 70, 2)
    ]
    stored_rows = [
        dict.fromkeys(TABLES["stored_snapshot"].names) | row for row in stored_rows
    ]
    path = save(tmp_path, "stored_snapshot", stored_rows)
    snapshot = replay(
        index.stream_index_snapshot,
        "listing_captures",
        captures,
        "snapshot",
        stored_snapshot=path,
    )

    records = crawl_model.extract_repair_records(captures)
    tables = index.IndexTables(
        spark, f"{tmp_path}/out", create_df(spark, "stored_snapshot", stored_rows)
    )
    assert_same_rows(snapshot, crawl_model.snapshot(stored_rows, records))
    assert_same_rows(tables.raw_index.read(), records)
    assert_same_rows(tables.page_log(), crawl_model.build_quality_log(captures))


def test_crawl_exports(spark, tmp_path, replay):
    captures = samples.random_listing_captures(400, seed=2)
    result = replay(
        index.stream_crawl_exports, "listing_captures", captures, "page_log"
    )
    expected_exports = {
        "page_log": crawl_model.build_quality_log(captures),
        "raw_index": crawl_model.extract_repair_records(captures),
    }
    for name, rows in expected_exports.items():
        exported = read_csv_output(spark, tmp_path / "out" / name)
        assert_same_rows(
            exported,
            [{column: str(row[column]) for column in exported[0]} for row in rows],
        )
        defaults = dict.fromkeys(result.columns) | {"export_name": name}
        export_df = result.filter(result.export_name == name)
        assert_same_rows(
            export_df,
            [defaults | crawl_model.select_fields(row, *exported[0]) for row in rows],
        )


def test_superseded_page_records_are_removed_from_snapshot(spark, tmp_path):
    search_fields = {
        "run_id": 1,
        "crawl_mode": "repair",
        "run_month": "2026-01",
        "query_letter": "A",
    }
    base_capture = search_fields | {
        "attempt": 1,
        "captured_at": at(0),
        "http_status": 200,
    }
    batches = [
        [
            (5, 1, samples.make_listing_page([1], last_page=2)),
            (6, 2, samples.make_listing_page([2])),
        ],
        [(4, 1, samples.make_listing_page([3]))],
    ]
    licenses_by_batch = []
    for batch_id, batch in enumerate(batches):
        rows = [
            base_capture | dict(zip(["capture_id", "page", "html"], capture))
            for capture in batch
        ]
        save(tmp_path / "in", "listing_captures", rows, f"part{batch_id}")
        snapshot = index.stream_index_snapshot(
            read_file_stream(spark, f"{tmp_path}/in", TABLES["listing_captures"]),
            str(tmp_path),
        )
        licenses_by_batch.append(sorted(row.license for row in snapshot.collect()))
    assert licenses_by_batch == [["M00001A", "M00002A"], ["M00003A"]]


def test_profiles_once(spark, tmp_path, replay):
    captures = samples.random_detail_captures(400, seed=1)
    done_keys_path = save(tmp_path, "done_keys", [{"record_key": "ROW::1"}] * 2)
    outcomes = replay(
        profiles.stream_profiles_once,
        "detail_captures",
        captures,
        "dead_letters",
        done_keys=done_keys_path,
    )

    save(tmp_path, "detail_captures", captures)
    statement = (
        f"SELECT * EXCLUDE (attempt, n_captures) FROM ({details_sql.REQUEST_OUTCOMES})"
    )
    successful_captures = crawl_model.successful_captures_by_key(captures)
    empty_profile = dict.fromkeys(page_model.profile(captures[0]), "")
    expected = [
        row
        | (
            page_model.profile(successful_captures[row["record_key"]])
            if row["succeeded"]
            else empty_profile
        )
        for row in run_sql(tmp_path, statement)
        if row["record_key"] != "ROW::1"
    ]
    assert_same_rows(outcomes, expected)
    n_success = sum(row["succeeded"] for row in expected)
    assert Store(spark, f"{tmp_path}/out/counters").read().collect() == [
        (len(expected), n_success, len(expected) - n_success)
    ]


def test_new_licenses(replay):
    sightings = samples.random_index_records(300)
    expected = {}
    for row in sorted(sightings, key=lambda row: (row["seen_at"], row["seq"])):
        cleaned = {
            name: page_model.clean(row[name])
            for name in ("license", "run_month", "name", "query_letter")
        }
        entry = expected.setdefault(
            cleaned["license"],
            cleaned | {"seq": row["seq"], "first_seen": row["seen_at"]},
        )
        entry |= {
            "last_seen": row["seen_at"],
            "n_sightings": entry.get("n_sightings", 0) + 1,
        }
    del expected[""]
    assert_same_rows(
        replay(licenses.stream_new_licenses, "index_az", sightings, "licenses"),
        list(expected.values()),
    )


def test_failure_rates(replay):
    # The timestamps cover the hour skipped by the spring DST transition in the session time zone.
    captures = [
        row | {"captured_at": row["captured_at"].replace(month=3, day=8)}
        for row in samples.random_detail_captures(300)
    ]
    expected = []
    for hour_start in {
        capture["captured_at"].replace(minute=0) for capture in captures
    }:
        hour_captures = [
            capture
            for capture in crawl_model.distinct(captures)
            if capture["captured_at"].hour == hour_start.hour
        ]
        ok_captures = [
            capture for capture in hour_captures if capture["http_status"] == 200
        ]
        expected.append(
            {
                "hour_start": hour_start,
                "n_requests": len(hour_captures),
                "n_retries": sum(capture["attempt"] > 1 for capture in hour_captures),
                "n_no_response": sum(
                    capture["http_status"] is None for capture in hour_captures
                ),
                "n_failed": len(hour_captures) - len(ok_captures),
                "n_error_pages": sum(
                    page_model.profile(capture)["page_error_flag"] == "Y"
                    for capture in ok_captures
                ),
                "failure_rate": 1 - len(ok_captures) / len(hour_captures),
            }
        )
    assert_same_rows(
        replay(
            health.stream_failure_rates, "detail_captures", captures, "failure_rates"
        ),
        expected,
    )


def test_crawl_sessions(replay):
    captures = samples.random_listing_captures(300)
    expected = []
    sorted_captures = sorted(
        crawl_model.distinct(captures),
        key=lambda capture: (capture["run_id"], capture["captured_at"]),
    )
    for previous, capture in pairwise([{"run_id": None}, *sorted_captures]):
        captured_at = capture["captured_at"]
        if (
            capture["run_id"] != previous["run_id"]
            or (captured_at - previous["captured_at"]).total_seconds() > 300
        ):
            expected.append(
                {
                    "run_id": capture["run_id"],
                    "session_start": captured_at,
                    "n_captures": 0,
                    "n_errors": 0,
                }
            )
        expected[-1]["session_end"] = captured_at
        expected[-1]["n_captures"] += 1
        expected[-1]["n_errors"] += not crawl_model.is_answered(capture)
    assert_same_rows(
        replay(health.stream_crawl_sessions, "listing_captures", captures, "sessions"),
        expected,
    )


def expected_change_feed(tmp_path, records):
    save(tmp_path, "detail_records", records)
    return [
        crawl_model.select_fields(row, "record_id", "license", "previous_id")
        | {
            "change_type": "changed" if row["previous"] else "new",
            "changed_at": row["fetched_at"],
        }
        | {
            "n_changed": sum(
                new != old for new, old in zip(row["content"], row["previous"] or [])
            )
        }
        for row in run_sql(tmp_path, FETCH_HISTORY)
        if row["content"] != row["previous"]
    ]


def spread_across_months(records):
    return [
        row | {"fetched_at": row["fetched_at"].replace(month=1 + n % 11, day=1)}
        for n, row in enumerate(records)
    ]


def test_profile_changes(tmp_path, replay):
    records = samples.random_records(400)
    feed = replay(
        changes.stream_profile_changes, "detail_records", records, "change_feed"
    )
    assert_same_rows(feed, expected_change_feed(tmp_path, records))


def test_fetch_log_reads_only_partitions_around_late_records(
    spark, tmp_path, monkeypatch
):
    records = spread_across_months(
        row | {"license": "M00001A"} for row in samples.random_records(300)
    )
    tables = changes.ChangeTables(spark, f"{tmp_path}/out")
    partitions_read = []
    original_read = tables.fetches.read
    monkeypatch.setattr(
        tables.fetches,
        "read",
        lambda step, only: partitions_read.append(sorted(only))
        or original_read(step, only),
    )
    for step, months in enumerate([(1, 2, 3, 4), (7, 8, 9), (10, 11), (5, 6)]):
        batch = [row for row in records if row["fetched_at"].month in months]
        tables.apply(create_df(spark, "detail_records", batch), step)
    assert partitions_read == [[], [], [], ["2026-04", "2026-07"]]
    assert_same_rows(tables.feed.read(), expected_change_feed(tmp_path, records))
