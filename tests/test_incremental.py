"""Test that incremental work scales with batch size, not history, and that late data matches a full recompute."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from rollbook.jobs import details, index, ingest, maintenance, registry
from rollbook.jobs.page_journal import PageJournal
from rollbook.operators import crawl, pruning, requests
from rollbook.runtime import empty_dataframe, write_scratch_table
from rollbook.schemas import SNAPSHOT
from rollbook.sources.formats import JSON_LINES
from rollbook.sources.store import read_output
from rollbook.streaming import changes, profiles
from rollbook.streaming.index import IndexTables
from tests import crawl_model, page_model, samples
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    at,
    create_df,
    read_csv_output,
    rows_of,
    count_scanned_rows,
    save,
)

LISTING_CAPTURES = samples.random_listing_captures(500, seed=4)
PROFILE_CAPTURES = samples.random_detail_captures(600, seed=4)


def make_run_batch(batch_id):
    """Build captures for a 40-page search with an incomplete page 2, plus a retry of the previous search's page 2."""
    rng = random.Random(batch_id)

    def make_capture(search, page, attempt):
        licenses = [
            0,
            *rng.sample(range(1, 3000), 3 if (page, attempt) == (2, 1) else 9),
        ]
        page_key = {
            "run_id": search // 20,
            "run_month": "2026-01",
            "query_letter": chr(65 + search % 20),
            "page": page,
        }
        request = {
            "capture_id": 1000 * search + 10 * page + attempt,
            "crawl_mode": "repair",
            "attempt": attempt,
        }
        response = {"captured_at": at(100 * batch_id + page), "http_status": 200}
        return (
            page_key
            | request
            | response
            | {"html": samples.make_listing_page(licenses, last_page=40)}
        )

    return [make_capture(batch_id, page, 1) for page in range(1, 41)] + [
        make_capture(batch_id - 1, 2, 2)
    ] * (batch_id > 0)


def test_rows_scanned_per_batch_stay_bounded_as_history_grows(spark, tmp_path):
    tables = IndexTables(spark, str(tmp_path), empty_dataframe(spark, SNAPSHOT))
    captures = []
    rows_scanned = {}
    for batch_id in range(30):
        captures += make_run_batch(batch_id)
    parsed_df = write_scratch_table(
        crawl.parse_attempts(
            create_df(spark, "listing_captures", captures), crawl.REPAIR_CRAWL
        )
    )
    for batch_id in range(30):
        batch_df = parsed_df.filter(
            parsed_df.capture_id.isin(
                [row["capture_id"] for row in make_run_batch(batch_id)]
            )
        )
        if batch_id in (2, 29):
            batch_df = spark.createDataFrame(batch_df.toArrow(), batch_df.schema)
            rows_scanned[batch_id] = count_scanned_rows(
                lambda: tables.apply(batch_df, batch_id)
            )
        else:
            tables.apply(batch_df, batch_id)
    assert 0 < rows_scanned[29] < 2 * rows_scanned[2]
    assert_same_rows(
        tables.snapshot.read(),
        crawl_model.snapshot([], crawl_model.extract_repair_records(captures)),
    )
    assert_same_rows(tables.page_log(), crawl_model.build_quality_log(captures))


@pytest.mark.parametrize(
    "kind", [crawl.REPAIR_CRAWL, crawl.MONTHLY_CRAWL], ids=["repair", "monthly"]
)
def test_journal_needs_only_two_attempts_per_page_in_any_order(
    spark, like_a_cluster, tmp_path, monkeypatch, kind
):
    # With a single pruning range covering all searches, each batch also reads unrelated pages.
    monkeypatch.setattr(pruning, "_MAX_COLLECTED_RANGES", 1)
    parsed_df = write_scratch_table(
        crawl.parse_attempts(
            create_df(spark, "listing_captures", LISTING_CAPTURES * 2), kind
        )
    )
    journal = PageJournal(spark, str(tmp_path), kind)
    batch_filters = [
        "page > 2",
        "run_id = 1 AND capture_id > 0",
        "query_letter = 'B' AND capture_id > 2e14",
        "true",
    ]
    for batch_id, condition in enumerate(batch_filters):
        journal.keep(
            journal.revise(
                journal.attempts.append(parsed_df.filter(condition), batch_id)
            )
        )
    assert_same_rows(
        journal.visits().drop("slice"), crawl.select_page_visits(parsed_df, kind)
    )
    assert journal.pages.read().agg(F.max(size("contenders"))).first()[0] == 2


def make_profile_capture(license_no, capture_id, status=200):
    request = {
        "capture_id": capture_id,
        "record_key": f"LIC::M{license_no}A",
        "attempt": 1,
        "captured_at": at(capture_id),
    }
    return request | {"http_status": status, "html": f"<h1>AB (M{license_no}A)"}


def test_small_batch_scans_a_fraction_of_done_keys(spark, tmp_path):
    n_keys = 400_000
    key_expr = "concat('LIC::M', id, 'A') AS record_key"
    outcome_exprs = (
        "'failed' AS outcome",
        "timestamp_ntz'2025-01-01 00:00:00' AS done_at",
    )
    spark.range(0, 2 * n_keys, 2).orderBy(F.hash("id")).selectExpr(
        key_expr, *outcome_exprs
    ).write.parquet(f"{tmp_path}/done")

    def open_tables():
        return profiles.ProfileTables(
            spark, f"{tmp_path}/out", spark.read.parquet(f"{tmp_path}/done")
        )

    state_df = spark.range(1, 2 * n_keys, 2).selectExpr(
        key_expr, *outcome_exprs, "1 AS attempt", "0L AS capture_id"
    )
    open_tables().done_keys.update(state_df, 0)
    license_numbers = random.Random(0).sample(range(3 * n_keys), 60)
    batch_df = create_df(
        spark, "detail_captures", [make_profile_capture(n, n) for n in license_numbers]
    )

    assert (
        0
        < count_scanned_rows(lambda: open_tables().apply(batch_df, 1))
        < 2 * n_keys / 20
    )
    tables = open_tables()
    mtimes_before = get_file_mtimes(tmp_path / "out")
    accepted = [n for n in license_numbers if n % 2 or n >= 2 * n_keys]
    assert {row.detail_license for row in tables.profiles.read().collect()} == {
        f"M{n}A" for n in accepted
    }
    assert tables.counters.read().first().total_processed == sum(
        n >= 2 * n_keys for n in license_numbers
    )
    tables.apply(batch_df, 1)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_sorted_done_keys_are_rebuilt_when_input_changes(spark, tmp_path):
    for skipped_keys in (["LIC::M1A"], ["LIC::M1A", "LIC::M22A"]):
        done_df = spark.read.parquet(
            save(tmp_path, "done_keys", [{"record_key": key} for key in skipped_keys])
        )
        assert profiles.ProfileTables(
            spark, f"{tmp_path}/out", done_df
        ).skipped.read().count() == len(skipped_keys)


def test_small_record_batch_scans_a_fraction_of_licenses(spark, tmp_path):
    n_licenses = 100_000
    tables = changes.ChangeTables(spark, str(tmp_path))
    columns = (
        "id AS record_id",
        "concat('M', id, 'A') AS license",
        "timestamp_ntz'2026-01-01 01:00:00' AS fetched_at",
    )
    initial_df = spark.range(n_licenses).selectExpr(*columns)
    tables.apply(
        create_df(spark, "detail_records", []).unionByName(
            initial_df, allowMissingColumns=True
        ),
        0,
    )

    fetch_times = {7: at(0), 54_321: at(0), 888: at(7200), 99_000: at(7200)}
    batch = [
        {"record_id": -n, "license": f"M{n}A", "fetched_at": ts, "tel": "1"}
        for n, ts in fetch_times.items()
    ]
    assert (
        0
        < count_scanned_rows(
            lambda: tables.apply(create_df(spark, "detail_records", batch), 1)
        )
        < n_licenses / 10
    )
    changed_df = (
        tables.feed.read()
        .filter("change_type = 'changed'")
        .select("record_id", "previous_id")
    )
    assert dict(changed_df.collect()) == {
        7: -7,
        54_321: -54_321,
        -888: 888,
        -99_000: 99_000,
    }


@pytest.mark.parametrize("max_ranges, max_collected", [(128, 1000), (5, 1000), (5, 10)])
def test_range_pruning_retains_every_requested_key(
    spark, monkeypatch, max_ranges, max_collected
):
    monkeypatch.setattr(pruning, "_MAX_RANGES", max_ranges)
    monkeypatch.setattr(pruning, "_MAX_COLLECTED_RANGES", max_collected)
    rng = random.Random(0)
    fragments = ["'", "\\", "a", "é", "😀", "\0", "x" * 40]
    all_keys = sorted(
        {"".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(900)}
    )
    requested = rng.sample(all_keys, 100)
    df, keys_df = (
        spark.createDataFrame([(key,) for key in [*keys, None]], "key string")
        for keys in (all_keys, requested)
    )
    retained = {
        row.key
        for row in pruning.prune_by_keys(
            write_scratch_table(df), "key", keys_df
        ).collect()
    }
    assert (
        retained == {*requested}
        if max_ranges > len(requested)
        else {*requested} < retained
    )
    assert pruning.prune_by_keys(df, "key", keys_df.limit(0)).isEmpty()


@pytest.mark.parametrize("max_blocks, false_share", [(10**6, 0.01), (200, 0.25)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_blocks, false_share
):
    monkeypatch.setattr(pruning, "_MAX_BLOCKS", max_blocks)
    filtered_df = pruning.apply_bloom_filter(
        spark.range(120_000), spark.range(20_000), "id"
    )
    assert filtered_df.filter("id < 20000").count() == 20_000
    assert filtered_df.filter("id >= 20000").count() < false_share * 100_000


def test_unrequested_pages_are_pruned_before_parsing(
    spark, like_a_cluster, tmp_path, monkeypatch
):
    captures = save(
        tmp_path, "detail_captures", [make_profile_capture(n, n) for n in range(5000)]
    )
    worklist = [
        {"row_index": n, "registration_no": f"M{n}A"} for n in range(0, 5000, 10)
    ]
    parsed_counts, original = [], requests.answers
    monkeypatch.setattr(
        requests,
        "answers",
        lambda *args: parsed_counts.append(args[0].count()) or original(*args),
    )
    result = details.enrich_with_details(
        spark, save(tmp_path, "detail_worklist", worklist), captures, f"{tmp_path}/out"
    )
    assert_same_rows(
        result.table.selectExpr("row_index", "detail_license AS registration_no"),
        worklist,
    )
    assert parsed_counts[0] < len(worklist) + 0.02 * 4500


def test_shared_snapshot_with_late_captures_matches_full_recompute(spark, tmp_path):
    rng = random.Random(1)
    stored = [
        {
            "run_month": "2026-01",
            "license": f"M{n:05d}A",
            "first_seen": [None, at(9)][n % 2],
        }
        for n in range(9)
    ]
    stored = [dict.fromkeys(SNAPSHOT.names) | row for row in stored]
    seed_path = save(tmp_path, "stored_snapshot", stored)
    sampled = rng.sample(LISTING_CAPTURES, 250)
    # In the second run, only the first of the three jobs receives new captures.
    initial_captures = sampled + [
        row for row in LISTING_CAPTURES if row["crawl_mode"] != "letter_a"
    ]
    for run_no, captures in enumerate((initial_captures, LISTING_CAPTURES)):
        path = save(tmp_path, "listing_captures", captures, f"run{run_no}")
        result = index.update_shared_snapshot(
            spark, path, f"{tmp_path}/out", f"{tmp_path}/shared", seed_path
        )
        assert_same_rows(
            result.table, crawl_model.build_shared_snapshot(stored, captures)
        )
    assert_same_rows(read_output(spark, f"{tmp_path}/shared"), result.table)


def test_feed_upsert_overwrites_only_earlier_crawl_writes(spark, tmp_path):
    runs = [
        [row for row in LISTING_CAPTURES if row["run_id"] == run_id]
        for run_id in (1, 2)
    ]
    feed = [
        {
            "run_month": "2026-01",
            "license": f"M{n:05d}A",
            "name": "FED",
            "detail_url": "",
        }
        for n in range(0, 70, 2)
    ]
    index.index_all_letters(
        spark, save(tmp_path, "listing_captures", runs[0], "first"), f"{tmp_path}/out"
    )
    feed_path = save(
        tmp_path, "index_az", [row | {"seq": 0, "seen_at": at(5)} for row in feed]
    )
    maintenance.upsert_snapshot(spark, feed_path, f"{tmp_path}/out")
    index.index_all_letters(
        spark, save(tmp_path, "listing_captures", runs[1], "second"), f"{tmp_path}/out"
    )

    expected = crawl_model.snapshot([], crawl_model.extract_az_records(runs[0]))
    expected = crawl_model.snapshot(
        expected,
        [row | {"captured_at": at(5), "capture_id": 0, "pos": 0} for row in feed],
    )
    expected = crawl_model.snapshot(expected, crawl_model.extract_az_records(runs[1]))
    assert_same_rows(read_output(spark, f"{tmp_path}/out/snapshot"), expected)


def test_registry_and_lineage_with_late_responses_match_full_recompute(spark, tmp_path):
    def run_ingest(output, fraction):
        folders = [
            f"{tmp_path}/{output}-{fraction}-{kind}" for kind in ("listing", "detail")
        ]
        for folder, name, rows in zip(
            folders,
            ("listing_captures", "detail_captures"),
            (LISTING_CAPTURES, PROFILE_CAPTURES),
        ):
            JSON_LINES.write(
                create_df(spark, name, rows[: int(fraction * len(rows))]), folder
            )
        return ingest.ingest_stored_responses(spark, *folders, f"{tmp_path}/{output}")

    initial_phones = {
        row["Reg_number"]: row["Tel"] for row in rows_of(run_ingest("late", 0.5).table)
    }
    late = run_ingest("late", 1)
    fresh = run_ingest("fresh", 1)
    assert late.report == fresh.report
    assert any(
        initial_phones.get(row["Reg_number"], row["Tel"]) != row["Tel"]
        for row in rows_of(fresh.table)
    )
    assert_same_rows(
        read_csv_output(spark, tmp_path / "late/mapped_profiles"), fresh.table
    )

    capture_by_key = crawl_model.successful_captures_by_key(PROFILE_CAPTURES)
    registry_keys = [f"LIC::{row['Reg_number']}" for row in rows_of(late.table)]
    stored = read_csv_output(spark, tmp_path / "late/details/details_csv")
    assert len(stored) == len({row["record_key"] for row in stored})
    assert all(
        row["tel"] == page_model.profile(capture_by_key[row["record_key"]])["tel"]
        for row in stored
    )
    table_paths = (f"{tmp_path}/late/{kind}_captures" for kind in ("listing", "detail"))
    lineage_df = registry.capture_contributions(
        spark, *table_paths, f"{tmp_path}/late"
    ).filter("n_registry_rows > 0")
    expected = [
        {"capture_id": capture_by_key[key]["capture_id"]} for key in registry_keys
    ]
    assert_same_rows(
        lineage_df.filter("page_kind = 'detail'").select("capture_id"), expected
    )
