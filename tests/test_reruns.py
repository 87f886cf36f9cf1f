"""Tests for job reruns, late-arriving input, jobs that read their own output and shared tables."""

import json
import random
import re
from pathlib import Path

import pytest

from rollbook import cli
from rollbook.jobs import dedup, details, index, maintenance, registry
from rollbook.operators import crawl
from rollbook.schemas import LONG, TEXT, schema
from rollbook.sources import tables
from rollbook.sources.formats import FileFormat
from rollbook.sources.store import KeyedTable, Store, read_output
from tests import crawl_model, page_model, samples
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    at,
    read_csv_output,
    rows_of,
    save,
)

LISTING_CAPTURES = samples.random_listing_captures(500, seed=3)
EARLY_LISTING_CAPTURES = random.Random(0).sample(LISTING_CAPTURES, 250)


def attempt(license_number, status):
    key = f"LIC::M{license_number}A"
    return {
        "capture_id": 1000 * license_number + status,
        "record_key": key,
        "attempt": 1,
        "http_status": status,
    }


def test_csv_records_with_extra_fields_are_rejected(spark, tmp_path):
    feed = tmp_path / "feed.csv"
    feed.write_text(
        'license,name,detail_url\nM1A,TAN, AH KOW,https://x/M1A\nM2A,"LIM,\nB"\nM3A,C,u,\nM4A,D,u'
    )
    result = dedup.dedup_keep_first(spark, str(feed), f"{tmp_path}/out")
    assert sorted((row["license"], row["name"]) for row in rows_of(result.table)) == [
        ("M2A", "LIM,\nB"),
        ("M4A", "D"),
    ]
    assert result.report["rejected_index_records"] == 2
    rejected = rows_of(read_output(spark, f"{tmp_path}/out/rejected_input/index"))
    assert [row["record"] for row in rejected] == [
        "M1A,TAN, AH KOW,https://x/M1A",
        "M3A,C,u,",
    ]
    assert all(row["file"].endswith("feed.csv") for row in rejected)
    with pytest.raises(Exception, match="more fields than its header"):
        tables.read_string_csv(spark, str(feed)).count()


def test_jobs_preserve_null_like_strings_when_reading_own_output(spark, tmp_path):
    rows = [
        {"seq": seq, "license": text, "name": "NA"}
        for seq, text in enumerate(["N/A", "NULL", "NA", "M1A"])
    ]
    feed = save(tmp_path, "index_az", rows)
    out_dir = str(tmp_path)
    dedup.dedup_keep_first(spark, feed, out_dir)
    dedup.merge_and_dedupe(spark, feed, feed, out_dir)
    deduplicated = dedup.dedup_keep_first(spark, f"{out_dir}/unique_licenses", out_dir)
    merged = dedup.merge_and_dedupe(spark, f"{out_dir}/registry", feed, out_dir)
    for result in (deduplicated, merged):
        assert_same_rows(result.table.select("seq", "license", "name"), rows)


def test_recovered_dead_letters_get_one_profile_each(spark, tmp_path):
    worklist = save(
        tmp_path,
        "detail_worklist",
        [{"row_index": n, "registration_no": f"M{n}A"} for n in range(1, 5)],
    )
    out_dir = str(tmp_path / "out")
    attempts = [attempt(1, 200), attempt(3, 503), attempt(4, 503)]

    def enrich(*new_attempts, **options):
        attempts.extend(new_attempts)
        captures = save(
            tmp_path, "detail_captures", attempts, f"captures{len(attempts)}"
        )
        report = details.enrich_with_details(
            spark, worklist, captures, out_dir, **options
        ).report
        profiles, dead_letters = (
            read_csv_output(spark, f"{out_dir}/{name}")
            for name in ("details_csv", "dead_letters")
        )
        assert (report["total_success"], report["total_failed"]) == (
            len(profiles),
            len(dead_letters),
        )
        return sorted(row["row_index"] for row in profiles), sorted(
            row["row_index"] for row in dead_letters
        )

    assert enrich() == (["1"], ["3", "4"])
    details.retry_dead_letters(
        spark,
        f"{out_dir}/done_keys",
        save(tmp_path, "detail_captures", [attempt(3, 200)]),
        out_dir,
    )
    assert (
        enrich(attempt(2, 200), attempt(3, 200))
        == enrich(attempt(4, 200))
        == (["1", "2", "3"], ["4"])
    )
    assert enrich(retry=True) == (["1", "2", "3", "4"], [])


def test_late_captures_after_an_upsert(spark, tmp_path):
    sightings = [
        {
            "run_month": "2026-01",
            "license": f"M{n:05d}A",
            "name": "FED",
            "detail_url": "",
        }
        for n in range(30)
    ]
    feed = save(
        tmp_path,
        "index_az",
        [row | {"seq": 0, "seen_at": at(10**6)} for row in sightings],
    )
    maintenance.upsert_snapshot(spark, feed, str(tmp_path))
    for run_index, captures in enumerate((EARLY_LISTING_CAPTURES, LISTING_CAPTURES)):
        index.index_one_letter(
            spark,
            save(tmp_path, "listing_captures", captures, f"run{run_index}"),
            str(tmp_path),
        )

    records = crawl_model.records(
        crawl_model.first_accepted_captures(LISTING_CAPTURES, "letter_a"),
        page_model.by_position,
    )
    upserted_rows = [
        row | {"first_seen": at(10**6), "last_seen": at(10**6)} for row in sightings
    ]
    assert_same_rows(
        read_output(spark, f"{tmp_path}/snapshot"),
        crawl_model.snapshot(upserted_rows, records),
    )
    expected = [
        crawl_model.select_fields(row, "run_month", "license", "name", "detail_url")
        for row in records
    ]
    assert_same_rows(read_csv_output(spark, tmp_path / "raw_index"), expected)


def test_registry_with_late_captures_matches_fresh_run(spark, tmp_path):
    profiles_path = save(
        tmp_path, "detail_captures", samples.random_detail_captures(200)
    )
    early_path, full_path = (
        save(tmp_path, "listing_captures", rows, f"n{len(rows)}")
        for rows in (EARLY_LISTING_CAPTURES, LISTING_CAPTURES)
    )
    registry.build_registry(spark, early_path, profiles_path, f"{tmp_path}/late")
    late_run, fresh_run = (
        registry.build_registry(spark, full_path, profiles_path, f"{tmp_path}/{name}")
        for name in ("late", "fresh")
    )
    assert late_run.report == fresh_run.report
    for name in ("mapped_profiles", "index/raw_index", "index/page_log"):
        assert_same_rows(
            *(
                read_csv_output(spark, tmp_path / run / name)
                for run in ("late", "fresh")
            )
        )
    routes = index.IndexOutput(
        spark, f"{tmp_path}/late/index", crawl.REPAIR_CRAWL
    ).snapshot.read()
    assert_same_rows(routes, crawl_model.routes(LISTING_CAPTURES))


def test_three_jobs_share_a_snapshot(spark, tmp_path, capsys):
    options = [
        "--captures",
        save(tmp_path, "listing_captures", LISTING_CAPTURES),
        "--snapshot",
        f"{tmp_path}/shared",
    ]
    cli.main(["update-shared-snapshot", *options, "--output", f"{tmp_path}/out"])
    assert json.loads(capsys.readouterr().out).keys() == {"letter_a", "az", "monthly"}

    assert_same_rows(
        read_output(spark, f"{tmp_path}/shared"),
        crawl_model.build_shared_snapshot([], LISTING_CAPTURES),
    )

    mtimes_before = get_file_mtimes(tmp_path)
    cli.main(["index-one-letter", *options, "--output", f"{tmp_path}/out/letter_a"])
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_steps_are_tracked_per_writer(spark, tmp_path):
    store_a, store_b = (
        Store(spark, str(tmp_path), schema(id=LONG), writer=name)
        for name in ("one", "other")
    )
    store_b.append(spark.range(1))
    for store in (store_a, store_b, store_a, store_b):
        store.append(spark.range(1), step=1)
    assert (
        store_a.read().count(),
        store_a.read(before=1).count(),
        store_b.read(before=1).count(),
    ) == (3, 1, 2)
    with pytest.raises(ValueError, match="past step 0"):
        store_a.append(spark.range(1), step=0)


def test_updates_and_compaction_touch_only_target_partition(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema(month=TEXT, id=LONG),
        ["month", "id"],
        2,
        split_by="month",
    )
    table.update(
        spark.createDataFrame([("old", 0), ("odd/label", 0), ("new", 0)], table.schema)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    read_paths = []
    original_read = FileFormat.read
    monkeypatch.setattr(
        FileFormat,
        "read",
        lambda *args: read_paths.extend(args[2]) or original_read(*args),
    )
    for row_id in range(1, 5):
        table.update(
            spark.createDataFrame([("new", row_id)], table.schema), only=["new"]
        )
    assert table.read(only=["new"]).count() == 5 and list(
        Path(tmp_path).glob("*-merged-*")
    )
    assert set(
        re.findall(
            r"by_month=(\w+)",
            " ".join(
                [*read_paths, *(get_file_mtimes(tmp_path).keys() - mtimes_before)]
            ),
        )
    ) == {"new"}
    assert (
        read_output(spark, str(tmp_path)).count(),
        table.read(only=["odd/label"]).count(),
    ) == (7, 1)
