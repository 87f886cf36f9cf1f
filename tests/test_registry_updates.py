"""Late-arriving and new captures rewrite only the affected rows and partitions of the registry tables."""

import random
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from rollbook.jobs import details, index, maintenance, publication
from rollbook.jobs.page_journal import PageJournal
from rollbook.jobs.unique_licenses import FIRST_OCCURRENCES, UniqueLicenses
from rollbook.operators import crawl
from rollbook.schemas import DETAIL_WORKLIST, INDEX_COLUMNS
from rollbook.sources.editions import TableVersion
from rollbook.sources.formats import CSV_WITH_BOM
from rollbook.sources.store import read_output
from rollbook.sources.tables import read_input
from tests import crawl_model, samples
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    at,
    create_df,
    read_manifest_files,
    rows_of,
    count_scanned_rows,
    save,
)
from tests.test_details import expected_registry
from tests.test_publication import make_capture, read_export


def expected_first_records(captures):
    latest_first = sorted(
        crawl_model.extract_repair_records(captures),
        key=itemgetter(*index.RECORD_ORDER),
        reverse=True,
    )
    first_records = {record["license"]: record for record in latest_first}.values()
    return sorted(first_records, key=itemgetter(*index.RECORD_ORDER))


def listing(run_id, page, license_numbers, attempt=1, last_page=30, name="AB"):
    return make_capture(run_id, page, attempt) | {
        "html": samples.make_listing_page(license_numbers, last_page, name)
    }


def profile(number, second=100, tel="1", status=200):
    request = {
        "capture_id": 1000 * number + second,
        "record_key": f"LIC::M{number:05d}A",
        "attempt": 1,
    }
    html = f"<h1>AB (M{number:05d}A)</h1><p>Tel</p><p>{tel}</p>"
    return request | {
        "run_month": "2026-02",
        "captured_at": at(second),
        "http_status": status,
        "html": html,
    }


def keep(journal, captures):
    parsed_df = crawl.parse_attempts(
        create_df(journal.spark, "listing_captures", captures), crawl.REPAIR_CRAWL
    )
    journal.keep(journal.revise(journal.attempts.append(parsed_df)))


def assert_first_records(df, captures):
    columns = [name for name in FIRST_OCCURRENCES.names if name != "slice"]
    assert_same_rows(
        df.select(columns),
        [
            crawl_model.select_fields(row, *columns)
            for row in expected_first_records(captures)
        ],
    )


def test_publish_writes_only_partitions_changed_since_last_committed_version(
    spark, tmp_path, failing_write
):
    def publish(number, **partitions):
        rows = [
            (name, *values)
            for name, partition_rows in partitions.items()
            for values in partition_rows
        ]
        df = spark.createDataFrame(rows[::-1], "slice string, a string, `b.c` string")
        files_before = {*read_manifest_files(tmp_path)} if number else set()
        assert TableVersion(number, df, ["a", "b.c"], order=["a"]).publish(
            str(tmp_path), CSV_WITH_BOM
        ) == len(rows)
        assert read_export(tmp_path) == [
            {"a": a or "", "b.c": b or ""} for _, a, b in rows
        ]
        return sorted(
            file.parent.name[-1]
            for file in {*read_manifest_files(tmp_path)} - files_before
        )

    row1, row2 = ("1", None), ("2", "x\ny")
    assert publish(0, p=[row1, row2], q=[row1], r=[row2, row2]) == ["p", "q", "r"]
    assert publish(1, p=[row1, row2], q=[(None, "1")], r=[row2] * 4) == ["q", "r"]
    with failing_write("merged"):
        publish(2, p=[row1], q=[(None, "1")], r=[row2] * 4)
    assert publish(3, p=[row1], r=[row2] * 4, s=[row2]) == ["p", "s"]

    mtimes = get_file_mtimes(tmp_path)
    assert (
        publish(3, p=[row1], r=[row2] * 4, s=[row2])
        == publish(4, p=[row1], r=[row2] * 4, s=[row2])
        == []
    )
    with pytest.raises(ValueError, match="holds other rows as edition 3"):
        publish(3, p=[row2])
    assert get_file_mtimes(tmp_path) == mtimes
    assert publish(5) == []
    assert publish(6, q=[row1]) == ["q"]


def test_first_occurrences_handle_out_of_order_captures(
    spark, like_a_cluster, tmp_path
):
    captures = [
        row
        for row in samples.random_listing_captures(900, seed=5)
        if row["crawl_mode"] == "repair"
    ]
    journal = PageJournal(spark, str(tmp_path), crawl.REPAIR_CRAWL)
    table = UniqueLicenses(journal, f"{tmp_path}/firsts")
    for batch in range(4):
        keep(journal, captures[batch::4])
        if batch in (1, 3):
            assert_first_records(
                table.catch_up(),
                [row for i, row in enumerate(captures) if i % 4 <= batch],
            )


def test_crawl_is_searched_only_for_licenses_removed_from_their_page(
    spark, tmp_path, monkeypatch
):
    journal = PageJournal(spark, str(tmp_path), crawl.REPAIR_CRAWL)
    captures = []
    searched_rows = []
    table = UniqueLicenses(journal, f"{tmp_path}/firsts")
    original_search = UniqueLicenses._search
    monkeypatch.setattr(
        UniqueLicenses,
        "_search",
        lambda *args: searched_rows.extend(args[1].collect()) or original_search(*args),
    )

    def ingest(*new_captures):
        captures.extend(new_captures)
        keep(journal, list(new_captures))
        assert_first_records(table.catch_up(), captures)
        return sorted(row.license for row in searched_rows)

    assert (
        ingest(
            listing(1, 1, [0]), listing(1, 2, [1, 2, 3, 4]), listing(1, 3, [0, 3, 5])
        )
        == []
    )
    assert ingest(listing(1, 2, [5, 4, 3, 2, 1, 6], attempt=2, name="CD")) == []
    searched_licenses = ingest(
        listing(1, 2, [1, 5, 6], attempt=3), listing(1, 4, [4, 3])
    )
    assert searched_licenses == ["M00002A", "M00003A", "M00004A"]


def test_late_captures_rewrite_only_affected_registry_partitions(
    spark, like_a_cluster, tmp_path
):
    def get_license_numbers(run, page):
        return range(300 * run + 10 * page, 300 * run + 10 * page + 10)

    listings = [
        listing(run, page, get_license_numbers(run, page)[page == 7 :])
        for run in range(12)
        for page in range(1, 31)
    ]
    profiles = [profile(number) for number in range(0, 3600, 5)]
    out = tmp_path / "out"
    exports = (
        "chain/unique_licenses",
        "chain/mapped_profiles",
        "registry",
        "chain/details/details_csv",
    )

    def publish(name):
        """Publish and verify the exports, then return the number of files removed from each manifest."""
        files_before = [
            {*read_manifest_files(out / export)} if out.exists() else set()
            for export in exports
        ]
        input_dir = tmp_path / name
        inputs = save(input_dir, "listing_captures", listings), save(
            input_dir, "detail_captures", profiles
        )
        publication.publish_exports(spark, *inputs, str(out))
        assert_same_rows(
            read_export(out / "registry"),
            expected_registry(input_dir, input_dir / "scratch")[0],
        )
        assert all(len(read_manifest_files(out / export)) >= 4 for export in exports)
        return [
            len(files - {*read_manifest_files(out / export)})
            for files, export in zip(files_before, exports)
        ]

    publish("early")
    listings.append(listing(0, 7, get_license_numbers(0, 7), attempt=2, name="RENAMED"))
    profiles.append(profile(3500, second=50, tel="earlier"))
    assert publish("late") == [1, 2, 2, 1]

    detail_rows = read_export(out / "chain/details/details_csv")
    assert [row["tel"] for row in detail_rows if row["license"] == "M03500A"] == [
        "earlier"
    ]
    assert len(detail_rows) == len(read_export(out / "registry"))
    worklist_df = read_input(
        spark, f"{out}/chain/unique_licenses", DETAIL_WORKLIST, [], position="row_index"
    )
    first_records = (
        crawl_model.select_fields(row, *INDEX_COLUMNS)
        for row in expected_first_records(listings)
    )
    assert_same_rows(
        worklist_df, [row | {"row_index": i} for i, row in enumerate(first_records)]
    )


def test_detail_exports_handle_schema_evolution_and_repeated_corrections(
    spark, tmp_path
):
    profiles = [profile(1), profile(2)]
    out = tmp_path / "out"

    def enrich(worklist_csv, *new_captures):
        profiles.extend(new_captures)
        (tmp_path / "worklist.csv").write_text(worklist_csv)
        captures_path = save(
            tmp_path, "detail_captures", profiles, f"captures{len(profiles)}"
        )
        details.enrich_with_details(
            spark, f"{tmp_path}/worklist.csv", captures_path, str(out), retry=True
        )
        lines = [
            line
            for file in read_manifest_files(out / "details_jsonl")
            for line in file.open("rb")
        ]
        assert len(lines) == len(detail_rows := read_export(out / "details_csv"))
        return [row["tel"] for row in sorted(detail_rows, key=itemgetter("license"))]

    assert enrich("license\nM00001A\nM00002A\n") == ["1", "1"]
    extended_csv = "license,ward\nM00001A,a\nM00002A,b\nM00003A,c\n"
    assert enrich(extended_csv, profile(3)) == ["1", "1", "1"]
    assert enrich(extended_csv, profile(3, 60, "2")) == ["1", "1", "2"]
    mapped_df = details.map_profile_columns(spark, f"{out}/details_csv", str(out)).table
    assert sorted(row["Tel"] for row in rows_of(mapped_df)) == ["1", "1", "2"]
    assert enrich(extended_csv, profile(3, 50, "3"), profile(1, 50, "4")) == [
        "4",
        "1",
        "3",
    ]


def count_stored_rows(directory):
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_small_refresh_avoids_full_profile_scan_and_rewrite(spark, tmp_path):
    n_licenses, out = 60_000, tmp_path / "out"
    columns = (
        "id AS record_id",
        "printf('M%05dA', id) AS license",
        "timestamp_ntz'2025-01-01 00:00:00' AS fetched_at",
    )
    records_df = spark.range(n_licenses).selectExpr(*columns)
    create_df(spark, "detail_records", []).unionByName(
        records_df, allowMissingColumns=True
    ).write.parquet(f"{tmp_path}/old")
    maintenance.track_profile_changes(spark, f"{tmp_path}/old", str(out))

    fetched_ids = [*random.Random(0).sample(range(n_licenses), 10), n_licenses]
    captures_path = save(tmp_path, "detail_captures", list(map(profile, fetched_ids)))
    results = []
    n_scanned = count_scanned_rows(
        lambda: results.append(
            maintenance.refresh_profiles(spark, captures_path, str(out))
        )
    )
    assert 0 < n_scanned < n_licenses / 20
    assert results[0].report == {
        "new_profiles": 1,
        "updated_profiles": 10,
        "refused_pages": 0,
    }
    assert count_stored_rows(out / "profiles") == n_licenses + len(fetched_ids)
    tel_counts_df = read_output(spark, f"{out}/profiles").groupBy("tel").count()
    assert dict(tel_counts_df.collect()) == {"": n_licenses - 10, "1": 11}


def test_change_tracking_rerun_writes_only_changed_profiles(spark, tmp_path):
    def track_changes(**tel_by_license):
        rows = [
            {"license": license_no, "tel": tel}
            for license_no, tel in tel_by_license.items()
        ]
        records = [
            row | {"record_id": i, "fetched_at": at(0)} for i, row in enumerate(rows)
        ]
        path = save(tmp_path, "detail_records", records, "".join(tel_by_license))
        result = maintenance.track_profile_changes(spark, path, f"{tmp_path}/out")
        assert_same_rows(result.table.select("license", "tel"), rows)
        assert result.report == {"profiles": len(rows)}
        return count_stored_rows(tmp_path / "out")

    assert (
        track_changes(M1A="1", M2A="2", M3A="3", M4A="4")
        == track_changes(M1A="1", M2A="2", M3A="3", M4A="4")
        == 4
    )
    assert track_changes(M1A="1", M2A="2", M3A="changed", M5A="5") == 4 + 3


def test_late_retries_rewrite_only_records_with_prior_failures(
    spark, like_a_cluster, tmp_path
):
    retried_ids = range(0, 200, 10)
    out = tmp_path / "out"
    profiles = [
        *map(profile, range(200)),
        *(profile(number, second=10, status=503) for number in retried_ids),
    ]
    (tmp_path / "worklist.csv").write_text(
        "license\n" + "".join(f"M{number:05d}A\n" for number in range(200))
    )

    def enrich(name):
        captures_path = save(tmp_path, "detail_captures", profiles, name)
        details.enrich_with_details(
            spark, f"{tmp_path}/worklist.csv", captures_path, str(out), retry=True
        )
        return {*read_manifest_files(out / "details_jsonl")}

    files_before = enrich("early")
    profiles += [
        profile(number, second=20, tel="retried") | {"attempt": 2}
        for number in retried_ids
    ]
    removed_files = files_before - enrich("late")
    assert sum(len(file.read_text().splitlines()) for file in removed_files) == len(
        retried_ids
    )
    expected = [
        (f"M{number:05d}A", "retried" if number in retried_ids else "1")
        for number in range(200)
    ]
    assert (
        sorted((row["license"], row["tel"]) for row in read_export(out / "details_csv"))
        == expected
    )


def test_intermediate_copies_of_exports_are_gzipped_and_computed_once(
    spark, tmp_path, monkeypatch
):
    listings = [listing(0, 1, range(10), name='NA, "É"')]
    out = tmp_path / "out"
    results = []
    inputs = save(tmp_path, "listing_captures", listings), save(
        tmp_path, "detail_captures", [profile(1), profile(2)]
    )
    original_rows_fn = TableVersion._rows
    monkeypatch.setattr(
        TableVersion,
        "_rows",
        lambda version, stale: results.append(original_rows_fn(version, stale))
        or results[-1],
    )
    publication.publish_exports(spark, *inputs, str(out))

    assert results[-1] is results[-2]
    for copy_path in (
        "index/raw_index",
        "index/page_log",
        "details/details_jsonl",
        "mapped_profiles",
    ):
        assert {
            file.suffix for file in read_manifest_files(out / "chain" / copy_path)
        } == {".gz"}
    for copy_path, name, n_rows in (
        ("index/raw_index", "raw_index", 10),
        ("mapped_profiles", "registry", 2),
    ):
        assert len(published_rows := read_export(out / name)) == n_rows
        assert_same_rows(
            read_input(spark, f"{out}/chain/{copy_path}", DETAIL_WORKLIST, []),
            published_rows,
        )
