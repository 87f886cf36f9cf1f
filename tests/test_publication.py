"""Test exports from the perspective of a downstream consumer that relies only on their manifests."""

import codecs
import csv
from operator import itemgetter

import pytest

from rollbook import filesystem
from rollbook.jobs import dedup, index, publication
from rollbook.schemas import INDEX_COLUMNS
from tests import crawl_model, samples
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    at,
    read_manifest_files,
    save,
)
from tests.test_details import expected_registry

LOG_COLUMNS = (
    "run_month",
    "query_letter",
    "page",
    "expected_total_pages",
    "indexed_count",
    "retry_count",
    "status",
)


def read_export(path):
    rows = []
    for file in read_manifest_files(path):
        with file.open(encoding="utf-8-sig", newline="") as stream:
            rows += csv.DictReader(stream)
    return rows


def expected_exports(input_dir, listings):
    return {
        "raw_index": [
            crawl_model.select_fields(row, *INDEX_COLUMNS)
            for row in crawl_model.extract_repair_records(listings)
        ],
        "page_log": [
            {name: str(row[name]) for name in LOG_COLUMNS}
            for row in crawl_model.build_quality_log(listings)
        ],
        "registry": expected_registry(input_dir, input_dir / "scratch")[0],
    }


def make_capture(run_id, page, attempt=1, n_records=10, last_page=30):
    page_key = {
        "run_id": run_id,
        "run_month": f"2026-0{1 + run_id // 10}",
        "query_letter": "A",
        "page": page,
    }
    request = {
        "capture_id": 1000 * run_id + 10 * page + attempt,
        "crawl_mode": "repair",
        "attempt": attempt,
    }
    html = samples.make_listing_page(
        range(10 * page, 10 * page + n_records), last_page, name=f'NA, "É{run_id}"'
    )
    return (
        page_key | request | {"captured_at": at(page), "http_status": 200, "html": html}
    )


def test_incremental_publish_matches_full_recompute(spark, tmp_path, failing_write):
    tables = {"listing_captures": samples.random_listing_captures(900)}
    tables["detail_captures"] = samples.random_detail_captures(900)
    first_attempts = {
        name: [row for row in rows if row["attempt"] == 1]
        for name, rows in tables.items()
    }
    out = tmp_path / "out"

    def publish(name, captures):
        publication.publish_exports(
            spark,
            *(save(tmp_path / name, *table) for table in captures.items()),
            str(out),
        )
        return expected_exports(tmp_path / name, captures["listing_captures"])

    def assert_published(expected):
        for name, rows in expected.items():
            assert_same_rows(read_export(out / name), rows)
            has_bom = {
                file.read_bytes().startswith(codecs.BOM_UTF8)
                for file in read_manifest_files(out / name)
            }
            assert has_bom == {name == "registry"}

    initial_exports = publish("early", first_attempts)
    with failing_write("/chain/mapped_profiles/"):
        publish("all", tables)
    assert_published(initial_exports)
    with failing_write("/out/raw_index/"):
        publish("all", tables)
    assert_published({"raw_index": initial_exports["raw_index"]})
    assert_published(publish("all", tables))

    mtimes = get_file_mtimes(out)
    publish("all", tables)
    assert get_file_mtimes(out) == mtimes


def test_late_arriving_page_rewrites_only_its_partition(
    spark, like_a_cluster, tmp_path
):
    captures = [
        make_capture(run, page, n_records=9 if page == 7 else 10)
        for run in range(20)
        for page in range(1, 31)
    ]
    out = tmp_path / "out"
    index.index_with_repair(
        spark, save(tmp_path, "listing_captures", captures, "early"), str(out)
    )
    files_before = {
        name: read_manifest_files(out / name)
        for name in ("raw_index", "page_log", "link_coverage")
    }
    captures.append(make_capture(3, 7, attempt=2))
    index.index_with_repair(
        spark, save(tmp_path, "listing_captures", captures), str(out)
    )

    for name, files in files_before.items():
        (removed,), (added,) = {*files} - {*read_manifest_files(out / name)}, {
            *read_manifest_files(out / name)
        } - {*files}
        assert (
            len(files) > 4
            and removed.exists()
            and removed.parent.name == added.parent.name
        )
    records = sorted(
        crawl_model.extract_repair_records(captures),
        key=itemgetter(*index.RECORD_ORDER),
    )
    assert read_export(out / "raw_index") == [
        crawl_model.select_fields(row, *INDEX_COLUMNS) for row in records
    ]
    first_by_license = {
        row["license"]: {"license": row["license"], "seq": seq}
        for seq, row in reversed([*enumerate(records)])
    }
    deduped_df = dedup.dedup_keep_first(spark, f"{out}/raw_index", str(out)).table
    assert_same_rows(
        deduped_df.select("license", "seq"), list(first_by_license.values())
    )


def test_emptied_partition_is_removed_from_manifest(spark, tmp_path):
    captures = [make_capture(1, 1, attempt=2), make_capture(1, 2)]
    out = tmp_path / "out"
    index.index_with_repair(
        spark, save(tmp_path, "listing_captures", captures, "early"), str(out)
    )
    captures.append(make_capture(1, 1, n_records=0, last_page=None))
    report = index.index_with_repair(
        spark, save(tmp_path, "listing_captures", captures), str(out)
    ).report
    assert (
        report["pages"],
        report["records"],
        read_manifest_files(out / "raw_index"),
    ) == (1, 0, [])
    assert [row["status"] for row in read_export(out / "page_log")] == ["weak"]
    assert dedup.dedup_keep_first(spark, f"{out}/raw_index", str(out)).table.isEmpty()


def test_rerun_recovers_from_failed_manifest_update(spark, tmp_path, monkeypatch):
    args = (
        spark,
        save(tmp_path, "listing_captures", [make_capture(1, 1)]),
        f"{tmp_path}/out",
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "set_text", lambda *_: 1 / 0)
        index.index_with_repair(*args)
    index.index_with_repair(*args)
    assert len(read_export(tmp_path / "out/raw_index")) == 10


def test_rename_overwrites_existing_file(spark, tmp_path):
    for name in ("draft", "list"):
        filesystem.set_text(spark, f"{tmp_path}/{name}", f"é {name}")
    filesystem.set_text(spark, f"{tmp_path}/list", "again")
    assert sorted(file.name for file in tmp_path.iterdir()) == ["draft", "list"]
    (fs, source), (_, target) = (
        filesystem._resolve_path(spark, f"{tmp_path}/{name}")
        for name in ("draft", "list")
    )
    filesystem._rename_overwrite(spark, fs, source, target)
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("list", "é draft")
    ]
