"""Recovering a failed request upserts only its done key and rewrites a single dead-letter partition."""

import pytest

from rollbook.jobs import details
from rollbook.schemas import LONG, schema
from rollbook.sources.store import KeyedTable, publish, read_output
from rollbook.sources.tables import read_input
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    read_manifest_files,
    read_csv_output,
    save,
)
from tests.test_incremental import make_profile_capture
from tests.test_registry_updates import count_stored_rows

ROW_INDEXES = range(200)


class FlakyWorklist:
    """A worklist whose requests initially fail for odd row indexes."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.out = base_dir / "out"
        rows = [{"row_index": i, "registration_no": f"M{i}A"} for i in ROW_INDEXES]
        self.worklist = save(base_dir, "detail_worklist", rows)
        self.failed = {*ROW_INDEXES[1::2]}
        self.attempts = [
            make_profile_capture(i, i, 503 if i % 2 else 200) for i in ROW_INDEXES
        ]
        self.answer()

    def answer(self, *row_indexes):
        self.attempts += [make_profile_capture(i, 1000 + i) for i in row_indexes]
        self.failed -= {*row_indexes}
        self.captures = save(
            self.folder,
            "detail_captures",
            self.attempts,
            f"captures{len(self.attempts)}",
        )

    def enrich(self, retry=True):
        return details.enrich_with_details(
            self.spark, self.worklist, self.captures, str(self.out), retry=retry
        )

    def assert_outputs_agree(self):
        for name, row_indexes in (
            ("dead_letters", self.failed),
            ("details_csv", {*ROW_INDEXES} - self.failed),
        ):
            rows = read_csv_output(self.spark, self.out / name)
            assert sorted(int(row["row_index"]) for row in rows) == sorted(row_indexes)
        keys = [
            {
                "record_key": f"LIC::M{i}A",
                "outcome": "failed" if i in self.failed else "success",
            }
            for i in ROW_INDEXES
        ]
        assert_same_rows(
            read_output(self.spark, f"{self.out}/done_keys").drop("done_at"), keys
        )


def test_recovered_key_writes_one_row_and_one_partition(
    spark, like_a_cluster, tmp_path
):
    scenario = FlakyWorklist(spark, tmp_path)
    scenario.enrich()
    files_before = {*read_manifest_files(scenario.out / "dead_letters")}
    scenario.answer(77)
    scenario.enrich()
    scenario.assert_outputs_agree()
    files_after = {*read_manifest_files(scenario.out / "dead_letters")}
    assert (
        len(files_before) > 4
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
    assert count_stored_rows(scenario.out / "done_keys") == len(ROW_INDEXES) + 1

    scenario.answer(*scenario.failed)
    scenario.enrich()
    scenario.assert_outputs_agree()
    assert read_input(
        spark, f"{scenario.out}/dead_letters", details.DEAD_LETTERS
    ).isEmpty()


@pytest.mark.parametrize("table", ["dead_letters", "done_keys"])
def test_rerun_completes_interrupted_recovery(spark, tmp_path, failing_write, table):
    scenario = FlakyWorklist(spark, tmp_path)
    scenario.enrich()
    scenario.answer(1, 3)
    with failing_write(f"/{table}/"):
        scenario.enrich()
    assert scenario.enrich().report["total_failed"] == len(scenario.failed)
    scenario.assert_outputs_agree()


def test_standalone_dead_letter_jobs_work_on_enrichment_outputs(spark, tmp_path):
    scenario = FlakyWorklist(spark, tmp_path)
    scenario.enrich()
    scenario.answer(5, 9)
    args = spark, f"{scenario.out}/done_keys", scenario.captures, str(scenario.out)
    assert details.retry_dead_letters(*args).report == {"recovered": 2, "failed": 98}
    assert count_stored_rows(scenario.out / "done_keys") == len(ROW_INDEXES) + 2
    mtimes = get_file_mtimes(scenario.out)
    details.retry_dead_letters(*args)
    assert get_file_mtimes(scenario.out) == mtimes

    scenario.enrich(retry=False)
    scenario.assert_outputs_agree()
    details.route_dead_letters(
        spark, scenario.worklist, scenario.captures, str(scenario.out)
    )
    scenario.assert_outputs_agree()


def test_keyed_table_upserts_onto_snapshots_published_at_its_path(spark, tmp_path):
    table_schema = schema(key=LONG, value=LONG)
    expected = {}
    table = KeyedTable(spark, str(tmp_path), table_schema, ["key"], compact_every=2)
    for version in range(8):
        # The second full snapshot falls within the range of updates that version 6 would compact.
        if version in (0, 5):
            expected = {0: version, -1 - version: version}
            publish(
                spark.createDataFrame(list(expected.items()), table_schema),
                str(tmp_path),
            )
        else:
            expected |= {0: version, version: version}
            table.update(
                spark.createDataFrame([(0, version), (version, version)], table_schema)
            )
        assert dict(table.read().collect()) == expected
    assert dict(read_output(spark, str(tmp_path)).collect()) == expected
