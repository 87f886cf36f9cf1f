"""Intermediate results shared by several outputs of a run are computed only once."""

import json
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from rollbook.jobs import details, ingest, publication
from rollbook.operators.ordering import add_row_numbers
from tests.support import get_plan_nodes, rows_of, save
from tests.test_publication import read_export
from tests.test_registry_updates import listing, profile


def capture_dataframes(action):
    """Run `action` and return the DataFrames it writes and the DataFrames it collects."""
    written_dfs = []
    collected_dfs = []
    original_init = DataFrameWriter.__init__
    original_collect = DataFrame.collect
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, df: written_dfs.append(df) or original_init(writer, df),
        )
        patch.setattr(
            DataFrame,
            "collect",
            lambda df: collected_dfs.append(df) or original_collect(df),
        )
        action()
    return written_dfs, collected_dfs


def find_plan_nodes(df, name):
    nodes = get_plan_nodes(df.select("*")._jdf.queryExecution().executedPlan())
    return [node for node in nodes if name in node.nodeName()]


def count_scans(dfs, path_fragment):
    scans = (scan for df in dfs for scan in find_plan_nodes(df, "Scan parquet"))
    return sum(
        path_fragment in scan.relation().location().rootPaths().toString()
        for scan in scans
    )


@pytest.mark.parametrize(
    "keys", [[], [None, "", "b", None, "a", "b"] * 5 + [*"cdefghij"]]
)
def test_reading_numbered_rows_does_not_recompute_counts(spark, like_a_cluster, keys):
    numbered_df = add_row_numbers(
        spark.createDataFrame([(key,) for key in keys], "key string"), ["key"], "no"
    )
    sorted_keys = sorted(keys, key=lambda key: (key is not None, key))
    assert [(row["no"], row["key"]) for row in rows_of(numbered_df)] == list(
        enumerate(sorted_keys)
    )
    assert (
        len(find_plan_nodes(numbered_df, "Scan")),
        len(find_plan_nodes(numbered_df, "Exchange")),
    ) == (1, 0)


def test_late_responses_share_scans_of_previous_outcomes(spark, tmp_path):
    out = tmp_path / "out"
    worklist_path = tmp_path / "worklist.csv"
    worklist_path.write_text(
        "license\n"
        + "".join(f"M{number:05d}A\n" for number in [1, 1, 2, 3, 4, 5, 6, 7])
    )
    failed_keys = [
        {"record_key": key, "outcome": "failed"}
        for key in (None, "LIC::M00006A", "LIC::M00006A")
    ]
    done_keys_path = save(tmp_path, "done_keys", failed_keys)

    def enrich(name, *captures):
        path = save(tmp_path, "detail_captures", [*captures, *captures], name)
        details.enrich_with_details(
            spark, str(worklist_path), path, str(out), done_keys_path, retry=True
        )

    failures = profile(3, status=503), profile(4, status=None)
    enrich(
        "early",
        profile(1),
        profile(2),
        *failures,
        profile(5) | {"html": None},
        profile(7),
    )
    late_captures = (
        profile(1, 50, "earlier"),
        profile(2, 150, "later"),
        profile(3, 200, "recovered"),
        profile(6, tel="given"),
    )
    written_dfs, collected_dfs = capture_dataframes(
        lambda: enrich("late", *late_captures, profile(7, 50, status=503))
    )

    records = sorted(
        (int(row["license"][1:-1]), row["tel"])
        for row in read_export(out / "details_csv")
    )
    assert records == [
        (1, "earlier"),
        (2, "1"),
        (3, "recovered"),
        (5, ""),
        (6, "given"),
        (7, "1"),
    ]
    assert [row["license"] for row in read_export(out / "dead_letters")] == ["M00004A"]
    # One scan each for the reopened keys, the closed keys, the stale partitions and their remaining rows.
    assert count_scans(written_dfs + collected_dfs, "/outcomes/000000") == 4


def test_publish_avoids_redundant_computation(spark, tmp_path):
    out = tmp_path / "out"
    listings = [listing(0, 1, range(10)), listing(0, 2, range(10, 15))]
    profiles_path = save(tmp_path, "detail_captures", [profile(1), profile(17)])
    reports = []

    def publish():
        listings_path = save(
            tmp_path, "listing_captures", listings, f"listings{len(listings)}"
        )
        reports.append(
            publication.publish_exports(
                spark, listings_path, profiles_path, str(out)
            ).report
        )

    initial_written_dfs, initial_collected_dfs = capture_dataframes(publish)
    listings.append(listing(0, 2, range(10, 20), attempt=2))
    _, collected_dfs = capture_dataframes(publish)

    assert [report["Raw Index"] for report in reports] == [15, 20]
    assert [
        len(read_export(out / name)) for name in ("raw_index", "page_log", "registry")
    ] == [20, 2, 2]
    assert not any(
        left.sameSemantics(right) for left, right in combinations(collected_dfs, 2)
    )
    assert (
        count_scans(initial_written_dfs + initial_collected_dfs, "/first_sightings/")
        == 0
    )
    for table in ("/changes/", "/outcomes/"):
        assert max(count_scans([df], table) for df in initial_written_dfs) == 1


def test_ingest_reports_counts_without_rereading_tables(spark, tmp_path, monkeypatch):
    failures = [
        profile(2, status=503),
        profile(3, status=None),
        profile(99, status=503),
    ]
    responses = {
        "listing": [listing(0, 1, range(10))],
        "detail": [profile(1), profile(4) | {"html": None}, *failures],
    }
    for kind, rows in responses.items():
        (tmp_path / kind).mkdir()
        lines = [
            json.dumps(row, default=lambda timestamp: timestamp.isoformat())
            for row in rows
        ]
        # The last line is a deliberately invalid synthetic record.
        (tmp_path / kind / "part.jsonl").write_text(
            "\n".join([*lines, *lines, '{"capture_id": null}'])
        )
    args = spark, *(f"{tmp_path}/{name}" for name in ("listing", "detail", "out"))
    counted_dfs, original_count = [], DataFrame.count
    monkeypatch.setattr(
        DataFrame, "count", lambda df: counted_dfs.append(df) or original_count(df)
    )

    report = ingest.ingest_stored_responses(*args).report
    expected = {
        "unreadable_lines": 2,
        "Final Output": 2,
        "dead_letters": 2,
        "still_pending": 6,
    }
    assert {name: report[name] for name in expected} == expected
    assert not counted_dfs
    assert ingest.ingest_stored_responses(*args).report == report


def test_empty_worklist_reports_zero_processed_records(spark, tmp_path):
    inputs = save(tmp_path, "detail_worklist", []), save(
        tmp_path, "detail_captures", [profile(1)]
    )
    df, report = details.enrich_with_details(spark, *inputs, f"{tmp_path}/out")
    assert df.isEmpty() and report["total_processed"] == 0
