"""Tests for the CLI and for invariants that every named query must satisfy."""

import json
import re

import pytest
from pyspark.sql import DataFrameWriter

from rollbook import cli
from rollbook.plans import details, listings, profiles
from rollbook.schemas import TABLES
from rollbook.sources.store import read_output
from tests.support import get_plan_nodes, read_csv_output, run_params_concurrently, save

QUERIES = cli.discover_queries()
FIXED_ROW_COUNTS = {"duplicate_summary": 3, "stage_counts": 3, "progress_counters": 1}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLES:
        save(empty_dir, table_name, [])

    def run_query(name):
        result_df = QUERIES[name](spark, str(empty_dir))
        return get_physical_plan(result_df), result_df.collect()

    return run_params_concurrently(request, "name", run_query)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_and_avoids_cross_joins(empty_results, name):
    plan, rows = empty_results[name].result()
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert QUERIES[name].__doc__


@pytest.mark.parametrize(
    "query, python_passes",
    [
        (profiles.extract_labeled_fields, 0),
        (profiles.extract_profiles, 1),
        (listings.extract_mentions, 0),
        (listings.filter_result_pages, 1),
        (listings.extractor_agreement, 1),
        (listings.extract_listing_by_anchor, 1),
        (profiles.unknown_labels, 1),
    ],
)
def test_scans_pages_once_and_uses_python_udfs_only_for_nested_html(
    spark, small_dir, query, python_passes
):
    plan = get_physical_plan(query(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("EvalPython")) == (1, python_passes)


def test_progress_counters_prunes_html_column(spark, small_dir, capsys):
    details.progress_counters(spark, small_dir).explain("formatted")
    assert "html:string" not in capsys.readouterr().out


def test_cli_runs_jobs_queries_and_streams(spark, small_dir, tmp_path, capsys):
    def run_cli(*args):
        cli.main([*map(str, args), "--output", str(tmp_path)])
        return json.loads(capsys.readouterr().out)

    report = run_cli("dedup-keep-first", "--index", f"{small_dir}/index_az.parquet")
    assert report["unique_licenses"] == len(
        read_csv_output(spark, tmp_path / "unique_licenses")
    )
    assert run_cli("query", "--name", "stage_counts", "--data-dir", small_dir) == {
        "stage_counts": 3
    }

    (tmp_path / "site.json").write_text('{"license_pattern": "RN-[0-9]+"}')
    report = run_cli(
        "validate-index",
        "--index",
        f"{small_dir}/index_az.parquet",
        "--site",
        tmp_path / "site.json",
    )
    assert report["accepted"] == 0

    save(
        tmp_path / "arrivals",
        "index_az",
        [{"seq": seq, "license": f"M{seq % 2}A"} for seq in range(5)],
    )
    assert run_cli("stream-new-licenses", "--arrivals", tmp_path / "arrivals") == {
        "rows": 2
    }


@pytest.mark.parametrize(
    "name",
    [
        "build_registry",
        "audit_registry",
        "practice_affiliations",
        "spread_multi_values",
    ],
)
def test_writes_never_sort_or_shuffle_html_by_key(spark, small_dir, monkeypatch, name):
    captured_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: captured_dfs.append(df) or original_init(writer, df),
    )
    captured_dfs.append(QUERIES[name](spark, small_dir))
    for df in captured_dfs:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
        )
        for node in get_plan_nodes(df._jdf.queryExecution().executedPlan()):
            if re.match("Sort|Exchange (hash|range)", node.simpleString(1)):
                assert "html" not in node.schema().catalogString()


def test_query_accepts_custom_site_config(spark, tmp_path):
    (tmp_path / "site.json").write_text(
        json.dumps({"link_phrase": "Open", "base_url": "https://nurses.example"})
    )
    save(
        tmp_path,
        "listing_captures",
        [{"capture_id": 1, "html": "<a href='/7'>Open</a>"}],
    )
    options = [
        "--data-dir",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
        "--site",
        f"{tmp_path}/site.json",
    ]
    cli.main(["query", "--name", "extract_links", *options])
    assert (
        read_output(spark, f"{tmp_path}/out/extract_links").first().url
        == "https://nurses.example/7"
    )
    with pytest.raises(SystemExit, match="letter_overlap takes no site"):
        cli.main(["query", "--name", "letter_overlap", *options])
