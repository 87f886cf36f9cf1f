"""Helpers for building small test tables and comparing results with expected rows."""

import csv
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.schemas import TABLES
from rollbook.sources.store import Store

# Force multiple partitions and shuffle joins so that small test data is processed like large data.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_params_concurrently(request, param_name, func):
    """Run ``func`` on the parameter of each selected test using this fixture; return completed futures by value.

    Small queries spend most of their time in planning and scheduling, so running them concurrently saves minutes.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    values = [test.callspec.params[param_name] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {value: pool.submit(func, value) for value in values}


def at(seconds):
    return datetime(2026, 1, 1) + timedelta(seconds=seconds)


def load(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def save(data_dir, table_name, rows, file_name=None):
    """Write dicts to Parquet with the named table's schema and return the path. Missing keys become null."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    path = f"{data_dir}/{file_name or table_name}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )
    return path


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])),
        TABLES[table_name],
    )


def rows_of(df):
    return df.toArrow().to_pylist()


def evaluate_expression(spark, texts, expression):
    """Evaluate an expression over the ``text`` column for each input string, returning results in input order."""
    df = spark.createDataFrame(
        pa.table({"no": range(len(texts)), "text": pa.array(texts, pa.string())})
    )
    rows = rows_of(df.repartition(4).select("no", expression.alias("value")))
    return [row["value"] for row in sorted(rows, key=lambda row: row["no"])]


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            if Path(f"{data_dir}/{table_name}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                    table_name
                )
        result = connection.execute(statement)
        return [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]


def _row_multiset(rows):
    def normalize(value):
        return f"{value:.12g}" if isinstance(value, float) else repr(value)

    return Counter(
        tuple(sorted((name, normalize(value)) for name, value in row.items()))
        for row in rows
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order. Either may be a DataFrame."""
    actual_counts, expected_counts = (
        _row_multiset(data if isinstance(data, list) else rows_of(data))
        for data in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (
        unexpected or missing
    ), f"unexpected {sorted(unexpected)[:2]}, missing {sorted(missing)[:2]}"


def read_manifest_files(path):
    """List an export's files using only its manifest, as an external tool would."""
    return [
        Path(path, line)
        for line in Path(path, "current_files.txt").read_text().splitlines()
    ]


def current_files(spark, path, suffix):
    """Return the files in the manifest, asserting that they are exactly the files the library would read."""
    folders = Store.found_at(spark, str(path)).folders()
    files = read_manifest_files(path) if folders else []
    assert sorted(files) == sorted(
        file for folder in folders for file in Path(folder).rglob(f"*.{suffix}")
    )
    return files


def read_csv_output(spark, path):
    """Read the current rows of a CSV output in file order, as a non-Spark reader would."""
    rows = []
    for file in current_files(spark, path, "csv"):
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_file_mtimes(folder):
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def get_plan_nodes(plan):
    """Yield every node of a physical plan, including those inside adaptive query stages."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from get_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from get_plan_nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from get_plan_nodes(plan.children().apply(index))


def _sum_metric(action, node_name, metric):
    """Sum a metric over one type of plan node, across all queries that an action writes or collects."""
    captured_dfs = []
    original_init = DataFrameWriter.__init__
    original_collect = DataFrame.collect
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, df: captured_dfs.append(df) or original_init(writer, df),
        )
        patch.setattr(
            DataFrame,
            "collect",
            lambda df: captured_dfs.append(df) or original_collect(df),
        )
        if node_name == "Exchange":
            original_checkpoint = DataFrame.checkpoint
            patch.setattr(
                DataFrame,
                "checkpoint",
                lambda df: captured_dfs.append(df) or original_checkpoint(df),
            )
        action()
    total = 0
    for df in captured_dfs:
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        nodes = (
            node
            for node in get_plan_nodes(execution.executedPlan())
            if node.nodeName().startswith(node_name)
        )
        total += sum(node.metrics().apply(metric).value() for node in nodes)
    return total


def count_scanned_rows(action):
    """Count the rows an action reads from Parquet files after pruning and data skipping."""
    return _sum_metric(action, "Scan parquet", "numOutputRows")


def count_shuffled_rows(action):
    """Count the rows an action shuffles, including shuffles upstream of its checkpoints."""
    return _sum_metric(action, "Exchange", "shuffleRecordsWritten")
