import re

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def assert_native(monkeypatch):
    """Return an assertion that the plans of a result and its intermediate writes have no Python UDFs or cross joins."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    def assert_native_plans(result):
        for df in (*written_dfs, result):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return assert_native_plans
