"""Tests for output stores under interrupted writes, replayed steps and repeated updates."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from rollbook import runtime
from rollbook.schemas import LONG, schema
from rollbook.sources.store import KeyedTable, Store, read_output
from tests.support import get_file_mtimes


def ids(df):
    return sorted(row.id for row in df.collect())


def test_appends_accumulate_until_table_is_replaced(spark, tmp_path):
    store = Store(spark, str(tmp_path / "odd [name] 100%"), schema(id=LONG))
    assert ids(store.read()) == []
    store.append(spark.range(2))
    store.append(spark.range(1))
    assert ids(store.read()) == [0, 0, 1]

    mtimes_before = get_file_mtimes(tmp_path)
    store.replace(spark.range(5, 6))
    assert (ids(store.read()), ids(store.read(before=1)), ids(store.read_step(1))) == (
        [5],
        [0, 1],
        [0],
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_writes_are_atomic_and_idempotent(spark, tmp_path, failing_write):
    store = Store(spark, str(tmp_path), schema(id=LONG))
    store.replace(spark.range(1), step=0)
    with failing_write("000001"):
        store.replace(spark.range(7), step=1)
    assert ids(store.read()) == [0]
    for size in (2, 3):
        store.replace(spark.range(size), step=1)
    assert ids(store.read()) == [0, 1]


def test_keyed_table_behaves_like_a_dictionary(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), schema(id=LONG, value=LONG), ["id"], compact_every=3
    )
    rng, expected = random.Random(0), {}
    for step in range(10):
        changes = [(key, step, rng.random() < 0.3) for key in rng.sample(range(12), 5)]
        table.update(
            spark.createDataFrame(changes, "id long, value long, gone boolean"),
            deleted=col("gone"),
        )
        assert dict(table.read(before=step).collect()) == expected
        expected = {
            key: value
            for key, value in expected.items()
            if key not in {change[0] for change in changes}
        }
        expected |= {key: value for key, value, is_deleted in changes if not is_deleted}
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
        assert len(Store(spark, str(tmp_path)).folders()) <= 4
    assert sorted(map(tuple, read_output(spark, str(tmp_path)).collect())) == sorted(
        expected.items()
    )


def test_checkpoints_use_configured_directory(spark, tmp_path):
    for checkpoint_dir in (str(tmp_path), spark.conf.get("spark.checkpoint.dir")):
        runtime.build_session(settings={"spark.checkpoint.dir": checkpoint_dir})
        existing_checkpoints = set(Path(checkpoint_dir).rglob("rdd-*"))
        materialized_df = runtime.materialize(spark.range(3))
        assert set(Path(checkpoint_dir).rglob("rdd-*")) - existing_checkpoints
        assert ids(materialized_df) == [0, 1, 2]
        assert runtime.new_scratch_dir(spark).startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_full_compaction_interval_grows_and_folder_count_stays_small(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), spark.range(0).schema, ["id"], compact_every=2
    )
    for step in range(12):
        table.update(spark.range(step, step + 2), step)
        assert len(table.store.folders()) <= max(step.bit_count(), 2)
    assert sorted(int(folder.name[:6]) for folder in tmp_path.glob("*-whole-*")) == [
        0,
        2,
        4,
        8,
    ]
    assert sorted(
        row.id for row in table.look_up(spark.range(9, 99), before=11).collect()
    ) == [9, 10, 11]
