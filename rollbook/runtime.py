"""SparkSession setup, shared scratch storage and execution helpers."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from rollbook import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SPLIT_BYTES = 128 * 1024 * 1024

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Registry text compresses so well that the default minimum coalesces small jobs into a single partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # Jobs and micro-batches repeat the same plans, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. These settings do not affect results."""
    builder = SparkSession.builder.appName("rollbook").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="rollbook-")
    # Spark only reads this setting at startup, so later changes must be applied explicitly.
    if (
        not checkpoint_dir
        or posixpath.normpath(urlsplit(shared_dir).path) not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/rollbook-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back. Prefer this to ``materialize`` for partial reads or iterative joins.

    Parquet allows column pruning and gives the planner accurate size statistics. A checkpoint inherits its plan's
    estimate, which multiplies with every join. Long text benefits from stronger ``compression`` than the session default.
    """
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.literal(path))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a file scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark will broadcast ``df`` unasked, its size being under ``autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(keys_df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Add a broadcast hint if ``keys_df`` has at most ``max_rows`` rows.

    Runs a count, and expects materialized input with a few fixed-width columns. Broadcasting avoids shuffling
    the text-heavy side of a join. Above the limit, the join shuffles both sides.
    """
    return broadcast(keys_df) if keys_df.count() <= max_rows else keys_df


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Inputs with at least one file or one full split per core are returned unchanged, so large tables
    never incur this shuffle.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(files) < parallelism:
        return df
    total_bytes = sum(filesystem.file_size(spark, unquote(file)) for file in files)
    return (
        df.repartition(parallelism) if total_bytes < parallelism * _SPLIT_BYTES else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
