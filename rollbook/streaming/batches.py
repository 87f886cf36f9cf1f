"""File stream sources and exactly-once micro-batch processing.

Spark may replay a batch after a failure. To stay idempotent, every job reads its tables as they were
before the batch and writes under the batch ID, which a store commits only once. No job sets a
watermark, because captures can arrive days late and must still be processed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook import filesystem
from rollbook.runtime import materialize

BatchHandler = Callable[[DataFrame, int], None]

FILES_PER_BATCH = 1000

# Keys never expire, so keep state off-heap in RocksDB and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    filesystem.require_path(spark, path)
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def run_batches(
    stream: DataFrame,
    output: str,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> None:
    """Pass each micro-batch of new or updated rows to ``handler``, resuming from the checkpoint in ``output``.

    Returns once all available files are processed, or keeps polling if ``trigger_interval`` is set.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on start, so set the defaults temporarily. User settings take precedence.
    conf = stream.sparkSession.conf
    unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_SETTINGS[key])
        query = writer.foreachBatch(handler).start()
    finally:
        for key in unset_keys:
            conf.unset(key)
    query.awaitTermination()


def run_stateful_batches(
    stream: DataFrame,
    output: str,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> None:
    """Call ``run_batches`` for a stream with a stateful aggregation or deduplication.

    Each batch is materialized exactly once, so the state store advances even if a replay writes nothing.
    """
    run_batches(
        stream,
        output,
        lambda batch_df, batch_id: handler(materialize(batch_df), batch_id),
        trigger_interval,
    )
