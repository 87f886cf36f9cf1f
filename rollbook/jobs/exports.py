"""Exports and append-only logs in CSV, JSON Lines and Parquet. Each job returns its output as read back from storage."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from rollbook import schemas
from rollbook.functions.text import quoted
from rollbook.jobs.result import JobResult, finish_job
from rollbook.operators.columns import nulls_to_empty
from rollbook.runtime import repartition_if_small
from rollbook.schemas import INDEX_COLUMNS, LONG, TEXT, schema
from rollbook.sources.formats import CSV, CSV_WITH_BOM, JSON_LINES
from rollbook.sources.store import Store, publish
from rollbook.sources.tables import read_input, read_json_lines

INDEX_LOG = schema(seq=LONG, **dict.fromkeys(INDEX_COLUMNS, TEXT))


def export_details_csv(spark: SparkSession, details: str, output: str) -> JobResult:
    """Overwrite ``details_export`` with the detail records as CSV, with a BOM so that spreadsheets detect UTF-8."""
    details_df = read_input(spark, details, schemas.DETAIL_RECORDS, required=[])
    export_store = Store(
        spark, f"{output}/details_export", details_df.schema, CSV_WITH_BOM
    )
    n_rows = publish(repartition_if_small(details_df), export_store.path, CSV_WITH_BOM)
    return finish_job(
        "export CSV", nulls_to_empty(export_store.read()), {"rows": n_rows}
    )


def append_index_csv(spark: SparkSession, index: str, output: str) -> JobResult:
    """Append a raw index to the CSV log ``index_log`` in a single pass, partitioned by month."""
    index_df = read_input(
        spark, index, schemas.INDEX_AZ, required=INDEX_COLUMNS, position="seq"
    )
    log_store = Store(spark, f"{output}/index_log", INDEX_LOG, CSV)
    step = log_store.append(
        index_df.select(INDEX_LOG.names),
        split_by=None if index_df.isEmpty() else "run_month",
    )
    return finish_job("append CSV", nulls_to_empty(log_store.read()), {"step": step})


def append_details_jsonl(spark: SparkSession, details: str, output: str) -> JobResult:
    """Append detail records to the JSON Lines log ``details_log`` in a single pass, partitioned by month."""
    details_df = nulls_to_empty(
        read_input(spark, details, schemas.DETAIL_RECORDS, required=["run_month"])
    )
    log_store = Store(spark, f"{output}/details_log", file_format=JSON_LINES)
    step = log_store.append(details_df, split_by="run_month")
    return finish_job(
        "append JSON Lines",
        read_json_lines(spark, log_store.folders(), details_df.schema),
        {"step": step},
    )


def append_evolving(
    spark: SparkSession, batches: Mapping[str, str], output: str
) -> JobResult:
    """Append named batches to ``store`` with schema evolution, and export the full table as ``merged``.

    Schemas are merged by column name on read, so adding a column does not rewrite or misalign existing data.
    """
    store = Store(spark, f"{output}/store")
    for source, path in batches.items():
        store.append(
            read_input(spark, path, schemas.INDEX_AZ, required=[]).withColumn(
                "source", lit(source)
            )
        )
    stored_df = store.read()
    merged_df = nulls_to_empty(
        stored_df.select(*map(quoted, sorted(stored_df.columns)))
    )
    return finish_job(
        "append batches",
        merged_df,
        {
            "rows": publish(
                repartition_if_small(merged_df), f"{output}/merged", CSV_WITH_BOM
            )
        },
    )
