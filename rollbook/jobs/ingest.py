"""Ingest directories of stored JSON Lines responses into the capture tables that downstream jobs read."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    from_json,
    inline,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.types import StructType

from rollbook import filesystem, schemas
from rollbook.jobs import registry
from rollbook.jobs.result import JobResult, finish_job
from rollbook.operators.captures import exclude_known_captures
from rollbook.runtime import run_concurrently, write_scratch_table
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.formats import JSON_LINES
from rollbook.sources.store import Store, publish

_NULLABLE_COLUMNS = ("http_status", "error", "final_url", "html")
_CORRUPT_RECORD_COLUMN = "_unparsed"


def _load_captures(
    spark: SparkSession, folder: str, output: str, kind: str, schema: StructType
) -> int:
    """Append the new captures in ``folder`` to their table and return the number of malformed lines."""
    lines = spark.read.text(
        filesystem.literal(folder), lineSep="\n", recursiveFileLookup=True
    )
    options = {
        **JSON_LINES.options,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parsed = from_json(
        "value",
        StructType([*schema]).add(_CORRUPT_RECORD_COLUMN, schemas.TEXT),
        options,
    )
    rows = lines.filter(col("value").rlike(r"\S")).select(
        "_metadata.file_path", "value", inline(array(parsed))
    )
    null_checks = array(
        *(isnull(name) for name in schema.names if name not in _NULLABLE_COLUMNS)
    )
    is_malformed = isnotnull(_CORRUPT_RECORD_COLUMN) | array_contains(null_checks, True)
    malformed_line = when(is_malformed, col("value")).alias("line")
    rows = write_scratch_table(
        rows.select(*schema.names, col("file_path").alias("file"), malformed_line),
        "zstd",
    )

    capture_store = Store(spark, f"{output}/{kind}_captures", schema)
    valid_captures = rows.filter("line IS NULL").select(schema.names)
    if capture_store.last_step() is None:
        capture_store.append(valid_captures)
    elif not (
        new_captures := exclude_known_captures(valid_captures, capture_store.read())
    ).isEmpty():
        capture_store.append(new_captures)
    return publish(
        rows.filter("line IS NOT NULL").select("file", "line"),
        f"{output}/unreadable_{kind}_lines",
    )


def load_responses(
    spark: SparkSession, listing_responses: str, detail_responses: str, output: str
) -> JobResult:
    """Load two JSON Lines directories into ``listing_captures`` and ``detail_captures``, skipping known captures.

    Lines that are malformed or lack a required field are quarantined, along with their source file path, in
    ``unreadable_listing_lines`` or ``unreadable_detail_lines``.
    """
    for folder in (listing_responses, detail_responses):
        filesystem.require_path(spark, folder)
    malformed_counts = run_concurrently(
        spark,
        partial(
            _load_captures,
            spark,
            listing_responses,
            output,
            "listing",
            schemas.LISTING_CAPTURES,
        ),
        partial(
            _load_captures,
            spark,
            detail_responses,
            output,
            "detail",
            schemas.DETAIL_CAPTURES,
        ),
    )
    listings = Store(
        spark, f"{output}/listing_captures", schemas.LISTING_CAPTURES
    ).read()
    return finish_job(
        "load responses", listings, {"unreadable_lines": sum(malformed_counts)}
    )


def ingest_stored_responses(
    spark: SparkSession,
    listing_responses: str,
    detail_responses: str,
    output: str,
    site: Site = DEFAULT_SITE,
) -> JobResult:
    """Load the stored responses into capture tables, then build the registry from them."""
    load_result = load_responses(spark, listing_responses, detail_responses, output)
    result = registry.build_registry(
        spark, f"{output}/listing_captures", f"{output}/detail_captures", output, site
    )
    return finish_job(
        "ingest responses", result.table, load_result.report | result.report
    )
