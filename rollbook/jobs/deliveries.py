"""Ingest index exports delivered by partners as CSV files, and quarantine invalid files and records."""

from pyspark.sql import SparkSession

from rollbook import schemas
from rollbook.jobs.result import JobResult, finish_job
from rollbook.operators import feeds
from rollbook.runtime import materialize
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.formats import CSV_WITH_BOM
from rollbook.sources.store import publish, publish_tables
from rollbook.sources.tables import read_input


def check_feed_headers(
    spark: SparkSession, feed_files: str, output: str, site: Site = DEFAULT_SITE
) -> JobResult:
    """Resolve each file's columns by alias, and list files without a license column in ``refused_files``."""
    files_df = read_input(spark, feed_files, schemas.FEED_FILES)
    resolved_df = materialize(feeds.resolve_headers(files_df, site).drop("content"))
    n_refused = publish(feeds.refused_files(resolved_df), f"{output}/refused_files")
    return finish_job(
        "check feed headers",
        feeds.header_report(resolved_df),
        {"refused_files": n_refused},
    )


def read_feed_cells(spark: SparkSession, feed_files: str, output: str) -> JobResult:
    """Read each file's cells as strings, and write records with too many fields to ``rejected_records``."""
    files_df = read_input(spark, feed_files, schemas.FEED_FILES)
    n_rejected = publish(feeds.rejected_records(files_df), f"{output}/rejected_records")
    return finish_job(
        "read feed cells",
        feeds.explode_cells(files_df),
        {"rejected_records": n_rejected},
    )


def rejected_feed_records(
    spark: SparkSession, feed_files: str, output: str
) -> JobResult:
    """Keep each delivered record that has more fields than its header, uncut, in ``rejected_records``."""
    rejected_df = feeds.rejected_records(
        read_input(spark, feed_files, schemas.FEED_FILES)
    )
    return finish_job(
        "reject feed records", *publish_tables(output, rejected_records=rejected_df)
    )


def merge_feed_files(
    spark: SparkSession, feed_files: str, output: str, site: Site = DEFAULT_SITE
) -> JobResult:
    """Merge CSV files with differing headers into one registry, keeping the earliest delivered record per license.

    Files without a license column go to ``refused_files``, and records with too many fields to ``rejected_records``.
    """
    files_df = read_input(spark, feed_files, schemas.FEED_FILES)
    resolved_df = feeds.resolve_headers(files_df, site)
    combined_df, counts = publish_tables(
        output,
        combined=feeds.combine_accepted_records(resolved_df),
        refused_files=feeds.refused_files(resolved_df),
        rejected_records=feeds.rejected_records(files_df),
    )
    registry_df = materialize(feeds.earliest_per_license(combined_df))
    n_unique = publish(registry_df, f"{output}/registry", CSV_WITH_BOM)
    return finish_job(
        "merge feed files", registry_df, counts | {"unique_licenses": n_unique}
    )
