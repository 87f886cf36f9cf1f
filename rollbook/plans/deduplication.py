"""Deduplicate the raw index feeds to one row per license, and audit the duplicates."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import dedup as jobs
from rollbook.operators import columns, dedup, index_quality
from rollbook.runtime import new_scratch_dir
from rollbook.schemas import INDEX_COLUMNS
from rollbook.sources.tables import read_table, table_path


def _read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ("index_a", "index_az")}


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both index feeds by column name, tagging each row with its source and source rank."""
    return columns.union_sources(_read_feeds(spark, data_dir))


def merge_and_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registry from the first row per license, kept intact, preferring the letter-A feed to the A-Z feed."""
    feed_paths = table_path(data_dir, "index_a"), table_path(data_dir, "index_az")
    return jobs.merge_and_dedupe(
        spark, *feed_paths, new_scratch_dir(spark)
    ).table.select(*INDEX_COLUMNS, "source", "seq")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per license in the A-Z index. The result is the worklist for the detail step."""
    deduplicated = jobs.dedup_keep_first(
        spark, table_path(data_dir, "index_az"), new_scratch_dir(spark)
    ).table
    return deduplicated.select("seq", *INDEX_COLUMNS)


def duplicate_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all A-Z index rows with a duplicate license, numbered so that each group is contiguous for review."""
    duplicates = jobs.duplicate_review(
        spark, table_path(data_dir, "index_az"), new_scratch_dir(spark)
    ).table
    return duplicates.select("seq", *INDEX_COLUMNS, "group_size", "review_no")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose license is duplicated within a month and letter, e.g. when a page is appended twice."""
    index = columns.nulls_to_empty(read_table(spark, data_dir, "index_az"))
    return dedup.duplicate_rows(index, ["run_month", "query_letter", "license"])


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct licenses and duplicates for each index feed and for both combined."""
    return index_quality.duplicate_summary(_read_feeds(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each funnel stage: raw index records, unique licenses and licenses with a profile."""
    return index_quality.compute_funnel(
        union_sources(spark, data_dir), read_table(spark, data_dir, "detail_records")
    )


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick each license's most frequent name and URL across all index records, so a bad first record is outvoted."""
    return index_quality.build_golden_records(union_sources(spark, data_dir))
