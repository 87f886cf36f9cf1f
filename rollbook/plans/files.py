"""Plans for ingesting CSV feed files and writing exports."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import deliveries, exports
from rollbook.operators import feeds
from rollbook.operators.columns import union_sources
from rollbook.operators.index_quality import build_golden_records
from rollbook.operators.name_matching import match_unlicensed
from rollbook.runtime import new_scratch_dir
from rollbook.sources.tables import read_table, table_path


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column of each delivered file holds license, name, letter and board, and whether it can be used."""
    return deliveries.check_feed_headers(
        spark, table_path(data_dir, "feed_files"), new_scratch_dir(spark)
    ).table


def read_string_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every feed file cell as a string, preserving the source headers and order."""
    return deliveries.read_feed_cells(
        spark, table_path(data_dir, "feed_files"), new_scratch_dir(spark)
    ).table


def read_inferred_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each feed column and report where casting would drop leading zeros."""
    return feeds.profile_column_types(
        feeds.explode_cells(read_table(spark, data_dir, "feed_files"))
    )


def merge_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge feed files with differing headers into one registry, resolving duplicates to the earliest delivery."""
    return deliveries.merge_feed_files(
        spark, table_path(data_dir, "feed_files"), new_scratch_dir(spark)
    ).table


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export detail records to spreadsheet-compatible CSV and read them back, with null strings as ''."""
    return exports.export_details_csv(
        spark, table_path(data_dir, "detail_records"), new_scratch_dir(spark)
    ).table


def append_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the A-Z index through an append-only CSV log, preserving quotes, line breaks and padding."""
    return exports.append_index_csv(
        spark, table_path(data_dir, "index_az"), new_scratch_dir(spark)
    ).table


def append_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both index feeds to one table and read it back with schema evolution (the second feed adds a column)."""
    batch_paths = {name: table_path(data_dir, name) for name in ("index_a", "index_az")}
    return exports.append_evolving(spark, batch_paths, new_scratch_dir(spark)).table


def append_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip detail records through JSON Lines and return the main columns with each line's field count."""
    records = exports.append_details_jsonl(
        spark, table_path(data_dir, "detail_records"), new_scratch_dir(spark)
    ).table
    text_columns = ["license", "name", "practice_postal_code", "raw_text_snapshot"]
    return records.select(
        "record_id", "run_month", "fetched_at", *text_columns, "n_fields"
    )


def rejected_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records that have more fields than their header, with their source file and position."""
    return deliveries.rejected_feed_records(
        spark, table_path(data_dir, "feed_files"), new_scratch_dir(spark)
    ).table


def match_unlicensed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each feed record without a valid license to the registered license with the closest name."""
    sightings = union_sources(
        {name: read_table(spark, data_dir, name) for name in ("index_a", "index_az")}
    )
    records = feeds.extract_feed_records(
        feeds.resolve_headers(read_table(spark, data_dir, "feed_files"))
    )
    return match_unlicensed(records, build_golden_records(sightings))
