"""Plans for tracking changes to the register and its profiles over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, to_date

from rollbook.jobs import maintenance
from rollbook.operators import history, presence
from rollbook.runtime import new_scratch_dir
from rollbook.sources.tables import read_table, table_path


def track_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license's current profile with a content hash and first-seen, last-seen and last-changed times."""
    return maintenance.track_profile_changes(
        spark, table_path(data_dir, "detail_records"), new_scratch_dir(spark)
    ).table


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 profile history with validity intervals. Reverting to earlier content creates a new version."""
    return maintenance.profile_versions(
        spark, table_path(data_dir, "detail_records"), new_scratch_dir(spark)
    ).table


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each monthly crawl: start and end times, indexed licenses, new licenses and updated profiles."""
    input_paths = table_path(data_dir, "index_az"), table_path(
        data_dir, "detail_records"
    )
    return maintenance.run_summary(spark, *input_paths, new_scratch_dir(spark)).table


def profile_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level profile change log, covering changes such as relocations, renewals and new specialties."""
    return history.field_changes(read_table(spark, data_dir, "detail_records"))


def profile_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each month's listed licenses to their latest profile at that time, adding its age in days."""
    monthly_sightings = presence.get_latest_monthly_sightings(
        read_table(spark, data_dir, "index_az")
    )
    as_of_profiles = history.profiles_as_of(
        monthly_sightings,
        read_table(spark, data_dir, "detail_records"),
        ["primary_place_of_practice"],
    )
    return as_of_profiles.withColumn(
        "age_days", datediff(to_date("as_of"), to_date("fetched_at"))
    )


def monthly_registry_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses added, removed or renamed in the index between consecutive months."""
    return presence.monthly_changes(read_table(spark, data_dir, "index_az"))


def license_presence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of consecutive months in which each license was listed, to identify lapses and relistings."""
    return presence.presence_spans(read_table(spark, data_dir, "index_az"))


def refresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly captured pages into the profiles table and return it with the outcome for each license."""
    captures_path = table_path(data_dir, "detail_captures")
    records_path = table_path(data_dir, "detail_records")
    return maintenance.refresh_profiles(
        spark, captures_path, new_scratch_dir(spark), records_path
    ).table


def affiliation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per continuous period of affiliation between a license and any of its practice locations."""
    input_paths = table_path(data_dir, "detail_records"), table_path(
        data_dir, "detail_captures"
    )
    return maintenance.affiliation_history(
        spark, *input_paths, new_scratch_dir(spark)
    ).table
