"""Row-level cleaning, repair and validation of index rows and detail records."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import dedup
from rollbook.operators import columns, index_quality, records
from rollbook.runtime import new_scratch_dir, repartition_if_small
from rollbook.schemas import ADDRESS_FIELD, SPECIALTY_FIELD
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.tables import read_table, table_path


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace and replace nulls with '' in the main text columns of the detail records."""
    text_columns = [
        "license",
        "name",
        "qualifications",
        ADDRESS_FIELD,
        "tel",
        "raw_text_snapshot",
    ]
    return columns.clean_text_columns(
        repartition_if_small(
            read_table(spark, data_dir, "detail_records").select(
                "record_id", *text_columns
            )
        )
    )


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lineage columns to each detail record: the actual fetch month, scrape status and request URL."""
    fetches = read_table(spark, data_dir, "detail_records").select(
        "record_id", "license", "fetched_at"
    )
    lineage = {"scrape_status": "success", "detail_post_url": DEFAULT_SITE.detail_url}
    return columns.add_run_metadata(fetches, "fetched_at", lineage)


def split_value_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record's specialty field and both registration fields into value and date."""
    dated_columns = [
        SPECIALTY_FIELD,
        "type_of_first_registration_date",
        "type_of_current_registration_date",
    ]
    return records.split_value_date(
        read_table(spark, data_dir, "detail_records"), dated_columns
    )


def extract_postal_codes(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract the postal code from each record's address and compare it with the stored code."""
    return records.recover_postal_codes(
        read_table(spark, data_dir, "detail_records"), site=site
    )


def extract_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each practitioner's name from the stored page text, for repairing missing or incorrect names."""
    return records.recover_names(read_table(spark, data_dir, "detail_records"))


def resolve_urls(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Make each index row's URL absolute, rebuilding empty or JavaScript links from the license."""
    return index_quality.resolve_urls(
        read_table(spark, data_dir, "index_az"), site=site
    )


def extract_identifiers(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract the license from each index row's URL or name, flagging rows that link to a different license."""
    return index_quality.recover_licenses(
        read_table(spark, data_dir, "index_az"), site=site
    )


def validate_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw index rows that should be quarantined instead of merged, each with its failed checks."""
    quarantine = dedup.validate_index(
        spark, table_path(data_dir, "index_az"), new_scratch_dir(spark)
    ).table
    return columns.nulls_to_empty(quarantine.select("seq", "license", "reasons"))
