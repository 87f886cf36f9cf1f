"""Validate detail records and extract fields from their text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif

from rollbook.functions import fields
from rollbook.functions.text import cleaned, or_empty
from rollbook.operators.columns import clean_text_columns
from rollbook.operators.dedup import last_per_key
from rollbook.runtime import repartition_if_small
from rollbook.schemas import ADDRESS_FIELD
from rollbook.site import DEFAULT_SITE, Site

FETCH_ORDER = ["fetched_at", "record_id"]


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep records that have a license and are not error pages. Only the license column is cleaned."""
    valid_records = records.filter(
        (cleaned("license") != "") & (cleaned("page_error_flag") != "Y")
    )
    return clean_text_columns(valid_records, ["license"])


def get_latest_profiles(
    records: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the license and cleaned ``columns`` of the latest valid record per license.

    Any ``aggregates`` are computed over all valid records of the license.
    """
    valid_records = filter_valid_records(records).select(
        "license", *FETCH_ORDER, *columns
    )
    latest = last_per_key(valid_records, ["license"], FETCH_ORDER, **aggregates)
    return clean_text_columns(latest.drop(*FETCH_ORDER), columns)


def split_value_date(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to one row per record and column, splitting each ``text (date)`` into value and date."""
    unpivoted = clean_text_columns(records, columns).unpivot(
        "record_id", list(columns), "field_name", "text"
    )
    return unpivoted.select(
        "record_id",
        "field_name",
        fields.value_before_date("text").alias("value"),
        fields.trailing_date("text").alias("date_text"),
    ).withColumn("parsed_date", fields.parse_date("date_text"))


def recover_names(records: DataFrame) -> DataFrame:
    """Extract the name preceding each record's license in its page text, using free-form and uppercase patterns."""
    cleaned_records = clean_text_columns(
        repartition_if_small(records), ["license", "raw_text_snapshot"]
    )
    license_id = nullif("license", lit(""))
    text = col("raw_text_snapshot")
    return cleaned_records.select(
        "record_id",
        or_empty(fields.free_name(text, license_id)).alias("free_name"),
        or_empty(fields.capitals_name(text, license_id)).alias("capitals_name"),
    )


def recover_postal_codes(records: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract the postal code from each record's address and flag whether it matches the stored code."""
    postal_code = fields.postal_code(ADDRESS_FIELD, site)
    return records.select(
        "record_id",
        cleaned(ADDRESS_FIELD).alias("practice_address_full"),
        postal_code.alias("postal_code"),
        (postal_code == cleaned("practice_postal_code")).alias("matches_stored"),
    )
