"""Prioritize profile fetches. A full crawl of the register is slow, so the order determines what is refreshed first."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, get, isnull, lit, nullif, to_date, when

from rollbook.functions import fields
from rollbook.functions.text import cleaned, is_full_match
from rollbook.operators.columns import clean_text_columns
from rollbook.operators.dedup import first_per_key
from rollbook.operators.ordering import add_row_numbers
from rollbook.operators.records import get_latest_profiles
from rollbook.operators.skew import salted_join
from rollbook.runtime import run_concurrently, write_scratch_table
from rollbook.site import DEFAULT_SITE, Site

# Ordered from highest to lowest priority.
FETCH_REASONS = ("no_profile", "name_differs", "certificate_ended", "routine")

_CERTIFICATE_END_COLUMN = "practising_certificate_end_date"


def _get_latest_names(index_records: DataFrame) -> DataFrame:
    """Return the first index record per license and name in the latest month, with its ``last_seen`` time."""
    latest_month = (
        index_records.select("run_month")
        .distinct()
        .agg(F.max(cleaned("run_month")))
        .scalar()
    )
    latest = index_records.filter(cleaned("run_month") == latest_month)
    latest = clean_text_columns(
        latest.select("license", "name", "query_letter", "seq", "seen_at")
    )
    return first_per_key(
        latest, ["license", "name"], ["seq"], last_seen=F.max("seen_at")
    )


def plan_fetches(
    index_records: DataFrame, detail_records: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Build a prioritized worklist of all well-formed licenses in the latest index month, each with a ``reason``.

    Rows are ordered by ``FETCH_REASONS``, then by oldest ``last_fetched``. ``name_differs`` means the license has
    non-empty names in the index and none matches its profile. ``certificate_ended`` means the certificate expired
    between the last fetch and the date of the latest index record.
    """
    profiles = get_latest_profiles(
        detail_records,
        ["name", _CERTIFICATE_END_COLUMN],
        last_fetched=F.max("fetched_at"),
    )
    write_tasks = (
        partial(write_scratch_table, df)
        for df in (_get_latest_names(index_records), profiles)
    )
    names, profiles = run_concurrently(index_records.sparkSession, *write_tasks)
    well_formed = names.filter(is_full_match("license", site.license_pattern))
    joined = salted_join(
        well_formed,
        profiles.withColumnRenamed("name", "profile_name"),
        ["license"],
        "left",
    )
    name_differs = bool_and(nullif("name", lit("")) != col("profile_name"))
    licenses = first_per_key(joined, ["license"], ["seq"], name_differs=name_differs)

    expiry_date = fields.parse_date(_CERTIFICATE_END_COLUMN)
    as_of_date = names.agg(to_date(F.max("last_seen"))).scalar()
    priority = (
        when(isnull("last_fetched"), 0)
        .when(col("name_differs"), 1)
        .when((expiry_date < as_of_date) & (expiry_date >= to_date("last_fetched")), 2)
        .otherwise(3)
    )
    prioritized = licenses.select(
        "license", "name", "query_letter", priority.alias("urgency"), "last_fetched"
    )
    numbered = add_row_numbers(
        prioritized, ["urgency", "last_fetched", "license"], "row_index"
    )
    reason = get(lit(list(FETCH_REASONS)), "urgency").alias("reason")
    return numbered.select(
        "row_index", "license", "name", "query_letter", reason, "last_fetched"
    )
