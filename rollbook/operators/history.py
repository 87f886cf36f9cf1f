"""Track profile changes across fetches.

A continuously polled license can become a hot key, so comparisons with earlier fetches use
``Ordering`` rather than a window partitioned by license.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    when,
)

from rollbook.functions.fields import license_key
from rollbook.functions.text import cleaned
from rollbook.operators import requests
from rollbook.operators.dedup import last_per_key
from rollbook.operators.ordering import Ordering
from rollbook.operators.profiles import profile_struct
from rollbook.operators.records import FETCH_ORDER, filter_valid_records
from rollbook.schemas import (
    ADDRESS_FIELD,
    LABELLED_FIELDS,
    PLACE_FIELD,
    SPECIALTY_FIELD,
    TEXT,
    TIME,
    schema,
)
from rollbook.site import DEFAULT_SITE, Site

FETCH_ORDERING = Ordering(["license"], FETCH_ORDER)

# Tracked detail columns, mapped to their names in the profiles table. A change to any of them creates a new version.
CONTENT_COLUMNS = {
    "name": "name",
    "qualifications": "qualifications",
    "type_of_first_registration_date": "first_registration",
    "type_of_current_registration_date": "current_registration",
    "practising_certificate_start_date": "pc_start",
    "practising_certificate_end_date": "pc_end",
    "type_of_register_medical_professional": "type_of_register",
    SPECIALTY_FIELD: "specialist_entry",
    "entry_date_into_register_of_family_physicians": "family_physician_entry",
    PLACE_FIELD: "department_or_place_name",
    ADDRESS_FIELD: "address",
    "tel": "tel",
}
PROFILES_SCHEMA = schema(
    **dict.fromkeys(
        [
            "license",
            "name",
            "detail_url",
            *CONTENT_COLUMNS.values(),
            "map_url",
            "profile_hash",
        ],
        TEXT,
    ),
    **dict.fromkeys(["first_seen", "last_seen", "last_changed"], TIME),
)


def content_array(columns: Sequence[str] = tuple(CONTENT_COLUMNS)) -> Column:
    """Return the cleaned column values as a single array."""
    return array(*map(cleaned, columns))


def _content_hash(content: Column) -> Column:
    # Cleaned values contain no newlines, so the delimiter is unambiguous.
    return sha2(array_join(content, "\n"), 256)


def _with_previous_content(
    records: DataFrame, content: Column, *passthrough_cols: Column | str
) -> DataFrame:
    """Return each valid fetch with its ``content`` and the preceding fetch's content in ``previous``."""
    fetches = FETCH_ORDERING.slice(
        filter_valid_records(records),
        lambda df: df.select(
            "license", *FETCH_ORDER, content.alias("content"), *passthrough_cols
        ),
    )
    return FETCH_ORDERING.last_before(fetches, "previous", ["content"])


def _is_new_version() -> Column:
    return ~col("content").eqNullSafe(col("previous.content"))


def build_profile_state(records: DataFrame) -> DataFrame:
    """Return each license's latest content and hash, with first-seen, last-seen and last-changed timestamps."""
    fetches = _with_previous_content(
        records, content_array(), cleaned("final_detail_url").alias("detail_url")
    )
    changed_at = when(_is_new_version(), col("fetched_at")).alias("changed_at")
    latest_fetches = last_per_key(
        fetches.select("license", *FETCH_ORDER, "content", "detail_url", changed_at),
        ["license"],
        FETCH_ORDER,
        first_seen=F.min("fetched_at"),
        last_changed=F.max("changed_at"),
    )
    return _select_profile_columns(latest_fetches)


def _select_profile_columns(
    latest_fetches: DataFrame, *extra_cols: Column
) -> DataFrame:
    name, *values = (
        col("content")[index].alias(column)
        for index, column in enumerate(CONTENT_COLUMNS.values())
    )
    return latest_fetches.select(
        "license",
        name,
        "detail_url",
        *values,
        lit("").alias("map_url"),
        _content_hash(col("content")).alias("profile_hash"),
        "first_seen",
        col("fetched_at").alias("last_seen"),
        "last_changed",
        *extra_cols,
    )


def captures_to_fetches(
    captures: DataFrame, site: Site = DEFAULT_SITE, *passthrough_cols: str
) -> DataFrame:
    """Convert each key's selected profile page to a fetch, with a rejection ``reason`` if it is invalid."""
    pages = (
        requests.answers(captures, profile_struct(site), site)
        .filter("succeeded")
        .select("*", "found.*")
    )
    pages = pages.withColumns(
        {"name": col("detail_name"), "license": cleaned("detail_license")}
    )
    rejection_reason = (
        when(col("page_error_flag") == "Y", "error_page")
        .when(col("license") == "", "missing")
        .when(col("record_key") != license_key(col("license")), "mismatch")
    )
    return pages.select(
        "record_key",
        "capture_id",
        "license",
        col("captured_at").alias("fetched_at"),
        content_array().alias("content"),
        cleaned("final_detail_url").alias("detail_url"),
        rejection_reason.alias("reason"),
        *passthrough_cols,
    )


def compute_profile_upserts(profiles: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the ``build_profile_state`` rows to upsert, with their ``outcome``, given one newer fetch per license."""
    existing = profiles.select(
        "license",
        struct("profile_hash", "first_seen", "last_seen", "last_changed").alias("old"),
    )
    upserts = fetches.join(existing, "license", "left").filter(
        "old IS NULL OR old.last_seen < fetched_at"
    )
    is_unchanged = _content_hash(col("content")).eqNullSafe(col("old.profile_hash"))
    timestamps = {
        "first_seen": coalesce("old.first_seen", "fetched_at"),
        "last_changed": when(is_unchanged, col("old.last_changed")).otherwise(
            col("fetched_at")
        ),
    }
    outcome = (
        when(isnull("old"), "new").when(is_unchanged, "unchanged").otherwise("changed")
    )
    return _select_profile_columns(
        upserts.withColumns(timestamps), outcome.alias("outcome")
    )


def profile_versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per run of fetches with identical content, valid until the next version."""
    fetches = _with_previous_content(
        records, _content_hash(content_array()), cleaned("name").alias("name")
    )
    starts_version = col("opens")
    n_prior_versions = col("earlier_versions")
    fetches = fetches.withColumn("opens", _is_new_version()).drop("previous")
    fetches = FETCH_ORDERING.sum_before(
        fetches, "earlier_versions", starts_version.cast("int")
    )

    # A fetch that starts a version is also emitted for the previous version, to set that version's valid_to.
    version_numbers = when(
        starts_version, array(n_prior_versions + 1, n_prior_versions)
    ).otherwise(array(n_prior_versions))
    exploded = fetches.select(
        "*", posexplode(version_numbers).alias("role", "version_no")
    ).filter(col("version_no") > 0)
    is_in_version = col("role") == 0
    return exploded.groupBy("license", col("version_no").cast("int")).agg(
        F.max(when(is_in_version & starts_version, col("record_id"))).alias(
            "record_id"
        ),
        F.max(when(is_in_version & starts_version, col("name"))).alias("name"),
        F.min("fetched_at").alias("valid_from"),
        F.max(when(~is_in_version, col("fetched_at"))).alias("valid_to"),
        count_if(is_in_version).alias("n_fetches"),
    )


def updates_per_month(records: DataFrame) -> DataFrame:
    """Count the licenses whose content changed in each ``run_month``, excluding initial versions."""
    fetches = _with_previous_content(
        records, _content_hash(content_array()), "run_month"
    )
    updates = fetches.filter(col("content") != col("previous.content"))
    return updates.groupBy("run_month").agg(
        count_distinct("license").alias("updated_profiles")
    )


def field_changes(records: DataFrame) -> DataFrame:
    """Return one row per fetch and field whose value differs from the previous fetch."""
    columns = ["name", *LABELLED_FIELDS]
    fetches = _with_previous_content(records, content_array(columns)).filter(
        col("content") != col("previous.content")
    )
    zipped_fields = arrays_zip(lit(columns), "previous.content", "content")
    field_values = fetches.select(
        "license",
        *FETCH_ORDER,
        inline(zipped_fields).alias("field_name", "old_value", "new_value"),
    )
    return field_values.filter(col("old_value") != col("new_value")).select(
        "record_id",
        "field_name",
        "license",
        col("fetched_at").alias("changed_at"),
        "old_value",
        "new_value",
    )


def profiles_as_of(
    lookups: DataFrame, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """As-of join each ``(license, as_of)`` row to the latest valid fetch at or before that time.

    Both sides are unioned into one timeline, which avoids joining each lookup to all of a license's fetches.
    """
    fetches = filter_valid_records(records).select(
        "license",
        *FETCH_ORDER,
        lit(False).alias("is_moment"),
        *(cleaned(name).alias(name) for name in columns),
    )
    lookup_events = lookups.withColumns(
        {"fetched_at": col("as_of"), "is_moment": lit(True)}
    )
    timeline = Ordering(["license"], ["fetched_at", "is_moment", "record_id"])
    events = timeline.slice(
        lookup_events.unionByName(fetches, allowMissingColumns=True)
    )
    joined = timeline.last_before(
        events, "known", columns, among=~col("is_moment")
    ).filter("is_moment")
    return joined.select(
        *lookups.columns,
        *(f"known.{name}" for name in ["record_id", "fetched_at", *columns]),
    )
