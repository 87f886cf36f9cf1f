"""Extract data from tables of profile page captures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from rollbook.functions import fields, markup, profile, sections
from rollbook.functions.arrays import let
from rollbook.functions.outline import label_texts
from rollbook.functions.text import cleaned, or_empty
from rollbook.operators.captures import is_success, select_distinct_captures
from rollbook.operators.requests import answers
from rollbook.runtime import repartition_if_small
from rollbook.schemas import ADDRESS_FIELD, LABELLED_FIELDS
from rollbook.site import DEFAULT_SITE, Site


def labelled_fields(site: Site) -> tuple[str, ...]:
    """Return the standard labelled field names, followed by any additional ones in ``site.labels``."""
    return tuple(dict.fromkeys([*LABELLED_FIELDS, *site.labels.values()]))


def profile_columns(site: Site) -> tuple[str, ...]:
    page_columns = (
        "final_detail_url",
        "page_title",
        "page_error_flag",
        "raw_text_snapshot",
        "detail_name",
        "detail_license",
    )
    return (
        *page_columns,
        *labelled_fields(site),
        "practice_address_full",
        "practice_postal_code",
    )


def page_segments(site: Site) -> Column:
    """Parse the ``html`` column into labelled segments."""
    return let(markup.text_lines("html"), lambda lines: profile.segments(lines, site))


def _labelled_values(segments: Column, site: Site) -> Column:
    return let(
        segments,
        lambda bound_segments: profile.last_field_values(
            bound_segments, labelled_fields(site)
        ),
    )


def _labelled_columns(values: Column, site: Site) -> list[Column]:
    return [
        values[index].alias(name) for index, name in enumerate(labelled_fields(site))
    ]


def profile_struct(site: Site = DEFAULT_SITE) -> Column:
    """Build a struct of the ``profile_columns`` from the ``html`` and ``final_url`` columns."""

    def parse_text(page_text: Column) -> Column:
        lines = page_text["lines"]
        return struct(
            page_text["title"].alias("title"),
            profile.text_snapshot(lines, site).alias("snapshot"),
            profile.heading(lines, site).alias("heading"),
            _labelled_values(profile.segments(lines, site), site).alias("values"),
        )

    def flatten(page: Column) -> Column:
        address = page["values"][LABELLED_FIELDS.index(ADDRESS_FIELD)]
        return struct(
            or_empty("final_url").alias("final_detail_url"),
            page["title"].alias("page_title"),
            profile.error_flag("html", site).alias("page_error_flag"),
            page["snapshot"].alias("raw_text_snapshot"),
            *(
                page["heading"][name].alias(name)
                for name in ("detail_name", "detail_license")
            ),
            *_labelled_columns(page["values"], site),
            address.alias("practice_address_full"),
            fields.postal_code(address, site).alias("practice_postal_code"),
        )

    return let(let(sections.title_and_lines("html"), parse_text), flatten)


def extract_profiles(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract the full profile from each successful capture."""
    pages = select_distinct_captures(
        captures.filter(is_success()), profile_struct(site).alias("profile")
    )
    return pages.select("capture_id", "profile.*")


def extract_labelled_fields(
    captures: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract the labelled fields from each successful capture."""
    pages = select_distinct_captures(
        captures.filter(is_success()),
        _labelled_values(page_segments(site), site).alias("values"),
    )
    return pages.select("capture_id", *_labelled_columns(col("values"), site))


def extract_headings(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract the heading from each successful capture and check that its license matches the requested one."""
    heading = profile.heading(markup.text_lines("html"), site).alias("heading")
    heading_license = col("heading.detail_license")
    matches_record_key = col("record_key") == fields.license_key(heading_license)
    license_check = (
        when(heading_license == "", "missing")
        .when(matches_record_key, "match")
        .otherwise("mismatch")
    )
    pages = select_distinct_captures(
        captures.filter(is_success()), "record_key", heading
    )
    return pages.select(
        "capture_id", "record_key", "heading.*", license_check.alias("license_check")
    )


def flag_errors(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Flag captures that contain an error message. ``silent_error`` marks those whose HTTP request succeeded."""
    error_flag = profile.error_flag("html", site).alias("page_error_flag")
    pages = select_distinct_captures(captures, "record_key", "http_status", error_flag)
    return pages.withColumn(
        "silent_error", (col("page_error_flag") == "Y") & is_success()
    ).drop("http_status")


def extract_practice_locations(
    captures: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return one row per practice location on each record key's selected page, numbered from 1."""
    return (
        answers(
            captures.filter(is_success()),
            let(page_segments(site), profile.practices),
            site,
        )
        .select("record_key", posexplode("found").alias("pos", "practice"))
        .select(
            "record_key",
            (col("pos") + 1).alias("practice_no"),
            "practice.place_name",
            "practice.address",
            fields.postal_code("practice.address", site).alias("postal_code"),
            "practice.tel",
            "practice.fax",
        )
    )


def find_unknown_labels(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return label texts that are not in ``site.labels``, with capture and record key counts and first-seen time."""
    unknown_labels = array_except(
        transform(label_texts("html"), cleaned), lit(["", *site.labels])
    )
    pages = repartition_if_small(captures.filter(is_success()))
    occurrences = pages.select(
        explode(unknown_labels).alias("label_text"),
        "capture_id",
        "record_key",
        "captured_at",
    ).distinct()
    return occurrences.groupBy("label_text").agg(
        count("*").alias("n_captures"),
        count_distinct("record_key").alias("n_keys"),
        F.min("captured_at").alias("first_seen"),
    )
