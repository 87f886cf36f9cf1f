"""Audit the outcome of every crawled license, from its listing page to the delivered registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    when,
)

from rollbook.functions import fields, listing, markup, profile
from rollbook.functions.text import empty_to_null
from rollbook.operators import crawl, requests
from rollbook.operators.captures import (
    has_ok_response,
    is_success,
    select_distinct_captures,
)
from rollbook.operators.dedup import first_per_key
from rollbook.operators.listings import parse_page
from rollbook.runtime import run_concurrently, repartition_if_small, write_scratch_table
from rollbook.site import DEFAULT_SITE, Site

LICENSE_OUTCOMES = (
    "other_crawl_only",
    "capture_dropped",
    "pending",
    "dead_letter",
    "error_page",
    "unconfirmed",
    "sound",
)


def _get_listed_licenses(captures: DataFrame, site: Site) -> DataFrame:
    """Return each license in a non-error listing capture, with ``n_captures``, ``is_repaired`` and ``is_kept``."""

    def explode_licenses(
        pages: DataFrame, is_repaired: bool, is_kept: bool
    ) -> DataFrame:
        stage_flags = lit(is_repaired).alias("is_repaired"), lit(is_kept).alias(
            "is_kept"
        )
        return pages.select(
            explode(array_distinct("records.license")).alias("license"), *stage_flags
        )

    repair_attempts = write_scratch_table(
        crawl.parse_attempts(captures, crawl.REPAIR_LICENSES_CRAWL, site)
    )
    other_captures = captures.filter(
        has_ok_response() & (col("crawl_mode") != crawl.REPAIR_CRAWL.mode)
    )
    occurrences = (
        explode_licenses(
            select_distinct_captures(
                other_captures,
                parse_page(listing.licenses_by_anchor, site).alias("records"),
            ),
            False,
            False,
        )
        .union(
            explode_licenses(
                repair_attempts.filter(has_ok_response()).dropDuplicates(
                    ["capture_id"]
                ),
                True,
                False,
            )
        )
        .union(
            explode_licenses(
                crawl.select_page_visits(
                    repair_attempts, crawl.REPAIR_LICENSES_CRAWL, site
                ),
                True,
                True,
            )
        )
    )
    stage_aggs = (F.max(stage).alias(stage) for stage in ("is_repaired", "is_kept"))
    return occurrences.groupBy("license").agg(
        count_if(~col("is_kept")).alias("n_captures"), *stage_aggs
    )


def _classify_page(site: Site) -> Column:
    """Classify ``html`` as ``error_page``, ``sound`` (it shows the requested license) or ``unconfirmed``."""
    page_license = empty_to_null(
        profile.heading(markup.text_lines("html"), site)["detail_license"]
    )
    is_requested = col("record_key") == fields.license_key(page_license)
    return (
        when(profile.has_error_notice("html", site), "error_page")
        .when(is_requested, "sound")
        .otherwise("unconfirmed")
    )


def _get_request_outcomes(captures: DataFrame, site: Site) -> DataFrame:
    """Return each key's outcome (``fate``) from its deciding attempt, if any, and its first ``sound`` capture."""
    page_status = when(is_success(), _classify_page(site))
    classified = write_scratch_table(
        repartition_if_small(captures)
        .withColumn("verdict", page_status)
        .drop("html", "final_url")
    )
    resolved = requests.answers(classified, col("verdict"), site)
    valid_captures = classified.filter("verdict = 'sound'").select(
        "record_key", "captured_at", "attempt", "capture_id"
    )
    first_valid = first_per_key(
        valid_captures, ["record_key"], ["captured_at", "attempt", "capture_id"]
    )
    outcomes = resolved.select(
        "record_key", coalesce("found", lit("dead_letter")).alias("fate")
    )
    return outcomes.join(
        first_valid.selectExpr("record_key", "capture_id AS usable_capture_id"),
        "record_key",
        "full",
    )


def audit_license_outcomes(
    listing_captures: DataFrame, detail_captures: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return ``n_captures``, ``fate`` and ``usable_capture_id`` for each license on any non-error listing page.

    ``fate`` is the first of ``LICENSE_OUTCOMES`` that applies. The first four identify the pipeline stage that dropped
    the license, and the other three describe the profile page its delivered row came from. ``usable_capture_id``
    points to an existing valid page regardless of outcome, so it shows which rows can be repaired without refetching.
    Each page is parsed once.
    """
    licenses, request_outcomes = run_concurrently(
        listing_captures.sparkSession,
        lambda: _get_listed_licenses(listing_captures, site),
        lambda: _get_request_outcomes(detail_captures, site),
    )
    joined = licenses.withColumn("record_key", fields.license_key(col("license"))).join(
        request_outcomes, "record_key", "left"
    )
    outcome = (
        when(~col("is_repaired"), "other_crawl_only")
        .when(~col("is_kept"), "capture_dropped")
        .otherwise(coalesce("fate", lit("pending")))
    )
    return joined.select(
        "license", "n_captures", outcome.alias("fate"), "usable_capture_id"
    )
