"""Jobs that flag licenses for manual review and prioritize the profiles to fetch next."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook import schemas
from rollbook.jobs.result import JobResult, finish_job
from rollbook.operators import audit, worklist
from rollbook.runtime import run_concurrently, write_scratch_table
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.formats import CSV
from rollbook.sources.store import publish
from rollbook.sources.tables import InputReader


def _count_by_value(
    rows: DataFrame, column: str, values: Sequence[str]
) -> dict[str, int]:
    return dict.fromkeys(values, 0) | dict(rows.groupBy(column).count().collect())


def audit_registry(
    spark: SparkSession,
    listing_captures: str,
    detail_captures: str,
    output: str,
    site: Site = DEFAULT_SITE,
) -> JobResult:
    """Audit every license seen in any crawl and write those whose outcome is not ``sound`` to ``license_review``."""
    reader = InputReader(spark, output)
    listings = reader.read(
        "listing_captures", listing_captures, schemas.LISTING_CAPTURES
    )
    profiles = reader.read("detail_captures", detail_captures, schemas.DETAIL_CAPTURES)
    outcomes = write_scratch_table(
        audit.audit_license_outcomes(listings, profiles, site)
    )
    write_review = partial(
        publish, outcomes.filter("fate != 'sound'"), f"{output}/license_review"
    )
    _, report = run_concurrently(
        spark,
        write_review,
        partial(_count_by_value, outcomes, "fate", audit.LICENSE_OUTCOMES),
    )
    return finish_job("audit registry", outcomes, report | reader.report)


def plan_detail_pass(
    spark: SparkSession,
    index: str,
    details: str,
    output: str,
    site: Site = DEFAULT_SITE,
) -> JobResult:
    """Overwrite the ``worklist`` CSV with the licenses from the index's latest month, ordered by fetch priority."""
    reader = InputReader(spark, output)
    required = ["run_month", "license", "name", "query_letter", "seen_at"]
    index_records = reader.read(
        "index", index, schemas.INDEX_AZ, required=required, position="seq"
    )
    fetch_plan = worklist.plan_fetches(
        index_records, reader.read("details", details, schemas.DETAIL_RECORDS), site
    )
    write_worklist = partial(publish, fetch_plan, f"{output}/worklist", CSV)
    _, report = run_concurrently(
        spark,
        write_worklist,
        partial(_count_by_value, fetch_plan, "reason", worklist.FETCH_REASONS),
    )
    return finish_job("plan detail pass", fetch_plan, report | reader.report)
