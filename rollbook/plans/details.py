"""Detail stage plans: build detail records and the registry table from a worklist and profile captures."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import details as jobs
from rollbook.jobs import registry, review
from rollbook.operators import requests
from rollbook.runtime import new_scratch_dir
from rollbook.sources.tables import read_table, table_path


def _input_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        "worklist": table_path(data_dir, "detail_worklist"),
        "captures": table_path(data_dir, "detail_captures"),
        "done_keys": table_path(data_dir, "done_keys"),
        "output": new_scratch_dir(spark),
    }


def with_record_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a request key to each worklist row, derived from its license and falling back to its row index."""
    return requests.with_record_key(read_table(spark, data_dir, "detail_worklist"))


def build_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search form fields to POST for each worklist row. No requests are sent."""
    worklist = with_record_key(spark, data_dir)
    form_fields = requests.request_fields(worklist)
    return worklist.withColumns(form_fields).select(
        "row_index", "record_key", *form_fields
    )


def pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unprocessed worklist records, deduplicated to the first row per record key."""
    worklist = read_table(spark, data_dir, "detail_worklist")
    pending = requests.get_pending_records(
        worklist, read_table(spark, data_dir, "done_keys")
    )
    return pending.select("record_key", *requests.identity(worklist))


def resolve_request_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each profile request to its first successful attempt, or its last error if none succeeded."""
    return requests.count_and_resolve_attempts(
        read_table(spark, data_dir, "detail_captures")
    ).drop("captured_at")


def enrich_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a detail record (worklist row, request and parsed profile) for each successfully fetched pending record."""
    return jobs.enrich_with_details(spark, **_input_paths(spark, data_dir)).table


def route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending records whose attempts all failed, with the last error."""
    return jobs.route_dead_letters(spark, **_input_paths(spark, data_dir)).table


def retry_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each previously failed key as recovered, failed again or still waiting for a capture."""
    input_paths = table_path(data_dir, "done_keys"), table_path(
        data_dir, "detail_captures"
    )
    return jobs.retry_dead_letters(spark, *input_paths, new_scratch_dir(spark)).table


def progress_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of detail stage counters: cumulative totals, processed in this run and still pending."""
    resolved = requests.resolve_attempts(read_table(spark, data_dir, "detail_captures"))
    current_run = pending_records(spark, data_dir).join(resolved, "record_key", "left")
    return requests.progress_counters(
        read_table(spark, data_dir, "done_keys"), current_run
    )


def map_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each detail record and map it to the flat 37-column output schema."""
    return jobs.map_profile_columns(
        spark, table_path(data_dir, "detail_records"), new_scratch_dir(spark)
    ).table


def build_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registry table end to end, using only listing and profile captures."""
    capture_paths = table_path(data_dir, "listing_captures"), table_path(
        data_dir, "detail_captures"
    )
    return registry.build_registry(spark, *capture_paths, new_scratch_dir(spark)).table


def audit_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each crawled license: report which stage dropped it, or whether its registry row came from a valid page."""
    capture_paths = table_path(data_dir, "listing_captures"), table_path(
        data_dir, "detail_captures"
    )
    return review.audit_registry(spark, *capture_paths, new_scratch_dir(spark)).table


def plan_detail_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly detail worklist, prioritizing missing profiles, then possibly outdated ones, then the oldest."""
    input_paths = table_path(data_dir, "index_az"), table_path(
        data_dir, "detail_records"
    )
    return review.plan_detail_pass(spark, *input_paths, new_scratch_dir(spark)).table
