"""Plans for building raw indexes, snapshots and page logs from listing captures and raw feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from rollbook.jobs import index, maintenance
from rollbook.operators import crawl
from rollbook.runtime import run_concurrently, new_scratch_dir
from rollbook.schemas import INDEX_COLUMNS
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.tables import read_table, table_path


def _run_snapshot_job(
    spark: SparkSession, data_dir: str, job: Callable, crawl_config: crawl.CrawlConfig
) -> DataFrame:
    output_dir = new_scratch_dir(spark)
    job(
        spark,
        table_path(data_dir, "listing_captures"),
        output_dir,
        table_path(data_dir, "stored_snapshot"),
    )
    return index.IndexOutput(spark, output_dir, crawl_config).snapshot.read()


def index_one_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the letter-A crawl results into the stored monthly snapshot and return the updated snapshot."""
    return _run_snapshot_job(
        spark, data_dir, index.index_one_letter, crawl.SINGLE_LETTER_CRAWL
    )


def monthly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the browser crawl results into the stored monthly snapshot and return the updated snapshot."""
    return _run_snapshot_job(spark, data_dir, index.monthly_update, crawl.MONTHLY_CRAWL)


def index_all_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw A-Z index with one row per sighting, so a license repeats for each search letter it matches."""
    captures_path = table_path(data_dir, "listing_captures")
    snapshot_path = table_path(data_dir, "stored_snapshot")
    records = index.index_all_letters(
        spark, captures_path, new_scratch_dir(spark), snapshot_path
    ).table
    return records.select("capture_id", "pos", "run_id", "page", *INDEX_COLUMNS)


def index_with_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the repair crawl's selected captures, returning one row per license, month, search letter and URL."""
    output_dir = new_scratch_dir(spark)
    index.index_with_repair(spark, table_path(data_dir, "listing_captures"), output_dir)
    return index.IndexOutput(spark, output_dir, crawl.REPAIR_CRAWL).snapshot.read()


def upsert_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the A-Z feed into the stored snapshot with last-write-wins semantics, preserving ``first_seen``."""
    feed_path = table_path(data_dir, "index_az")
    snapshot_path = table_path(data_dir, "stored_snapshot")
    return maintenance.upsert_snapshot(
        spark, feed_path, new_scratch_dir(spark), snapshot_path
    ).table


def upsert_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the A-Z feed into a snapshot keyed by license, month, search letter and URL."""
    return maintenance.upsert_sightings(
        spark, table_path(data_dir, "index_az"), new_scratch_dir(spark)
    ).table


def extract_page_counts(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract each search's total page count from the pagination controls on its first page."""
    return crawl.page_counts(read_table(spark, data_dir, "listing_captures"), site=site)


def page_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each repair crawl page as ok, weak or failed, with its retry count and selected capture."""
    return crawl.quality_log(
        crawl.build_page_visits(
            read_table(spark, data_dir, "listing_captures"), crawl.REPAIR_LICENSES_CRAWL
        )
    )


def resolve_page_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected attempt for each repair crawl page, with its capture time and link and license counts."""
    visits = crawl.build_page_visits(
        read_table(spark, data_dir, "listing_captures"), crawl.REPAIR_LICENSES_CRAWL
    )
    selected_attempts = visits.filter(col("capture_id").isNotNull()).withColumn(
        "parsed_licenses", size("records")
    )
    return selected_attempts.select(
        *index.CRAWL_ORDER,
        "capture_id",
        "captured_at",
        "status",
        "detail_links",
        "parsed_licenses"
    )


def pending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining pages of each A-Z or repair run, from its saved cursor through the last page of Z."""
    runs = read_table(spark, data_dir, "crawl_runs")
    runs = runs.filter(
        col("crawl_mode").isin(crawl.ALL_LETTERS_CRAWL.mode, crawl.REPAIR_CRAWL.mode)
    )
    captured_page_counts = extract_page_counts(spark, data_dir).select(
        "run_id", "query_letter", "total_pages"
    )
    logged_page_counts = read_table(spark, data_dir, "page_log").select(
        "run_id", "query_letter", "expected_total_pages"
    )
    return crawl.get_pending_pages(
        crawl.parse_saved_cursors(runs), captured_page_counts.union(logged_page_counts)
    )


def repair_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure coverage gained by retries: licenses found by only the A-Z or the repair crawl, per month and letter."""
    captures = read_table(spark, data_dir, "listing_captures")
    baseline_visits, repair_visits = run_concurrently(
        spark,
        lambda: crawl.build_page_visits(captures, crawl.ALL_LETTERS_CRAWL),
        lambda: crawl.build_page_visits(captures, crawl.REPAIR_LICENSES_CRAWL),
    )
    return crawl.compare_repair_coverage(
        crawl.index_records(baseline_visits), crawl.index_records(repair_visits)
    )


def update_shared_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored snapshot after the letter-A, A-Z and monthly jobs have each updated it in place."""
    captures_path = table_path(data_dir, "listing_captures")
    snapshot_path = table_path(data_dir, "stored_snapshot")
    return index.update_shared_snapshot(
        spark,
        captures_path,
        new_scratch_dir(spark),
        new_scratch_dir(spark),
        snapshot_path,
    ).table


def search_completeness(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Reconcile each repair search with the site's reported total to detect missing records the page log cannot show."""
    return crawl.search_completeness(
        read_table(spark, data_dir, "listing_captures"), site=site
    )
