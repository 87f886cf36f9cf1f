"""Plans for monitoring crawl quality and planning future crawls."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.result import finish_job
from rollbook.models import layouts, weak_pages
from rollbook.operators import captures, index_quality, letters, page_log
from rollbook.sources.tables import read_table


def _read_captures_by_kind(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        kind: read_table(spark, data_dir, f"{kind}_captures")
        for kind in ("listing", "detail")
    }


def crawl_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up page quality and retry counts by month and letter, by month and overall."""
    return page_log.quality_rollup(read_table(spark, data_dir, "page_log"))


def weak_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive weak, failed or unlogged pages to retry in the next repair crawl."""
    return page_log.find_weak_page_ranges(read_table(spark, data_dir, "page_log"))


def index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw index row counts with the page log. A surplus indicates duplicate pages, a shortfall missing ones."""
    return page_log.reconcile_row_counts(
        read_table(spark, data_dir, "page_log"), read_table(spark, data_dir, "index_az")
    )


def predict_weak_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a weak or failed result for the latest month's page visits, training on earlier months."""
    predictions = weak_pages.predict(read_table(spark, data_dir, "page_log"))
    return finish_job(
        "predict weak pages", predictions, weak_pages.evaluate(predictions)
    ).table


def letter_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the licenses shared by each pair of search letters. This overlap causes most duplicate sightings."""
    return letters.overlap(read_table(spark, data_dir, "index_az"))


def letter_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order search letters by greedy set cover to reach full coverage early, since each search is started manually."""
    return letters.greedy_set_cover(read_table(spark, data_dir, "index_az"))


def approx_distinct_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct license counts by month and letter, by month and overall, without deduplicating."""
    return index_quality.estimate_distinct_licenses(
        read_table(spark, data_dir, "index_az")
    )


def frequent_index_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licenses, names and URLs in at least 1% of raw index rows, which suggests placeholders or stuck values."""
    return index_quality.frequent_values(
        read_table(spark, data_dir, "index_az"), ["license", "name", "detail_url"]
    )


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate captured page size quantiles per month. Drift suggests truncated or oversized responses."""
    return captures.page_size_quantiles(_read_captures_by_kind(spark, data_dir))


def cluster_page_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster response pages by layout. A small or recent cluster indicates a redesign or a new type of error page."""
    return layouts.cluster_layouts(_read_captures_by_kind(spark, data_dir))
