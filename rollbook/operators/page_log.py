"""Reports on the page visit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping_id, lit, when

from rollbook.functions.text import or_empty
from rollbook.operators.dedup import last_per_key
from rollbook.operators.ordering import Ordering

_SEARCH_KEY = ["run_id", "query_letter"]
_END_PAGE_SENTINEL = 2**32


def rollup_by_month_and_letter(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` per month and letter, per month and overall. ``grain`` identifies the rollup level."""
    level = grouping_id()
    grain = when(level == 0, "letter").when(level == 1, "month").otherwise("total")
    grouped = df.rollup("run_month", "query_letter").agg(
        grain.alias("grain"), *measures
    )
    return grouped.select("grain", *grouped.drop("grain").columns).fillna(
        "ALL", ["run_month", "query_letter"]
    )


def _get_latest_visits(log: DataFrame) -> DataFrame:
    return last_per_key(log, [*_SEARCH_KEY, "page"], ["visited_at", "log_id"])


def quality_rollup(log: DataFrame) -> DataFrame:
    """Roll up status, item and retry counts from each page's latest visit by letter, by month and overall."""
    status = col("status")
    return rollup_by_month_and_letter(
        _get_latest_visits(log),
        count("*").alias("n_pages"),
        *(
            count_if(status == name).alias(f"n_{name}")
            for name in ("ok", "weak", "failed")
        ),
        F.sum("indexed_count").alias("n_items"),
        F.sum("retry_count").alias("n_retries"),
        count_if((status == "ok") & (col("retry_count") > 0)).alias("n_rescued"),
    ).withColumn("ok_share", col("n_ok") / col("n_pages"))


def find_weak_page_ranges(log: DataFrame) -> DataFrame:
    """Return the maximal contiguous ranges of expected pages that are weak, failed or unvisited.

    Each range is the gap between two ``ok`` pages, so unvisited pages are counted without generating rows for them.
    A sentinel ``ok`` page after each search's last expected page closes the final gap.
    """
    page, status = col("page"), col("status")
    visits = _get_latest_visits(log).select(
        *_SEARCH_KEY, page.cast("long"), "status", lit(True).alias("is_visit")
    )
    sentinels = log.groupBy(_SEARCH_KEY).agg(
        (F.max("expected_total_pages").cast("long") + 1).alias("page"),
        lit("ok").alias("status"),
        lit(False).alias("is_visit"),
    )
    ordering = Ordering(_SEARCH_KEY, ["page", "is_visit"])
    next_gap_start = when(~col("is_visit"), _END_PAGE_SENTINEL).when(
        status == "ok", page + 1
    )
    pages = ordering.slice(visits.filter(page > 0).unionByName(sentinels))
    pages = ordering.max_before(pages, "first_page", next_gap_start).fillna(
        1, ["first_page"]
    )

    gaps = pages.groupBy(*_SEARCH_KEY, "first_page").agg(
        (F.max(page) - 1).alias("last_page"),
        count_if(~status.isin("ok", "failed")).alias("n_weak"),
        count_if(status == "failed").alias("n_failed"),
    )
    gap_length = col("last_page") - col("first_page") + 1
    ranges = gaps.filter(gap_length > 0).withColumn(
        "n_missing", gap_length - col("n_weak") - col("n_failed")
    )
    return ranges.select(
        *_SEARCH_KEY,
        *(col(name).cast("int") for name in ranges.drop(*_SEARCH_KEY).columns),
    )


def reconcile_row_counts(log: DataFrame, index: DataFrame) -> DataFrame:
    """Compare raw index row counts with the logged item counts, per month and letter."""
    keys = ["run_month", or_empty("query_letter").alias("query_letter")]
    logged_counts = log.select(
        *keys, col("indexed_count").alias("logged"), lit(0).alias("raw")
    )
    totals = (
        logged_counts.union(index.select(*keys, lit(0), lit(1)))
        .groupBy("run_month", "query_letter")
        .agg(F.sum("logged").alias("logged_items"), F.sum("raw").alias("raw_rows"))
    )
    difference = col("raw_rows") - col("logged_items")
    status = (
        when(difference > 0, "surplus")
        .when(difference < 0, "shortfall")
        .otherwise("balanced")
    )
    return totals.withColumns({"difference": difference, "verdict": status})
