"""Shared operators for listing captures, profile captures and plain page tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    percentile_approx,
    posexplode,
    size,
    zeroifnull,
)

from rollbook.functions import markup, profile, sections
from rollbook.operators.pruning import apply_bloom_filter
from rollbook.runtime import fits_broadcast, repartition_if_small, write_scratch_table
from rollbook.site import DEFAULT_SITE, Site


def has_ok_response() -> Column:
    """Return whether a listing request received a non-error response."""
    return coalesce(col("http_status") < 400, lit(False))


def is_success() -> Column:
    """Return whether a profile request succeeded. Only HTTP 200 counts as success."""
    return col("http_status").eqNullSafe(200)


def select_distinct_captures(captures: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns and deduplicate on ``capture_id``.

    Duplicates are dropped after the columns are computed, because parsing a few pages twice is
    much cheaper than shuffling all the HTML.
    """
    return (
        repartition_if_small(captures)
        .select("capture_id", *columns)
        .dropDuplicates(["capture_id"])
    )


def exclude_known_captures(captures: DataFrame, known: DataFrame) -> DataFrame:
    """Return captures whose id is not in ``known``. Anti-joins the ids first, so few known pages are shuffled."""
    new_ids = (
        captures.select("capture_id")
        .distinct()
        .join(known.select("capture_id"), "capture_id", "left_anti")
    )
    new_ids = write_scratch_table(new_ids)
    candidates = (
        captures
        if fits_broadcast(new_ids)
        else apply_bloom_filter(captures, new_ids, "capture_id")
    )
    return candidates.join(new_ids, "capture_id", "left_semi")


def union_successful_captures(
    captures: Mapping[str, DataFrame], *columns: Column | str
) -> DataFrame:
    """Union the deduplicated successful captures of several tables, with each table's key in ``page_kind``."""
    tagged_dfs = (
        select_distinct_captures(
            df.filter(is_success()), lit(kind).alias("page_kind"), *columns
        )
        for kind, df in captures.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def page_size_quantiles(captures: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise the page length distribution per page kind and month, using a mergeable quantile sketch."""
    sizes = union_successful_captures(
        captures, "run_month", zeroifnull(length("html")).cast("long").alias("size")
    )
    quantiles = percentile_approx("size", [0.05, 0.5, 0.95])
    return sizes.groupBy("page_kind", "run_month").agg(
        count("*").alias("n_pages"),
        F.min("size").alias("min_size"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p05", "p50", "p95"])
        ),
        F.max("size").alias("max_size"),
    )


def explode_text_lines(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per line of text, numbered from 0."""
    return repartition_if_small(pages).select(
        "page_id", posexplode(markup.text_lines("html")).alias("pos", "line")
    )


def page_snapshots(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each page's title, leading text and line count."""
    parsed = repartition_if_small(pages).select(
        "page_id", inline(array(sections.title_and_lines("html")))
    )
    return parsed.select(
        "page_id",
        col("title").alias("page_title"),
        profile.text_snapshot(col("lines"), site).alias("raw_text_snapshot"),
        size("lines").alias("n_lines"),
    )
