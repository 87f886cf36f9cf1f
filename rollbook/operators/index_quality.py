"""Validate, repair and summarise raw index rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    struct,
    upper,
    when,
    zeroifnull,
)

from rollbook.functions import fields
from rollbook.functions.text import cleaned, is_full_match, or_empty
from rollbook.functions.times import interval_since_epoch
from rollbook.operators.columns import clean_text_columns, nulls_to_empty, union_sources
from rollbook.operators.dedup import duplicate_metrics
from rollbook.operators.page_log import rollup_by_month_and_letter
from rollbook.site import DEFAULT_SITE, Site

FUNNEL_STAGES = ("Raw Index", "After Dedup", "Final Output")

# HyperLogLog sketches with 2^14 buckets have a relative standard error of about 0.8%.
_SKETCH_BITS = 14


def with_validation_errors(index: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the checks that the raw row fails, or '' if it is valid."""
    checks = {
        "bad_month": is_full_match("run_month", "[0-9]{4}-(?:0[1-9]|1[0-2])"),
        "bad_license": is_full_match("license", site.license_pattern),
        "no_name": cleaned("name") != "",
        "bad_url": col("detail_url").rlike(r"\Ahttps?://"),
        "bad_letter": fields.is_letter("query_letter"),
    }
    failures = (
        when(is_valid, None).otherwise(name) for name, is_valid in checks.items()
    )
    return index.withColumn("reasons", concat_ws(",", *failures))


def resolve_urls(index: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each row's absolute URL, and a repaired URL that is rebuilt from the license if the link is unusable."""
    url = or_empty("detail_url")
    return index.select(
        "seq",
        fields.absolute_url(url, site).alias("absolute_url"),
        fields.repaired_url(url, cleaned("license"), site).alias("repaired_url"),
    )


def recover_licenses(index: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract a license from each row's URL, falling back to its name, and compare it with the existing license."""
    candidates = index.select(
        "seq",
        cleaned("license").alias("own"),
        fields.extract_license("detail_url", site).alias("detail_url"),
        fields.extract_parenthesized("name", site.license_pattern).alias("name"),
    )
    existing = col("own")
    extracted = coalesce("detail_url", "name")
    source_field = when(col("detail_url").isNotNull(), "detail_url").when(
        extracted.isNotNull(), "name"
    )
    match_status = (
        when(extracted.isNull(), "not_found")
        .when(existing == "", "recovered")
        .when(existing == extracted, "agrees")
    )
    return candidates.select(
        "seq",
        or_empty(extracted).alias("found_license"),
        source_field.otherwise("").alias("found_in"),
        match_status.otherwise("conflicts").alias("verdict"),
    )


def build_golden_records(sightings: DataFrame) -> DataFrame:
    """Select the most frequent name and URL for each license, breaking ties by the most recent sighting."""
    normalized = clean_text_columns(sightings, ["name", "detail_url"]).withColumn(
        "license", upper(cleaned("license"))
    )
    url, value = col("detail_url"), col("value")
    valid_url = when(
        url.startswith("http") & url.contains(col("license")), url
    ).otherwise("")
    value_counts = (
        normalized.filter(col("license") != "")
        .unpivot(
            ["license", "seen_at"],
            ["name", valid_url.alias("detail_url")],
            "field",
            "value",
        )
        .groupBy("license", "field", "value")
        .agg(
            count("*").alias("votes"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )

    def select_most_frequent(field: str) -> Column:
        sort_key = struct(-col("votes"), -interval_since_epoch(col("last_seen")), value)
        return or_empty(
            F.min(when((col("field") == field) & (value != ""), sort_key))["value"]
        ).alias(field)

    is_name = col("field") == "name"
    return value_counts.groupBy("license").agg(
        select_most_frequent("name"),
        select_most_frequent("detail_url"),
        F.sum(when(is_name, col("votes"))).alias("n_sightings"),
        count_if(is_name & (value != "")).alias("n_names"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _count_rows_per_license(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per license, with one count column per feed. Null licenses are treated as ''."""
    combined = union_sources(
        {name: feed.select("license") for name, feed in feeds.items()}
    )
    return combined.groupBy("license").agg(
        *(count_if(col("source") == name).alias(name) for name in feeds)
    )


def duplicate_summary(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute duplicate-license metrics for each feed and for all feeds ``combined``, using a single shuffle."""
    sizes = {name: col(name) for name in feeds}
    sizes["combined"] = sum(sizes.values())
    feed_metrics = (
        struct(lit(name).alias("feed"), *duplicate_metrics(size))
        for name, size in sizes.items()
    )
    return (
        _count_rows_per_license(feeds)
        .agg(array(*feed_metrics).alias("feeds"))
        .select(inline("feeds"))
    )


def compute_funnel(sightings: DataFrame, details: DataFrame) -> DataFrame:
    """Return one count per funnel stage: all sightings, their distinct licenses, and those with a detail record."""
    is_listed = col("sightings") > 0
    counts = array(
        zeroifnull(F.sum("sightings")),
        count_if(is_listed),
        count_if(is_listed & (col("details") > 0) & (col("license") != "")),
    )
    totals = _count_rows_per_license({"sightings": sightings, "details": details}).agg(
        counts.alias("counts")
    )
    return totals.select(posexplode("counts").alias("pos", "n_rows")).select(
        (col("pos") + 1).alias("stage_no"),
        get(lit(list(FUNNEL_STAGES)), "pos").alias("stage"),
        "n_rows",
    )


def estimate_distinct_licenses(index: DataFrame) -> DataFrame:
    """Estimate distinct licenses by letter, by month and overall. Only HyperLogLog sketches are shuffled."""
    sketches = (
        index.filter(col("license") != "")
        .groupBy("run_month", or_empty("query_letter").alias("query_letter"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("license", _SKETCH_BITS).alias("sketch"),
        )
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return rollup_by_month_and_letter(
        sketches, F.sum("n_rows").alias("n_rows"), estimate.alias("approx_licenses")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], one_in: int = 100
) -> DataFrame:
    """Find string column values that occur in at least ``1 / one_in`` of the rows. Nulls are treated as ''.

    The first pass finds at most ``2 * one_in`` candidates per column, guaranteed to include every frequent
    value. The second pass counts those candidates exactly. The full set of distinct values is never shuffled.
    """
    filled_df = nulls_to_empty(df.select(*columns))
    candidates = filled_df.freqItems(list(columns), 1 / (2 * one_in)).first()
    candidate_cols = [
        when(col(name).isin(values), col(name)).alias(name)
        for name, values in zip(columns, candidates)
    ]
    counts = (
        filled_df.unpivot([], candidate_cols, "field_name", "value")
        .groupBy("field_name", "value")
        .agg(count("*").alias("approx_rows"))
        .withColumn(
            "total_rows", F.sum("approx_rows").over(Window.partitionBy("field_name"))
        )
    )
    return counts.filter(
        col("value").isNotNull() & (col("approx_rows") * one_in >= col("total_rows"))
    )
