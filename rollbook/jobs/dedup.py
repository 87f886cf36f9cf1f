"""Deduplicate raw index feeds by license and audit the duplicates."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook import schemas
from rollbook.jobs.result import JobResult, finish_job
from rollbook.operators import dedup, index_quality
from rollbook.operators.columns import empty_to_nulls, nulls_to_empty, union_sources
from rollbook.operators.ordering import add_row_numbers
from rollbook.runtime import materialize, run_concurrently, repartition_if_small
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.formats import CSV, CSV_WITH_BOM
from rollbook.sources.store import Store, publish, publish_tables
from rollbook.sources.tables import InputReader


def _read_feed(reader: InputReader, path: str, name: str = "index") -> DataFrame:
    return reader.read(
        name, path, schemas.INDEX_AZ, required=["license"], position="seq"
    )


def merge_feeds(
    spark: SparkSession, paths: Mapping[str, str], output: str
) -> JobResult:
    """Union the named feeds into ``combined`` and deduplicate by license into ``registry``, preferring earlier feeds."""
    reader = InputReader(spark, output)
    sources = {name: _read_feed(reader, path, name) for name, path in paths.items()}
    combined_df = repartition_if_small(union_sources(sources))

    def write_registry() -> tuple[DataFrame, int]:
        registry_df = materialize(
            dedup.first_per_key(combined_df, ["license"], ["source_rank", "seq"]).drop(
                "source_rank"
            )
        )
        return registry_df, publish(registry_df, f"{output}/registry", CSV_WITH_BOM)

    write_combined = partial(
        publish, combined_df.drop("source_rank"), f"{output}/combined", CSV_WITH_BOM
    )
    (registry_df, n_unique), n_combined, *feed_counts = run_concurrently(
        spark,
        write_registry,
        write_combined,
        *(feed_df.count for feed_df in sources.values()),
    )
    report = {
        "rows_per_feed": dict(zip(sources, feed_counts)),
        "combined_rows": n_combined,
        "unique_licenses": n_unique,
    }
    return finish_job("merge feeds", registry_df, report | reader.report)


def merge_and_dedupe(
    spark: SparkSession, index_a: str, index_az: str, output: str
) -> JobResult:
    """Merge the letter-A and A-Z feeds into a registry with one row per license, preferring the letter-A feed."""
    return merge_feeds(spark, {"index_a": index_a, "index_az": index_az}, output)


def dedup_keep_first(spark: SparkSession, index: str, output: str) -> JobResult:
    """Write the first row for each license in a raw index to ``unique_licenses``."""
    reader = InputReader(spark, output)
    index_df = empty_to_nulls(_read_feed(reader, index))
    unique_df = materialize(dedup.first_per_key(index_df, ["license"], ["seq"]))
    write_unique = partial(
        publish, unique_df.orderBy("seq"), f"{output}/unique_licenses", CSV
    )
    n_unique, n_raw = run_concurrently(spark, write_unique, index_df.count)
    return finish_job(
        "deduplicate",
        unique_df,
        {"raw_rows": n_raw, "unique_licenses": n_unique} | reader.report,
    )


def duplicate_review(spark: SparkSession, index: str, output: str) -> JobResult:
    """Write all rows with a duplicate license, sorted and numbered, to ``duplicate_review``, or clear it if there are none."""
    reader = InputReader(spark, output)
    index_df = nulls_to_empty(_read_feed(reader, index))
    group_sizes_df = materialize(dedup.group_sizes(index_df, ["license"]))
    report = (
        group_sizes_df.agg(*dedup.duplicate_metrics(col("group_size"))).first().asDict()
    )
    duplicates_df = dedup.duplicate_rows(
        index_df, ["license"], group_sizes_df, position="seq"
    )
    review_df = add_row_numbers(
        duplicates_df, ["license", dedup.SPLIT_COLUMN, "seq"], "review_no"
    ).drop(dedup.SPLIT_COLUMN)

    store = Store(spark, f"{output}/duplicate_review", file_format=CSV_WITH_BOM)
    if report["duplicate_rows"]:
        store.replace(review_df)
    elif store.last_step() is not None:
        store.clear()
    return finish_job("duplicate review", review_df, report | reader.report)


def validate_index(
    spark: SparkSession, index: str, output: str, site: Site = DEFAULT_SITE
) -> JobResult:
    """Validate a raw index, writing valid rows to ``accepted`` and invalid rows with their reasons to ``quarantine``."""
    reader = InputReader(spark, output)
    index_df = reader.read(
        "index", index, schemas.INDEX_AZ, required=schemas.INDEX_COLUMNS
    )
    validated_df = index_quality.with_validation_errors(index_df, site)
    is_valid = col("reasons") == ""
    accepted_df = validated_df.filter(is_valid).drop("reasons")
    quarantine_df, counts = publish_tables(
        output, quarantine=validated_df.filter(~is_valid), accepted=accepted_df
    )
    return finish_job("validate index", quarantine_df, counts | reader.report)
