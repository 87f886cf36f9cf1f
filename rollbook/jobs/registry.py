"""The end-to-end pipeline from captured pages to the final registry table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, zeroifnull

from rollbook import schemas
from rollbook.functions.fields import license_key
from rollbook.jobs import details, index
from rollbook.jobs.page_journal import PageJournal
from rollbook.jobs.result import JobResult, finish_job
from rollbook.jobs.unique_licenses import UniqueLicenses
from rollbook.operators import crawl, requests
from rollbook.operators.captures import select_distinct_captures
from rollbook.operators.index_quality import FUNNEL_STAGES
from rollbook.operators.mapping import OUTPUT_COLUMN_MAPPING, map_profiles
from rollbook.operators.ordering import add_row_numbers
from rollbook.operators.pruning import apply_bloom_filter
from rollbook.runtime import empty_dataframe, run_concurrently
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.editions import TableVersion
from rollbook.sources.formats import CSV, CSV_WITH_BOM, PARTITION_COLUMN
from rollbook.sources.tables import read_input


def _index_journal(spark: SparkSession, output: str, site: Site) -> PageJournal:
    return PageJournal(spark, f"{output}/index", crawl.REPAIR_CRAWL, site)


def _build_delivery_rows(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join index entries to their profiles and map them to the output schema.

    Name and license come from the entry, as a late listing page may have changed them since the profile was stored.
    """
    return map_profiles(
        entries.join(profiles.drop("license", "name"), "record_key"), [PARTITION_COLUMN]
    )


def run_registry_pipeline(
    spark: SparkSession,
    listing_captures: str,
    detail_captures: str,
    output: str,
    site: Site = DEFAULT_SITE,
    is_staging: bool = False,
    journal: PageJournal | None = None,
) -> tuple[JobResult, TableVersion]:
    """Run the ``build_registry`` pipeline and return its result and table version, which can be published elsewhere.

    With ``is_staging``, the version's rows are retained for that later publish, and the exports that become secondary
    copies are gzipped: the index exports, the JSON Lines detail records, and ``mapped_profiles``. Callers that go on
    to use the journal in ``index`` can pass that ``journal`` to reuse the cached results of its latest step.
    """
    captures = read_input(spark, detail_captures, schemas.DETAIL_CAPTURES)
    journal = journal or _index_journal(spark, output, site)
    detail_output = details.DetailOutput(spark, f"{output}/details")
    index_result = index.index_with_repair(
        spark,
        listing_captures,
        f"{output}/index",
        site=site,
        compress=is_staging,
        journal=journal,
    )
    first_records = UniqueLicenses(journal, f"{output}/first_sightings").catch_up()
    numbered = add_row_numbers(first_records, index.RECORD_ORDER, "row_index")
    # Row numbering materialized the deduplicated records with their updates merged, so the export need not merge again.
    deduplicated = numbered.drop("row_index")
    unique_version = TableVersion(
        journal.attempts.last_step(),
        deduplicated,
        schemas.INDEX_COLUMNS,
        order=index.RECORD_ORDER,
    )

    worklist = numbered.select("row_index", *schemas.INDEX_COLUMNS)
    empty_done_keys = empty_dataframe(spark, schemas.DONE_KEYS)
    enrich = partial(details.enrich, retry=True, compress=is_staging)
    is_resumed = detail_output.outcomes.exists() or detail_output.done_keys.exists()
    (profiles, progress), n_unique = run_concurrently(
        spark,
        partial(enrich, worklist, captures, empty_done_keys, f"{output}/details", site),
        partial(unique_version.publish, f"{output}/unique_licenses", CSV),
    )

    listed = requests.with_record_key(numbered, site).select(
        "record_key", "license", "name", PARTITION_COLUMN
    )
    entries = listed.join(detail_output.chosen_captures(), "record_key")
    version_number = unique_version.number + detail_output.outcomes.last_step()

    def build_rows(stale_entries: DataFrame) -> DataFrame:
        return _build_delivery_rows(
            stale_entries,
            (
                apply_bloom_filter(profiles, stale_entries, "record_key")
                if version_number
                else profiles
            ),
        )

    registry_version = TableVersion(
        version_number,
        entries,
        list(OUTPUT_COLUMN_MAPPING),
        build_rows,
        is_reused=is_staging,
        source=listed,
    )
    publish_registry = partial(
        registry_version.publish,
        f"{output}/mapped_profiles",
        CSV_WITH_BOM.gzipped(is_staging),
    )
    if is_resumed:
        dead_letters = (
            detail_output.done_keys.read()
            .filter("outcome = 'failed'")
            .join(listed, "record_key", "left_semi")
        )
        n_published, n_dead_letters = run_concurrently(
            spark, publish_registry, dead_letters.count
        )
    else:
        # The first detail step processes only currently listed keys, so its failure count can be used as is.
        n_published = publish_registry()
        n_dead_letters = progress["total_failed"]
    report = dict(
        zip(FUNNEL_STAGES, [index_result.report["records"], n_unique, n_published])
    )
    report |= {
        "dead_letters": n_dead_letters,
        "still_pending": n_unique - n_published - n_dead_letters,
    }
    return (
        JobResult(
            _build_delivery_rows(listed, profiles).drop(PARTITION_COLUMN), report
        ),
        registry_version,
    )


def build_registry(
    spark: SparkSession,
    listing_captures: str,
    detail_captures: str,
    output: str,
    site: Site = DEFAULT_SITE,
) -> JobResult:
    """Index the repair crawl, deduplicate by license, join the profiles and publish the flattened table.

    Indexing and the detail step resume from their journals, so a rerun parses only new captures and writes nothing if
    there are none. The output matches a full rebuild regardless of the order in which captures arrived.
    Each license is exported in the partition of the first page that listed it; only changed partitions are rewritten.
    """
    result, _ = run_registry_pipeline(
        spark, listing_captures, detail_captures, output, site
    )
    return finish_job("build registry", *result)


def capture_contributions(
    spark: SparkSession,
    listing_captures: str,
    detail_captures: str,
    output: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return each capture with its HTML hash and the number of registry rows in ``output`` derived from it."""
    listings = read_input(spark, listing_captures, schemas.LISTING_CAPTURES)
    profiles = read_input(spark, detail_captures, schemas.DETAIL_CAPTURES)
    first_records = index.first_sightings(
        crawl.index_records(_index_journal(spark, output, site).visits())
    )
    listed = first_records.select(
        license_key(col("license")).alias("record_key"),
        col("capture_id").alias("listing"),
    )
    succeeded = (
        requests.resolve_attempts(profiles, site)
        .filter("succeeded")
        .withColumnRenamed("capture_id", "detail")
    )
    keys = ["page_kind", "capture_id"]
    row_counts = (
        listed.join(succeeded, "record_key")
        .unpivot([], ["listing", "detail"], *keys)
        .groupBy(keys)
        .count()
    )

    def select_metadata(kind: str, captures: DataFrame) -> DataFrame:
        extra_columns = lit(kind).alias("page_kind"), sha2("html", 256).alias(
            "html_sha256"
        )
        return select_distinct_captures(
            captures, *captures.drop("capture_id", "html").columns, *extra_columns
        )

    metadata = select_metadata("listing", listings).unionByName(
        select_metadata("detail", profiles), allowMissingColumns=True
    )
    request_columns = (
        "record_key",
        "attempt",
        "captured_at",
        "http_status",
        "error",
        "final_url",
        "html_sha256",
    )
    n_rows = zeroifnull("count").alias("n_registry_rows")
    return metadata.join(row_counts, keys, "left").select(
        *keys, *crawl.PAGE, *request_columns, n_rows
    )
