"""Select one visit per page from a crawl's captures and explode visits into index records.

A search is one query letter within one run. Its first page reports the total page count, and each page
may have been captured several times.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    from_json,
    get,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from rollbook.functions import listing
from rollbook.functions.arrays import let
from rollbook.operators.captures import has_ok_response
from rollbook.operators.dedup import first_per_key, last_per_key
from rollbook.operators.listings import PageReader, parse_page
from rollbook.operators.skew import salted_join
from rollbook.runtime import repartition_if_small, write_scratch_table
from rollbook.schemas import ATTEMPTS
from rollbook.site import DEFAULT_SITE, Site

SEARCH_KEY = ["run_id", "crawl_mode", "run_month", "query_letter"]
PAGE = [*SEARCH_KEY, "page"]

_PAGES_PER_BLOCK = 50_000


@dataclass(frozen=True)
class CrawlConfig:
    """Configuration for parsing one crawl mode's captures into records.

    ``all_letters`` includes the query letter in the raw index, and ``letters`` restricts which searches are used.
    ``retries`` ranks each page's attempts by quality; otherwise the first usable response is selected.
    ``page_check`` is a predicate on the HTML that a capture must satisfy to be used.
    """

    mode: str
    read_records: PageReader
    all_letters: bool = False
    retries: bool = False
    letters: str | None = None
    page_check: Callable[[str, Site], Column] | None = None


SINGLE_LETTER_CRAWL = CrawlConfig("letter_a", listing.records_by_position)
ALL_LETTERS_CRAWL = CrawlConfig(
    "az", listing.records_by_position, all_letters=True, letters=ascii_uppercase
)
REPAIR_CRAWL = CrawlConfig(
    "repair", listing.records_by_anchor, all_letters=True, retries=True
)
MONTHLY_CRAWL = CrawlConfig(
    "monthly", listing.records_by_block, page_check=listing.shows_results
)

# Variant of the repair crawl that skips name extraction, for reports that only need licenses.
REPAIR_LICENSES_CRAWL = replace(REPAIR_CRAWL, read_records=listing.licenses_by_anchor)


def filter_crawl_captures(captures: DataFrame, config: CrawlConfig) -> DataFrame:
    mode_captures = captures.filter(col("crawl_mode") == config.mode)
    return (
        mode_captures.filter(col("query_letter").isin(*config.letters))
        if config.letters
        else mode_captures
    )


def parse_attempts(
    captures: DataFrame, config: CrawlConfig, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Parse the crawl's captures, replacing the HTML with the fields needed downstream."""

    def extract_fields(outline: Column, site: Site) -> Column:
        return struct(
            listing.total_pages(outline, site).alias("total_pages"),
            size(listing.filter_profile_links(outline, site)).alias("detail_links"),
            config.read_records(outline, site).alias("records"),
        )

    passes_check = config.page_check("html", site) if config.page_check else lit(True)
    parsed = repartition_if_small(filter_crawl_captures(captures, config)).select(
        *PAGE,
        "capture_id",
        "attempt",
        "captured_at",
        "http_status",
        (has_ok_response() & passes_check).alias("is_usable"),
        parse_page(extract_fields, site).alias("found"),
    )
    return parsed.select("*", "found.*").drop("found")


def _is_first_page() -> Column:
    return (col("page") == 1) & has_ok_response()


def get_search_totals(attempts: DataFrame) -> DataFrame:
    """Return one row per search with ``total_pages`` from its earliest successful capture of page 1."""
    first_pages = attempts.filter(_is_first_page()).select(
        *SEARCH_KEY, "capture_id", "total_pages"
    )
    return first_per_key(first_pages, SEARCH_KEY, ["capture_id"])


def page_counts(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute ``get_search_totals`` directly from captures, parsing only first pages."""
    first_pages = repartition_if_small(captures.filter(_is_first_page()))
    return get_search_totals(
        first_pages.withColumn("total_pages", parse_page(listing.total_pages, site))
    )


def _filter_expected_attempts(attempts: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each attempt to its search's ``total_pages`` and drop attempts outside that page range."""
    joined = salted_join(
        attempts.drop("total_pages"),
        totals.select(*SEARCH_KEY, "total_pages"),
        SEARCH_KEY,
    )
    return joined.filter(col("page").between(1, col("total_pages")))


def _attempt_quality_columns(
    attempt: Column, is_last_page: Column, site: Site
) -> dict[str, Column]:
    """Build an attempt's ``is_usable``, ``is_complete`` and ``rank`` columns. The lowest rank per page is selected.

    Complete attempts rank first, earliest first. Other usable attempts follow, latest first, because
    a crawler keeps its last response when it runs out of retries. A first page is never retried.
    """
    is_first_page = col("page") == 1
    attempt_no = attempt["attempt"]
    capture_id = attempt["capture_id"]
    min_records = when(is_first_page | is_last_page, 1).otherwise(site.page_size)
    is_usable = attempt["is_usable"] & (
        is_first_page | attempt_no.between(1, site.max_page_attempts)
    )
    is_complete = is_usable & (size(attempt["records"]) >= min_records)
    rank = (
        when(~is_usable, array(lit(2), capture_id))
        .when(is_first_page, array(lit(0), capture_id))
        .when(is_complete, array(lit(0), attempt_no, capture_id))
        .otherwise(array(lit(1), -attempt_no, bitwise_not(capture_id)))
    )
    return {"is_usable": is_usable, "is_complete": is_complete, "rank": rank}


def _visit_columns(attempt: Column, is_last_page: Column, site: Site) -> list[Column]:
    """Build a page's visit columns, including ``status`` and ``retry_count``. Failed pages get a null capture ID."""
    is_usable, is_complete, _ = _attempt_quality_columns(
        attempt, is_last_page, site
    ).values()
    is_first_page = col("page") == 1
    is_stored = is_usable & (is_first_page | (size(attempt["records"]) > 0))
    retry_count = (
        when(is_first_page, 0)
        .when(is_complete, attempt["attempt"] - 1)
        .otherwise(site.max_page_attempts)
    )
    return [
        when(is_stored, attempt["capture_id"]).alias("capture_id"),
        attempt["captured_at"].alias("captured_at"),
        when(is_stored, attempt["records"]).otherwise(array()).alias("records"),
        when(is_usable, attempt["detail_links"]).otherwise(0).alias("detail_links"),
        retry_count.alias("retry_count"),
        when(is_complete, "ok")
        .when(is_stored, "weak")
        .otherwise("failed")
        .alias("status"),
    ]


def _attempt_struct() -> Column:
    return struct(
        "capture_id", "attempt", "captured_at", "is_usable", "detail_links", "records"
    )


def _is_last_page() -> Column:
    return col("page") == col("total_pages")


def rank_attempts(
    attempts: DataFrame, totals: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return in-range attempts with ``is_complete`` and ``rank``. The lowest rank per page is the best attempt."""
    return _filter_expected_attempts(attempts, totals).withColumns(
        _attempt_quality_columns(_attempt_struct(), _is_last_page(), site)
    )


def resolve_page_attempts(
    attempts: DataFrame, totals: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Select the best attempt per page, with ``status`` and ``retry_count``. Failed pages get a null capture ID."""
    best_attempts = first_per_key(rank_attempts(attempts, totals, site), PAGE, ["rank"])
    return best_attempts.select(
        *PAGE, "total_pages", *_visit_columns(_attempt_struct(), _is_last_page(), site)
    )


def select_candidate_attempts(
    attempts: DataFrame, config: CrawlConfig, site: Site, *aggregates: Column
) -> DataFrame:
    """Return one row per page with ``contenders``: the one or two attempts that could still be selected as data arrives.

    The first element is the best attempt by default. The last is the best attempt if the page turns out to be the
    search's last page or, for page 1, the attempt that determines the page count.
    """
    attempt = struct(*(name for name in ATTEMPTS.names if name not in PAGE))

    def rank_by_earliest(condition: Column) -> Column:
        return array((~condition).cast("long"), "capture_id")

    default_rank = last_page_rank = rank_by_earliest(col("is_usable"))
    if config.retries:
        default_rank, last_page_rank = (
            _attempt_quality_columns(attempt, lit(is_last), site)["rank"]
            for is_last in (False, True)
        )
    ranks = default_rank, when(
        col("page") == 1, rank_by_earliest(has_ok_response())
    ).otherwise(last_page_rank)
    candidates = array_distinct(array(*(min_by(attempt, rank) for rank in ranks)))
    return attempts.groupBy(PAGE).agg(candidates.alias("contenders"), *aggregates)


def selected_visit_struct(
    candidates: Column,
    total_pages: Column,
    config: CrawlConfig,
    site: Site = DEFAULT_SITE,
) -> Column:
    """Build a struct of the ``select_page_visits`` columns from a page's candidates, or null if it has no visit."""
    page = col("page")

    def build_visit(attempt: Column) -> Column:
        is_visited = page.between(1, total_pages)
        if config.retries:
            columns = _visit_columns(attempt, page == total_pages, site)
        else:
            is_visited &= attempt["is_usable"]
            columns = [
                attempt[name].alias(name)
                for name in ("capture_id", "captured_at", "records")
            ]
        return when(is_visited, struct(total_pages.alias("total_pages"), *columns))

    return let(
        element_at(
            candidates, when((page == total_pages) & (page > 1), -1).otherwise(1)
        ),
        build_visit,
    )


def build_page_visits(
    captures: DataFrame, config: CrawlConfig, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return one row per crawled page, with the selected capture and its ``records``."""
    return select_page_visits(
        write_scratch_table(parse_attempts(captures, config, site)), config, site
    )


def select_page_visits(
    attempts: DataFrame, config: CrawlConfig, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Select one visit per page like ``build_page_visits``, but from already parsed attempts."""
    totals = get_search_totals(attempts)
    if config.retries:
        return resolve_page_attempts(attempts, totals, site)
    usable_attempts = _filter_expected_attempts(attempts.filter("is_usable"), totals)
    responses = usable_attempts.select(
        *PAGE, "total_pages", "capture_id", "captured_at", "records"
    )
    return first_per_key(responses, PAGE, ["capture_id"])


def index_records(visits: DataFrame, *keep: str) -> DataFrame:
    """Explode visits into the raw index: one row per record, with a zero-based ``pos``."""
    columns = [
        "capture_id",
        "captured_at",
        "run_id",
        "run_month",
        "query_letter",
        "page",
        *keep,
    ]
    return visits.select(*columns, posexplode("records").alias("pos", "record")).select(
        *columns, "pos", "record.*"
    )


def quality_log(visits: DataFrame, *keep: str) -> DataFrame:
    """Build the per-page quality log for a crawl with retries."""
    return visits.select(
        "run_id",
        "run_month",
        "query_letter",
        "page",
        col("total_pages").alias("expected_total_pages"),
        size("records").alias("indexed_count"),
        "retry_count",
        "status",
        "capture_id",
        *keep,
    )


def advance_cursors(cursors: DataFrame, visits: DataFrame) -> DataFrame:
    """Advance each run's ``(letter, page)`` cursor to the page after the furthest one visited."""
    next_pages = visits.select(
        "run_id", col("query_letter").alias("letter"), (col("page") + 1).alias("page")
    )
    return last_per_key(cursors.unionByName(next_pages), ["run_id"], ["letter", "page"])


def parse_saved_cursors(runs: DataFrame) -> DataFrame:
    """Parse each run's ``(letter, page)`` cursor from ``state_json``. An invalid cursor resets to letter A, page 1."""
    # from_json ignores trailing text, so wrap the value in an array and check that a second element is parsed.
    wrapped_json = concat(lit("["), "state_json", lit(", null]"))
    states = from_json(
        wrapped_json,
        "array<struct<letter: string, page: int>>",
        {"allowSingleQuotes": "false"},
    )
    state = get(states, 0)
    is_valid = (
        (size(states) == 2)
        & state["letter"].isin(*ascii_uppercase)
        & (state["page"] > 0)
    )
    return runs.select(
        "run_id",
        when(is_valid, state["letter"]).otherwise("A").alias("letter"),
        when(is_valid, state["page"]).otherwise(1).alias("page"),
    )


def get_pending_pages(cursors: DataFrame, totals: DataFrame) -> DataFrame:
    """List the pages from each run's cursor through letter Z. A letter with an unknown total only includes page 1.

    ``totals`` may have any number of ``(run_id, query_letter, total_pages)`` rows per search; the maximum is used.
    """
    keys = ["run_id", "query_letter"]
    letters = cursors.withColumn("query_letter", explode(lit(list(ascii_uppercase))))
    max_totals = totals.groupBy(keys).agg(F.max("total_pages").alias("total_pages"))
    ranges = letters.filter(col("query_letter") >= col("letter")).join(
        max_totals, keys, "left"
    )
    first_page = when(col("query_letter") == col("letter"), col("page")).otherwise(1)
    last_page = coalesce("total_pages", lit(1))

    # Split large searches into blocks and repartition before exploding, so no single task generates every page.
    block_starts = sequence(first_page, last_page, lit(_PAGES_PER_BLOCK))
    blocks = ranges.filter(first_page <= last_page).withColumn(
        "start", explode(block_starts)
    )
    pages = sequence(
        "start",
        col("start") + least(last_page - col("start"), lit(_PAGES_PER_BLOCK - 1)),
    )
    num_partitions = cursors.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(num_partitions).select(
        *keys, explode(pages).alias("page"), "total_pages"
    )


def compare_repair_coverage(
    plain_index: DataFrame, repair_index: DataFrame
) -> DataFrame:
    """Compare the licenses of two raw indexes by month and letter."""
    keys = ["run_month", "query_letter", "license"]
    in_plain = col("in_plain")
    in_repair = col("in_repair")
    combined = plain_index.select(*keys, lit(True).alias("in_plain")).union(
        repair_index.select(*keys, lit(False))
    )
    coverage = combined.groupBy(keys).agg(
        F.max(in_plain).alias("in_plain"), F.max(~in_plain).alias("in_repair")
    )

    # The aggregation leaves one row per letter in each window partition, however often the license was seen.
    coverage = coverage.withColumn(
        "elsewhere", F.max(in_plain).over(Window.partitionBy("run_month", "license"))
    )
    return coverage.groupBy("run_month", "query_letter").agg(
        count_if(in_plain & in_repair).alias("n_both"),
        count_if(~in_repair).alias("n_plain_only"),
        count_if(~in_plain).alias("n_repair_only"),
        count_if(~col("elsewhere")).alias("n_recovered"),
    )


def search_completeness(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Reconcile each repair search's indexed records and visited pages with the totals reported on its first page."""
    first_pages = repartition_if_small(
        filter_crawl_captures(captures, REPAIR_CRAWL).filter(_is_first_page())
    )
    page_count = parse_page(listing.total_pages, site)
    record_count = listing.extract_record_count("html", site)
    expected = first_pages.select(
        *SEARCH_KEY,
        "capture_id",
        page_count.alias("total_pages"),
        record_count.alias("n_announced"),
    )
    visits = build_page_visits(captures, REPAIR_LICENSES_CRAWL, site)
    actual = visits.groupBy(SEARCH_KEY).agg(
        F.sum(size("records")).alias("n_indexed"), count("*").alias("n_visited")
    )
    joined = first_per_key(expected, SEARCH_KEY, ["capture_id"]).join(
        actual, SEARCH_KEY, "left"
    )
    return joined.fillna(0, ["n_indexed", "n_visited"]).selectExpr(
        "run_id",
        "run_month",
        "query_letter",
        "total_pages",
        "n_announced",
        "n_indexed",
        "total_pages - n_visited AS n_unvisited",
        "n_announced - n_indexed AS shortfall",
        f"n_announced > {site.page_size}L * total_pages AS pager_too_low",
    )
