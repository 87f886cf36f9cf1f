"""Extract data from a table of listing page captures, regardless of which crawl produced them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    col,
    concat,
    posexplode,
    size,
    struct,
)

from rollbook.functions import fields, listing, markup
from rollbook.functions.arrays import let
from rollbook.functions.outline import link_outline
from rollbook.operators.captures import has_ok_response, select_distinct_captures
from rollbook.site import DEFAULT_SITE, Site

PageReader = Callable[[Column, Site], Column]


def parse_page(reader: PageReader, site: Site) -> Column:
    """Apply ``reader`` to the link outline of the ``html`` column, parsing the HTML only once."""
    return let(link_outline("html", site), lambda outline: reader(outline, site))


def _explode_items(captures: DataFrame, items: Column) -> DataFrame:
    pages = select_distinct_captures(captures, items.alias("items"))
    return pages.select("capture_id", posexplode("items").alias("pos", "item")).select(
        "capture_id", "pos", "item.*"
    )


def extract_items(
    captures: DataFrame, reader: PageReader, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return one row per item extracted by a ``functions.listing`` reader, numbered from 0 on each page."""
    return _explode_items(captures, parse_page(reader, site))


def extract_mentions(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per license mentioned in a page's text. Runs in the JVM, as element nesting is not needed."""
    return _explode_items(
        captures, listing.extract_license_mentions(markup.text_nodes("html"), site)
    )


def detect_result_pages(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the captures that contain search results, with flags for the indicators that matched."""
    pages = select_distinct_captures(
        captures,
        "run_id",
        "query_letter",
        "page",
        listing.detect_result_indicators("html", site).alias("signs"),
    )
    return (
        pages.select("*", "signs.*")
        .drop("signs")
        .filter(col("has_banner") | col("has_detail_link"))
    )


def _coverage_metrics(outline: Column, site: Site) -> Column:
    return let(
        listing.has_names_by_anchor(outline, site),
        lambda has_names: struct(
            size(listing.filter_profile_links(outline, site)).alias("detail_links"),
            size(has_names).alias("parsed_licenses"),
            size(array_remove(has_names, False)).alias("parsed_names"),
        ),
    )


def link_coverage(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count each page's profile links, those with a parsed license, and those that also have a parsed name."""
    return select_distinct_captures(
        captures, parse_page(_coverage_metrics, site).alias("counts")
    ).select("capture_id", "counts.*")


def _agreement_metrics(outline: Column, site: Site) -> Column:
    def compute_metrics(results: Column) -> Column:
        anchor = results["anchor"]
        block = results["block"]
        positional = results["positional"]["license"]
        mislinked = F.filter(
            results["positional"],
            lambda r: fields.extract_license(r["detail_url"], site) != r["license"],
        )
        return struct(
            size(array_distinct(anchor)).alias("n_anchor"),
            size(array_distinct(block)).alias("n_block"),
            size(positional).alias("n_positional"),
            size(array_intersect(array_intersect(anchor, block), positional)).alias(
                "n_all"
            ),
            size(array_distinct(concat(anchor, block, positional))).alias("n_any"),
            size(mislinked).alias("n_mislinked"),
        )

    reader_results = struct(
        listing.licenses_by_anchor(outline, site)["license"].alias("anchor"),
        listing.records_by_block(outline, site)["license"].alias("block"),
        listing.records_by_position(outline, site).alias("positional"),
    )
    return let(reader_results, compute_metrics)


def compare_readers(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compare the three record readers on each page with an OK response, using one scan and no join."""
    pages = select_distinct_captures(
        captures.filter(has_ok_response()),
        parse_page(_agreement_metrics, site).alias("counts"),
    )
    readers_agree = (col("n_all") == col("n_any")) & (col("n_mislinked") == 0)
    return pages.select("capture_id", "counts.*").withColumn("agree", readers_agree)
