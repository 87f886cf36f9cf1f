"""Plans for parsing captured listing pages, regardless of crawl type or status."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions import listing
from rollbook.operators import listings
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.tables import read_table


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_captures")


def filter_result_pages(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the captures that contain search results, excluding expired sessions, error pages and empty responses."""
    return listings.detect_result_pages(_captures(spark, data_dir), site=site)


def extract_links(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract each page's profile links in order, resolving root-relative URLs to absolute URLs."""
    return listings.extract_items(
        _captures(spark, data_dir), listing.profile_links, site=site
    )


def extract_mentions(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract ``NAME (LICENSE)`` mentions from the page text, deduplicated by license within each page."""
    return listings.extract_mentions(_captures(spark, data_dir), site=site)


def pair_mentions_with_links(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Pair each page's i-th mention with its i-th link. Pairing is purely positional and may be incorrect."""
    return listings.extract_items(
        _captures(spark, data_dir), listing.records_by_position, site=site
    )


def extract_listing_by_anchor(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract one record per profile link, parsing the license from the link or its surrounding text."""
    return listings.extract_items(
        _captures(spark, data_dir), listing.records_by_anchor, site=site
    )


def extract_listing_by_block(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract one record per license and link from the link's enclosing HTML block."""
    return listings.extract_items(
        _captures(spark, data_dir), listing.records_by_block, site=site
    )


def link_coverage(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compare each page's profile link count with its parsed license and name counts to detect dropped records."""
    return listings.link_coverage(_captures(spark, data_dir), site=site)


def extractor_agreement(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compare the three extractors on each page to detect dropped or incorrectly linked records."""
    return listings.compare_readers(_captures(spark, data_dir), site=site)
