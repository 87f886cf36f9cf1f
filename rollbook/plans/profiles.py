"""Plans that extract text and structured fields from captured profile pages and stored web pages."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import captures, mapping, profiles
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.tables import read_table


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_captures")


def extract_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ordered text lines of each stored web page, excluding markup, scripts and comments."""
    return captures.explode_text_lines(read_table(spark, data_dir, "pages"))


def page_snapshots(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Build a text snapshot of each stored web page from its title and first 250 lines."""
    return captures.page_snapshots(read_table(spark, data_dir, "pages"), site=site)


def flag_error_pages(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Flag profile captures that contain the site's error message, including HTTP 200 responses."""
    return profiles.flag_errors(_captures(spark, data_dir), site=site)


def extract_headers(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract the name and license from each profile heading to detect pages for the wrong practitioner."""
    return profiles.extract_headings(_captures(spark, data_dir), site=site)


def extract_labeled_fields(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Split each profile page on its known labels into 14 columns, keeping the last value of a repeated label."""
    return profiles.extract_labelled_fields(_captures(spark, data_dir), site=site)


def extract_profiles(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Parse each profile capture that received a response into the full 22-column profile."""
    return profiles.extract_profiles(_captures(spark, data_dir), site=site)


def practice_affiliations(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract all practice locations for each practitioner. The flat profile keeps only the last one."""
    return profiles.extract_practice_locations(_captures(spark, data_dir), site=site)


def spread_multi_values(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Pivot multi-valued fields into the output table's five specialty and seven practice slots, counting overflow."""
    return mapping.fill_slots(_captures(spark, data_dir), site=site)


def unknown_labels(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Detect layout drift by finding unrecognized labels, which the extractor would append to the previous field."""
    return profiles.find_unknown_labels(_captures(spark, data_dir), site=site)
