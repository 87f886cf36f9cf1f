"""Find missing licenses for delivered records by fuzzy name matching against the full register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, upper, when, zeroifnull

from rollbook.functions.fields import sorted_name_words
from rollbook.functions.text import is_full_match, trimmed
from rollbook.operators.dedup import first_per_key
from rollbook.operators.similarity import join_within_two_edits
from rollbook.operators.skew import salted_join
from rollbook.runtime import write_scratch_table
from rollbook.site import DEFAULT_SITE, Site


def _normalised_name() -> Column:
    return array_join(sorted_name_words("name"), " ").alias("form")


def _find_nearest_matches(
    query_names: DataFrame, register_names: DataFrame
) -> DataFrame:
    """Return the minimum edit distance and its candidate licenses for each name with a match within two edits."""
    matches = join_within_two_edits(query_names, register_names.select("form")).toDF(
        "sought", "form", "distance"
    )
    candidates_by_distance = (
        salted_join(matches, register_names, ["form"])
        .groupBy(col("sought").alias("form"), "distance")
        .agg(
            F.sum("n_licenses").alias("n_candidates"), F.min("license").alias("license")
        )
    )
    return first_per_key(candidates_by_distance, ["form"], ["distance"])


def match_unlicensed(
    records: DataFrame, register: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Match each record without a valid license to the register licenses with the closest names.

    Names are normalised to sorted upper-case words, so matching ignores case, punctuation and word order, but is
    accent-sensitive. ``distance`` is the minimum edit distance to a register name, or null if that exceeds 2 or the
    name has no letters. ``matched_license`` is set only when exactly one license is at that distance; ambiguous
    matches are counted in ``n_candidates`` and left unresolved. Each distinct name is looked up once.
    """
    has_license = is_full_match(
        upper(trimmed("license")), site.license_pattern
    ).eqNullSafe(True)
    unlicensed = write_scratch_table(
        records.filter(~has_license).select(
            "file_id", "row_no", "name", _normalised_name()
        )
    )
    register_names = write_scratch_table(
        register.filter(is_full_match("license", site.license_pattern))
        .groupBy(_normalised_name())
        .agg(count("*").alias("n_licenses"), F.min("license").alias("license"))
        .filter(col("form") != "")
    )
    matches = _find_nearest_matches(
        unlicensed.select("form").filter(col("form") != "").distinct(), register_names
    )
    return salted_join(
        unlicensed, write_scratch_table(matches), ["form"], "left"
    ).select(
        "file_id",
        "row_no",
        "name",
        when(col("n_candidates") == 1, col("license")).alias("matched_license"),
        "distance",
        zeroifnull("n_candidates").alias("n_candidates"),
    )
