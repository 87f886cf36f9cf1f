"""Entity resolution: group licenses into persons, so that someone who is registered twice is counted once.

Blocking limits candidate pairs to records that share part of a name plus another attribute, which is rare for
namesakes and classmates. The record matcher, trained on reviewed pairs, scores the candidates, and each connected
component of matches becomes one person.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    md5,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rollbook.functions.fields import sorted_name_words
from rollbook.functions.text import is_full_match
from rollbook.models import matcher
from rollbook.models.logistic import fit_probability
from rollbook.operators.graph import connected_components
from rollbook.operators.records import filter_valid_records
from rollbook.operators.skew import many_to_many_join, salted_join
from rollbook.runtime import write_scratch_table
from rollbook.schemas import SPECIALTY_FIELD
from rollbook.site import DEFAULT_SITE, Site

# Classmates match on many fields, and too few are labelled for the model to learn that one shared name is not enough.
_MIN_NAME_LIKENESS = 0.4


def _filter_licensed_records(records: DataFrame, site: Site) -> DataFrame:
    return filter_valid_records(records).filter(
        is_full_match("license", site.license_pattern)
    )


def _blocking_keys() -> Column:
    """Return hashes of (name word, first qualification), (name word, specialty) and (full name, postal code)."""
    words = array_distinct(
        F.filter(sorted_name_words("name"), lambda word: length(word) > 1)
    )
    full_name = array_remove(array(array_join(words, " ")), "")

    def hash_with_field(name_parts: Column, field: str) -> Column:
        field_hash = matcher.field_hash(field)
        return transform(
            name_parts,
            lambda part: when(field_hash.isNotNull(), xxhash64(part, field_hash)),
        )

    word_keys = [
        hash_with_field(words, field)
        for field in ("first_qualification", SPECIALTY_FIELD)
    ]
    return array_compact(
        concat(*word_keys, hash_with_field(full_name, "practice_postal_code"))
    )


def _generate_candidate_pairs(variants: DataFrame) -> DataFrame:
    """Pair variants that share a blocking key. Self-pairs are kept so licenses with the same variant can match."""
    keyed = variants.select("variant", explode(_blocking_keys()))
    pairs = many_to_many_join(
        keyed.toDF("left_id", "signature"),
        keyed.toDF("right_id", "signature"),
        ["signature"],
    )
    return write_scratch_table(
        pairs.filter(col("left_id") <= col("right_id")).drop("signature").distinct()
    )


def _fit_match_score(reviews: DataFrame, attributes: DataFrame) -> Column:
    """Fit the match score on cross-license pairs only, since same-license pairs also share registration dates."""
    labelled = _get_cross_license_pairs(
        reviews.filter(~col("is_holdout")), attributes.select("record_id", "license")
    )
    examples = matcher.compute_pair_features(
        labelled, attributes.select("record_id", "name", "fields"), "same_person"
    )
    return fit_probability(examples, "same_person", matcher.FEATURES)


def _get_cross_license_pairs(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Return the labelled pairs whose records have different licenses, with the columns of both records."""
    pairs = reviews.filter(col("same_person").isNotNull())
    for side in ("left", "right"):
        prefixed = records.toDF(
            f"{side}_id", *(f"{side}_{name}" for name in records.columns[1:])
        )
        pairs = salted_join(pairs, prefixed, [f"{side}_id"])
    return pairs.filter(col("left_license") != col("right_license"))


def resolve_persons(
    records: DataFrame, reviews: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each well-formed license with its ``person_id`` (the person's lowest license) and ``n_licenses``.

    Error pages are excluded. Review labels only train the matcher and never link licenses directly; holdout labels
    are not used. Without any labels, each license is its own person. Records with identical match attributes are
    deduplicated into one variant, so a frequently polled license adds no extra candidate pairs.
    """
    attributes = matcher.build_match_attributes(
        _filter_licensed_records(records, site), "license"
    )
    attributes = write_scratch_table(
        attributes.withColumn("variant", md5(to_json(struct("name", "fields"))))
    )
    variants = write_scratch_table(
        attributes.groupBy("variant", "name", "fields").agg(
            F.min("license").alias("lowest")
        )
    )

    features = matcher.compute_pair_features(
        _generate_candidate_pairs(variants),
        variants.drop("lowest"),
        "left_id",
        "right_id",
    )
    matches = features.filter(
        (col("name_likeness") >= _MIN_NAME_LIKENESS)
        & (_fit_match_score(reviews, attributes) > 0.5)
    )
    # Link both sides of a match to the left variant's lowest license, and each license to its matched variant's lowest.
    endpoints = write_scratch_table(
        matches.select(
            "left_id", explode(array("left_id", "right_id")).alias("variant")
        )
    )
    lowest = variants.select("variant", "lowest")
    match_edges = salted_join(
        salted_join(endpoints, lowest, ["variant"]),
        lowest.toDF("left_id", "license"),
        ["left_id"],
    )
    matched_variants = lowest.join(endpoints.select("variant").distinct(), "variant")
    variant_edges = salted_join(
        attributes.select("variant", "license"), matched_variants, ["variant"]
    )
    edges = match_edges.drop("left_id").unionByName(variant_edges)

    components = connected_components(edges, col("license"), col("lowest")).toDF(
        "license", "component"
    )
    clustered = (
        attributes.select("license").distinct().join(components, "license", "left")
    )
    clustered = write_scratch_table(
        clustered.withColumn("component", coalesce("component", "license"))
    )
    persons = clustered.groupBy("component").agg(
        F.min("license").alias("person_id"), count("*").alias("n_licenses")
    )
    return salted_join(clustered, persons, ["component"]).drop("component")


def evaluate(
    persons: DataFrame,
    records: DataFrame,
    reviews: DataFrame,
    site: Site = DEFAULT_SITE,
) -> dict:
    """Compute precision and recall on labelled cross-license holdout pairs. Each is None if its denominator is 0."""
    resolved = salted_join(
        _filter_licensed_records(records, site).select("record_id", "license"),
        persons,
        ["license"],
    )
    pairs = _get_cross_license_pairs(
        reviews.filter("is_holdout"),
        resolved.select("record_id", "license", "person_id"),
    )
    predicted_same = col("left_person_id") == col("right_person_id")
    true_positives = count_if(predicted_same & col("same_person"))
    metrics = pairs.agg(
        count("*").alias("holdout_pairs"),
        try_divide(true_positives, count_if(predicted_same)).alias("holdout_precision"),
        try_divide(true_positives, count_if("same_person")).alias("holdout_recall"),
    )
    return metrics.first().asDict()
