"""Classify whether two detail records describe the same person, using manually labelled pairs for training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    avg,
    col,
    count,
    lit,
    regexp_replace,
    size,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from rollbook.functions.text import cleaned, or_empty, pieces, trigrams
from rollbook.models.logistic import fit_probability
from rollbook.operators.skew import salted_join
from rollbook.runtime import materialize, repartition_if_small
from rollbook.schemas import LABELLED_FIELDS

_FIELDS = [*LABELLED_FIELDS, "practice_postal_code", "first_qualification"]
FEATURES = ["name_likeness", *_FIELDS]


def _fingerprint(value: Column) -> Column:
    """Hash a value's letters and digits, so that formatting variants match and the joined rows stay narrow."""
    return xxhash64(upper(regexp_replace(or_empty(value), r"[^\p{L}\p{N}]+", "")))


def build_match_attributes(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the attributes the model may use. Licenses, links and page text would leak the label."""
    df = repartition_if_small(records).withColumn(
        "first_qualification", pieces(cleaned("qualifications"))[0]
    )
    hashes = transform(array(*_FIELDS), _fingerprint)
    return df.select(
        "record_id",
        upper(cleaned("name")).alias("name"),
        hashes.alias("fields"),
        *extra_columns,
    )


def field_hash(name: str) -> Column:
    """Return one field's hash from a ``build_match_attributes`` row, or null if the field is blank."""
    value = col("fields")[_FIELDS.index(name)]
    return when(value != _fingerprint(lit("")), value)


def _feature_columns() -> dict[str, Column]:
    """Return name similarity, rounded to one decimal, and per-field agreement (1 match, -1 mismatch, 0 blank)."""
    left = trigrams("left_name")
    right = trigrams("right_name")
    similarity = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    blank = _fingerprint(lit(""))
    agreement = zip_with(
        "left_fields",
        "right_fields",
        lambda a, b: when((a == blank) | (b == blank), 0).when(a == b, 1).otherwise(-1),
    )
    return {"name_likeness": F.round(zeroifnull(similarity), 1), "agreement": agreement}


def compute_pair_features(
    pairs: DataFrame, attributes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Compute ``FEATURES`` for pairs whose ``left_id`` and ``right_id`` are in ``attributes`` (id, name, fields)."""
    for side in ("left", "right"):
        pairs = salted_join(
            pairs,
            attributes.toDF(f"{side}_id", f"{side}_name", f"{side}_fields"),
            [f"{side}_id"],
        )
    agreements = (
        col("agreement")[index].alias(name) for index, name in enumerate(_FIELDS)
    )
    return pairs.withColumns(_feature_columns()).select(
        *extra_columns, "name_likeness", *agreements
    )


def score_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``score`` and ``predicted_same`` for each pair whose records exist. Never trains on holdout labels."""
    features = materialize(
        compute_pair_features(
            pairs,
            materialize(build_match_attributes(records)),
            "pair_id",
            "is_holdout",
            "same_person",
        )
    )
    training_pairs = features.filter(
        ~col("is_holdout") & col("same_person").isNotNull()
    )
    score = fit_probability(training_pairs, "same_person", FEATURES)
    scored = features.select(
        "pair_id", "is_holdout", "same_person", score.alias("score")
    )
    return scored.withColumn("predicted_same", col("score") >= 0.5)


def evaluate(scored: DataFrame) -> dict:
    """Compute accuracy on the labelled holdout pairs. The accuracy is None if there are no such pairs."""
    is_correct = (col("predicted_same") == col("same_person")).cast("int")
    metrics = count(is_correct).alias("holdout_pairs"), avg(is_correct).alias(
        "holdout_accuracy"
    )
    return scored.filter("is_holdout").agg(*metrics).first().asDict()
