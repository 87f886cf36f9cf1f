"""Predict a practitioner's specialty from the words in their qualifications and department.

The model is a decision list (Yarowsky, ACL 1994): each word maps to the specialty it most often occurs
with, and a profile is classified by its most reliable word. One discriminative word such as "Cardio" thus
outweighs a dozen school and clinic names, which would dominate in naive Bayes. The model is a DataFrame,
so neither the vocabulary nor the labels have to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    struct,
    transform,
)

from rollbook.functions.fields import value_before_date
from rollbook.functions.text import or_empty, pieces
from rollbook.operators.dedup import last_per_key
from rollbook.operators.records import get_latest_profiles
from rollbook.operators.skew import salted_join
from rollbook.runtime import materialize
from rollbook.schemas import PLACE_FIELD, SPECIALTY_FIELD

# Pseudocount of misclassifications added to every word, so that rare words get a low reliability.
_SMOOTHING_MISSES = 2


def _words(column: str) -> Column:
    """Tokenise a column, prefixing each word so that it is counted separately per column."""
    words = regexp_extract_all(lower(column), lit(r"\p{L}+"), 0)
    return transform(words, lambda word: concat(lit(column[0] + ":"), word))


def _learn_word_rules(examples: DataFrame) -> DataFrame:
    """Learn each word's most frequent label (``answer``) and ``reliability`` from ``(word, known_specialty)`` rows."""
    counts = examples.groupBy("word", col("known_specialty").alias("answer")).count()
    best = last_per_key(counts, ["word"], ["count", "answer"], uses=F.sum("count"))
    return best.select(
        "word",
        "answer",
        (col("count") / (col("uses") + _SMOOTHING_MISSES)).alias("reliability"),
    )


def predict(records: DataFrame) -> DataFrame:
    """Return each license with its ``known_specialty`` and ``predicted_specialty``.

    Licenses ending in A to F form the holdout set. This split is deterministic and independent of specialty.
    """
    columns = ["license", "known_specialty", "is_holdout"]
    # Add an empty token to every profile; its rule provides the majority-class fallback.
    words = array_distinct(
        concat(lit([""]), _words("qualifications"), _words(PLACE_FIELD))
    )
    profiles = materialize(
        get_latest_profiles(
            records, [SPECIALTY_FIELD, "qualifications", PLACE_FIELD]
        ).select(
            "license",
            value_before_date(pieces(SPECIALTY_FIELD)[0]).alias("known_specialty"),
            col("license").rlike(r"[A-F]\z").alias("is_holdout"),
            words.alias("words"),
        )
    )
    profile_words = profiles.select(*columns, explode("words").alias("word"))
    rules = _learn_word_rules(
        profile_words.filter(~col("is_holdout") & (col("known_specialty") != ""))
    )
    prediction = or_empty(F.max(struct("reliability", "answer"))["answer"]).alias(
        "predicted_specialty"
    )
    return materialize(
        salted_join(profile_words, rules, ["word"], "left")
        .groupBy(columns)
        .agg(prediction)
    )


def evaluate(predictions: DataFrame) -> dict:
    """Compute accuracy on the labelled holdout set, for the model and for a majority-class baseline."""
    label = col("known_specialty")
    labelled = predictions.filter(label != "")
    label_counts = labelled.filter(~col("is_holdout")).groupBy(label).count()
    majority_label = label_counts.agg(max_by(label, struct("count", label)))
    holdout = labelled.filter("is_holdout").withColumn(
        "commonest", majority_label.scalar()
    )
    metrics = holdout.agg(
        count("*").alias("holdout_profiles"),
        avg((label == col("predicted_specialty")).cast("int")).alias(
            "holdout_accuracy"
        ),
        avg((label == col("commonest")).cast("int")).alias("baseline_accuracy"),
    )
    return metrics.first().asDict()
