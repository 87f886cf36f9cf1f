"""Logistic regression on low-cardinality features, returned as a Column so that scoring is plain arithmetic."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from rollbook.runtime import materialize

_REGULARISATION = 1e-3

# Distributed floating-point sums vary slightly between runs, so round probabilities to keep them reproducible.
_DECIMALS = 6


def fit_probability(examples: DataFrame, label: str, features: Sequence[str]) -> Column:
    """Fit a model and return the probability that ``label`` is true, as an expression over the feature columns.

    Identical examples are first aggregated into one weighted row, so duplicates add no cost to the solver's
    iterations. Returns a constant if the examples do not contain both classes.
    """
    weighted = materialize(
        examples.groupBy(*features, col(label).cast("double").alias("label")).count()
    )
    class_counts = dict(weighted.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return lit((class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2))

    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        weighted
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=_REGULARISATION, tol=1e-3
    )
    model = estimator.fit(vectors)
    terms = (
        col(name).cast("double") * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), _DECIMALS)
