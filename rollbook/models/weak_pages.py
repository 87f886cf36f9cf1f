"""Predict the risk of a weak or failed page visit, using only features available before the visit."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count_if,
    expr,
    greatest,
    hour,
    lag,
    lit,
    log2,
    sin,
    try_divide,
    when,
    zeroifnull,
)

from rollbook.functions.times import epoch_seconds
from rollbook.models.logistic import fit_probability
from rollbook.operators.skew import salted_join
from rollbook.runtime import materialize

# Failures come in bursts, so visits from the last few minutes are the strongest predictor.
_RECENT_WINDOW_SECONDS = 300

_ROC_DECIMALS = 4


def _with_recent_failure_rate(visits: DataFrame) -> DataFrame:
    """Add ``recent_bad``: the failure rate in the search's previous active second, or null if that is not recent.

    A search is identified by its query letter and page count. Visits are pre-aggregated per second, so a
    window partition has at most 86,400 rows (one day) and a visit's own second never leaks into its feature.
    """
    search_keys = ["query_letter", "expected_total_pages"]
    with_second = visits.withColumn("second", epoch_seconds(col("visited_at")))
    rates = with_second.groupBy(*search_keys, "second").agg(
        avg(col("is_bad").cast("int")).alias("bad_share")
    )
    window = Window.partitionBy(*search_keys, expr("second DIV 86400")).orderBy(
        "second"
    )
    is_recent = col("second") - lag("second").over(window) <= _RECENT_WINDOW_SECONDS
    lagged = rates.select(
        *search_keys,
        "second",
        when(is_recent, lag("bad_share").over(window)).alias("recent_bad"),
    )
    return salted_join(with_second, lagged, [*search_keys, "second"])


def _feature_columns() -> dict[str, Column]:
    page = col("page")
    total_pages = col("expected_total_pages")
    angle = hour("visited_at") * (2 * math.pi / 24)
    return {
        "opens_search": (page == 1) & (total_pages > 1),
        "ends_search": page == total_pages,
        "depth": F.round(log2(greatest(page, lit(1)))),
        "recent_bad": F.round(zeroifnull("recent_bad"), 1),
        **{
            f"{func.__name__}_{harmonic}": func(angle * harmonic)
            for func in (sin, cos)
            for harmonic in (1, 2)
        },
    }


def predict(log: DataFrame) -> DataFrame:
    """Train on earlier months and return the last month's visits with actual ``is_bad`` and predicted ``risk``."""
    features = _feature_columns()
    is_last_month = col("run_month") == log.agg(F.max("run_month")).scalar()
    visits = _with_recent_failure_rate(
        log.withColumn("is_bad", col("status") != "ok")
    ).withColumns(features)
    visits = materialize(
        visits.select(
            "log_id", "is_bad", is_last_month.alias("is_last_month"), *features
        )
    )
    risk = fit_probability(
        visits.filter(~col("is_last_month")), "is_bad", list(features)
    )
    return visits.filter("is_last_month").select("log_id", "is_bad", risk.alias("risk"))


def evaluate(predictions: DataFrame) -> dict:
    """Compute ROC AUC from a 10,001-bin risk histogram. The AUC is None unless both classes are present."""
    n_bad, n_good = col("bad"), col("good")
    histogram = predictions.groupBy(F.round("risk", _ROC_DECIMALS).alias("level")).agg(
        count_if("is_bad").cast("double").alias("bad"),
        count_if(~col("is_bad")).cast("double").alias("good"),
    )
    ranked = histogram.withColumn(
        "good_below", F.sum(n_good).over(Window.orderBy("level")) - n_good / 2
    )
    auc = try_divide(F.sum(n_bad * col("good_below")), F.sum(n_bad) * F.sum(n_good))
    return ranked.agg(auc.alias("area_under_roc")).first().asDict()
