"""Track which licenses were listed in each month.

Index rows are first aggregated to one row per license and month. Every window here runs over those
rows, so even the most frequently seen license contributes at most twelve rows per year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from rollbook.operators.columns import clean_text_columns


def _filter_licensed_rows(index: DataFrame) -> DataFrame:
    return clean_text_columns(index, ["license"]).filter(col("license") != "")


def _distinct_months_subquery(index: DataFrame) -> Column:
    """Return a scalar subquery for the sorted array of distinct months in the index (at most twelve per year)."""
    return (
        index.select("run_month")
        .distinct()
        .agg(sort_array(collect_list("run_month")))
        .scalar()
    )


def _with_month_no(monthly: DataFrame, run_months: Column) -> DataFrame:
    return monthly.withColumn(
        "month_no", array_position(run_months, col("run_month")).cast("int")
    )


def get_latest_monthly_sightings(index: DataFrame) -> DataFrame:
    """Return one row per month and license, with its latest ``seen_at`` timestamp as ``as_of``."""
    return (
        _filter_licensed_rows(index)
        .groupBy("run_month", "license")
        .agg(F.max("seen_at").alias("as_of"))
    )


def monthly_changes(index: DataFrame) -> DataFrame:
    """Return the licenses that were added, removed or renamed from each month to the next."""
    name = col("name")
    month_no = col("month_no")
    run_months = _distinct_months_subquery(index)
    latest_name = F.max(when(name != "", struct("seen_at", "seq", "name")))["name"]
    sightings = clean_text_columns(_filter_licensed_rows(index), ["name"])
    monthly = sightings.groupBy("license", "run_month").agg(
        coalesce(latest_name, lit("")).alias("name")
    )

    license_window = Window.partitionBy("license").orderBy("month_no")
    monthly = _with_month_no(monthly, run_months).withColumns(
        {
            "old_name": when(
                lag(month_no).over(license_window) == month_no - 1,
                lag(name).over(license_window),
            ),
            "stays": lead(month_no).over(license_window).eqNullSafe(month_no + 1),
            "next_month": get(run_months, month_no),
        }
    )
    old_name = col("old_name")
    is_renamed = (old_name != name) & (old_name != "") & (name != "")
    current_month_change = when(old_name.isNull() & (month_no > 1), "added").when(
        is_renamed, "renamed"
    )
    next_month_change = when(~col("stays") & col("next_month").isNotNull(), "removed")
    # Each row yields up to two changes: an addition or rename in its own month, and a removal in the next.
    changes = stack(
        lit(2),
        *(col("run_month"), col("license"), current_month_change, old_name, name),
        *(col("next_month"), col("license"), next_month_change, name, lit(None)),
    )
    rows = monthly.select(
        changes.alias("run_month", "license", "change_type", "old_name", "new_name")
    )
    return rows.dropna(subset="change_type")


def presence_spans(index: DataFrame) -> DataFrame:
    """Return the spans of consecutive run months in which each license was listed (gaps and islands)."""
    run_months = _distinct_months_subquery(index)
    monthly = _with_month_no(
        _filter_licensed_rows(index).select("license", "run_month").distinct(),
        run_months,
    )
    license_window = Window.partitionBy("license").orderBy("month_no")
    spans = (
        monthly.withColumn(
            "months_missed", col("month_no") - row_number().over(license_window)
        )
        .groupBy("license", "months_missed")
        .agg(
            F.min("run_month").alias("first_month"),
            F.max("run_month").alias("last_month"),
            count("*").cast("int").alias("n_months"),
            F.max("month_no").alias("month_no"),
        )
    )
    return spans.select(
        "license",
        row_number().over(license_window).alias("span_no"),
        "first_month",
        "last_month",
        "n_months",
        (col("month_no") == size(run_months)).alias("is_current"),
    )


def summarize_monthly_runs(index: DataFrame) -> DataFrame:
    """Return each month's crawl start and end times, total license count and count of first-seen licenses."""
    monthly = (
        clean_text_columns(index, ["license"])
        .groupBy("license", "run_month")
        .agg(
            F.min("seen_at").alias("started_at"), F.max("seen_at").alias("finished_at")
        )
        .withColumn(
            "is_new",
            row_number().over(Window.partitionBy("license").orderBy("run_month")) == 1,
        )
    )
    has_license = col("license") != ""
    return monthly.groupBy("run_month").agg(
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        count_if(has_license).alias("total_indexed"),
        count_if(has_license & col("is_new")).alias("new_licenses"),
    )
