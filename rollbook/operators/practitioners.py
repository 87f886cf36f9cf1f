"""Practitioner reports built from the detail records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    desc,
    element_at,
    get,
    grouping,
    grouping_id,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    row_number,
    to_date,
    transform,
    upper,
    when,
)

from rollbook.functions import fields
from rollbook.functions.text import SPACE, pieces
from rollbook.operators.records import get_latest_profiles, filter_valid_records
from rollbook.schemas import LABELLED_FIELDS, PLACE_FIELD, SPECIALTY_FIELD

_QUALIFICATION_PATTERN = r"\A(.+?) ([0-9]{4}) \((.*)\)\z"


def field_completeness(records: DataFrame) -> DataFrame:
    """Compute each field's monthly fill rate over valid records, along with the previous month's rate."""
    field_names = ["name", *LABELLED_FIELDS, "practice_postal_code"]
    filled_counts = (
        count_if(col(name).rlike(f"[^{SPACE}]")).alias(name) for name in field_names
    )
    monthly = (
        filter_valid_records(records)
        .groupBy("run_month")
        .agg(count("*").alias("n_records"), *filled_counts)
    )
    return (
        monthly.unpivot(
            ["run_month", "n_records"], field_names, "field_name", "n_filled"
        )
        .select("run_month", "field_name", "n_records", "n_filled")
        .withColumn("fill_rate", col("n_filled") / col("n_records"))
        .withColumn(
            "previous_rate",
            lag("fill_rate").over(
                Window.partitionBy("field_name").orderBy("run_month")
            ),
        )
    )


def certificate_status(records: DataFrame, warning_days: int = 90) -> DataFrame:
    """Return the status of each license's practising certificate as of the table's latest fetch date."""
    start_col = "practising_certificate_start_date"
    end_col = "practising_certificate_end_date"
    dates = get_latest_profiles(records, [start_col, end_col]).select(
        "license",
        fields.parse_date(start_col).alias("start_date"),
        fields.parse_date(end_col).alias("end_date"),
        records.agg(to_date(F.max("fetched_at"))).scalar().alias("today"),
    )
    start = col("start_date")
    end = col("end_date")
    days_left = datediff("end_date", "today")
    status = (
        when(start.isNull() | end.isNull() | (start > end), "unknown")
        .when(days_left < 0, "expired")
        .when(start > col("today"), "future")
        .when(days_left <= warning_days, "expiring")
        .otherwise("valid")
    )
    return dates.select(
        "license", start, end, days_left.alias("days_left"), status.alias("status")
    )


def specialty_headcount(records: DataFrame) -> DataFrame:
    """Count practitioners per specialty and postal sector, per specialty, per sector and overall."""
    specialties = array_except(
        transform(pieces(SPECIALTY_FIELD), fields.value_before_date), lit([""])
    )
    rows = get_latest_profiles(
        records, [SPECIALTY_FIELD, "practice_postal_code"]
    ).select(
        posexplode_outer(specialties).alias("pos", "specialty"),
        fields.postal_sector("practice_postal_code").alias("postal_sector"),
    )
    # Across specialties, count only each practitioner's first row to avoid a distinct count of licenses.
    headcount = when(grouping("specialty") == 0, count("*")).otherwise(
        count_if(col("pos") == 0)
    )
    grain = get(
        lit(["both", "specialty", "sector", "total"]), grouping_id().cast("int")
    )
    return (
        rows.fillna({"pos": 0, "specialty": ""})
        .cube("specialty", "postal_sector")
        .agg(grain.alias("grain"), headcount.alias("n_practitioners"))
        .select("grain", "specialty", "postal_sector", "n_practitioners")
        .fillna("ALL")
    )


def top_places(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` places by practitioner count in each postal sector, with their share of the sector total."""
    places = (
        get_latest_profiles(records, [PLACE_FIELD, "practice_postal_code"])
        .groupBy(
            fields.postal_sector("practice_postal_code").alias("postal_sector"),
            upper(element_at(pieces(PLACE_FIELD), -1)).alias("place"),
        )
        .agg(count("*").alias("n_practitioners"))
        .filter((col("postal_sector") != "") & (col("place") != ""))
    )
    # The rank filter lets each task keep only its local top N before the shuffle. A second window would
    # prevent that optimisation, so sector totals come from a separate aggregate of at most 100 rows.
    rank_window = Window.partitionBy("postal_sector").orderBy(
        desc("n_practitioners"), "place"
    )
    top_ranked = places.withColumn("place_rank", row_number().over(rank_window)).filter(
        col("place_rank") <= top_n
    )
    sector_totals = places.groupBy("postal_sector").agg(
        F.sum("n_practitioners").alias("in_sector")
    )
    return top_ranked.join(broadcast(sector_totals), "postal_sector").select(
        "postal_sector",
        "place_rank",
        "place",
        "n_practitioners",
        (col("n_practitioners") / col("in_sector")).alias("sector_share"),
    )


def qualifications(records: DataFrame) -> DataFrame:
    """Return one row per qualification in each license's latest profile, parsed into title, year and institution."""
    rows = get_latest_profiles(records, ["qualifications"]).select(
        "license",
        posexplode(array_remove(pieces("qualifications"), "")).alias("pos", "piece"),
    )
    title, year, institution = (
        regexp_extract("piece", _QUALIFICATION_PATTERN, group) for group in (1, 2, 3)
    )
    return rows.select(
        "license",
        (col("pos") + 1).alias("qualification_no"),
        when(title != "", title).otherwise(col("piece")).alias("title"),
        year.try_cast("int").alias("award_year"),
        institution.alias("institution"),
    )
