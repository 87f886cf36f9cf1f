"""Maintain a deduplicated table of licenses from a stream of sightings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rollbook.operators.columns import clean_text_columns
from rollbook.operators.dedup import first_per_key
from rollbook.schemas import LONG, TEXT, TIME, schema
from rollbook.sources.store import KeyedTable
from rollbook.streaming.batches import run_stateful_batches

LICENSES = schema(
    license=TEXT,
    run_month=TEXT,
    name=TEXT,
    query_letter=TEXT,
    seq=LONG,
    first_seen=TIME,
    last_seen=TIME,
    n_sightings=LONG,
)


def stream_new_licenses(
    sightings: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Upsert each license's earliest sighting, last-seen time and sighting count into ``licenses``.

    The earliest sighting is used even if it arrives late. The state store holds one row per license, and each
    micro-batch writes only the licenses it contains.
    """
    valid_df = clean_text_columns(sightings.drop("detail_url")).filter(
        col("license") != ""
    )
    earliest_df = first_per_key(
        valid_df,
        ["license"],
        ["seen_at", "seq"],
        last_seen=F.max("seen_at"),
        n_sightings=count("*"),
    )
    table = KeyedTable(
        sightings.sparkSession, f"{output}/licenses", LICENSES, ["license"]
    )
    run_stateful_batches(
        earliest_df.withColumnRenamed("seen_at", "first_seen"),
        output,
        table.update,
        every,
    )
    return table.read()
