"""Build practice location history from page text, since a detail record stores only the last location listed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    lit,
    size,
    transform,
    upper,
    when,
)

from rollbook.functions import profile
from rollbook.functions.arrays import let
from rollbook.functions.text import cleaned, pieces
from rollbook.operators.history import captures_to_fetches
from rollbook.operators.ordering import Ordering
from rollbook.operators.records import filter_valid_records
from rollbook.runtime import repartition_if_small
from rollbook.schemas import PLACE_FIELD
from rollbook.site import DEFAULT_SITE, Site

_FETCH_ORDER = ["fetched_at", "is_capture", "fetch_id"]
_BY_LICENSE = Ordering(["license"], _FETCH_ORDER)
_BY_PLACE = Ordering(["license", "place"], _FETCH_ORDER)

# The field that comes after all practice locations on a page.
_LAST_PAGE_FIELD = "email"


def _parse_places(lines: Column, site: Site) -> Column:
    """Parse the distinct upper-cased places from a page's lines, or return null if the text is truncated."""
    segments = profile.segments(lines, site)
    place_segments = F.filter(
        segments,
        lambda segment: (segment.field == PLACE_FIELD) & (size(segment.lines) > 0),
    )
    # Take the last line, because a department may precede the place name.
    places = array_distinct(
        transform(place_segments, lambda segment: upper(element_at(segment.lines, -1)))
    )
    end_labels = [
        label for label, field in site.labels.items() if field == _LAST_PAGE_FIELD
    ]
    return when(arrays_overlap(lines, lit(end_labels)), places)


def extract_places_per_fetch(
    records: DataFrame, captures: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract ``places`` from each valid detail record and accepted profile capture; null if its text is truncated."""

    def to_fetches(df: DataFrame, id_column: str) -> DataFrame:
        source_columns = lit(id_column == "capture_id").alias("is_capture"), col(
            id_column
        ).alias("fetch_id")
        return df.select("license", "fetched_at", *source_columns, "raw_text_snapshot")

    accepted = captures_to_fetches(captures, site, "raw_text_snapshot").filter(
        "reason IS NULL"
    )
    fetches = to_fetches(
        filter_valid_records(repartition_if_small(records)), "record_id"
    ).union(to_fetches(accepted, "capture_id"))
    places = let(
        pieces(cleaned("raw_text_snapshot")), lambda lines: _parse_places(lines, site)
    )
    return fetches.select("license", *_FETCH_ORDER, places.alias("places"))


def build_affiliation_periods(fetches: DataFrame) -> DataFrame:
    """Return one row per period, a maximal run of a license's consecutive fetches that list the same place.

    ``fetches`` comes from ``extract_places_per_fetch``; truncated fetches are ignored. ``spell_no`` numbers a license's
    periods at the place from 1. ``gone_at`` is the time of the first fetch that no longer lists the place, or null
    while the period is open. No step holds all fetches of a license in one task.
    """
    with_previous = _BY_LICENSE.last_before(
        _BY_LICENSE.slice(fetches.dropna(subset="places")), "previous", ["places"]
    )
    current = col("places")
    previous = coalesce("previous.places", array())
    transitions = {
        "joins": array_except(current, previous),
        "stays": array_intersect(current, previous),
    }
    transitions["leaves"] = array_except(previous, current)
    events = with_previous.withColumns(transitions).unpivot(
        ["license", *_FETCH_ORDER], list(transitions), "move", "place"
    )
    events = _BY_PLACE.slice(events.withColumn("place", explode("place")))

    is_start = (col("move") == "joins").cast("int")
    is_end = col("move") == "leaves"
    numbered = _BY_PLACE.sum_before(events, "earlier_spells", is_start)
    return numbered.groupBy(
        "license",
        "place",
        (col("earlier_spells") + is_start).cast("int").alias("spell_no"),
    ).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max(when(~is_end, col("fetched_at"))).alias("last_seen"),
        count_if(~is_end).alias("n_fetches"),
        F.max(when(is_end, col("fetched_at"))).alias("gone_at"),
    )
