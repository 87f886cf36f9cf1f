"""Column expressions for parsing a profile page. Most operate on an array of the page's text lines."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from rollbook.functions.arrays import Mapper, first_where, let
from rollbook.functions.text import PIECE_SEPARATOR, or_empty
from rollbook.schemas import ADDRESS_FIELD, PLACE_FIELD, SPECIALTY_FIELD
from rollbook.site import Site

_HEADING_LICENSE_SUFFIX = r"\(([A-Za-z0-9]++)\)\z"


def has_error_notice(html: Column | str, site: Site) -> Column:
    """Check whether the raw HTML contains any of the site's error phrases (case-insensitive)."""
    return let(
        lower(or_empty(html)),
        lambda page: reduce(
            or_,
            (page.contains(phrase.lower()) for phrase in site.error_phrases),
            lit(False),
        ),
    )


def error_flag(html: Column | str, site: Site) -> Column:
    return when(has_error_notice(html, site), "Y").otherwise("N")


def text_snapshot(lines: Column, site: Site) -> Column:
    """Join the first lines of a page into one string for manual review of the parsed output."""
    return array_join(F.slice(lines, 1, site.snapshot_lines), PIECE_SEPARATOR)


def heading(lines: Column, site: Site) -> Column:
    """Extract ``(detail_name, detail_license)`` from the first heading line that ends in a parenthesized word."""

    def parse_heading(line: Column) -> Column:
        return struct(
            rtrim(regexp_replace(line, _HEADING_LICENSE_SUFFIX, "")).alias(
                "detail_name"
            ),
            regexp_extract(line, _HEADING_LICENSE_SUFFIX, 1).alias("detail_license"),
        )

    return let(
        or_empty(
            first_where(
                F.slice(lines, 1, site.heading_lines),
                lambda x: x.rlike(_HEADING_LICENSE_SUFFIX),
            )
        ),
        parse_heading,
    )


def _split_before(items: Column, is_group_start: Mapper) -> Column:
    """Split an array before each item that matches ``is_group_start``. Items before the first match are dropped."""
    starts = array_compact(
        transform(items, lambda item, index: when(is_group_start(item), index))
    )

    def split_at(positions: Column) -> Column:
        def slice_group(start: Column, index: Column) -> Column:
            end = coalesce(get(positions, index + 1), size(items))
            return F.slice(items, start + 1, end - start)

        return transform(positions, slice_group)

    return let(starts, split_at)


def segments(lines: Column, site: Site) -> Column:
    """Return a ``(field, lines)`` struct for each known label on the page, with all lines up to the next label."""
    labels = list(site.labels)
    fields = list(site.labels.values())
    label_to_field = map_from_arrays(lit(labels), lit(fields))
    return transform(
        _split_before(lines, lambda line: line.isin(labels)),
        lambda group: struct(
            label_to_field[group[0]].alias("field"),
            F.slice(group, 2, size(group)).alias("lines"),
        ),
    )


def _field_value(page_segments: Column, field: Column | str, occurrence: int) -> Column:
    selected_segment = try_element_at(
        F.filter(page_segments, lambda segment: segment["field"] == field),
        lit(occurrence),
    )
    return or_empty(array_join(selected_segment["lines"], PIECE_SEPARATOR))


def last_field_values(page_segments: Column, fields: Sequence[str]) -> Column:
    """Return one value per field, using the last occurrence when a label is repeated."""
    return transform(
        lit(list(fields)), lambda field: _field_value(page_segments, field, -1)
    )


def practices(page_segments: Column) -> Column:
    """Extract ``(place_name, address, tel, fax)`` for each practice location, in page order."""
    field_mapping = {
        "place_name": PLACE_FIELD,
        "address": ADDRESS_FIELD,
        "tel": "tel",
        "fax": "fax",
    }
    return transform(
        _split_before(page_segments, lambda segment: segment["field"] == PLACE_FIELD),
        lambda group: struct(
            *(
                _field_value(group, field, 1).alias(name)
                for name, field in field_mapping.items()
            )
        ),
    )


def specialties(page_segments: Column) -> Column:
    """Return all specialty lines on the page, including their entry dates."""
    return flatten(
        F.filter(page_segments, lambda segment: segment["field"] == SPECIALTY_FIELD)[
            "lines"
        ]
    )
