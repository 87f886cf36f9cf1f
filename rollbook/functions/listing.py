"""Expressions that parse a single listing page.

Most take a column holding a ``link_outline``. The three ``records_by_*`` parsers all return an array
of ``(name, license, detail_url)`` in page order, and differ in how they match names to links.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    exists,
    flatten,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from rollbook.functions import fields, sections
from rollbook.functions.arrays import (
    distinct_by,
    first_non_null_result,
    first_at_least,
    first_where,
    let,
)
from rollbook.functions.outline import span_text
from rollbook.functions.text import cleaned, or_empty, trimmed
from rollbook.site import Site


def _listing_record(name: Column, license_id: Column, detail_url: Column) -> Column:
    return struct(
        name.alias("name"), license_id.alias("license"), detail_url.alias("detail_url")
    )


def detect_result_indicators(html: str, site: Site) -> Column:
    """Return ``(has_banner, has_detail_link)``, flags for whether the visible text indicates search results."""

    def build_indicators(body: Column) -> Column:
        has_banner = reduce(and_, (body.contains(word) for word in site.banner_words))
        return struct(
            has_banner.alias("has_banner"),
            body.contains(site.link_phrase).alias("has_detail_link"),
        )

    return let(array_join(sections.body_lines(html), " "), build_indicators)


def shows_results(html: str, site: Site) -> Column:
    return let(
        detect_result_indicators(html, site),
        lambda flags: flags["has_banner"] | flags["has_detail_link"],
    )


def extract_record_count(html: str, site: Site) -> Column:
    """Extract the total result count reported in the visible text, or null."""
    return regexp_extract(
        array_join(sections.body_lines(html), " "), site.total_pattern, 1
    ).try_cast("long")


def total_pages(outline: Column, site: Site) -> Column:
    """Return the page number from the first "Last" pagination link, defaulting to 1."""
    last_link = first_where(
        outline["links"],
        lambda link: link["is_sole_text"] & (link["text"] == site.last_link_text),
    )
    return coalesce(
        regexp_extract(last_link["href"], site.pager_pattern, 1).try_cast("int"), lit(1)
    )


def profile_links(outline: Column, site: Site) -> Column:
    """Return ``(link_text, url)`` for each profile link that has an ``href`` attribute."""
    links = F.filter(
        outline["links"],
        lambda link: link["href"].isNotNull() & link["text"].contains(site.link_phrase),
    )
    return transform(
        links,
        lambda link: struct(
            link["text"].alias("link_text"),
            fields.absolute_url(link["href"], site).alias("url"),
        ),
    )


def extract_license_mentions(nodes: Column, site: Site) -> Column:
    """Return ``(name, license)`` for the first ``NAME (LICENSE)`` match of each license in the page's text nodes."""
    pattern = lit(rf"{fields.capitals_pattern()}\(({site.listed_license_pattern})\)")

    def find_mentions(text: Column) -> Column:
        return zip_with(
            regexp_extract_all(text, pattern, 1),
            regexp_extract_all(text, pattern, 2),
            lambda name, license_id: struct(
                trimmed(name).alias("name"), license_id.alias("license")
            ),
        )

    return distinct_by(
        let(array_join(nodes, "\n"), find_mentions), lambda mention: mention["license"]
    )


def records_by_position(outline: Column, site: Site) -> Column:
    """Pair license mentions with profile links by position. One missed name misaligns all later pairs."""

    def to_record(mention: Column, link: Column) -> Column:
        return when(
            mention.isNotNull() & link.isNotNull(),
            _listing_record(mention["name"], mention["license"], link["url"]),
        )

    return array_compact(
        zip_with(
            extract_license_mentions(outline["nodes"], site),
            profile_links(outline, site),
            to_record,
        )
    )


def filter_profile_links(outline: Column, site: Site) -> Column:
    """Return the links whose only content is text containing the profile link phrase."""
    return F.filter(
        outline["links"],
        lambda link: link["is_sole_text"] & link["text"].contains(site.link_phrase),
    )


def _marker_by_position(node: Column, rank: Column, license_id: Column) -> Column:
    return struct(node.alias("node"), rank.alias("rank"), license_id.alias("license"))


def _marker_by_license(license_id: Column, node: Column, rank: Column) -> Column:
    return struct(license_id.alias("license"), node.alias("node"), rank.alias("rank"))


def _find_license_markers(nodes: Column, site: Site) -> Column:
    """Return every ``(LICENSE)`` marker in page order, with its text node and rank in it (0 if it starts the node).

    Each link's ancestors are looked up in this index, which avoids rescanning the same text for every link it contains.
    """

    def find_in_node(node: Column, index: Column) -> Column:
        def build_marker(license_id: Column, match_index: Column) -> Column:
            starts_node = (match_index == 0) & node.startswith(
                concat(lit("("), license_id, lit(")"))
            )
            return _marker_by_position(
                index + 1, when(starts_node, 0).otherwise(match_index + 1), license_id
            )

        licenses = regexp_extract_all(node, lit(rf"\(({site.license_pattern})\)"), 1)
        return when(node.contains("("), transform(licenses, build_marker))

    return flatten(array_compact(transform(nodes, find_in_node)))


def _resolve_anchor_license(markers: Column, link: Column, site: Site) -> Column:
    """Resolve a link's license from its ``href``, then its ``onclick``, then the nearest ancestor containing one."""

    def find_license_in_span(span: Column) -> Column:
        next_marker = first_at_least(
            markers, _marker_by_position(span["start"], lit(0), lit(""))
        )
        return let(
            next_marker,
            lambda marker: when(
                marker["node"] < span["start"] + span["size"], marker["license"]
            ),
        )

    attribute_licenses = (
        fields.extract_license(link[attribute], site)
        for attribute in ("href", "onclick")
    )
    return coalesce(
        *attribute_licenses,
        first_non_null_result(link["ancestors"], find_license_in_span),
    )


def licenses_by_anchor(outline: Column, site: Site) -> Column:
    """Return the same records as ``records_by_anchor``, with only the ``license`` field."""
    licenses = let(
        _find_license_markers(outline["nodes"], site),
        lambda markers: transform(
            filter_profile_links(outline, site),
            lambda link: _resolve_anchor_license(markers, link, site),
        ),
    )
    return transform(
        array_compact(licenses), lambda license_id: struct(license_id.alias("license"))
    )


def _extract_full_name(outline: Column, start: Column, marker: Column) -> Column:
    span = struct(start.alias("start"), (marker["node"] - start + 1).alias("size"))
    return fields.free_name(span_text(outline, span), marker["license"])


def _extract_name_suffix(outline: Column, start: Column, marker: Column) -> Column:
    """Extract enough of the name to tell whether it is empty, trying the last two text nodes before the full span."""
    candidate_starts = array(greatest(start, marker["node"] - 1), start)

    def extract_non_empty_name(start_node: Column) -> Column:
        return let(
            _extract_full_name(outline, start_node, marker),
            lambda name: when(name != "", name),
        )

    return or_empty(first_non_null_result(candidate_starts, extract_non_empty_name))


def _parse_anchors(
    outline: Column,
    site: Site,
    extract_name: Callable[[Column, Column, Column], Column],
) -> Column:
    def find_name_in_span(
        span: Column, license_id: Column, license_index: Column
    ) -> Column:
        def extract_name_before(marker: Column) -> Column:
            is_match = (marker["license"] == license_id) & (
                marker["node"] < span["start"] + span["size"]
            )
            return when(is_match, extract_name(outline, span["start"], marker))

        # A marker at the start of the span has no preceding text, so the search starts at rank 1.
        return let(
            first_at_least(
                license_index, _marker_by_license(license_id, span["start"], lit(1))
            ),
            extract_name_before,
        )

    def parse_link(link: Column, markers: Column, license_index: Column) -> Column:
        def build_record(license_id: Column) -> Column:
            name = first_non_null_result(
                link["ancestors"],
                lambda span: find_name_in_span(span, license_id, license_index),
            )
            url = fields.repaired_url(link["href"], license_id, site)
            return when(
                license_id.isNotNull(), _listing_record(or_empty(name), license_id, url)
            )

        return let(_resolve_anchor_license(markers, link, site), build_record)

    def parse_links(markers: Column) -> Column:
        keyed_markers = transform(
            markers,
            lambda marker: _marker_by_license(
                marker["license"], marker["node"], marker["rank"]
            ),
        )
        links = filter_profile_links(outline, site)
        return let(
            sort_array(keyed_markers),
            lambda index: transform(
                links, lambda link: parse_link(link, markers, index)
            ),
        )

    return array_compact(
        let(_find_license_markers(outline["nodes"], site), parse_links)
    )


def records_by_anchor(outline: Column, site: Site) -> Column:
    """Parse records by searching each link and then its ancestors. The most lenient parser: names may be empty."""
    return _parse_anchors(outline, site, _extract_full_name)


def has_names_by_anchor(outline: Column, site: Site) -> Column:
    """Flag whether each ``records_by_anchor`` record has a name. Avoids building names, which can be page-length."""
    return transform(
        _parse_anchors(outline, site, _extract_name_suffix),
        lambda record: record["name"] != "",
    )


def records_by_block(outline: Column, site: Site) -> Column:
    """Parse the name and license from each link's enclosing block, deduplicating by license and URL.

    Each block is parsed once, regardless of how many links it contains.
    """
    links = outline["links"]

    def is_profile_link(link: Column) -> Column:
        return cleaned(link["text"]).contains(site.link_phrase) & (
            trimmed(link["href"]) != ""
        )

    def parse_entry(text: Column) -> Column:
        def build_entry(license_id: Column) -> Column:
            entry = struct(
                fields.capitals_name(text, license_id).alias("name"),
                license_id.alias("license"),
            )
            return when(license_id.isNotNull(), entry)

        return let(
            fields.extract_parenthesized(text, site.listed_license_pattern), build_entry
        )

    def parse_block(block: Column) -> Column:
        has_profile_link = exists(
            block["link_nos"], lambda link_no: is_profile_link(links[link_no])
        )
        return when(
            has_profile_link,
            let(cleaned(span_text(outline, block["span"])), parse_entry),
        )

    def parse_link(link: Column, entries: Column) -> Column:
        entry = entries[link["block_no"]]
        url = fields.absolute_url(trimmed(link["href"]), site)
        return when(
            entry.isNotNull() & is_profile_link(link),
            _listing_record(entry["name"], entry["license"], url),
        )

    records = let(
        transform(outline["blocks"], parse_block),
        lambda entries: array_compact(
            transform(links, lambda link: parse_link(link, entries))
        ),
    )
    return distinct_by(
        records, lambda record: struct(record["license"], record["detail_url"])
    )
