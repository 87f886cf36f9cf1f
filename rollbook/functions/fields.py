"""Expressions that parse and normalise individual fields: licenses, names, links, dates and postal codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    left,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

from rollbook.functions.arrays import let
from rollbook.functions.text import (
    SPACE,
    cleaned,
    first_match,
    is_full_match,
    or_empty,
    trimmed,
)
from rollbook.site import Site

_DATE = "[0-9]{2}/[0-9]{2}/[0-9]{4}"
_TRAILING_DATE = rf"\(({_DATE})\)\z"


def capitals_pattern(whitespace: str = SPACE) -> str:
    """Build a regex whose only group captures a run of uppercase letters, whitespace and name punctuation.

    The lookbehind restricts matching to the start of a run, which keeps the search linear on long runs.
    """
    return rf"(?<![A-Z{whitespace}.'-])[{whitespace}.'-]*+([A-Z][A-Z{whitespace}.'-]++)"


def is_letter(text: Column | str) -> Column:
    return is_full_match(text, "[A-Z]")


def extract_license(text: Column | str, site: Site) -> Column:
    """Return the first license found anywhere in the text, or null."""
    return first_match(text, site.license_pattern, 0)


def extract_parenthesized(text: Column | str, pattern: str) -> Column:
    """Return the first match of the pattern that is directly enclosed in parentheses, or null."""
    return first_match(text, rf"\(({pattern})\)")


def _license_marker(license_id: Column) -> Column:
    return concat(lit("("), license_id, lit(")"))


def free_name(text: Column, license_id: Column) -> Column:
    """Extract the last line before ``(license)`` from trimmed text, or null if no such marker is preceded by text."""

    def extract_last_line(prefix: Column) -> Column:
        line = substring_index(trimmed(prefix), "\n", -1)
        return when(prefix != "", btrim(cleaned(line), lit(" ,")))

    before_marker = let(
        text,
        lambda value: left(
            value, position(_license_marker(license_id), value, lit(2)) - 1
        ),
    )
    return let(before_marker, extract_last_line)


def capitals_name(text: Column, license_id: Column) -> Column:
    """Extract the uppercase name before ``(license)`` from cleaned text, falling back to all preceding text or ''."""

    def extract_name(delimited_text: Column) -> Column:
        uppercase_name = first_match(delimited_text, capitals_pattern(" ") + r"\n")
        return trim(
            coalesce(uppercase_name, regexp_extract(delimited_text, r"\A(.*+)\n", 1))
        )

    # Cleaned text has no newlines, so a newline can replace the marker as a sentinel and keep the regexes constant.
    return let(replace(text, _license_marker(license_id), lit("\n")), extract_name)


def sorted_name_words(name: Column | str) -> Column:
    """Split a name into sorted uppercase letter tokens, so that comparisons ignore word order and punctuation."""
    return sort_array(regexp_extract_all(upper(or_empty(name)), lit(r"\p{L}+"), 0))


def absolute_url(link: Column, site: Site) -> Column:
    """Prefix root-relative links with the site's base URL."""
    return when(link.startswith("/"), concat(lit(site.base_url), link)).otherwise(link)


def repaired_url(link: Column, license_id: Column, site: Site) -> Column:
    """Return a trimmed, absolute URL. Empty and placeholder links are rebuilt from the license, if there is one."""
    prefix = lit(f"{site.detail_url}?{site.license_parameter}=")
    fallback_url = when(license_id != "", concat(prefix, license_id)).otherwise("")

    def repair(url: Column) -> Column:
        return when(
            url.isin("", "#") | url.startswith("javascript"), fallback_url
        ).otherwise(absolute_url(url, site))

    return let(trimmed(or_empty(link)), repair)


def value_before_date(text: Column | str) -> Column:
    """Strip a trailing ``(dd/mm/yyyy)`` from cleaned text."""
    return rtrim(regexp_replace(text, _TRAILING_DATE, ""))


def trailing_date(text: Column | str) -> Column:
    """Extract the unvalidated date string from a trailing ``(dd/mm/yyyy)`` in cleaned text, or ''."""
    return regexp_extract(text, _TRAILING_DATE, 1)


def parse_date(text: Column | str) -> Column:
    """Parse ``dd/mm/yyyy`` text as a date, returning null for other formats and invalid dates."""
    year = substring(text, 7, 4)
    month = substring(text, 4, 2)
    day = substring(text, 1, 2)
    return when(
        is_full_match(text, f"{_DATE}(?<!0000)"),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def postal_code(address: Column | str, site: Site) -> Column:
    """Extract the first six digits that follow the city name and whitespace, or ''."""
    return regexp_extract(
        or_empty(address),
        rf"(?iu)\Q{site.postal_code_prefix}\E[{SPACE}]++([0-9]{{6}})",
        1,
    )


def postal_sector(code: Column | str) -> Column:
    """Return the first two digits of a well-formed postal code, or ''."""
    return regexp_extract(code, r"\A([0-9]{2})[0-9]{4}\z", 1)


def record_key(license_id: Column, row_index: Column) -> Column:
    """Build a lookup key from the cleaned license, falling back to the row index so that blank rows stay distinct."""
    fallback_key = concat(lit("ROW::"), row_index.cast("string"))
    return when(license_id != "", license_key(license_id)).otherwise(fallback_key)


def license_key(license_id: Column) -> Column:
    return concat(lit("LIC::"), license_id)
