"""Extract a page's title and visible text in time linear in the page size.

Head and title elements are nearly always closed by their own end tags, so a regex can match them in the JVM. Only the
remaining pages fall back to the stack-based parser in ``outline``. These expressions cannot be used inside a lambda.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    regexp_extract,
    struct,
    transform,
    when,
)

from rollbook.functions.arrays import let
from rollbook.functions.markup import (
    ATTRIBUTES,
    MARKUP,
    NON_RENDERED,
    normalize_nodes,
    raw_text_nodes,
    tag,
    skip_until_pattern,
)
from rollbook.functions.outline import nested_sections

_BARE_BRACKET = "(?!/?[a-zA-Z]|[!?])"


def _closed_element_pattern(name: str, *inner_markup: str) -> str:
    """Build a regex for an explicitly closed element (minus the leading "<") containing only text and the given markup."""
    content = rf"(?:[^<]*+<(?:{'|'.join([NON_RENDERED, *inner_markup, _BARE_BRACKET])}))*+[^<]*+"
    return rf"{tag(name)}(?<!/>){content}</{tag(name)}"


# Start tags close nothing, so they are allowed anywhere. An end tag could close the head unless its start tag is matched too.
_HEAD_CONTAINER_TAGS = ("noscript", "template")
_START_TAG = rf"(?!{tag('|'.join(['head', 'title', *_HEAD_CONTAINER_TAGS]))})[a-zA-Z]{ATTRIBUTES}>"
_SIMPLE_TITLE = _closed_element_pattern("title")
_SIMPLE_HEAD = _closed_element_pattern(
    "head",
    _SIMPLE_TITLE,
    *(_closed_element_pattern(name, _START_TAG) for name in _HEAD_CONTAINER_TAGS),
    _START_TAG,
)

_HIDDEN = f"<(?:{_SIMPLE_HEAD}|{_SIMPLE_TITLE})"
_HEAD_OR_TITLE = f"<{tag('head|title')}"
_ALL_SECTIONS_SIMPLE = rf"(?s)\A(?:[^<]*+(?:{_HIDDEN}|(?!{_HEAD_OR_TITLE}){MARKUP}|<{_BARE_BRACKET}))*+[^<]*+(?!{_HEAD_OR_TITLE})"

# Both patterns stop scanning at the first title element.
_FIRST_TITLE = rf"(?s)\A{skip_until_pattern(tag('title'))}(<{_SIMPLE_TITLE})"
_FIRST_TITLE_IS_IRREGULAR = (
    rf"(?s)\A{skip_until_pattern(tag('title'))}<(?!{_SIMPLE_TITLE}){tag('title')}"
)


def body_lines(html: str) -> Column:
    """Extract the visible text lines from an HTML column, excluding all head and title elements."""
    page = col(html)
    fallback_sections = nested_sections(when(~page.rlike(_ALL_SECTIONS_SIMPLE), page))
    return normalize_nodes(
        coalesce(fallback_sections["body"], raw_text_nodes(page, f"{_HIDDEN}|{MARKUP}"))
    )


def title_and_lines(html: str) -> Column:
    """Return ``(title, lines)``: the first title element's text ('' if none) and all text lines, including the title."""
    page = col(html)

    def extract_text(fallback_sections: Column) -> Column:
        title = coalesce(
            fallback_sections["title"],
            raw_text_nodes(regexp_extract(page, _FIRST_TITLE, 1)),
        )
        return transform(
            array(title, coalesce(fallback_sections["nodes"], raw_text_nodes(page))),
            lambda nodes: normalize_nodes(nodes),
        )

    line_arrays = let(
        nested_sections(when(page.rlike(_FIRST_TITLE_IS_IRREGULAR), page)), extract_text
    )
    return let(
        line_arrays,
        lambda pair: struct(
            array_join(pair[0], " ").alias("title"), pair[1].alias("lines")
        ),
    )
