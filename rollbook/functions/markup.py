"""The text of an HTML page, as built-in expressions.

The patterns are possessive, so they run in linear time on cut or malformed pages, and they are
valid in both Java and Python, so ``outline`` divides a page at exactly the same places.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    transform,
    trim,
    when,
)

from rollbook.functions.arrays import Mapper
from rollbook.functions.entities import decode_entities
from rollbook.functions.text import cleaned, or_empty, trimmed

# What follows a tag's name. Quotes count only after "=", where they may hide a ">".
ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|(?!["']))[^>=]*+)*+"""
TAG_NAME = r"[a-zA-Z][^\s/>]*+"
PAGE_END = "(?!.)"


def tag(names: str) -> str:
    return rf"(?i:{names})(?=[\s/>]){ATTRIBUTES}>"


def _raw_element_pattern(name: str) -> str:
    return rf"{tag(name)}.*?(?:</{tag(name)}|{PAGE_END})"


# Comments, declarations, scripts and styles, without their opening "<".
NON_RENDERED = rf"!--.*?(?:-->|{PAGE_END})|[!?][^>]*+>|{_raw_element_pattern('script')}|{_raw_element_pattern('style')}"

MARKUP = rf"<(?:{NON_RENDERED}|/?[a-zA-Z]{ATTRIBUTES}>)"
_PLAIN_TEXT = r"[^<]*+(?:<(?!/?[a-zA-Z]|[!?])[^<]*+)*+"

# A text node. If the markup after it never finishes, the node runs on to the end of the page.
TEXT = rf"{_PLAIN_TEXT}(?:.++)??"


def skip_until_pattern(wanted: str) -> str:
    """Everything before the next real ``<wanted``; look-alikes in comments and scripts are passed over."""
    return rf"(?:{_PLAIN_TEXT}(?!<{wanted}){MARKUP})*+{_PLAIN_TEXT}(?=<{wanted})"


# The elements that HTML defines as having no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


def raw_text_nodes(html: Column | str, markup: str = MARKUP) -> Column:
    """The stretches of a page between matches of ``markup``, as they are written."""
    return regexp_extract_all(
        or_empty(html), lit(rf"(?s)({TEXT})(?:(?:(?:{markup})\s*+)++|\z)"), 1
    )


def normalize_nodes(nodes: Column, tidy: Mapper = cleaned) -> Column:
    """``raw_nodes`` decoded and tidied, without those that are then empty."""

    def read(node: Column) -> Column:
        # Most nodes are printable ASCII without "&", and need no more than their outer spaces removed.
        needs_work = node.rlike("[^ -%'-~]") | node.contains("  ")
        return when(needs_work, tidy(decode_entities(node))).otherwise(trim(node))

    return array_remove(transform(nodes, read), "")


def text_nodes(html: Column | str) -> Column:
    """The page's non-empty text nodes in order, decoded and trimmed, with inner white space kept."""
    return normalize_nodes(raw_text_nodes(html), trimmed)


def text_lines(html: Column | str) -> Column:
    """The page's non-empty text nodes in order, decoded and cleaned."""
    return normalize_nodes(raw_text_nodes(html))


def start_tags(html: Column | str) -> Column:
    """The lower-case names of the page's start tags in order, scripts and styles aside."""
    pattern = (
        rf"(?s){TEXT}(?:<(?:{NON_RENDERED}|(?:({TAG_NAME})|/[a-z]){ATTRIBUTES}>)|\z)"
    )
    return array_remove(regexp_extract_all(lower(or_empty(html)), lit(pattern), 1), "")
