"""Arrow UDFs that map HTML text nodes to elements. This is the only page parsing step that runs in Python.

Matching end tags requires a stack, which built-in expressions do not provide. This module only extracts
structure; all link, license and label rules are implemented elsewhere as Column expressions.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrow_udf,
    element_at,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.functions.markup import (
    ATTRIBUTES,
    PAGE_END,
    TAG_NAME,
    TEXT,
    NON_RENDERED,
    VOID_TAGS,
)
from rollbook.site import Site

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_END_TAG = rf"/({TAG_NAME}){ATTRIBUTES}>"
_START_TAG = rf"({TAG_NAME})({ATTRIBUTES})>"
_TOKEN = re.compile(
    rf"({TEXT})(?:<(?:{_END_TAG}|({NON_RENDERED})|{_START_TAG})|{PAGE_END})",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w++;?|[A-Za-z0-9]++[;=]?)", re.ASCII)
# Truncate numeric entities: eight digits already exceed the Unicode range, and thousands would make ``unescape`` raise.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SELF_CLOSING = frozenset(("/", " /", '"/', "'/"))

_PAGES_AT_ONCE, _CHARS_AT_ONCE = 64, 1 << 18

_SPAN = pa.struct([("start", pa.int32()), ("size", pa.int32())])
_LINK = pa.struct(
    [
        ("text", pa.string()),
        ("is_sole_text", pa.bool_()),
        ("href", pa.string()),
        ("onclick", pa.string()),
        ("ancestors", pa.list_(_SPAN)),
        ("block_no", pa.int32()),
    ]
)
_BLOCK = pa.struct([("span", _SPAN), ("link_nos", pa.list_(pa.int32()))])
_OUTLINE = pa.struct(
    [
        ("nodes", pa.list_(pa.string())),
        ("links", pa.list_(_LINK)),
        ("blocks", pa.list_(_BLOCK)),
    ]
)
_SECTIONS = pa.struct(
    [(name, pa.list_(pa.string())) for name in ("nodes", "title", "body")]
)


class _Element:
    """An HTML element. ``span`` is the 1-based ``(start, size)`` of its text nodes, set when the element is closed."""

    __slots__ = ("tag", "parent", "start", "span", "children", "is_sole_text")

    def __init__(self, tag: str, parent: "_Element | None", start: int):
        self.tag = tag
        self.parent = parent
        self.start = start
        self.children, self.is_sole_text = 0, False

    def close(self, end: int) -> "_Element | None":
        self.span = (self.start + 1, end - self.start)
        if parent := self.parent:
            parent.is_sole_text = self.is_sole_text and parent.children == 1
        return parent


def _scan_html(
    html: str,
    target_tags: Collection[str],
    block_tags: Sequence[str] = (),
    decode: Callable[[str], str] = unescape,
) -> tuple[list[str], list[tuple]]:
    """Return the page's trimmed text nodes and an ``(element, attributes, block)`` tuple for each target tag."""
    nodes = []
    matches = []
    open_by_tag = defaultdict(list)
    current = _Element("", None, 0)
    for text, end_tag, non_rendered, tag, attributes in _TOKEN.findall(
        _LONG_NUMBER.sub(r"&#\1", html)
    ):
        if text:
            current.children += 1
            current.is_sole_text = current.children == 1
            if text := (decode(text) if "&" in text else text).strip():
                nodes.append(text)
        if end_tag:
            if open_elements := open_by_tag[end_tag.lower()]:
                parent = open_elements[-1].parent
                while current is not parent:
                    current = open_by_tag[current.tag].pop().close(len(nodes))
        elif tag or non_rendered:
            tag = tag.lower()
            current.children += 1
            current = _Element(tag, current, len(nodes))
            if tag in target_tags:
                blocks = [
                    open_by_tag[name][-1] for name in block_tags if open_by_tag[name]
                ]
                matches.append((current, attributes, blocks[0] if blocks else None))
            if non_rendered or tag in VOID_TAGS or attributes[-2:] in _SELF_CLOSING:
                current = current.close(len(nodes))
            else:
                open_by_tag[tag].append(current)
    while current:
        current = current.close(len(nodes))
    return nodes, matches


def _element_text(element: _Element, nodes: list[str]) -> str:
    return " ".join(nodes[element.start : element.start + element.span[1]])


def _decode_attribute(value: str) -> str:
    """Decode HTML entities, preserving query parameters such as ``&regNo=`` as browsers do."""
    return _ENTITY.sub(
        lambda match: (
            unescape(match[0]) if match[1][0] == "#" else html5.get(match[1], match[0])
        ),
        value,
    )


def _parse_outline(html: str, max_depth: int, block_tags: Sequence[str]) -> tuple:
    nodes, anchors = _scan_html(html, {"a"}, block_tags)
    links, blocks = [], {}
    for anchor, attributes, block in anchors:
        attribute_matches = _ATTRIBUTE.findall(attributes)
        values = {
            name.lower(): double_quoted or single_quoted or unquoted
            for name, double_quoted, single_quoted, unquoted in attribute_matches
        }
        if "&" in attributes:
            values = {name: _decode_attribute(value) for name, value in values.items()}
        ancestors, ancestor = [], anchor.parent
        while ancestor and len(ancestors) < max_depth:
            ancestors.append(ancestor.span)
            ancestor = ancestor.parent
        href = values.get("href")
        onclick = values.get("onclick")
        block_no, link_nos = (
            blocks.setdefault(block.span, (len(blocks), [])) if block else (None, [])
        )
        link_nos.append(len(links))
        links.append(
            (
                _element_text(anchor, nodes),
                anchor.is_sole_text,
                href,
                onclick,
                ancestors,
                block_no,
            )
        )
    return nodes, links, [(span, link_nos) for span, (_, link_nos) in blocks.items()]


def _parse_label_texts(html: str) -> list[str]:
    nodes, candidates = _scan_html(html, {"dt", "label", "td"})
    texts, seen_rows = [], set()
    for element, _, _ in candidates:
        if element.tag == "td":
            if element.parent.tag != "tr" or element.parent in seen_rows:
                continue
            seen_rows.add(element.parent)
        texts.append(_element_text(element, nodes))
    return texts


def _parse_sections(html: str) -> tuple | None:
    if not html:
        return None
    nodes, hidden_elements = _scan_html(html, {"head", "title"}, decode=str)
    title, body, offset = None, [], 0
    for element, _, _ in hidden_elements:
        start = element.start
        end = element.start + element.span[1]
        if title is None and element.tag == "title":
            title = nodes[start:end]
        body += nodes[offset:start]
        offset = max(offset, end)
    return nodes, title or [], body + nodes[offset:]


def _batch_pages(pages: pa.Array) -> Iterator[list[str]]:
    """Yield pages as lists of strings, flushing at a page or character limit. A long page is never split."""
    chunk, n_chars = [], 0
    for page in pages:
        chunk.append(page.as_py() or "")
        n_chars += len(chunk[-1])
        if len(chunk) == _PAGES_AT_ONCE or n_chars >= _CHARS_AT_ONCE:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk


def _apply_page_parser(
    html: Column | str, parser: Callable[[str], object], return_type: pa.DataType
) -> Column:
    @arrow_udf(from_arrow_type(return_type))
    def scan_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Yield results per chunk so that a worker never holds the strings or results of a whole Arrow batch in memory.
        for pages in batches:
            for chunk in _batch_pages(pages):
                yield pa.array([parser(page) for page in chunk], return_type)

    return scan_pages(html)


def link_outline(html: Column | str, site: Site) -> Column:
    """Parse a page into its trimmed text ``nodes``, its ``links`` and their enclosing ``blocks``.

    Blocks and each link's nearest ``ancestors`` are spans into the nodes, so the page text is stored
    once rather than once per link. Links and blocks reference each other by index. ``is_sole_text`` is
    true when the link contains only a single text node, at any nesting depth.
    """
    max_depth = site.ancestor_depth
    block_tags = tuple(site.block_tags)
    return _apply_page_parser(
        html, lambda page: _parse_outline(page, max_depth, block_tags), _OUTLINE
    )


def span_text(outline: Column, span: Column) -> Column:
    """Return the text covered by one span of a ``link_outline``."""
    # Avoid ``slice``: inside a lambda it would copy all of the page's nodes for each span.
    starts = array_repeat(span["start"], span["size"])
    return array_join(
        transform(
            starts, lambda start, index: element_at(outline["nodes"], start + index)
        ),
        " ",
    )


def label_texts(html: Column | str) -> Column:
    """Extract candidate labels: the text of each ``dt``, each ``label`` and the first ``td`` of each table row."""
    return _apply_page_parser(html, _parse_label_texts, pa.list_(pa.string()))


def nested_sections(html: Column | str) -> Column:
    """Return a page's undecoded text nodes: all ``nodes``, the first ``title``, and the ``body`` (outside any head or title).

    An end tag closes the nearest open element of that name and all its descendants. Null or empty pages return null without parsing.
    """
    return _apply_page_parser(html, _parse_sections, _SECTIONS)
