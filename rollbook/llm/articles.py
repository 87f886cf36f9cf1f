"""Main text extraction from web pages, using a wrapper (site template) inferred for each host.

Each task pre-aggregates its pages into one wrapper per host, so inference shuffles only wrappers, which are merged in a
two-stage salted aggregation. Each page is then aligned with its host's wrapper, which shows what each block's slot
contains across the site: boilerplate, mostly links, or variable prose. The article is the region where that prose is
concentrated. Pages are not shuffled if the wrappers are small enough to broadcast. Otherwise they are shuffled once by
host, with large hosts split across partitions.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, spark_partition_id, when

from rollbook.llm import wrappers
from rollbook.llm.batches import map_rows
from rollbook.llm.page_tokens import (
    CONTENT,
    DOUBTFUL,
    HEADINGS,
    PROSE,
    read_page,
    tag_from_label,
    text_digest,
)
from rollbook.llm.url_filters import url_host
from rollbook.llm.wrappers import TEXT, WITNESSES_KEPT, Term, at_any_depth
from rollbook.operators.skew import cogroup_with_headers, salted_join
from rollbook.runtime import write_scratch_table

_WRAPPER_SCHEMA = "host string, wrapper string"
_ARTICLE_SCHEMA = "page_id long, url string, text string, n_chars long"
_MAX_HOSTS_IN_MEMORY = 256
_NUM_SALTS = 16
_PAGES_PER_PART = 1000
# Wrappers up to this size are joined onto each page row to avoid shuffling the pages. This does not affect results.
_MAX_INLINE_BYTES = 64 << 10
_MAX_LINK_DENSITY = 0.7
# A text is boilerplate if it appears in this many distinct articles and on at least half the pages that have its slot.
_MIN_SUPPORT = 3
# Share of prose that pages must have in common to be versions of one article. The second applies if headlines differ.
_VERSION_SHARE, _RETITLED_SHARE = 0.5, 0.8
# Layout elements. Adjacent ones without a class do not necessarily belong to the same text.
_LAYOUT_TAGS = ("div", "table", "tr", "td")
# Elements that label the content after them. They are kept or dropped with it, even if identical on every page.
_CAPTION_TAGS = HEADINGS | {"caption", "dt", "summary", "th"}
_BODY_TAGS = PROSE - HEADINGS | {"td"}


def _aggregate_wrappers(
    host_terms: Iterator[tuple[str, Term]], max_hosts: int, min_support: int = 0
) -> Iterator[tuple]:
    """Yield one merged wrapper per host, or several if the host is evicted to stay within ``max_hosts``.

    Partial wrappers with equal page counts are merged pairwise, so a wide wrapper is not realigned for every page.
    """
    partials_by_host = {}

    def flush_host(host: str) -> tuple[str, str]:
        return host, wrappers.to_json(
            reduce(wrappers.generalise, partials_by_host.pop(host).values()),
            min_support,
        )

    for host, merged in host_terms:
        if host not in partials_by_host and len(partials_by_host) == max_hosts:
            yield flush_host(next(iter(partials_by_host)))
        partials = partials_by_host.pop(host, {})
        n_pages = 1
        while n_pages in partials:
            merged = wrappers.generalise(partials.pop(n_pages), merged)
            n_pages = 2 * n_pages
        partials_by_host[host] = partials | {n_pages: merged}
    yield from map(flush_host, list(partials_by_host))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer ``(host, wrapper)`` from ``pages`` (url, html). Each wrapper is JSON, readable by ``wrappers.from_json``.

    A wrapper covers every page of its host, so its size grows with the structural variation between pages outside
    their boilerplate elements. Pages without a host or HTML are skipped.
    """

    def aggregate_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        return _aggregate_wrappers(
            ((host, read_page(html, keep_blocks=False)[0]) for host, html in rows),
            _MAX_HOSTS_IN_MEMORY,
        )

    def merge_wrappers(min_support: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        return _aggregate_wrappers(
            ((host, wrappers.from_json(wrapper)) for host, wrapper in rows),
            1,
            min_support,
        )

    host_pages = pages.select(url_host("url").alias("host"), "html").filter(
        "host != '' AND html != ''"
    )
    # Salt by partition ID, so a retried task that reads its pages in a different order is still counted exactly once.
    aggregated = map_rows(host_pages, aggregate_pages, _WRAPPER_SCHEMA).withColumn(
        "salt", spark_partition_id() % _NUM_SALTS
    )
    for keys, min_support in ((["host", "salt"], 0), (["host"], _MIN_SUPPORT)):
        shuffled = (
            aggregated.repartition(*keys)
            .select("host", "wrapper")
            .sortWithinPartitions("host", "wrapper")
        )
        aggregated = map_rows(
            shuffled, partial(merge_wrappers, min_support), _WRAPPER_SCHEMA
        )
    return aggregated


def _is_link_list(slot: Term) -> bool:
    return slot.n_link_chars > _MAX_LINK_DENSITY * slot.n_chars


def _iter_filled_slots(aligned: Term) -> Iterator[tuple[Term, str, int]]:
    """Yield each slot the page fills, with its parent's label and an upper bound on the number of pages that have it."""
    queue = [(aligned, aligned.n_blocks)]
    for term, n_pages in queue:
        for child in wrappers.members(term.children):
            if child.blocks:
                yield child, term.label, min(n_pages, child.n_blocks)
            queue.append((child, min(n_pages, child.n_blocks)))


def _find_boilerplate_blocks(aligned: Term, texts: Sequence[str]) -> set[int]:
    """Return the indices of the page's blocks that are site boilerplate rather than article text.

    Versions of the same article also share text. So a text that appears in few articles, or on no more pages than the
    headline, is boilerplate only if such texts do not make up most of the page. If both conditions hold, it is never
    boilerplate.
    """
    common, sizes, headlines = {}, {}, []
    for slot, parent_label, n_pages in _iter_filled_slots(aligned):
        headlines += (
            slot.blocks
            if tag_from_label(parent_label) == "h1" and not _is_link_list(slot)
            else ()
        )
        for index in slot.blocks:
            count, articles = (
                slot.texts.get(text_digest(texts[index]), (0, ()))
                if slot.texts
                else (0, ())
            )
            if is_common := len(articles) >= _MIN_SUPPORT and 2 * count >= n_pages:
                common[index] = count, len(articles)
            size = len(texts[index]) if is_common else slot.n_chars // slot.n_blocks
            sizes[index] = 0 if _is_link_list(slot) else size
    n_same_headline = min(
        (common.get(index, (0,))[0] for index in headlines), default=0
    )
    high_support = {
        index
        for index, (_, n_articles) in common.items()
        if n_articles == WITNESSES_KEPT
    }
    more_common_than_headline = {
        index for index, (count, _) in common.items() if count > n_same_headline
    }
    confirmed = high_support & more_common_than_headline
    ambiguous_size, remaining_size = (
        sum(sizes[index] for index in blocks.keys() - confirmed)
        for blocks in (common, sizes)
    )
    threshold = _RETITLED_SHARE if headlines and not n_same_headline else _VERSION_SHARE
    return (
        confirmed
        if ambiguous_size > threshold * remaining_size
        else high_support | more_common_than_headline
    )


class _Part(NamedTuple):
    """The content of a page element or slot, excluding boilerplate elements, template text and link lists."""

    label: str
    # Typical amount of prose at this position across the site.
    size: int
    children: Sequence["_Part"] = ()
    # For a slot: its article blocks, and its static captions, which are kept only if the next block is kept.
    blocks: Sequence[int] = ()
    captions: Sequence[int] = ()
    # Collected from the subtree: all tags, the blocks of the last variable h1, and the outermost parts marked as content.
    tags: frozenset[str] = frozenset()
    headline: Sequence[int] = ()
    marked: Sequence["_Part"] = ()


def _build_slot_part(
    slot: Term, boilerplate: Collection[int], parent_tag: str, in_suspect: bool
) -> _Part | None:
    variable, static = (
        [index for index in slot.blocks if (index in boilerplate) == is_static]
        for is_static in (False, True)
    )
    blocks = slot.blocks if parent_tag == "h1" else variable
    captions = static if parent_tag in _CAPTION_TAGS else ()
    is_menu = _is_link_list(slot) and (in_suspect or parent_tag not in (*HEADINGS, "p"))
    if is_menu or not (blocks or captions):
        return None
    size = (
        bool(blocks) + (slot.n_chars - slot.n_link_chars) * len(blocks) // slot.n_blocks
    )
    return _Part(
        TEXT,
        size,
        blocks=blocks,
        captions=captions,
        headline=blocks if variable and parent_tag == "h1" else (),
    )


def _build_content_part(
    term: Term,
    boilerplate: Collection[int],
    parent_tag: str,
    in_content: bool,
    in_suspect: bool,
) -> _Part | None:
    """Build the ``_Part`` for a term of an aligned page. Variable prose overrides a name that suggests boilerplate."""
    if term.label == TEXT:
        return (
            _build_slot_part(term, boilerplate, parent_tag, in_suspect)
            if term.blocks
            else None
        )
    tag = tag_from_label(term.label)
    is_suspect = term.label.endswith(DOUBTFUL)
    in_content, in_suspect = in_content or term.label.endswith(CONTENT), in_suspect or (
        is_suspect and tag not in HEADINGS
    )
    members = wrappers.members(term.children)
    children = [
        part
        for child in members
        if (
            part := _build_content_part(child, boilerplate, tag, in_content, in_suspect)
        )
    ]
    tags = frozenset([tag]).union(*(child.tags for child in children))
    if not children or (is_suspect and tag not in PROSE and not tags & _BODY_TAGS):
        return None
    marked = [
        part
        for child in children
        for part in ([child] if child.label.endswith(CONTENT) else child.marked)
    ]
    headline = next(
        (child.headline for child in reversed(children) if child.headline), ()
    )
    # Outside marked content, suspected boilerplate may be included in the article but is never selected as the article.
    if is_suspect and not in_content:
        return _Part(term.label, 0, children, tags=tags)
    marked = [part for part in marked if part.size]
    return _Part(
        term.label,
        _total_size(children),
        children,
        tags=tags,
        headline=headline,
        marked=marked,
    )


def _total_size(parts: Sequence[_Part]) -> int:
    return sum(part.size for part in parts)


def _largest_text_group(parts: Sequence[_Part]) -> list[_Part]:
    """Return the group of parts with the most prose. Sections form one group, and other parts are grouped by label."""
    groups = {}
    for index, part in enumerate(parts):
        group_key = "section" if tag_from_label(part.label) == "section" else part.label
        groups.setdefault(index if group_key in _LAYOUT_TAGS else group_key, []).append(
            part
        )
    return max(groups.values(), key=_total_size, default=[])


def _find_article_parts(root: _Part) -> list[_Part]:
    """Descend to the parts that contain most of the prose, without dropping sibling paragraphs."""
    containers = root.marked or [
        child
        for child in root.children
        if tag_from_label(child.label) not in {TEXT, *PROSE}
    ]
    with_headline = [part for part in containers if part.headline and "p" in part.tags]
    parts = (
        _largest_text_group(with_headline)
        if 5 * _total_size(with_headline) > root.size or (root.marked and with_headline)
        else []
    )
    if not parts and 2 * _total_size(_largest_text_group(containers)) > root.size:
        parts = _largest_text_group(containers)
    is_text = root.label.endswith(CONTENT) or any(
        tag_from_label(child.label) == "p" for child in root.children
    )
    if not parts or (
        is_text and (not root.marked or tag_from_label(root.label) == "article")
    ):
        return [root]
    return _find_article_parts(parts[0]) if len(parts) == 1 else parts


def _select_block_numbers(article: Sequence[_Part]) -> set[int]:
    """Return the indices of the variable text blocks and of the static captions that directly precede them."""
    parts = list(article)
    for part in parts:
        parts += part.children
    indices = {index for part in parts for index in part.blocks}
    for caption in sorted(
        (index for part in parts for index in part.captions), reverse=True
    ):
        if caption + 1 in indices:
            indices.add(caption)
    return indices


def extract_main_text(html: str | None, wrapper: Term | None = None) -> str:
    """Extract the headline and article text of a single page, one block per line."""
    return _extract_aligned_text(*read_page(html), wrapper)


@at_any_depth
def _extract_aligned_text(
    page: Term, texts: Sequence[str], wrapper: Term | None
) -> str:
    aligned = wrappers.generalise(wrapper, page) if wrapper else page
    content = _build_content_part(
        aligned, _find_boilerplate_blocks(aligned, texts), "", False, False
    )
    if content is None:
        return ""
    article = _find_article_parts(content)
    indices = _select_block_numbers(article)
    if not any(part.label.endswith(CONTENT) or "h1" in part.tags for part in article):
        indices.update(content.headline)
    return "\n".join(texts[index] for index in sorted(indices))


def _extract_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    wrapper_cache = {None: None}
    for page_id, url, html, wrapper in rows:
        if wrapper not in wrapper_cache:
            wrapper_cache = (
                wrapper_cache
                if len(wrapper_cache) <= _MAX_HOSTS_IN_MEMORY
                else {None: None}
            )
            wrapper_cache[wrapper] = wrappers.from_json(wrapper)
        text = extract_main_text(html, wrapper_cache[wrapper])
        yield page_id, url, text, len(text)


def _extract_grouped_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Like ``_extract_rows``, but each group of pages follows a header row that contains only their wrapper."""
    prune_wrapper = None
    for page_id, url, html, wrapper in rows:
        if wrapper:
            prune_wrapper = wrappers.narrower(wrappers.from_json(wrapper))
        else:
            page, texts = read_page(html)
            text = _extract_aligned_text(page, texts, prune_wrapper(page))
            yield page_id, url, text, len(text)


def extract_articles(
    pages: DataFrame, known_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each row of ``pages`` (page_id, url, html).

    Wrappers are inferred from ``pages`` unless ``known_wrappers`` is given. The text is the article without menus, page
    headers and footers, sidebars, notices, ads, forms, scripts and reader comments. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are joined with newlines in page order. If two parts
    of a page tie in size, the earlier one is selected as the article.

    Pages are parsed in full at any nesting depth, and null or empty HTML yields ''. A page without a host is processed
    without a wrapper. Every input row produces one output row, including duplicates and rows with a null ID. Other
    columns are ignored, and empty input returns an empty result.
    """
    host_wrappers = (
        write_scratch_table(infer_wrappers(pages))
        if known_wrappers is None
        else known_wrappers
    )
    host_pages = pages.select("page_id", "url", "html", url_host("url").alias("host"))
    columns = ["page_id", "url", "html", "wrapper"]
    salt_columns = ["page_id", "url"]
    is_large = octet_length("wrapper") > _MAX_INLINE_BYTES
    large_wrappers = host_wrappers.filter(is_large).select("host", "wrapper")
    inline_wrappers = host_wrappers.select(
        "host",
        when(~is_large, col("wrapper")).alias("wrapper"),
        is_large.alias("is_large"),
    )
    joined = salted_join(
        host_pages, inline_wrappers, ["host"], "left", _PAGES_PER_PART, salt_columns
    )
    articles = map_rows(
        joined.filter("is_large IS NOT TRUE").select(columns),
        _extract_rows,
        _ARTICLE_SCHEMA,
    )
    if large_wrappers.isEmpty():
        return articles
    grouped = cogroup_with_headers(
        joined.filter("is_large"),
        large_wrappers,
        ["host"],
        _PAGES_PER_PART,
        salt_columns,
    )
    return articles.union(
        map_rows(grouped.select(columns), _extract_grouped_rows, _ARTICLE_SCHEMA)
    )
