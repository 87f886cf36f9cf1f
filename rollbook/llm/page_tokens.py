"""Parse an HTML page into well-nested block tags and text blocks, ready for alignment.

Inline markup is flattened into the surrounding text, and missing end tags are inferred. An element's label consists of
its tag, its first class (or its id), and an optional marker: boilerplate (``FURNITURE``), possible boilerplate
(``DOUBTFUL``) or main content (``CONTENT``).
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import xxhash

from rollbook.llm.wrappers import TEXT, Term, at_any_depth

FURNITURE, DOUBTFUL, CONTENT = "!", "~", "@"
ROOT = "body"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose elements, and layout containers that only hold other elements.
PROSE = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption th address summary".split()
)
_CONTAINERS = frozenset(
    "div section article main table tr td center details fieldset hgroup header".split()
)
_BOILERPLATE_BLOCKS = frozenset("nav aside footer form menu dialog".split())
_BLOCKS = PROSE | _CONTAINERS | _BOILERPLATE_BLOCKS
_SEMANTIC_TAGS = _BOILERPLATE_BLOCKS | {"header", "article", "main"}
# Elements whose content is never extracted as text, and void elements.
_NON_CONTENT_TAGS = frozenset(
    "button select svg template object audio video canvas".split()
)
_VOID = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED = _VOID | frozenset("html head body thead tbody tfoot".split())
# Start tag -> (open elements it implicitly closes, scope elements that bound the search for them).
_IMPLIED_END_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Class, id or role keywords that indicate user comments, and those that indicate menus, page chrome, ads and widgets.
_COMMENT_WORDS = frozenset(
    "comment comments kommentar kommentare comentario comentarios commentaire commentaires".split()
)
_STRONG_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "nav navbar breadcrumb breadcrumbs pager pagination toolbar topbar "
    "masthead footer contentinfo sidebar aside complementary widget "
    "ad ads advert adverts advertisement banner sponsor sponsored promo werbung anzeige publicidad "
    "cookie cookies gdpr popup modal newsletter subscribe signup login share sharing reply replies respond".split()
)
# Ambiguous keywords that can indicate either boilerplate or the topic of an article section.
_WEAK_BOILERPLATE_WORDS = frozenset(
    "navigation menu search foot copyright side advertising consent notice alert dialog "
    "social related recommended discussion".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | _WEAK_BOILERPLATE_WORDS
# Keywords that only describe a container's position or what it lists. They do not make a boilerplate keyword a topic.
_LAYOUT_WORDS = frozenset(
    "area bar block box container form list panel section slot wrap wrapper "
    "top bottom left right main page site articles links post posts".split()
)

_TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=raw)[^>]*>|\Z))
        |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HINT_ATTRIBUTE = re.compile(r"(?i)\b(?:class|id|role|style|hidden|itemprop)\b")
# A numeric character reference far outside the Unicode range, which can exceed Python's int parsing limit.
_LONG_NUMBER = re.compile("&#[0-9]{100,};?")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# An article is identified by the longest blocks that together cover this share of the page's prose.
_MAIN_CONTENT_SHARE = 0.8


def tag_from_label(label: str) -> str:
    return label.partition(" ")[0].rstrip(FURNITURE + DOUBTFUL + CONTENT)


def _words(names: str) -> set[str]:
    relevant_names = (
        name for name in names.split() if not name.startswith(("tag-", "category-"))
    )
    return {word.lower() for name in relevant_names for word in _WORD.findall(name)}


def _classify_by_class_and_id(
    tag: str, class_words: set[str], id_words: set[str], in_article: bool
) -> str:
    """Return FURNITURE if the class or id clearly indicates boilerplate, DOUBTFUL if it could be a topic, else ''."""
    if not (class_words | id_words) & _BOILERPLATE_WORDS:
        return ""
    may_be_text = in_article or tag in PROSE or tag == "section"
    keywords = _STRONG_BOILERPLATE_WORDS if may_be_text else _BOILERPLATE_WORDS
    # An id is often just a heading slug used as a link anchor.
    is_boilerplate_id = id_words & _COMMENT_WORDS or (
        id_words & keywords and id_words <= _BOILERPLATE_WORDS | _LAYOUT_WORDS
    )
    return (
        FURNITURE
        if is_boilerplate_id
        or class_words & (keywords if tag in _BLOCKS else _BOILERPLATE_WORDS)
        else DOUBTFUL
    )


def _describe_element(tag: str, attributes: str, in_article: bool) -> tuple[str, str]:
    """Return an element's name in the wrapper and its marker, which is empty if it has none."""
    if tag not in _SEMANTIC_TAGS and not _HINT_ATTRIBUTE.search(attributes):
        return tag, ""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hints = [attrs.get(name, "") for name in ("class", "id", "role")]
    names, (class_words, id_words, role_words) = " ".join(hints).split(), map(
        _words, hints
    )
    name = " ".join([tag, *_WORD.findall(names[0])]) if names else tag
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_page_header = (
        tag == "header" or "header" in class_words | id_words
    ) and not in_article
    if (
        tag in _BOILERPLATE_BLOCKS
        or is_hidden
        or is_page_header
        or role_words & _BOILERPLATE_WORDS
    ):
        return name, FURNITURE
    marker = _classify_by_class_and_id(tag, class_words, id_words, in_article)
    is_content = (
        tag in ("article", "main")
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articleBody"
    )
    return name, CONTENT if is_content and marker != FURNITURE else marker


class _OpenElement(NamedTuple):
    """An element on the parser stack. Unlabelled elements add no nesting level and share their parent's children."""

    tag: str
    label: str | None
    children: list[Term]
    is_muted: bool


class _PageParser:
    def __init__(self):
        self.stack = [_OpenElement(ROOT, ROOT, [], False)]
        self.depths = defaultdict(list)
        self.texts = []
        self.headlines = []
        self.parts = []
        self.link_chars = 0
        self.in_link = False

    def text(self, raw: str) -> None:
        if raw and not self.stack[-1].is_muted:
            self.parts.append(
                html.unescape(_LONG_NUMBER.sub("\ufffd", raw) if "&#" in raw else raw)
            )
            self.link_chars += len(self.parts[-1]) if self.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCKS
        if is_block:
            self._end_implied(tag)
        self.in_link = "href" in attributes.lower() if tag == "a" else self.in_link
        name, marker = _describe_element(
            tag, attributes, bool(self.depths["article"] or self.depths["main"])
        )
        parent = self.stack[-1]
        skip_text = marker == FURNITURE or tag in _NON_CONTENT_TAGS
        if is_block:
            element = _OpenElement(tag, name + marker, [], parent.is_muted)
        elif (skip_text or self.depths[tag]) and not attributes.endswith("/"):
            element = _OpenElement(
                tag, None, parent.children, parent.is_muted or skip_text
            )
        else:
            return
        self.depths[tag].append(len(self.stack))
        self.stack.append(element)

    def end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        self.in_link = self.in_link and tag not in ("a", "li", "td")
        if self.stack[-1].tag == tag:
            self.close_from(len(self.stack) - 1)
        elif depth := self._innermost(HEADINGS if tag in HEADINGS else (tag,)):
            self.close_from(depth)

    def end_block(self) -> None:
        if not self.parts:
            return
        text = "".join(self.parts).strip()
        # Space is the only printable whitespace character, so most blocks can skip whitespace normalization.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            digest = text_digest(text)
            counts = (1, len(text), min(self.link_chars, len(text)))
            self.stack[-1].children.append(
                Term(TEXT, (), False, False, digest, *counts, {}, (len(self.texts),))
            )
            self.texts.append(text)
        self.parts, self.link_chars = [], 0

    def close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            if self.stack[-1].label:
                self.end_block()
            tag, label, children, _ = self.stack.pop()
            self.depths[tag].pop()
            if label and children:
                digest = hash(tuple(child.digest for child in children))
                self.stack[-1].children.append(
                    Term(label, children, False, False, digest, 1)
                )
                if tag == "h1":
                    self.headlines.append(digest)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the stack index of the innermost open element with one of ``tags``, or 0 if there is none."""
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths[tag]], default=0
        )

    def _end_implied(self, tag: str) -> None:
        self.end_block()
        if self.depths["p"]:
            self.close_from(self.depths["p"][-1])
        if tag in _IMPLIED_END_RULES:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_RULES[tag])
            if close_depth > scope_depth:
                self.close_from(close_depth)


def text_digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode())


def text_slots(term: Term, skip_furniture: bool = False) -> list[Term]:
    """Return the text slots inside a term in breadth-first order."""
    nodes = [term]
    for node in nodes:
        if not (skip_furniture and node.label.endswith((FURNITURE, DOUBTFUL))):
            nodes += node.children
    return [node for node in nodes if node.label == TEXT]


def _count_prose_chars(slots: Iterable[Term]) -> int:
    return sum(slot.n_chars - slot.n_link_chars for slot in slots)


def _unmark_content_containers(term: Term, page_chars: int) -> tuple[Term, bool, int]:
    """Remove the boilerplate marker from containers that hold the headline and most of the text.

    Typical cases are a form or a ``with-sidebar`` element around the article. Returns the updated term, whether it
    contains the headline, and its prose character count.
    """
    if not term.children:
        return term, False, _count_prose_chars([term])
    children, headline_flags, sizes = zip(
        *[_unmark_content_containers(child, page_chars) for child in term.children]
    )
    has_headline = any(headline_flags) or tag_from_label(term.label) in ("h1", "main")
    if has_headline and 2 * sum(sizes) > page_chars:
        label = (
            term.label
            if tag_from_label(term.label) == "header"
            else term.label.rstrip(FURNITURE + DOUBTFUL)
        )
        term = term._replace(label=label, children=children)
    return term, has_headline, sum(sizes)


def _article_hash(headlines: Iterable[int], prose: Iterable[Term]) -> int:
    """Hash an article's headlines and longest blocks, so that copies and minor revisions get the same value."""
    digests = [*headlines]
    remaining_chars = _MAIN_CONTENT_SHARE * _count_prose_chars(prose)
    for size, digest in sorted(
        [(slot.n_chars - slot.n_link_chars, slot.digest) for slot in prose],
        reverse=True,
    ):
        if remaining_chars <= 0:
            break
        digests.append(digest)
        remaining_chars -= size
    return hash(tuple(digests)) & 0xFFFFFFFF


def _finalize_term(term: Term, article_hashes: tuple[int] | None) -> Term:
    """Prune boilerplate subtrees and, if ``article_hashes`` is given, replace block indices with text counts."""
    if term.label == TEXT:
        return (
            Term(*term[:8], {term.digest: (1, article_hashes)})
            if article_hashes
            else term
        )
    # Boilerplate content is never extracted, and aligning it with its siblings needs only its label and digest.
    children = (
        ()
        if term.label.endswith(FURNITURE)
        else [_finalize_term(child, article_hashes) for child in term.children]
    )
    return Term(term.label, children, False, False, term.digest, 1)


@at_any_depth
def read_page(markup: str | None, keep_blocks: bool = True) -> tuple[Term, list[str]]:
    """Parse a page and return the wrapper that matches only this page, along with its text blocks.

    With ``keep_blocks``, slots hold block indices for extraction. Otherwise they hold text counts for inference.
    """
    markup = (markup or "").removeprefix("\ufeff")
    parser = _PageParser()
    offset = 0
    for token in _TOKEN.finditer(markup):
        if offset < token.start():
            parser.text(markup[offset : token.start()])
        offset = token.end()
        tag = (token["tag"] or "").lower()
        if tag in ("br", "hr"):
            parser.end_block()
        elif tag and tag not in _IGNORED:
            if token["end"]:
                parser.end(tag)
            else:
                parser.start(tag, token["attributes"])
    parser.text(markup[offset:])
    parser.end_block()
    parser.close_from(1)

    page = Term(ROOT, parser.stack[0].children)
    page_chars = _count_prose_chars(text_slots(page))
    prose = text_slots(page, skip_furniture=True)
    if 2 * _count_prose_chars(prose) < page_chars:
        page = _unmark_content_containers(page, page_chars)[0]
        prose = text_slots(page, skip_furniture=True)
    return (
        _finalize_term(
            page, None if keep_blocks else (_article_hash(parser.headlines, prose),)
        ),
        parser.texts,
    )
