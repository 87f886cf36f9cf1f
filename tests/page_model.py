"""Unoptimized reference implementations of the page extractors, using a DOM tree built with ``html.parser``."""

import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

from rollbook.schemas import (
    ADDRESS_FIELD,
    LABELLED_FIELDS,
    PLACE_FIELD,
    SPECIALTY_FIELD,
)
from rollbook.site import PROFILE_LABELS

BASE_URL = "https://registry.example"
DETAIL_LINK_TEXT = "View more details"
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


def clean(text):
    return " ".join((text or "").split())


def first_group(pattern, *texts):
    return next(
        (match[1] for text in texts if (match := re.search(pattern, text))), None
    )


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    ancestors: list
    children: list = field(default_factory=list)

    def elements(self, *tags):
        for child in self.children:
            if isinstance(child, Element):
                if child.tag in tags:
                    yield child
                yield from child.elements(*tags)

    def nodes(self, outside=()):
        for child in self.children:
            if isinstance(child, str):
                yield from filter(None, [child.strip()])
            elif child.tag not in ("script", "style", *outside):
                yield from child.nodes(outside)

    @property
    def text(self):
        return " ".join(self.nodes())

    @property
    def sole_text(self):
        if len(self.children) != 1 or self.tag in ("script", "style"):
            return ""
        return (
            self.children[0]
            if isinstance(self.children[0], str)
            else self.children[0].sole_text
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", {}, [])]
        self.after_end_tag = False

    def handle_starttag(self, tag, attributes):
        element = Element(
            tag, {name: value or "" for name, value in attributes}, self.path
        )
        self.path[0].children.append(element)
        if tag not in VOID_TAGS:
            self.path = [element, *self.path]

    def handle_endtag(self, tag):
        self.path = next(
            (element.ancestors for element in self.path if element.tag == tag),
            self.path,
        )
        self.after_end_tag = True

    def handle_data(self, data):
        children = self.path[0].children
        extends_text_node = (
            children and isinstance(children[-1], str) and not self.after_end_tag
        )
        children.append(children.pop() + data if extends_text_node else data)
        self.after_end_tag = False

    def handle_comment(self, data):
        self.path[0].children.append(Element("!", {}, self.path))

    handle_decl = handle_pi = handle_comment


@cache
def tree(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[-1]


def lines(html, outside=()):
    return [clean(node) for node in tree(html).nodes(outside)]


def title(html):
    return next((clean(element.text) for element in tree(html).elements("title")), "")


def detect_result_markers(html):
    body = " ".join(lines(html, outside=("head", "title")))
    return {
        "has_banner": "Displaying" in body and "records" in body,
        "has_detail_link": DETAIL_LINK_TEXT in body,
    }


def to_absolute_url(link):
    return BASE_URL + link if link.startswith("/") else link


def total_pages(html):
    hrefs = [
        a.attributes.get("href", "")
        for a in tree(html).elements("a")
        if a.sole_text.strip() == "Last"
    ]
    return int(first_group(r"gotoPageDEFAULT\(([0-9]{1,9})\)", *hrefs[:1]) or 1)


def links(html):
    anchors = [
        a
        for a in tree(html).elements("a")
        if "href" in a.attributes and DETAIL_LINK_TEXT in a.text
    ]
    return [
        {"link_text": a.text, "url": to_absolute_url(a.attributes["href"])}
        for a in anchors
    ]


def mentions(html):
    mentions_by_license = {}
    for name, license_id in re.findall(
        r"([A-Z][A-Z\s.'-]+)\s*\((M[0-9]{4,6}[A-Z])\)", "\n".join(tree(html).nodes())
    ):
        mentions_by_license.setdefault(
            license_id, {"name": name.strip(), "license": license_id}
        )
    return list(mentions_by_license.values())


def by_position(html):
    return [
        {**mention, "detail_url": link["url"]}
        for mention, link in zip(mentions(html), links(html))
    ]


def find_detail_anchors(html):
    return [a for a in tree(html).elements("a") if DETAIL_LINK_TEXT in a.sole_text]


def by_anchor(html):
    def parse_anchor(a):
        href = a.attributes.get("href", "").strip()
        ancestor_texts = [element.text for element in a.ancestors[:8]]
        license_id = first_group(
            "(M[0-9]+[A-Z])", href, a.attributes.get("onclick", "")
        )
        license_id = license_id or first_group(r"\((M[0-9]+[A-Z])\)", *ancestor_texts)
        name = first_group(
            rf"(.+?)\s*\({license_id}\)",
            *(text for text in ancestor_texts if f"({license_id})" in text),
        )
        url = (
            f"/detail?regNo={license_id}"
            if re.match(r"#?\Z|javascript", href)
            else href
        )
        return {
            "name": clean(name).strip(", "),
            "license": license_id,
            "detail_url": to_absolute_url(url),
        }

    return [
        record
        for record in map(parse_anchor, find_detail_anchors(html))
        if record["license"]
    ]


def by_block(html):
    records = {}
    for a in tree(html).elements("a"):
        blocks = (
            clean(element.text)
            for tag in ("div", "td", "tr")
            for element in a.ancestors
            if element.tag == tag
        )
        text = next(blocks, "")
        url = to_absolute_url(a.attributes.get("href", "").strip())
        license_id = first_group(r"\((M[0-9]{4,6}[A-Z])\)", text)
        if DETAIL_LINK_TEXT in clean(a.text) and url and license_id:
            name = (
                first_group(rf"([A-Z][A-Z\s.'-]+)\s*\({license_id}\)", text)
                or text.partition(f"({license_id})")[0]
            )
            records.setdefault(
                (license_id, url),
                {"name": name.strip(), "license": license_id, "detail_url": url},
            )
    return list(records.values())


def heading(html):
    matches = (
        re.fullmatch(r"(.*?)\s*\(([A-Za-z0-9]+)\)", line) for line in lines(html)[:30]
    )
    return dict(
        zip(
            ["detail_name", "detail_license"],
            next((match.groups() for match in matches if match), ("", "")),
        )
    )


def segments(html):
    result = [(None, [])]
    for line in lines(html):
        if line in PROFILE_LABELS:
            result.append((PROFILE_LABELS[line], []))
        else:
            result[-1][1].append(line)
    return result[1:]


def extract_labelled_fields(html):
    return dict.fromkeys(LABELLED_FIELDS, "") | {
        name: " | ".join(values) for name, values in segments(html)
    }


def postal_code(address):
    return first_group(r"(?i)singapore\s+([0-9]{6})", address) or ""


def profile(capture):
    html = capture["html"]
    values = extract_labelled_fields(capture["html"])
    error_pattern = "the system encountered an error processing your request|please email us at registry_helpdesk"
    return {
        "final_detail_url": capture["final_url"] or "",
        "page_title": title(html),
        "page_error_flag": (
            "Y" if re.search(error_pattern, (html or "").lower()) else "N"
        ),
        "raw_text_snapshot": " | ".join(lines(html)[:250]),
        **heading(html),
        **values,
        "practice_address_full": values[ADDRESS_FIELD],
        "practice_postal_code": postal_code(values[ADDRESS_FIELD]),
    }


def practices(html):
    records = [{}]
    for name, values in segments(html):
        if name == PLACE_FIELD:
            records.append({})
        records[-1].setdefault(name, " | ".join(values))
    columns = {
        "place_name": PLACE_FIELD,
        "address": ADDRESS_FIELD,
        "tel": "tel",
        "fax": "fax",
    }
    return [
        {column: practice.get(name, "") for column, name in columns.items()}
        for practice in records[1:]
    ]


def split_date(text):
    match = re.fullmatch(r"(.*)\(([0-9]{2}/[0-9]{2}/[0-9]{4})\)", text)
    return (match[1].strip(), match[2]) if match else (text, "")


def specialties(html):
    return [
        split_date(line)
        for name, values in segments(html)
        if name == SPECIALTY_FIELD
        for line in values
    ]


def label_texts(html):
    cells = (
        [cell for cell in row.elements("td") if cell.ancestors[0] is row]
        for row in tree(html).elements("tr")
    )
    return {
        clean(element.text)
        for element in [
            *tree(html).elements("dt", "label"),
            *(row[0] for row in cells if row),
        ]
    }
