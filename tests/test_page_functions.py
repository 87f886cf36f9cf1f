"""Test the HTML parsing expressions against the reference tree model on random markup and on handwritten edge cases."""

import random
import time
from html import unescape
from html.entities import html5

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnotnull, struct

from rollbook import DEFAULT_SITE, Site
from rollbook.functions import listing, markup, profile, sections
from rollbook.functions.arrays import let
from rollbook.functions.entities import decode_entities
from rollbook.functions.outline import (
    _apply_page_parser,
    label_texts,
    link_outline,
    nested_sections,
)
from rollbook.functions.text import cleaned, trimmed
from tests import page_model, samples
from tests.support import evaluate_expression

PAGES = samples.random_pages(3000)


def extract_title(html):
    return sections.title_and_lines(html)["title"]


def parse_listings(spark, pages, reader, site=DEFAULT_SITE):
    return evaluate_expression(
        spark,
        pages,
        let(link_outline("text", site), lambda outline: reader(outline, site)),
    )


def assert_matches_model(actual, model):
    assert any(actual)
    for page, value in zip(PAGES, actual):
        assert value == model(page), page


@pytest.mark.parametrize(
    "reader, model",
    [
        (listing.total_pages, page_model.total_pages),
        (listing.profile_links, page_model.links),
        (listing.records_by_position, page_model.by_position),
        (listing.records_by_anchor, page_model.by_anchor),
        (listing.records_by_block, page_model.by_block),
    ],
)
def test_listing_parsers_on_random_markup(spark, reader, model):
    assert_matches_model(parse_listings(spark, PAGES, reader), model)


def test_text_extraction_on_random_markup(spark):
    lines = markup.text_lines("text")
    segments = let(lines, lambda lines_col: profile.segments(lines_col, DEFAULT_SITE))
    assert_matches_model(evaluate_expression(spark, PAGES, lines), page_model.lines)
    assert_matches_model(
        evaluate_expression(
            spark,
            PAGES,
            listing.extract_license_mentions(markup.text_nodes("text"), DEFAULT_SITE),
        ),
        page_model.mentions,
    )
    assert_matches_model(
        evaluate_expression(spark, PAGES, profile.heading(lines, DEFAULT_SITE)),
        page_model.heading,
    )
    assert_matches_model(
        evaluate_expression(spark, PAGES, let(segments, profile.practices)),
        page_model.practices,
    )


def test_label_extraction_on_random_markup(spark):
    actual = evaluate_expression(spark, PAGES, label_texts("text"))
    assert_matches_model(
        [set(map(page_model.clean, texts)) for texts in actual], page_model.label_texts
    )


def test_truncated_pages_preserve_text(spark):
    # Synthetic pages, deliberately malformed.
    cases = {
        'a<p>b <a href="/det': ["a", 'b <a href="/det'],
        '<p>b<i title="x <b> y': ['b<i title="x <b> y'],
        "a</p": ["a</p"],
        "a <3 <> b": ["a <3 <> b"],
        "a<script>var b = '<p>c": ["a"],
        "a<!-- b <p>c": ["a"],
        "a<scripted>b</scripted>": ["a", "b"],
        "&lt;b&gt;a&#10;b": ["<b>a b"],
    }
    assert evaluate_expression(spark, list(cases), markup.text_lines("text")) == list(
        cases.values()
    )
    outline_nodes = evaluate_expression(
        spark, list(cases), link_outline("text", DEFAULT_SITE)["nodes"]
    )
    assert outline_nodes == evaluate_expression(
        spark, list(cases), markup.text_nodes("text")
    )


def test_extracts_title_and_body(spark):
    pages = [
        "<!-- <title>no</title> --><script>'<title>no'</script>"
        "<TITLE a='>'> A <b>&amp;</b>\nB</TITLE>c<title>D</title>",
        "<html><head><title>open</head><body>text",
        "<html><head><meta>all of <body>this is head</body></html>after",
        "<header>not the head</header><title>cut <b",
        "<title></title><title>second</title>",
        "<title>a<!-- </title> -->b</title>",
        "<head/><svg><title/></svg>visible<title>second</title>",
        "<body><svg><title>icon</svg>visible",
        "no title",
        None,
    ]
    assert evaluate_expression(spark, pages, extract_title("text")) == list(
        map(page_model.title, pages)
    )
    visible_lines = [
        page_model.lines(page, outside=("head", "title")) for page in pages
    ]
    assert (
        evaluate_expression(spark, pages, sections.body_lines("text")) == visible_lines
    )


def test_every_character_entity_is_decoded_once(spark):
    code_points = [
        0,
        9,
        65,
        *range(0x80, 0xA1),
        0xD800,
        0xFEFF,
        0x1F600,
        0x110000,
        10**30,
    ]
    texts = [f"a&{name}{suffix}" for name in html5 for suffix in ("", "x;", " ")]
    texts += [
        fmt.format(code)
        for code in code_points
        for fmt in ("&#{};", "&#00{} ", "&#x{:x};", "&#X0{:X}z")
    ]
    texts += ["&", "&;", "&#;", "&#x;", "&&amp;lt;", "&am", "&unknown;"]
    assert evaluate_expression(spark, texts, decode_entities(col("text"))) == list(
        map(unescape, texts)
    )


def test_whitespace_handling_matches_python(spark):
    texts = [
        f"{character}a{character}{character}b {character}"
        for character in map(chr, range(0x3100))
    ]
    assert evaluate_expression(spark, texts, trimmed("text")) == [
        text.strip() for text in texts
    ]
    for column in ("text", col("text")):
        assert evaluate_expression(spark, [*texts, None], cleaned(column)) == list(
            map(page_model.clean, [*texts, None])
        )


def test_query_parameters_are_not_decoded_as_entities(spark):
    [links] = parse_listings(
        spark,
        ['<a href="x?a=1&regNo=2&copy=3&amp;b&#61;4">View more details</a>'],
        listing.profile_links,
    )
    assert links[0]["url"] == "x?a=1&regNo=2&copy=3&b=4"


def test_license_search_is_limited_to_eight_ancestors(spark):
    pages = [
        f"<div>AB (M1A){'<i>' * depth}<a>View more details</a>" for depth in (7, 8)
    ]
    assert [
        len(records)
        for records in parse_listings(spark, pages, listing.records_by_anchor)
    ] == [1, 0]


def test_heading_must_be_in_the_first_thirty_lines(spark):
    pages = ["<p>menu" * count + "<h1>AB (M1A)" for count in (29, 30)]
    headings = evaluate_expression(
        spark,
        pages,
        profile.heading(markup.text_lines("text"), DEFAULT_SITE)["detail_license"],
    )
    assert headings == ["M1A", ""]


def test_supports_custom_site_config(spark):
    site = Site(
        base_url="https://nurses.example",
        license_pattern="RN-[0-9]+",
        link_phrase="Open",
        license_parameter="id",
    )
    assert parse_listings(
        spark,
        ["<li>Ann Example (RN-7) <a href='#'>Open</a>"],
        listing.records_by_anchor,
        site,
    ) == [
        [
            {
                "name": "Ann Example",
                "license": "RN-7",
                "detail_url": "https://nurses.example/detail?id=RN-7",
            }
        ]
    ]


def test_head_and_title_boundaries_follow_tag_nesting(spark):
    rng = random.Random(0)
    tag_names = "head title TITLE div svg body html noscript".split()
    parts = [f"<{slash}{name}>" for name in tag_names for slash in ("", "/")]
    parts += [
        "<title/>",
        "<br>",
        "<!-- </title> -->",
        "<title>plain</title>",
        "<head><meta></head>",
        "a",
        "b &amp; c",
    ]
    parts += [
        "<head/>",
        "<title a=b/>",
        "<head><noscript><img>x < y</noscript><p></head>",
        "<style></head></style>",
    ]
    pages = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(4000)]
    pages += [
        "<body><div><title>t</div>Displaying 10 records</body>",
        "<title>a</svg>b</title>",
        *PAGES[:500],
    ]
    sections_col = sections.title_and_lines("text").withField(
        "body", sections.body_lines("text")
    )
    for page, actual in zip(pages, evaluate_expression(spark, pages, sections_col)):
        assert actual.pop("lines") == page_model.lines(page), page
        assert actual == {
            "title": page_model.title(page),
            "body": page_model.lines(page, ("head", "title")),
        }, page


def test_python_fallback_only_receives_pages_with_improperly_closed_head_or_title(
    spark, monkeypatch
):
    udf_inputs = []
    monkeypatch.setattr(
        sections,
        "nested_sections",
        lambda page: udf_inputs.append(page) or nested_sections(page),
    )
    sections.title_and_lines("text"), sections.body_lines("text")
    cases = {
        "<head><title>a</title><noscript><link></noscript></head><p>b": [False, False],
        "<p>no head<!-- <title> -->": [False, False],
        "<html><head><title>a</title><body>b<svg><title>icon</svg>": [False, True],
        "<head><title>a</head>b": [True, True],
    }
    assert evaluate_expression(
        spark, list(cases), array(*map(isnotnull, udf_inputs))
    ) == list(cases.values())


@pytest.mark.parametrize(
    "head",
    ["<head><noscript><img></noscript><title>T</title></head>", "<div><title>T</div>"],
)
def test_unclosed_tags_take_linear_time(spark, head):
    sections_col = sections.title_and_lines("text").withField(
        "body", sections.body_lines("text")
    )

    def measure_parse_seconds(n_tags):
        start_time = time.monotonic()
        (actual,) = evaluate_expression(
            spark,
            [head + "<p>x<li>x" * (n_tags // 2) + "</li></p>" * (n_tags // 4)],
            sections_col,
        )
        assert actual == {
            "title": "T",
            "lines": ["T", *"x" * n_tags],
            "body": [*"x" * n_tags],
        }
        return time.monotonic() - start_time

    assert measure_parse_seconds(20_000) > measure_parse_seconds(160_000) / 16


def test_pathological_pages_take_linear_time(spark):
    # Synthetic pages designed to trigger catastrophic regex backtracking or overflow a recursive parser's stack.
    size = 100_000
    pages = [
        "<a " * size,
        "<a " + "b='c' " * size + ">",
        "<div>" * size,
        "A " * size,
        "<" * size,
        "</p>" * size,
        "<!" * size,
    ]
    pages.append("<div>" + "A B " * size + '<a href="M1A">View more details</a>')
    pages.append(f"<a href='&#{'9' * size}'>&#{'0' * size}65;")
    start_time = time.monotonic()
    evaluate_expression(
        spark,
        pages,
        struct(
            sections.body_lines("text"),
            extract_title("text"),
            markup.start_tags("text"),
        ),
    )
    for reader in (
        listing.records_by_position,
        listing.records_by_anchor,
        listing.records_by_block,
    ):
        parse_listings(spark, pages, reader)
    assert time.monotonic() - start_time < 60


def test_pages_with_many_links_take_linear_time(spark):
    entries = [
        f'AB (M{10_000 + n}A) <a href="/{n}">View more details</a>'
        for n in range(20_000)
    ]
    flat = f"<div>{''.join(entries)}</div>"
    nested = "".join(f"<div>{entry}</div>" for entry in entries)
    start_time = time.monotonic()
    results = parse_listings(spark, [flat, nested], listing.records_by_block)
    results += parse_listings(spark, [nested], listing.records_by_anchor)
    assert list(map(len, results)) == [len(entries)] * 3
    assert time.monotonic() - start_time < 45


def test_sibling_links_take_linear_time(spark):
    entries = [
        f'<b>AB</b> (M{10_000 + n}A) <a href="/M{10_000 + n}A">View more details</a>'
        for n in range(20_000)
    ]
    page_with_hrefs = f"<div>{''.join(entries)}</div>"
    pages = [page_with_hrefs, page_with_hrefs.replace("href", "id")]
    start_time = time.monotonic()
    assert (
        parse_listings(spark, pages, listing.has_names_by_anchor)
        == [[True] * len(entries)] * 2
    )
    assert parse_listings(spark, pages[1:], listing.licenses_by_anchor) == [
        [{"license": "M10000A"}] * len(entries)
    ]
    assert time.monotonic() - start_time < 45


def test_license_markers_at_node_and_ancestor_boundaries(spark):
    rng = random.Random(0)
    parts = ["<div>", "</div>", "<br>", "(M1A)", "(M2B)", "(", ",", "\n", " ", "AB"]
    parts += ["<a>View more details</a>", "<a href=M2B>View more details</a>"]
    pages = ["".join(rng.choices(parts, k=rng.randint(3, 25))) for _ in range(3000)]
    expected = list(map(page_model.by_anchor, pages))
    assert parse_listings(spark, pages, listing.records_by_anchor) == expected
    has_names = [[record["name"] != "" for record in records] for records in expected]
    assert parse_listings(spark, pages, listing.has_names_by_anchor) == has_names


def test_page_parser_worker_memory_is_bounded(spark):
    result_type = pa.struct([("page", pa.string()), ("held", pa.int64())])
    pages_df = spark.range(0, 400, 1, 1).selectExpr(
        "id", "concat(id, repeat('é', if(id = 7, 300000, 20000))) AS html"
    )
    parsed_df = pages_df.select(
        "*",
        _apply_page_parser(
            "html", lambda page: (page, pa.total_allocated_bytes()), result_type
        ).alias("read"),
    )
    n_intact, memory_growth = parsed_df.agg(
        expr("count_if(read.page = html)"), F.max("read.held") - F.min("read.held")
    ).first()
    assert n_intact == 400 and memory_growth < 4 << 20
