"""Test the extraction queries on full tables against the reference implementation in ``page_model``."""

from collections import defaultdict

import pytest

from rollbook.plans import listings, profiles
from rollbook.site import PROFILE_LABELS
from tests import crawl_model, page_model
from tests.crawl_model import select_fields
from tests.support import assert_same_rows, load


@pytest.fixture(scope="module")
def listing_pages(data_dir):
    return crawl_model.distinct(load(data_dir, "listing_captures"))


@pytest.fixture(scope="module")
def profile_pages(data_dir):
    return [
        page
        for page in crawl_model.distinct(load(data_dir, "detail_captures"))
        if page["http_status"] == 200
    ]


@pytest.mark.parametrize(
    "query, model",
    [
        (listings.extract_links, page_model.links),
        (listings.extract_mentions, page_model.mentions),
        (listings.pair_mentions_with_links, page_model.by_position),
        (listings.extract_listing_by_anchor, page_model.by_anchor),
        (listings.extract_listing_by_block, page_model.by_block),
    ],
)
def test_listing_items(spark, data_dir, listing_pages, query, model):
    expected = [
        {**select_fields(page, "capture_id"), "pos": pos, **item}
        for page in listing_pages
        for pos, item in enumerate(model(page["html"]))
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_result_pages(spark, data_dir, listing_pages):
    expected = [
        select_fields(page, "capture_id", "run_id", "query_letter", "page") | markers
        for page in listing_pages
        if any((markers := page_model.detect_result_markers(page["html"])).values())
    ]
    assert_same_rows(listings.filter_result_pages(spark, data_dir), expected)


def test_link_coverage(spark, data_dir, listing_pages):
    def compute_coverage(html):
        names = [record["name"] for record in page_model.by_anchor(html)]
        return {
            "detail_links": len(page_model.find_detail_anchors(html)),
            "parsed_licenses": len(names),
            "parsed_names": sum(map(bool, names)),
        }

    expected = [
        select_fields(page, "capture_id") | compute_coverage(page["html"])
        for page in listing_pages
    ]
    assert_same_rows(listings.link_coverage(spark, data_dir), expected)


def test_extractor_agreement(spark, data_dir, listing_pages):
    def compute_agreement(html):
        extractors = {
            "n_anchor": page_model.by_anchor,
            "n_block": page_model.by_block,
            "n_positional": page_model.by_position,
        }
        results = {
            name: {record["license"] for record in extractor(html)}
            for name, extractor in extractors.items()
        }
        results |= {
            "n_all": set.intersection(*results.values()),
            "n_any": set.union(*results.values()),
        }
        results["n_mislinked"] = [
            record
            for record in page_model.by_position(html)
            if page_model.first_group("(M[0-9]+[A-Z])", record["detail_url"])
            not in (None, record["license"])
        ]
        agree = results["n_all"] == results["n_any"] and not results["n_mislinked"]
        return {name: len(items) for name, items in results.items()} | {"agree": agree}

    expected = [
        select_fields(page, "capture_id") | compute_agreement(page["html"])
        for page in filter(crawl_model.is_answered, listing_pages)
    ]
    assert_same_rows(listings.extractor_agreement(spark, data_dir), expected)


def test_text_lines_and_snapshots(spark, data_dir):
    expected_lines, expected_snapshots = [], []
    for page in load(data_dir, "pages"):
        lines, key = page_model.lines(page["html"]), select_fields(page, "page_id")
        expected_lines += [
            key | {"pos": pos, "line": line} for pos, line in enumerate(lines)
        ]
        snapshot = {
            "page_title": page_model.title(page["html"]),
            "raw_text_snapshot": " | ".join(lines[:250]),
        }
        expected_snapshots.append(key | snapshot | {"n_lines": len(lines)})
    assert_same_rows(profiles.extract_text_lines(spark, data_dir), expected_lines)
    assert_same_rows(profiles.page_snapshots(spark, data_dir), expected_snapshots)


def test_headings(spark, data_dir, profile_pages):
    expected = [
        select_fields(page, "capture_id", "record_key")
        | page_model.heading(page["html"])
        for page in profile_pages
    ]
    for row in expected:
        match_status = (
            "match"
            if row["record_key"] == "LIC::" + row["detail_license"]
            else "mismatch"
        )
        row["license_check"] = match_status if row["detail_license"] else "missing"
    assert_same_rows(profiles.extract_headers(spark, data_dir), expected)


def test_labeled_fields(spark, data_dir, profile_pages):
    expected = [
        select_fields(page, "capture_id")
        | page_model.extract_labelled_fields(page["html"])
        for page in profile_pages
    ]
    assert_same_rows(profiles.extract_labeled_fields(spark, data_dir), expected)


def test_full_profiles(spark, data_dir, profile_pages):
    expected = [
        select_fields(page, "capture_id") | page_model.profile(page)
        for page in profile_pages
    ]
    assert_same_rows(profiles.extract_profiles(spark, data_dir), expected)


def test_practice_locations(spark, data_dir, profile_pages):
    expected = [
        {
            "record_key": key,
            "practice_no": practice_no,
            "postal_code": page_model.postal_code(practice["address"]),
            **practice,
        }
        for key, page in crawl_model.successful_captures_by_key(profile_pages).items()
        for practice_no, practice in enumerate(page_model.practices(page["html"]), 1)
    ]
    assert_same_rows(profiles.practice_affiliations(spark, data_dir), expected)


def test_multi_value_fields_pivot_to_numbered_columns(spark, data_dir, profile_pages):
    suffixes = ["", *(f"_{i}" for i in range(2, 8))]
    expected = []
    for key, page in crawl_model.successful_captures_by_key(profile_pages).items():
        specialties, practices = page_model.specialties(
            page["html"]
        ), page_model.practices(page["html"])
        row = {
            "extra_specialties": len(specialties[5:]),
            "extra_practices": len(practices[7:]),
        }
        specialties += [("", "")] * 5
        row |= {
            f"Specialty{suffix}": value
            for suffix, (value, _) in zip(suffixes[:5], specialties)
        }
        for suffix, practice in zip(suffixes, practices + [defaultdict(str)] * 7):
            row |= {
                f"ParentHCO_Name{suffix}": practice["place_name"],
                f"ParentHCO_Address{suffix}": practice["address"],
            }
        expected.append(
            row | {"record_key": key, "Specialty_Entry_Date": specialties[0][1]}
        )
    assert_same_rows(profiles.spread_multi_values(spark, data_dir), expected)


def test_unknown_labels(spark, data_dir, profile_pages):
    pages_by_label = defaultdict(list)
    for page in profile_pages:
        for label in page_model.label_texts(page["html"]) - {"", *PROFILE_LABELS}:
            pages_by_label[label].append(page)
    expected = [
        {
            "label_text": label,
            "n_captures": len(pages),
            "n_keys": len({page["record_key"] for page in pages}),
            "first_seen": min(page["captured_at"] for page in pages),
        }
        for label, pages in pages_by_label.items()
    ]
    assert_same_rows(profiles.unknown_labels(spark, data_dir), expected)
