"""Compare the audit, worklist and affiliation history jobs with pure-Python reference implementations."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from operator import itemgetter

import pytest

from rollbook.jobs import details, maintenance, review
from rollbook.operators.audit import LICENSE_OUTCOMES
from rollbook.operators.worklist import FETCH_REASONS
from rollbook.site import DEFAULT_SITE, PROFILE_LABELS
from rollbook.sources.store import read_output
from tests import crawl_model, page_model, samples
from tests.page_model import clean
from tests.support import assert_same_rows, at, load, read_csv_output, rows_of, save

PLACE_LABEL = "Department / Name of Practice Place"
CERTIFICATE_END_FIELD = "practising_certificate_end_date"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic tables with a hot license key, tied timestamps, and every audit outcome and fetch reason."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("review")

    def random_profile_lines():
        places = rng.choices(
            [["North Clinic"], ["Ward 2", "north clinic"], ["Straße  Klinik"], []],
            k=rng.randrange(4),
        )
        return [line for place in places for line in [PLACE_LABEL, *place, "Tel"]] + [
            "Email"
        ] * (rng.random() < 0.8)

    captures = crawl_model.distinct(samples.random_detail_captures(500))
    for capture in captures[::2]:
        capture["html"] = "<p>".join(
            [f"AB ({capture['record_key'][5:]})", *random_profile_lines()]
        )
    for capture in captures[::7]:
        capture["html"] = DEFAULT_SITE.error_phrases[0].upper()
    records = samples.random_records(600)
    dates = [f"{at(86400 * day):%d/%m/%Y}" for day in range(70, 105, 5)] + [
        "31/02/2026"
    ]
    for record in records:
        record["license"] = rng.choice([record["license"], "M00000A"])
        record["raw_text_snapshot"] = (
            rng.choice([" | ", "\n| "]).join(random_profile_lines()) or None
        )
        record[CERTIFICATE_END_FIELD] = rng.choice(dates)
    sightings = [
        row | {"name": rng.choice([row["name"], "", "ALPHA BETA"])}
        for row in samples.random_index_records(1500)
    ]
    listings = crawl_model.distinct(samples.random_listing_captures(200))
    for i, listing in enumerate(listings[::3]):
        listing["html"] = samples.make_listing_page([100 + i] * 2)

    save(folder, "listing_captures", listings * 2)
    save(folder, "detail_captures", captures * 2)
    save(folder, "detail_records", records)
    save(folder, "index_az", sightings)
    return str(folder)


@pytest.fixture(params=["data_dir", "crowded_dir"])
def folder(request):
    if request.param == "crowded_dir":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)


def load_cleaned_rows(folder, table_name):
    def clean_value(value):
        return clean(value) if value is None or isinstance(value, str) else value

    return [
        {column: clean_value(value) for column, value in row.items()}
        for row in load(folder, table_name)
    ]


def expected_verdict(capture):
    profile = page_model.profile(capture)
    if profile["page_error_flag"] == "Y":
        return "error_page"
    return (
        "sound"
        if capture["record_key"] == f"LIC::{profile['detail_license'] or None}"
        else "unconfirmed"
    )


def test_audit(spark, folder, crowded_dir, tmp_path):
    listings = load(folder, "listing_captures")
    attempts = load(folder, "detail_captures")
    captures_by_license = defaultdict(list)
    usable_capture_ids = {}
    for capture in filter(crawl_model.is_answered, crawl_model.distinct(listings)):
        for license_id in {
            record["license"] for record in page_model.by_anchor(capture["html"])
        }:
            captures_by_license[license_id].append(capture)
    for capture in sorted(
        attempts, key=itemgetter("captured_at", "attempt", "capture_id")
    ):
        if capture["http_status"] == 200 and expected_verdict(capture) == "sound":
            usable_capture_ids.setdefault(capture["record_key"], capture["capture_id"])
    logged_capture_ids = {
        row["capture_id"] for row in crawl_model.build_quality_log(listings)
    }
    successful_captures = crawl_model.successful_captures_by_key(attempts)
    attempted_keys = {
        capture["record_key"] for capture in attempts if 1 <= capture["attempt"] <= 5
    }

    def build_audit_row(license_id, captures):
        key = f"LIC::{license_id}"
        failure_checks = {
            "other_crawl_only": all(
                capture["crawl_mode"] != "repair" for capture in captures
            ),
            "capture_dropped": all(
                capture["capture_id"] not in logged_capture_ids for capture in captures
            ),
            "pending": key not in attempted_keys,
            "dead_letter": key not in successful_captures,
        }
        outcome = next(
            filter(failure_checks.get, failure_checks), None
        ) or expected_verdict(successful_captures[key])
        return {
            "license": license_id,
            "n_captures": len(captures),
            "fate": outcome,
            "usable_capture_id": usable_capture_ids.get(key),
        }

    expected = [build_audit_row(*item) for item in captures_by_license.items()]
    inputs = (f"{folder}/{kind}_captures.parquet" for kind in ("listing", "detail"))
    table, report = review.audit_registry(spark, *inputs, str(tmp_path))
    assert_same_rows(table, expected)
    review_rows = [row for row in expected if row["fate"] != "sound"]
    assert_same_rows(read_output(spark, f"{tmp_path}/license_review"), review_rows)
    assert report == dict.fromkeys(LICENSE_OUTCOMES, 0) | Counter(
        row["fate"] for row in expected
    )
    assert folder != crowded_dir or all(report.values())


def expected_worklist(folder):
    sightings = sorted(load_cleaned_rows(folder, "index_az"), key=itemgetter("seq"))
    latest_month = max(row["run_month"] for row in sightings)
    sightings_by_license = defaultdict(list)
    rows = []
    as_of_date = max(
        row["seen_at"] for row in sightings if row["run_month"] == latest_month
    ).date()
    for row in sightings:
        if row["run_month"] == latest_month and re.fullmatch(
            "M[0-9]+[A-Z]", row["license"]
        ):
            sightings_by_license[row["license"]].append(row)
    records = sorted(
        load_cleaned_rows(folder, "detail_records"),
        key=itemgetter("fetched_at", "record_id"),
    )
    latest_profiles = {
        row["license"]: row for row in records if row["page_error_flag"] != "Y"
    }

    def get_fetch_reason(names, profile):
        if names and profile["name"] not in names:
            return "name_differs"
        try:
            end_date = datetime.strptime(
                profile[CERTIFICATE_END_FIELD].rjust(10, "?"), "%d/%m/%Y"
            ).date()
        except ValueError:
            return "routine"
        return (
            "certificate_ended"
            if profile["fetched_at"].date() <= end_date < as_of_date
            else "routine"
        )

    for license_id, license_sightings in sightings_by_license.items():
        profile = latest_profiles.get(license_id)
        reason = (
            get_fetch_reason({row["name"] for row in license_sightings} - {""}, profile)
            if profile
            else "no_profile"
        )
        first_sighting = crawl_model.select_fields(
            license_sightings[0], "license", "name", "query_letter"
        )
        rows.append(
            first_sighting
            | {"reason": reason, "last_fetched": profile and profile["fetched_at"]}
        )
    rows.sort(
        key=lambda row: (
            FETCH_REASONS.index(row["reason"]),
            row["last_fetched"],
            row["license"],
        )
    )
    return [{"row_index": row_index} | row for row_index, row in enumerate(rows)]


def test_worklist(spark, folder, crowded_dir, tmp_path):
    expected = expected_worklist(folder)
    out_dir = str(tmp_path)
    for source_dir in dict.fromkeys([crowded_dir, folder]):
        inputs = (
            f"{source_dir}/index_az.parquet",
            f"{source_dir}/detail_records.parquet",
        )
        table, report = review.plan_detail_pass(spark, *inputs, out_dir)
    assert_same_rows(table, expected)
    assert report == dict.fromkeys(FETCH_REASONS, 0) | Counter(
        row["reason"] for row in expected
    )
    assert folder != crowded_dir or all(report.values())
    assert [
        row["license"] for row in read_csv_output(spark, f"{out_dir}/worklist")
    ] == [row["license"] for row in expected]

    capture = {
        "capture_id": 1,
        "record_key": f"LIC::{expected[3]['license']}",
        "attempt": 1,
        "http_status": 200,
    }
    enriched = details.enrich_with_details(
        spark,
        f"{out_dir}/worklist",
        save(tmp_path, "detail_captures", [capture]),
        out_dir,
    )
    assert [(row["row_index"], row["name"]) for row in rows_of(enriched.table)] == [
        (3, expected[3]["name"])
    ]


def test_affiliation_history(spark, folder, tmp_path):
    fetches = [
        (
            row["license"],
            row["fetched_at"],
            False,
            row["record_id"],
            row["raw_text_snapshot"],
        )
        for row in load_cleaned_rows(folder, "detail_records")
        if row["license"] and row["page_error_flag"] != "Y"
    ]
    fetches += [
        (
            key[5:],
            capture["captured_at"],
            True,
            capture["capture_id"],
            page_model.profile(capture)["raw_text_snapshot"],
        )
        for key, capture in crawl_model.successful_captures_by_key(
            load(folder, "detail_captures")
        ).items()
        if expected_verdict(capture) == "sound"
    ]
    complete_fetches = [fetch for fetch in fetches if "Email" in fetch[-1].split(" | ")]
    expected = []
    open_spells_by_license = defaultdict(dict)
    spell_counts = Counter()
    for license_id, fetched_at, _, _, text in sorted(complete_fetches):
        segments = [[None]]
        for line in text.split(" | "):
            (
                segments.append([line])
                if line in PROFILE_LABELS
                else segments[-1].append(line)
            )
        places = {
            values[-1].upper()
            for label, *values in segments
            if label == PLACE_LABEL and values
        }
        open_spells = open_spells_by_license[license_id]
        for place in open_spells.keys() - places:
            open_spells.pop(place)["gone_at"] = fetched_at
        for place in places - open_spells.keys():
            spell_counts[license_id, place] += 1
            spell = {
                "license": license_id,
                "place": place,
                "spell_no": spell_counts[license_id, place],
            }
            expected.append(
                open_spells.setdefault(
                    place,
                    spell | {"first_seen": fetched_at, "n_fetches": 0, "gone_at": None},
                )
            )
        for spell in open_spells.values():
            spell |= {"last_seen": fetched_at, "n_fetches": spell["n_fetches"] + 1}

    inputs = f"{folder}/detail_records.parquet", f"{folder}/detail_captures.parquet"
    table, report = maintenance.affiliation_history(spark, *inputs, str(tmp_path))
    assert_same_rows(table, expected)
    assert report == {
        "affiliation_history": len(expected),
        "fetches_cut_short": len(fetches) - len(complete_fetches),
    }
