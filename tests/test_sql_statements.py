"""Check that each query with a SQL equivalent returns the same rows as that statement."""

import random

import pytest

from rollbook.plans import (
    cleaning,
    cleaning_sql,
    deduplication,
    deduplication_sql,
    details,
    details_sql,
    files,
    files_sql,
    history,
    history_sql,
    indexing,
    indexing_sql,
    monitoring,
    monitoring_sql,
    practitioners,
    practitioners_sql,
    profiles,
    profiles_sql,
)
from rollbook.schemas import ADDRESS_FIELD, PLACE_FIELD, SPECIALTY_FIELD
from tests import samples
from tests.support import (
    CLUSTER_SETTINGS,
    assert_same_rows,
    at,
    rows_of,
    run_params_concurrently,
    run_sql,
    save,
)

STATEMENTS = {
    indexing.upsert_snapshot: indexing_sql.MERGED_SNAPSHOT,
    indexing.upsert_sightings: indexing_sql.MERGED_ROUTES,
    deduplication.union_sources: deduplication_sql.ALL_INDEX_RECORDS,
    deduplication.merge_and_dedupe: deduplication_sql.REGISTRY,
    deduplication.dedup_keep_first: deduplication_sql.UNIQUE_LICENSES,
    deduplication.duplicate_review: deduplication_sql.DUPLICATE_REVIEW,
    deduplication.duplicate_rows: deduplication_sql.DUPLICATES_WITHIN_SEARCH,
    deduplication.duplicate_summary: deduplication_sql.DUPLICATE_SUMMARY,
    deduplication.stage_counts: deduplication_sql.STAGE_COUNTS,
    deduplication.golden_records: deduplication_sql.GOLDEN_RECORDS,
    details.with_record_key: details_sql.KEYED_WORKLIST,
    details.build_lookup_requests: details_sql.LOOKUP_REQUESTS,
    details.pending_records: details_sql.PENDING_RECORDS,
    details.resolve_request_attempts: details_sql.REQUEST_OUTCOMES,
    details.route_dead_letters: details_sql.DEAD_LETTERS,
    details.retry_dead_letters: details_sql.RETRIED_KEYS,
    details.progress_counters: details_sql.PROGRESS,
    details.map_profile_columns: details_sql.MAPPED_PROFILES,
    details.plan_detail_pass: details_sql.PLANNED_WORKLIST,
    files.write_csv: files_sql.EXPORTED_DETAILS,
    files.append_csv: files_sql.INDEX_LOG,
    files.append_evolving: files_sql.MERGED_BATCHES,
    files.append_jsonl: files_sql.DETAILS_LOG,
    profiles.flag_error_pages: profiles_sql.ERROR_FLAGS,
    cleaning.clean_text_columns: cleaning_sql.CLEAN_TEXT,
    cleaning.stamp_run: cleaning_sql.LINEAGE,
    cleaning.split_value_date: cleaning_sql.VALUE_DATE_SPLITS,
    cleaning.extract_postal_codes: cleaning_sql.POSTAL_CODES,
    cleaning.extract_names: cleaning_sql.RECOVERED_NAMES,
    cleaning.resolve_urls: cleaning_sql.RESOLVED_URLS,
    cleaning.extract_identifiers: cleaning_sql.RECOVERED_LICENSES,
    cleaning.validate_index_rows: cleaning_sql.QUARANTINED_RECORDS,
    history.track_profile_changes: history_sql.CURRENT_PROFILES,
    history.profile_versions: history_sql.PROFILE_VERSIONS,
    history.run_summary: history_sql.MONTHLY_RUN_STATS,
    history.profile_field_changes: history_sql.FIELD_CHANGES,
    history.profile_as_of_month: history_sql.MONTHLY_REGISTER,
    history.monthly_registry_diff: history_sql.MONTHLY_CHANGES,
    history.license_presence_spans: history_sql.PRESENCE_SPANS,
    monitoring.crawl_quality_rollup: monitoring_sql.QUALITY_ROLLUP,
    monitoring.weak_page_ranges: monitoring_sql.WEAK_PAGE_RANGES,
    monitoring.index_reconciliation: monitoring_sql.RECONCILIATION,
    monitoring.letter_overlap: monitoring_sql.LETTER_OVERLAP,
    monitoring.frequent_index_values: monitoring_sql.FREQUENT_VALUES,
    practitioners.profile_completeness: practitioners_sql.FIELD_COMPLETENESS,
    practitioners.certificate_status: practitioners_sql.CERTIFICATES,
    practitioners.specialty_headcount: practitioners_sql.HEADCOUNT,
    practitioners.top_practice_places: practitioners_sql.TOP_PLACES,
    practitioners.split_qualifications: practitioners_sql.QUALIFICATIONS,
    practitioners.similar_name_pairs: practitioners_sql.SIMILAR_NAMES,
    practitioners.near_duplicate_addresses: practitioners_sql.SIMILAR_ADDRESSES,
    practitioners.practice_networks: practitioners_sql.NETWORKS,
    practitioners.resolve_practice_places: practitioners_sql.ORGANISATIONS,
}

# Synthetic field values that exercise the boundary conditions of the query rules.
EDGE_CASE_VALUES = {
    "license": [f"M{number}B" for number in range(150)] + ["(M1.)", "\\E"],
    "name": ["ANA", "ana", "ÁNA", "ANNA B", "A", "", "AN\U0001f600", "BANANA"],
    "qualifications": [
        "MD 1999 (A (B) 2000 (C)) | | MD",
        "MD 99 (X) | MD 2001 ()",
        " | ",
        None,
    ],
    "practising_certificate_start_date": [
        "01/01/2026",
        "01/01/2030",
        "31/02/2020",
        "1/1/2020",
        "10/10/1582",
        None,
    ],
    "practising_certificate_end_date": [
        "05/07/2026",
        "06/07/2026",
        "05/04/2026",
        "01/01/2031",
        "01/01/0000",
        "-",
    ],
    SPECIALTY_FIELD: [
        "A (01/02/2010) | B (31/02/2020)",
        "A | A (29/02/2024)",
        "(01/01/0001)",
        "ALL (1/2/2010)",
        None,
    ],
    PLACE_FIELD: [f"Ward | Clinic {number}" for number in range(200)]
    + [None] * 100
    + ["north clinic"],
    ADDRESS_FIELD: [
        "ab",
        "AAA",
        "aaaa",
        "1 Long Example Road SINGAPORE 0123456",
        "2 Long Example Road Singapore 012345",
        None,
    ],
    "fax": ["0000-0001", "00000001", "0000001", None, None, None, None],
    "practice_postal_code": ["012345", " 012345", "019999", "12345", None],
    "raw_text_snapshot": [
        "x, A B (M1B) C (M2B)",
        "(M3B) ab (M3B)",
        "a(M4B) ZZ (M4B)",
        "D ((M1.)) EF(\\E)",
        None,
    ],
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables consisting mostly of nulls, ties, duplicates and hot keys."""
    folder = tmp_path_factory.mktemp("awkward")
    rng = random.Random(0)
    records = samples.random_records(600)
    for record in records[::2]:
        record |= {
            name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()
        }
        record["primary_place_of_practice"] = ""
    sightings = samples.random_index_records(400)
    worklist = [
        {
            "row_index": index,
            "registration_no": f"M{rng.randrange(60):05d}A " * (index % 3 > 0),
        }
        | {
            "doctor_name": row["name"],
            "search_letter": row["query_letter"],
            "council": rng.choice([None, " ", "xdb"]),
        }
        for index, row in enumerate(sightings[:90])
    ]
    done_keys = [
        {"record_key": f"LIC::M{rng.randrange(20):05d}A", "outcome": outcome}
        for outcome in ["success", "failed", "failed", None] * 5
    ]
    page_log = [
        {
            "log_id": log_id,
            "run_id": rng.randrange(3),
            "run_month": rng.choice(["2026-01", ""]),
            "query_letter": rng.choice("ABC"),
        }
        | {
            "page": rng.randint(-1, 30),
            "expected_total_pages": rng.randint(-1, 24),
            "visited_at": at(rng.randrange(3)),
        }
        | {
            "indexed_count": 3,
            "retry_count": rng.randrange(2),
            "status": rng.choice(["ok", "ok", "OK", "weak", "failed"]),
        }
        for log_id in range(250)
    ]
    stored_snapshot = [
        {"run_month": "2026-01", "license": license_id, "first_seen": first_seen}
        for license_id, first_seen in [("M0X", None), ("", at(9)), ("Z", None)]
    ]
    tables = {
        "index_az": sightings,
        "index_a": samples.random_index_records(30, seed=1),
        "stored_snapshot": stored_snapshot,
        "detail_records": records,
        "detail_captures": samples.random_detail_captures(300),
        "detail_worklist": worklist,
        "done_keys": done_keys,
        "page_log": page_log,
    }
    for name, rows in tables.items():
        save(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    return run_params_concurrently(
        request, "query", lambda query: rows_of(query(spark, data_dir))
    )


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    session = spark.newSession()
    for name, value in CLUSTER_SETTINGS.items():
        session.conf.set(name, value)
    return run_params_concurrently(
        request, "query", lambda query: rows_of(query(session, awkward_dir))
    )


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql(sample_results, data_dir, query):
    assert_same_rows(
        sample_results[query].result(), run_sql(data_dir, STATEMENTS[query])
    )


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql_on_edge_cases(awkward_results, awkward_dir, query):
    assert_same_rows(
        awkward_results[query].result(), run_sql(awkward_dir, STATEMENTS[query])
    )
