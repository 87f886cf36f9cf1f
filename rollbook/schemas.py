"""Input table schemas and column lists shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rollbook.site import PROFILE_LABELS

TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
RATIO = DoubleType()


def schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LABELLED_FIELDS = tuple(dict.fromkeys(PROFILE_LABELS.values()))
SPECIALTY_FIELD = "specialty_entry_date_register_of_specialists"
PLACE_FIELD = "department_name_of_practice_place"
ADDRESS_FIELD = "address_of_place_of_practice"

INDEX_COLUMNS = ("run_month", "license", "name", "detail_url", "query_letter")

INDEX_A = schema(
    seq=LONG, run_month=TEXT, license=TEXT, name=TEXT, detail_url=TEXT, seen_at=TIME
)
INDEX_AZ = schema(
    seq=LONG,
    run_month=TEXT,
    license=TEXT,
    name=TEXT,
    detail_url=TEXT,
    query_letter=TEXT,
    seen_at=TIME,
)
SNAPSHOT = schema(
    run_month=TEXT,
    license=TEXT,
    name=TEXT,
    detail_url=TEXT,
    first_seen=TIME,
    last_seen=TIME,
)
ROUTES = schema(
    run_month=TEXT,
    license=TEXT,
    name=TEXT,
    detail_url=TEXT,
    query_letter=TEXT,
    first_seen=TIME,
    last_seen=TIME,
)
FEED_FILES = schema(file_id=LONG, file_name=TEXT, received_at=TIME, content=TEXT)
CRAWL_RUNS = schema(
    run_id=LONG,
    run_month=TEXT,
    crawl_mode=TEXT,
    started_at=TIME,
    state_json=TEXT,
    note=TEXT,
)
PAGE_LOG = schema(
    log_id=LONG,
    run_id=LONG,
    run_month=TEXT,
    query_letter=TEXT,
    page=INT,
    expected_total_pages=INT,
    indexed_count=INT,
    retry_count=INT,
    status=TEXT,
    visited_at=TIME,
)
LISTING_CAPTURES = schema(
    capture_id=LONG,
    run_id=LONG,
    crawl_mode=TEXT,
    run_month=TEXT,
    query_letter=TEXT,
    page=INT,
    attempt=INT,
    captured_at=TIME,
    http_status=INT,
    error=TEXT,
    html=TEXT,
)
DETAIL_WORKLIST = schema(
    row_index=LONG,
    run_month=TEXT,
    license_no=TEXT,
    registration_no=TEXT,
    doctor_name=TEXT,
    search_letter=TEXT,
    council=TEXT,
)
DONE_KEYS = schema(record_key=TEXT, outcome=TEXT, done_at=TIME)
DETAIL_CAPTURES = schema(
    capture_id=LONG,
    record_key=TEXT,
    run_month=TEXT,
    attempt=INT,
    captured_at=TIME,
    http_status=INT,
    error=TEXT,
    final_url=TEXT,
    html=TEXT,
)
DETAIL_RECORDS = schema(
    record_id=LONG,
    run_month=TEXT,
    fetched_at=TIME,
    license=TEXT,
    name=TEXT,
    **dict.fromkeys(LABELLED_FIELDS, TEXT),
    practice_postal_code=TEXT,
    raw_text_snapshot=TEXT,
    final_detail_url=TEXT,
    page_error_flag=TEXT,
)
REVIEW_PAIRS = schema(
    pair_id=LONG, left_id=LONG, right_id=LONG, same_person=FLAG, is_holdout=FLAG
)
PAGES = schema(page_id=LONG, url=TEXT, html=TEXT)

# A listing capture with the raw HTML replaced by its parsed fields.
ATTEMPTS = schema(
    run_id=LONG,
    crawl_mode=TEXT,
    run_month=TEXT,
    query_letter=TEXT,
    page=INT,
    capture_id=LONG,
    attempt=INT,
    captured_at=TIME,
    http_status=INT,
    is_usable=FLAG,
    total_pages=INT,
    detail_links=INT,
    records=ArrayType(schema(name=TEXT, license=TEXT, detail_url=TEXT)),
)

TABLES = {
    "index_a": INDEX_A,
    "index_az": INDEX_AZ,
    "stored_snapshot": SNAPSHOT,
    "feed_files": FEED_FILES,
    "crawl_runs": CRAWL_RUNS,
    "page_log": PAGE_LOG,
    "listing_captures": LISTING_CAPTURES,
    "detail_worklist": DETAIL_WORKLIST,
    "done_keys": DONE_KEYS,
    "detail_captures": DETAIL_CAPTURES,
    "detail_records": DETAIL_RECORDS,
    "review_pairs": REVIEW_PAIRS,
    "pages": PAGES,
}
