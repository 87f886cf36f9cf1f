"""DuckDB SQL expressions and subqueries shared by multiple queries."""

from rollbook.operators.history import CONTENT_COLUMNS
from rollbook.schemas import DETAIL_RECORDS, TEXT

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
TRAILING_DATE_PATTERN = r"\(([0-9]{2}/[0-9]{2}/[0-9]{4})\)$"


def clean_text(expr: str) -> str:
    return f"trim(regexp_replace(coalesce({expr}, ''), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def strip(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def strip_trailing_date(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{TRAILING_DATE_PATTERN}', ''), ' ')"


def to_date(expr: str) -> str:
    is_date = f"regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND {expr} NOT LIKE '%0000'"
    return f"CASE WHEN {is_date} THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"


def fill_nulls_with_empty(*columns: str) -> str:
    return ", ".join(f"coalesce({column}, '') AS {column}" for column in columns)


AZ_INDEX_RECORDS = f"(SELECT * REPLACE ({fill_nulls_with_empty('license', 'name', 'detail_url', 'query_letter')}) FROM index_az)"

COMBINED_FEEDS = f"""(
    SELECT * REPLACE ({fill_nulls_with_empty("license", "name", "detail_url", "query_letter")})
    FROM (SELECT *, 'index_a' AS source, 0 AS source_rank FROM index_a
          UNION ALL BY NAME SELECT *, 'index_az' AS source, 1 AS source_rank FROM index_az)
)"""

LICENSED_INDEX_RECORDS = f"(SELECT * FROM (SELECT * REPLACE ({clean_text('license')} AS license) FROM index_az) WHERE license <> '')"

_CLEANED_DETAIL_COLUMNS = ", ".join(
    f"{clean_text(column.name)} AS {column.name}"
    for column in DETAIL_RECORDS
    if column.dataType == TEXT
)
CLEAN_RECORDS = f"(SELECT * REPLACE ({_CLEANED_DETAIL_COLUMNS}) FROM detail_records)"
VALID_RECORDS = (
    f"(SELECT * FROM {CLEAN_RECORDS} WHERE license <> '' AND page_error_flag <> 'Y')"
)
LATEST_RECORDS = f"""(
    SELECT * FROM {VALID_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY license ORDER BY fetched_at DESC, record_id DESC) = 1
)"""
FETCH_HISTORY = f"""(
    SELECT *, lag(content) OVER w AS previous, lag(record_id) OVER w AS previous_id
    FROM (SELECT *, [{", ".join(CONTENT_COLUMNS)}] AS content FROM {VALID_RECORDS})
    WINDOW w AS (PARTITION BY license ORDER BY fetched_at, record_id)
)"""
