"""DuckDB reference queries for the export round trips in ``files``."""

from rollbook.plans.shared_sql import (
    COMBINED_FEEDS,
    AZ_INDEX_RECORDS,
    fill_nulls_with_empty,
)
from rollbook.schemas import DETAIL_RECORDS, TEXT

EXPORTED_DETAILS = f"""
SELECT * REPLACE ({fill_nulls_with_empty(*(field.name for field in DETAIL_RECORDS if field.dataType == TEXT))})
FROM detail_records
"""

INDEX_LOG = f"SELECT * EXCLUDE (seen_at) FROM {AZ_INDEX_RECORDS}"

MERGED_BATCHES = f"SELECT detail_url, license, name, query_letter, run_month, seen_at, seq, source FROM {COMBINED_FEEDS}"

DETAILS_LOG = f"""
SELECT record_id, run_month, fetched_at, {fill_nulls_with_empty("license", "name", "practice_postal_code", "raw_text_snapshot")},
       {len(DETAIL_RECORDS)} AS n_fields
FROM detail_records
"""
