"""DuckDB SQL reference implementations of the ``cleaning`` queries."""

from rollbook.plans.shared_sql import (
    CLEAN_RECORDS,
    AZ_INDEX_RECORDS,
    TRAILING_DATE_PATTERN,
    clean_text,
    strip,
    to_date,
    strip_trailing_date,
)
from rollbook.schemas import ADDRESS_FIELD, SPECIALTY_FIELD

CLEAN_TEXT = f"""
SELECT record_id, license, name, qualifications, {ADDRESS_FIELD}, tel, raw_text_snapshot FROM {CLEAN_RECORDS}
"""

LINEAGE = """
SELECT record_id, license, fetched_at, strftime(fetched_at, '%Y-%m') AS run_month, 'success' AS scrape_status,
       'https://registry.example/detail' AS detail_post_url
FROM detail_records
"""

VALUE_DATE_SPLITS = f"""
SELECT record_id, field_name, {strip_trailing_date("text")} AS value, regexp_extract(text, '{TRAILING_DATE_PATTERN}', 1) AS date_text,
       {to_date("date_text")} AS parsed_date
FROM {CLEAN_RECORDS}
UNPIVOT (text FOR field_name IN ({SPECIALTY_FIELD}, type_of_first_registration_date, type_of_current_registration_date))
"""

POSTAL_CODES = f"""
SELECT record_id, {ADDRESS_FIELD} AS practice_address_full,
       regexp_extract({ADDRESS_FIELD}, '(?i)Singapore ([0-9]{{6}})', 1) AS postal_code,
       postal_code = practice_postal_code AS matches_stored
FROM {CLEAN_RECORDS}
"""

RECOVERED_NAMES = rf"""
SELECT record_id,
       CASE WHEN is_shown THEN trim(regexp_extract(text, '(.+?)\s*' || regexp_escape(marker), 1), ', ')
            ELSE '' END AS free_name,
       CASE WHEN is_shown THEN trim(coalesce(
                nullif(regexp_extract(text, '([A-Z][A-Z\s.''-]+)\s*' || regexp_escape(marker), 1), ''),
                split_part(text, marker, 1)), ' ')
            ELSE '' END AS capitals_name
FROM (SELECT record_id, raw_text_snapshot AS text, '(' || license || ')' AS marker,
             license <> '' AND contains(text, marker) AS is_shown
      FROM {CLEAN_RECORDS})
"""

RESOLVED_URLS = f"""
SELECT seq, CASE WHEN detail_url LIKE '/%' THEN base || detail_url ELSE detail_url END AS absolute_url,
       CASE WHEN link LIKE '/%' THEN base || link
            WHEN link IN ('', '#') OR link LIKE 'javascript%'
                THEN coalesce(base || '/detail?regNo=' || nullif({clean_text("license")}, ''), '')
            ELSE link END AS repaired_url
FROM (SELECT *, {strip("detail_url")} AS link, 'https://registry.example' AS base FROM {AZ_INDEX_RECORDS})
"""

RECOVERED_LICENSES = rf"""
SELECT seq, coalesce(nullif(in_link, ''), in_name) AS found_license,
       CASE WHEN in_link <> '' THEN 'detail_url' WHEN in_name <> '' THEN 'name' ELSE '' END AS found_in,
       CASE WHEN found_license = '' THEN 'not_found' WHEN own = '' THEN 'recovered'
            WHEN own = found_license THEN 'agrees' ELSE 'conflicts' END AS verdict
FROM (SELECT seq, {clean_text("license")} AS own, regexp_extract(detail_url, 'M[0-9]+[A-Z]') AS in_link,
             regexp_extract(name, '\((M[0-9]+[A-Z])\)', 1) AS in_name
      FROM {AZ_INDEX_RECORDS})
"""

QUARANTINED_RECORDS = f"""
SELECT seq, license, concat_ws(',',
    CASE WHEN NOT regexp_full_match(run_month, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN 'bad_month' END,
    CASE WHEN NOT regexp_full_match(license, 'M[0-9]+[A-Z]') THEN 'bad_license' END,
    CASE WHEN {clean_text("name")} = '' THEN 'no_name' END,
    CASE WHEN NOT regexp_matches(detail_url, '^https?://') THEN 'bad_url' END,
    CASE WHEN NOT regexp_full_match(query_letter, '[A-Z]') THEN 'bad_letter' END) AS reasons
FROM {AZ_INDEX_RECORDS} WHERE reasons <> ''
"""
