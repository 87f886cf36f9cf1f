"""DuckDB reference queries for the ``details`` plans that do not require HTML parsing."""

from rollbook.plans.shared_sql import (
    CLEAN_RECORDS,
    LATEST_RECORDS,
    TRAILING_DATE_PATTERN,
    clean_text,
    to_date,
    strip_trailing_date,
)
from rollbook.schemas import SPECIALTY_FIELD

KEYED_WORKLIST = f"""
SELECT *, coalesce('LIC::' || nullif({clean_text("registration_no")}, ''), 'ROW::' || row_index) AS record_key
FROM detail_worklist
"""

LOOKUP_REQUESTS = f"""
SELECT row_index, record_key, coalesce(nullif({clean_text("council")}, ''), 'SMC') AS post_hpe,
       {clean_text("registration_no")} AS post_regNo,
       'eng' AS post_psearchParamVO_language, 'N' AS post_psearchParamVO_searchBy,
       lower(coalesce(nullif({clean_text("search_letter")}, ''), left({clean_text("doctor_name")}, 1)))
           AS post_psearchParamVO_name,
       '' AS post_psearchParamVO_pracPlaceName, 'all' AS post_psearchParamVO_rbtnRegister,
       '' AS post_g_recaptcha_response, '' AS post_psearchParamVO_regNo, 'all' AS post_selectType
FROM ({KEYED_WORKLIST})
"""

PENDING_RECORDS = f"""
SELECT record_key, row_index, {clean_text("registration_no")} AS license, {clean_text("doctor_name")} AS name
FROM ({KEYED_WORKLIST}) ANTI JOIN done_keys USING (record_key)
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY row_index) = 1
"""

REQUEST_OUTCOMES = """
WITH attempts AS (
    SELECT *, http_status IS NOT DISTINCT FROM 200 AS succeeded,
           row_number() OVER (PARTITION BY record_key ORDER BY captured_at, attempt, capture_id) AS turn,
           count(*) OVER (PARTITION BY record_key) AS n_captures
    FROM (SELECT DISTINCT * FROM detail_captures WHERE attempt BETWEEN 1 AND 5)
)
SELECT record_key, succeeded, capture_id, attempt,
       CASE WHEN succeeded THEN '' ELSE coalesce('HTTP ' || http_status, error, '') END AS error, n_captures
FROM attempts
QUALIFY turn = coalesce(min(turn) FILTER (succeeded) OVER (PARTITION BY record_key), n_captures)
"""

DEAD_LETTERS = f"""
SELECT row_index, license, name, error
FROM ({PENDING_RECORDS}) JOIN ({REQUEST_OUTCOMES}) USING (record_key) WHERE NOT succeeded
"""

RETRIED_KEYS = f"""
SELECT record_key,
       CASE succeeded WHEN true THEN 'recovered' WHEN false THEN 'failed' ELSE 'waiting' END AS retry_status,
       capture_id, error
FROM (SELECT record_key FROM done_keys WHERE outcome = 'failed'
      EXCEPT SELECT record_key FROM done_keys WHERE outcome = 'success')
LEFT JOIN ({REQUEST_OUTCOMES}) USING (record_key)
"""

PROGRESS = f"""
SELECT count(succeeded) AS processed_this_run,
       count(succeeded) + (SELECT count(DISTINCT record_key) FROM done_keys) AS total_processed,
       count(*) FILTER (succeeded)
           + (SELECT count(DISTINCT record_key) FROM done_keys WHERE outcome = 'success') AS total_success,
       count(*) FILTER (NOT succeeded) + (
           SELECT count(DISTINCT record_key) - count(DISTINCT record_key) FILTER (outcome = 'success') FROM done_keys
       ) AS total_failed,
       coalesce(max(row_index) FILTER (succeeded IS NOT NULL), -1) AS last_index,
       count(*) - count(succeeded) AS still_pending
FROM ({PENDING_RECORDS}) LEFT JOIN ({REQUEST_OUTCOMES}) USING (record_key)
"""

MAPPED_PROFILES = f"""
SELECT record_id, name AS Full_name, license AS Reg_number, {strip_trailing_date(SPECIALTY_FIELD)} AS Specialty,
       regexp_extract({SPECIALTY_FIELD}, '{TRAILING_DATE_PATTERN}', 1) AS Specialty_Entry_Date,
       {", ".join(f"'' AS Specialty_{slot}" for slot in range(2, 6))},
       entry_date_into_register_of_family_physicians AS Entry_date_family_physician_register,
       qualifications AS MedicalDegrees, practising_certificate_start_date AS Practicing_cert_start_date,
       practising_certificate_end_date AS Practicing_cert_end_date,
       department_name_of_practice_place AS ParentHCO_Name, address_of_place_of_practice AS ParentHCO_Address,
       {", ".join(f"'' AS ParentHCO_Name_{slot}, '' AS ParentHCO_Address_{slot}" for slot in range(2, 8))},
       primary_place_of_practice AS Primary_place_of_practice, practice_postal_code AS Postal_Code,
       tel AS Tel, email AS Email, fax AS Fax, type_of_first_registration_date AS Type_of_first_registration_date,
       type_of_current_registration_date AS Type_of_current_registration_date,
       type_of_register_medical_professional AS Type_of_register_medical_professional,
       raw_text_snapshot AS details, final_detail_url, page_error_flag
FROM {CLEAN_RECORDS}
"""

_CLEANED_INDEX_COLUMNS = ", ".join(
    f"{clean_text(name)} AS {name}"
    for name in ("run_month", "license", "name", "query_letter")
)

PLANNED_WORKLIST = f"""
WITH sightings AS (
    SELECT * FROM (SELECT seq, seen_at, {_CLEANED_INDEX_COLUMNS} FROM index_az) QUALIFY run_month = max(run_month) OVER ()
), licenses AS (
    SELECT license, arg_min(name, seq) AS name, arg_min(query_letter, seq) AS query_letter,
           list(DISTINCT name) FILTER (name <> '') AS names
    FROM sightings WHERE regexp_full_match(license, 'M[0-9]+[A-Z]') GROUP BY license
), profiles AS (
    SELECT license, name AS profile_name, fetched_at AS last_fetched,
           {to_date("practising_certificate_end_date")} AS end_date
    FROM {LATEST_RECORDS}
), graded AS (
    SELECT *, CASE WHEN last_fetched IS NULL THEN 1 WHEN NOT list_contains(names, profile_name) THEN 2
                   WHEN end_date >= last_fetched::DATE AND end_date < (SELECT max(seen_at)::DATE FROM sightings) THEN 3
                   ELSE 4 END AS urgency
    FROM licenses LEFT JOIN profiles USING (license)
)
SELECT row_number() OVER (ORDER BY urgency, last_fetched, license) - 1 AS row_index, license, name, query_letter,
       ['no_profile', 'name_differs', 'certificate_ended', 'routine'][urgency] AS reason, last_fetched
FROM graded
"""
