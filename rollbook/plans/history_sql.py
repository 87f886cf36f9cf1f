"""DuckDB reference queries for the ``history`` plans."""

from rollbook.operators.history import CONTENT_COLUMNS
from rollbook.plans.shared_sql import (
    FETCH_HISTORY,
    LICENSED_INDEX_RECORDS,
    VALID_RECORDS,
    clean_text,
)
from rollbook.schemas import LABELLED_FIELDS

_MONTHS = "(SELECT run_month, row_number() OVER (ORDER BY run_month) AS month_no FROM index_az GROUP BY run_month)"

CURRENT_PROFILES = f"""
SELECT license, final_detail_url AS detail_url, {", ".join(f"{source} AS {name}" for source, name in CONTENT_COLUMNS.items())},
       '' AS map_url, sha256(array_to_string(content, chr(10))) AS profile_hash,
       min(fetched_at) OVER own AS first_seen, fetched_at AS last_seen,
       max(fetched_at) FILTER (content IS DISTINCT FROM previous) OVER own AS last_changed
FROM {FETCH_HISTORY} WINDOW own AS (PARTITION BY license)
QUALIFY row_number() OVER (own ORDER BY fetched_at DESC, record_id DESC) = 1
"""

PROFILE_VERSIONS = f"""
SELECT license, version_no, first(record_id ORDER BY fetched_at, record_id) AS record_id, name,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER (PARTITION BY license ORDER BY version_no) AS valid_to,
       count(*) AS n_fetches
FROM (SELECT *, count(*) FILTER (content IS DISTINCT FROM previous)
                    OVER (PARTITION BY license ORDER BY fetched_at, record_id)::INT AS version_no
      FROM {FETCH_HISTORY})
GROUP BY license, version_no, name
"""

MONTHLY_RUN_STATS = f"""
WITH listed AS (SELECT *, min(run_month) OVER (PARTITION BY license) AS first_month FROM {LICENSED_INDEX_RECORDS}),
     updates AS (SELECT * FROM {FETCH_HISTORY} WHERE content <> previous)
SELECT run_month, min(seen_at) AS started_at, max(seen_at) AS finished_at,
       (SELECT count(DISTINCT license) FROM listed WHERE listed.run_month = index_az.run_month) AS total_indexed,
       (SELECT count(DISTINCT license) FROM listed WHERE first_month = index_az.run_month) AS new_licenses,
       (SELECT count(DISTINCT license) FROM updates WHERE updates.run_month = index_az.run_month) AS updated_profiles
FROM index_az GROUP BY run_month
"""

FIELD_CHANGES = f"""
SELECT record_id, field_name, license, fetched_at AS changed_at,
       lag(new_value) OVER (PARTITION BY license, field_name ORDER BY fetched_at, record_id) AS old_value, new_value
FROM {VALID_RECORDS} UNPIVOT (new_value FOR field_name IN (name, {", ".join(LABELLED_FIELDS)}))
QUALIFY old_value <> new_value
"""

MONTHLY_REGISTER = f"""
SELECT listed.*, record_id, fetched_at, primary_place_of_practice, (as_of::DATE - fetched_at::DATE)::INT AS age_days
FROM (SELECT run_month, license, max(seen_at) AS as_of FROM {LICENSED_INDEX_RECORDS} GROUP BY ALL) AS listed
LEFT JOIN {VALID_RECORDS} AS fetches ON fetches.license = listed.license AND fetched_at <= as_of
QUALIFY row_number() OVER (PARTITION BY listed.run_month, listed.license ORDER BY fetched_at DESC, record_id DESC) = 1
"""

MONTHLY_CHANGES = f"""
WITH months AS {_MONTHS}, present AS (
    SELECT month_no, license, coalesce(last(tidy ORDER BY seen_at, seq) FILTER (tidy <> ''), '') AS name
    FROM (SELECT *, {clean_text("name")} AS tidy FROM {LICENSED_INDEX_RECORDS}) JOIN months USING (run_month) GROUP BY ALL
)
SELECT run_month, license,
       CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed'
            WHEN old_name NOT IN ('', new_name) AND new_name <> '' THEN 'renamed' END AS change_type, old_name, new_name
FROM (SELECT month_no + 1 AS month_no, license, name AS old_name FROM present)
FULL JOIN (SELECT month_no, license, name AS new_name FROM present) USING (month_no, license)
JOIN months USING (month_no)
WHERE month_no > 1 AND change_type IS NOT NULL
"""

PRESENCE_SPANS = f"""
SELECT license, row_number() OVER (PARTITION BY license ORDER BY stretch)::INT AS span_no,
       min(run_month) AS first_month, max(run_month) AS last_month, count(*)::INT AS n_months,
       max(run_month) = (SELECT max(run_month) FROM index_az) AS is_current
FROM (SELECT *, month_no - row_number() OVER (PARTITION BY license ORDER BY month_no) AS stretch
      FROM (SELECT DISTINCT license, run_month FROM {LICENSED_INDEX_RECORDS}) JOIN {_MONTHS} USING (run_month))
GROUP BY license, stretch
"""
