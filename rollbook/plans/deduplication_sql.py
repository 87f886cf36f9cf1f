"""DuckDB SQL reference implementations of the ``deduplication`` queries."""

from rollbook.plans.shared_sql import COMBINED_FEEDS, AZ_INDEX_RECORDS, clean_text

ALL_INDEX_RECORDS = f"SELECT * FROM {COMBINED_FEEDS}"

REGISTRY = f"""
SELECT run_month, license, name, detail_url, query_letter, source, seq FROM {COMBINED_FEEDS}
QUALIFY row_number() OVER (PARTITION BY license ORDER BY source_rank, seq) = 1
"""

UNIQUE_LICENSES = """
SELECT * FROM (SELECT seq, nullif(COLUMNS(* EXCLUDE (seq, seen_at)), '') FROM index_az)
QUALIFY row_number() OVER (PARTITION BY license ORDER BY seq) = 1
"""

DUPLICATE_REVIEW = f"""
SELECT *, row_number() OVER (ORDER BY license, seq) - 1 AS review_no
FROM (SELECT * EXCLUDE (seen_at), count(*) OVER (PARTITION BY license) AS group_size FROM {AZ_INDEX_RECORDS})
WHERE group_size > 1
"""

DUPLICATES_WITHIN_SEARCH = f"""
SELECT *, count(*) OVER (PARTITION BY run_month, query_letter, license) AS group_size FROM {AZ_INDEX_RECORDS}
QUALIFY group_size > 1
"""

DUPLICATE_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, coalesce(sum(n), 0)::BIGINT AS total_rows, count(*) AS unique_licenses,
           count(*) FILTER (n > 1) AS duplicate_groups, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS duplicate_rows
    FROM (SELECT count(*) AS n FROM {COMBINED_FEEDS} WHERE '{feed}' IN (source, 'combined') GROUP BY license)
    """ for feed in ("index_a", "index_az", "combined"))

STAGE_COUNTS = f"""
WITH sightings AS {COMBINED_FEEDS}
SELECT 1 AS stage_no, 'Raw Index' AS stage, count(*) AS n_rows FROM sightings
UNION ALL SELECT 2, 'After Dedup', count(DISTINCT license) FROM sightings
UNION ALL SELECT 3, 'Final Output', count(DISTINCT license) FROM sightings
          WHERE license <> '' AND license IN (SELECT license FROM detail_records)
"""

GOLDEN_RECORDS = f"""
WITH sightings AS (
    SELECT upper({clean_text("license")}) AS license, {clean_text("name")} AS name, {clean_text("detail_url")} AS url, seen_at
    FROM {COMBINED_FEEDS}
), names AS (
    SELECT license, name AS best FROM sightings WHERE name <> '' GROUP BY license, name
    QUALIFY row_number() OVER (PARTITION BY license ORDER BY count(*) DESC, max(seen_at) DESC, name) = 1
), links AS (
    SELECT license, url AS best FROM sightings WHERE url LIKE 'http%' AND contains(url, license) GROUP BY license, url
    QUALIFY row_number() OVER (PARTITION BY license ORDER BY count(*) DESC, max(seen_at) DESC, url) = 1
)
SELECT license, coalesce(names.best, '') AS name, coalesce(links.best, '') AS detail_url, count(*) AS n_sightings,
       count(DISTINCT nullif(sightings.name, '')) AS n_names, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM sightings LEFT JOIN names USING (license) LEFT JOIN links USING (license)
WHERE license <> '' GROUP BY ALL
"""
