"""DuckDB reference queries for the ``indexing`` plans that do not require HTML parsing."""

from rollbook.plans.shared_sql import AZ_INDEX_RECORDS

MERGED_ROUTES = f"""
SELECT run_month, license, last(name ORDER BY seen_at, seq) AS name, detail_url, query_letter,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM {AZ_INDEX_RECORDS} GROUP BY ALL
"""

MERGED_SNAPSHOT = f"""
WITH written AS (
    SELECT run_month, license, last(name ORDER BY seen_at, seq) AS name,
           last(detail_url ORDER BY seen_at, seq) AS detail_url, min(seen_at) AS first_seen, max(seen_at) AS last_seen
    FROM {AZ_INDEX_RECORDS} GROUP BY ALL
)
SELECT written.* REPLACE (coalesce(old.first_seen, written.first_seen) AS first_seen)
FROM written LEFT JOIN stored_snapshot AS old USING (run_month, license)
UNION ALL SELECT * FROM stored_snapshot ANTI JOIN written USING (run_month, license)
"""
