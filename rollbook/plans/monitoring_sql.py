"""DuckDB reference queries for the ``monitoring`` plans that have exact results."""

from rollbook.plans.shared_sql import (
    LICENSED_INDEX_RECORDS,
    AZ_INDEX_RECORDS,
    clean_text,
)

_LATEST_PAGE_VISITS = """(
    SELECT * FROM page_log
    QUALIFY row_number() OVER (PARTITION BY run_id, query_letter, page ORDER BY visited_at DESC, log_id DESC) = 1
)"""

QUALITY_ROLLUP = f"""
SELECT CASE grouping(run_month, query_letter) WHEN 0 THEN 'letter' WHEN 1 THEN 'month' ELSE 'total' END AS grain,
       coalesce(run_month, 'ALL') AS run_month, coalesce(query_letter, 'ALL') AS query_letter, count(*) AS n_pages,
       count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'weak') AS n_weak,
       count(*) FILTER (status = 'failed') AS n_failed, sum(indexed_count)::BIGINT AS n_items,
       sum(retry_count)::BIGINT AS n_retries, count(*) FILTER (status = 'ok' AND retry_count > 0) AS n_rescued,
       n_ok / n_pages AS ok_share
FROM {_LATEST_PAGE_VISITS} GROUP BY ROLLUP (run_month, query_letter) HAVING n_pages > 0
"""

WEAK_PAGE_RANGES = f"""
WITH expected AS (
    SELECT run_id, query_letter, unnest(generate_series(1, max(expected_total_pages)))::INT AS page
    FROM page_log GROUP BY run_id, query_letter
), bad AS (
    SELECT *, page - row_number() OVER (PARTITION BY run_id, query_letter ORDER BY page) AS stretch
    FROM expected LEFT JOIN {_LATEST_PAGE_VISITS} USING (run_id, query_letter, page) WHERE status IS DISTINCT FROM 'ok'
)
SELECT run_id, query_letter, min(page) AS first_page, max(page) AS last_page,
       (count(*) FILTER (status <> 'failed'))::INT AS n_weak, (count(*) FILTER (status = 'failed'))::INT AS n_failed,
       (count(*) FILTER (status IS NULL))::INT AS n_missing
FROM bad GROUP BY run_id, query_letter, stretch
"""

RECONCILIATION = f"""
SELECT run_month, query_letter, coalesce(items, 0)::BIGINT AS logged_items, coalesce(n, 0) AS raw_rows,
       raw_rows - logged_items AS difference,
       CASE sign(difference) WHEN 0 THEN 'balanced' WHEN 1 THEN 'surplus' ELSE 'shortfall' END AS verdict
FROM (SELECT run_month, query_letter, sum(indexed_count) AS items FROM page_log GROUP BY ALL)
FULL JOIN (SELECT run_month, query_letter, count(*) AS n FROM {AZ_INDEX_RECORDS} GROUP BY ALL) USING (run_month, query_letter)
"""

LICENSES_BY_LETTER = f"""
SELECT DISTINCT license, upper({clean_text("query_letter")}) AS letter FROM {LICENSED_INDEX_RECORDS} WHERE regexp_full_match(letter, '[A-Z]')
"""

LETTER_OVERLAP = f"""
WITH found AS (SELECT *, count(*) OVER (PARTITION BY letter) AS n FROM ({LICENSES_BY_LETTER}))
SELECT a.letter AS letter_a, b.letter AS letter_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       n_shared / (n_a + n_b - n_shared) AS jaccard
FROM found AS a JOIN found AS b ON a.license = b.license AND a.letter < b.letter GROUP BY 1, 2, 3, 4
"""

FREQUENT_VALUES = f"""
SELECT * FROM (
    SELECT field_name, value, count(*) AS approx_rows, (SELECT count(*) FROM index_az) AS total_rows
    FROM {AZ_INDEX_RECORDS} UNPIVOT (value FOR field_name IN (license, name, detail_url)) GROUP BY field_name, value
) WHERE approx_rows * 100 >= total_rows
"""
