"""DuckDB SQL equivalent of the only ``profiles`` plan that requires no HTML parsing."""

ERROR_FLAGS = """
SELECT DISTINCT capture_id, record_key,
       CASE WHEN contains(lower(html), 'the system encountered an error processing your request')
              OR contains(lower(html), 'please email us at registry_helpdesk') THEN 'Y' ELSE 'N' END AS page_error_flag,
       page_error_flag = 'Y' AND http_status IS NOT DISTINCT FROM 200 AS silent_error
FROM detail_captures
"""
