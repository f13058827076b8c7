"""DuckDB SQL queries for the final results of the jobs in `monitors`."""

from isobarn.plans.common_sql import IS_COMPLETE, IS_UNCONVERTIBLE, NEW_FLAT_ROWS

STREAM_ACTIVE_FORECAST = f"""
SELECT country, region, max(dw_createts) AS latest_load, count(*) FILTER (newest) AS active_rows,
    count(DISTINCT filename) FILTER (newest) AS files, max(filename) FILTER (newest) AS last_file,
    count(*) FILTER (NOT newest) AS replaced_rows
FROM (SELECT *, dw_createts = max(dw_createts) OVER (PARTITION BY country, region) AS newest
    FROM {NEW_FLAT_ROWS} WHERE {IS_COMPLETE})
GROUP BY country, region
"""

STREAM_FILE_ARRIVALS = """
SELECT date_trunc('hour', sent_ts) AS window_start,
    count(DISTINCT notice_id) FILTER (event_name = 'created') AS created,
    count(DISTINCT notice_id) FILTER (event_name = 'removed') AS removed,
    count(DISTINCT filename) FILTER (event_name = 'created') AS files,
    count(*) - count(DISTINCT notice_id) AS redeliveries
FROM file_notices GROUP BY window_start
"""

STREAM_VALIDATION_COUNTS = f"""
SELECT dw_createts, CASE WHEN metadata_action != 'INSERT' THEN 'ignored' WHEN NOT {IS_COMPLETE} THEN 'incomplete'
    WHEN {IS_UNCONVERTIBLE} THEN 'unconvertible' ELSE 'loadable' END AS verdict, count(*) AS flat_rows
FROM forecast_flat GROUP BY dw_createts, verdict
"""
