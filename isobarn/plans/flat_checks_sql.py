"""DuckDB reference queries for the jobs in `flat_checks`."""

from isobarn.plans.common_sql import (
    INVALID_NUMBER_COUNT,
    IS_ACTIVE,
    IS_COMPLETE,
    IS_UNCONVERTIBLE,
    NEW_FLAT_ROWS,
    TYPED_COLUMNS,
    PENDING_FLAT_ROWS,
    parse_decimal,
    to_pacific_date,
    schedule_pending_rows,
    parse_timestamp,
)
from isobarn.schemas import EXTRACTED_COLUMNS, NUMBER_COLUMNS

_EXTRACTED_VALUES = f"""(
    FROM {NEW_FLAT_ROWS} UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ({", ".join(EXTRACTED_COLUMNS)}))
)"""

TYPED_FORECAST_BATCH = f"""
SELECT {TYPED_COLUMNS}, filename AS dw_source_create_nm, bad_values
FROM (SELECT *, {INVALID_NUMBER_COUNT} AS bad_values FROM {PENDING_FLAT_ROWS}) flat
WHERE {IS_COMPLETE} AND {parse_timestamp("flat.time")} IS NOT NULL
"""

REJECTED_FLAT_ROWS = f"""
SELECT origin, filename, dw_createts, country, region, local_time, time,
    rtrim(if(country IS NULL, 'country,', '') || if(region IS NULL, 'region,', '')
        || if(local_time IS NULL, 'local_time,', '') || if(time IS NULL, 'time', ''), ',') AS missing_columns
FROM (SELECT 'new' AS origin, * FROM {NEW_FLAT_ROWS} UNION ALL SELECT 'parked', * FROM flat_parked)
WHERE NOT {IS_COMPLETE}
"""

CONVERSION_FAILURE_REPORT = f"""
SELECT column_name, raw_value, count(*) AS failed_rows, count(DISTINCT filename) AS files,
    min(filename) AS first_file, min(dw_createts) AS first_seen
FROM (FROM {PENDING_FLAT_ROWS} WHERE {IS_COMPLETE})
    UNPIVOT (raw_value FOR column_name IN (time, {", ".join(NUMBER_COLUMNS)}))
WHERE CASE WHEN column_name = 'time' THEN {parse_timestamp("raw_value")} IS NULL ELSE {parse_decimal("raw_value")} IS NULL END
GROUP BY column_name, raw_value
"""

FLAT_NULL_PROFILE = f"""
SELECT dw_createts::DATE AS load_date, column_name, count(*) AS total_rows,
    count(*) FILTER (raw_value IS NULL) AS null_rows,
    count(*) FILTER (regexp_full_match(raw_value, ' *')) AS blank_rows,
    column_name IN ('country', 'region', 'local_time', 'time') AS is_required
FROM {_EXTRACTED_VALUES} GROUP BY load_date, column_name
"""

EXACT_FLAT_CARDINALITY = f"""
SELECT dw_createts::DATE AS load_date, column_name, count(raw_value) AS filled_rows,
    count(DISTINCT raw_value) AS distinct_values
FROM {_EXTRACTED_VALUES} GROUP BY load_date, column_name
"""

MERGE_IMPACT_PREVIEW = f"""
WITH batch AS (SELECT country, region, {parse_timestamp("time")} AS moment FROM {PENDING_FLAT_ROWS} WHERE {IS_COMPLETE}
), active AS (
    SELECT country, region, time,
        EXISTS (FROM batch b WHERE b.country = h.country AND b.region = h.region AND b.moment = h.time) AS covered
    FROM forecast_history h WHERE {IS_ACTIVE}
)
SELECT country, region, coalesce(b.n, 0) AS batch_rows, coalesce(a.n, 0) AS active_rows,
    CASE WHEN a.n IS NULL THEN 'new' WHEN b.n IS NULL THEN 'untouched' ELSE 'replaced' END AS effect,
    if(effect = 'replaced', lost, 0) AS hours_lost
FROM (SELECT country, region, count(*) AS n FROM batch GROUP BY ALL) b
FULL JOIN (SELECT country, region, count(*) AS n, count(DISTINCT time) FILTER (NOT covered) AS lost
    FROM active GROUP BY ALL) a USING (country, region)
"""

RERUN_QUEUE_LEDGER = f"""
WITH RECURSIVE taken AS (
    SELECT row_number() OVER (ORDER BY run_ts) AS run_no, run_ts, count(*) FILTER (is_new) AS new_rows,
        count(*) AS work_rows, count(*) FILTER (NOT {IS_COMPLETE}) AS invalid_rows,
        count(*) FILTER ({IS_COMPLETE} AND {IS_UNCONVERTIBLE}) AS bad_rows
    FROM {schedule_pending_rows()} GROUP BY run_ts
), replayed AS (
    FROM taken WHERE run_no = 1
    UNION ALL
    SELECT t.run_no, t.run_ts, t.new_rows, t.work_rows + if(p.bad_rows > 0, p.work_rows, 0),
        t.invalid_rows + if(p.bad_rows > 0, p.invalid_rows, 0), t.bad_rows + p.bad_rows
    FROM replayed p JOIN taken t ON t.run_no = p.run_no + 1
)
SELECT {to_pacific_date("run_ts")} AS run_date, new_rows, work_rows - new_rows AS parked_in, invalid_rows, bad_rows,
    if(bad_rows = 0, work_rows - invalid_rows, 0) AS loaded_rows, if(bad_rows = 0, 0, work_rows) AS parked_out,
    if(bad_rows = 0, 'SUCCEEDED', 'FAILED') AS run_state
FROM replayed
"""
