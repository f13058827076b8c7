"""DuckDB SQL equivalent of the job in `scheduled`."""

from isobarn.plans.common_sql import (
    IS_ACTIVE,
    IS_COMPLETE,
    IS_UNCONVERTIBLE,
    NEW_DOCUMENTS,
    flatten_documents,
    to_utc,
)

_DUE_TS = to_utc("(created_ts::DATE + later + TIME '01:00')", "'America/Los_Angeles'")

RUN_SCHEDULED_TASKS = f"""
    WITH taken AS MATERIALIZED (
        SELECT filename, src_json,
            (SELECT min(created_ts::DATE + later) FROM (VALUES (0), (1)) t(later) WHERE {_DUE_TS} >= created_ts) AS day
        FROM {NEW_DOCUMENTS}
    ), work AS (
        SELECT filename, src_json, day AS created_ts FROM taken
        UNION ALL
        SELECT filename, src_json, (SELECT min(day) FROM taken) FROM landing_parked WHERE EXISTS (FROM taken)
    ), flattened AS MATERIALIZED (SELECT *, created_ts AS day FROM {flatten_documents("work")}
    ), waiting AS MATERIALIZED (
        FROM flattened UNION ALL BY NAME SELECT *, (SELECT min(day) FROM flattened) AS day FROM flat_parked
    ), blocked AS (
        SELECT coalesce(min(day), DATE '9999-12-31') AS since FROM waiting WHERE {IS_COMPLETE} AND {IS_UNCONVERTIBLE}
    ), loaded AS MATERIALIZED (SELECT country, region, day FROM waiting, blocked WHERE {IS_COMPLETE} AND day < since
    ), closings AS MATERIALIZED (
        SELECT (SELECT min(l.day) FROM loaded l
            WHERE l.country = r.country AND l.region = r.region AND l.day > r.day) AS day
        FROM (FROM loaded UNION ALL SELECT country, region, DATE '0001-01-01' FROM forecast_history WHERE {IS_ACTIVE}) r
    ), days AS (
        SELECT unnest(generate_series(min(day), max(day) + 1, INTERVAL 1 DAY))::DATE AS run_date FROM taken
    ), counted AS (
        SELECT run_date, 'flat_load' AS task_name, false AS is_blocked,
            (SELECT count(*) FROM taken WHERE day = run_date) AS new_rows,
            (SELECT count(*) FROM flattened WHERE day = run_date) AS added_rows, 0 AS closed_rows, 0 AS parked_rows
        FROM days
        UNION ALL
        SELECT run_date, 'history_load', run_date >= since,
            (SELECT count(*) FROM flattened WHERE day = run_date),
            (SELECT count(*) FROM loaded WHERE day = run_date),
            (SELECT count(*) FROM closings WHERE day = run_date),
            if(EXISTS (FROM flattened WHERE day <= run_date),
                (SELECT count(*) FROM waiting WHERE day BETWEEN since AND run_date), (SELECT count(*) FROM flat_parked))
        FROM days, blocked
    )
    SELECT run_date, task_name,
        CASE WHEN new_rows = 0 THEN 'Skipped' WHEN is_blocked THEN 'Failed' ELSE 'Done' END AS status,
        new_rows, added_rows, closed_rows, parked_rows, if(status = 'Failed', 'convert rows', NULL) AS failed_step
    FROM counted
"""
