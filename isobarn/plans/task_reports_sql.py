"""DuckDB SQL equivalents of the jobs in `task_reports`."""

from isobarn.plans.common_sql import to_pacific_date, seconds_between, to_utc

RECENT_TASK_RUNS = """
SELECT task_name, (row_number() OVER (PARTITION BY task_name ORDER BY scheduled_ts DESC, run_id DESC))::INT AS run_rank,
    run_id, feed_name, scheduled_ts, completed_ts, run_state, error_message
FROM task_runs WHERE scheduled_ts BETWEEN TIMESTAMP '2024-04-03 07:30:00' AND TIMESTAMP '2024-04-03 08:30:00'
QUALIFY run_rank <= 10
"""

TASK_FAILURES_BY_STEP = """
SELECT task_name,
    CASE WHEN error_message LIKE '%: %' THEN split_part(error_message, ': ', 1) ELSE 'unlabelled' END AS step,
    count(*) AS failed_runs, count(DISTINCT feed_name) AS feeds, min(scheduled_ts) AS first_failure,
    max(scheduled_ts) AS last_failure, last(error_message ORDER BY scheduled_ts, run_id) AS last_message
FROM task_runs WHERE run_state = 'FAILED' GROUP BY task_name, step
"""

TASK_OUTAGES = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (run_state = 'SUCCEEDED') OVER (PARTITION BY feed_name, task_name
        ORDER BY scheduled_ts, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_successes
    FROM task_runs WHERE run_state IN ('FAILED', 'SUCCEEDED')
)
SELECT first(run_id ORDER BY scheduled_ts, run_id) AS first_run_id, feed_name, task_name, min(scheduled_ts) AS began_ts,
    count(*) FILTER (run_state = 'FAILED') AS failed_runs,
    max(scheduled_ts) FILTER (run_state = 'SUCCEEDED') AS recovered_ts,
    {seconds_between("began_ts", "recovered_ts")} AS outage_seconds
FROM numbered GROUP BY feed_name, task_name, earlier_successes HAVING failed_runs > 0
"""

_DUE_TS = to_utc(
    "(due_date + if(task_name = 'flat_load', TIME '01:00', TIME '01:20'))",
    "'America/Los_Angeles'",
)

MISSED_TASK_RUNS = f"""
WITH dated AS (
    SELECT *, {to_pacific_date("scheduled_ts")} AS due_date FROM task_runs WHERE task_name IN ('flat_load', 'history_load')
), calendar AS (
    SELECT feed_name, task_name, unnest(generate_series(min(due_date), max(due_date), INTERVAL 1 DAY))::DATE AS due_date
    FROM dated GROUP BY feed_name, task_name
)
SELECT feed_name, task_name, due_date, due_ts, count(run_id) AS other_runs
FROM (SELECT *, {_DUE_TS} AS due_ts FROM calendar) LEFT JOIN dated USING (feed_name, task_name, due_date)
GROUP BY ALL HAVING count(*) FILTER (scheduled_ts = due_ts) = 0
"""

TASK_HANDOVER_MARGINS = f"""
WITH on_time AS (
    FROM (SELECT *, {to_pacific_date("scheduled_ts")} AS due_date FROM task_runs) WHERE scheduled_ts = {_DUE_TS}
), handovers AS (
    SELECT due_date, {seconds_between("max(f.completed_ts)", "min(h.started_ts)")} AS margin
    FROM on_time f JOIN on_time h USING (feed_name, due_date)
    WHERE f.task_name = 'flat_load' AND h.task_name = 'history_load' AND h.started_ts IS NOT NULL
    GROUP BY feed_name, due_date
)
SELECT due_date AS run_date, count(*) AS handovers, count(*) - count(*) FILTER (margin >= 0) AS overtaken,
    min(margin) AS least_margin_seconds, avg(margin) AS mean_margin_seconds
FROM handovers GROUP BY due_date
"""
