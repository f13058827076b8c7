"""DuckDB SQL equivalents of the jobs in `stage_reports`."""

from isobarn.plans.common_sql import (
    IS_ACTIVE,
    NEW_DOCUMENTS,
    NEW_FLAT_ROWS,
    split_file_records,
    seconds_between,
)

LIST_STAGE_FILES = """
SELECT filename, put_id, put_ts AS last_modified, strlen(body) AS size_bytes, md5(body) AS md5,
    count(*) OVER (PARTITION BY filename) AS uploads
FROM stage_files
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY put_ts DESC, put_id DESC) = 1
"""

SKIPPED_FILE_REPORT = f"""
WITH judged AS (
    SELECT put_id, bool_and(sound) AS good,
        count(*) FILTER (json_type(if(sound, text, NULL)) = 'OBJECT') AS good_lines
    FROM {split_file_records("stage_files")} GROUP BY put_id
), uploads AS (
    SELECT put_id, filename, put_ts, good, coalesce(good_lines, 0) AS good_lines
    FROM stage_files LEFT JOIN judged USING (put_id)
)
SELECT put_id, filename, good_lines,
    CASE WHEN good IS NULL THEN 'empty' WHEN good_lines > 0 THEN 'partly_valid' ELSE 'invalid' END AS reason,
    EXISTS (FROM uploads l WHERE l.filename = u.filename AND l.good AND (l.put_ts, l.put_id) > (u.put_ts, u.put_id))
        AS mended
FROM uploads u WHERE good IS NOT TRUE
"""

OVERWRITTEN_FILE_REPORT = f"""
SELECT filename, count(*) AS uploads, count(DISTINCT body) AS distinct_bodies,
    first(put_id ORDER BY put_ts, put_id) AS first_put_id, last(put_id ORDER BY put_ts, put_id) AS last_put_id,
    first(body ORDER BY put_ts, put_id) != last(body ORDER BY put_ts, put_id) AS content_changed,
    {seconds_between("min(put_ts)", "max(put_ts)")} AS seconds_between
FROM stage_files GROUP BY filename HAVING count(*) > 1
"""

MISSING_DAILY_FILES = r"""
WITH present AS (
    SELECT DISTINCT left(filename, -33) AS place, try_cast(left(right(filename, 15), 10) AS DATE) AS file_date
    FROM stage_files WHERE regexp_full_match(filename, '(?s).*/forecast_details_\d{4}-\d\d-\d\d\.json')
)
SELECT a.place, a.file_date + 1 AS gap_start, min(b.file_date) - 1 AS gap_end,
    (min(b.file_date) - a.file_date - 1)::INT AS missing_days
FROM present a JOIN present b ON a.place = b.place AND b.file_date > a.file_date
GROUP BY a.place, a.file_date HAVING missing_days > 0
"""

NOTICE_DELIVERY_AUDIT = f"""
WITH uploads AS (
    SELECT put_ts, count(DISTINCT notice_id) AS notices, {seconds_between("put_ts", "min(sent_ts)")} AS delay
    FROM stage_files s LEFT JOIN file_notices n ON n.put_id = s.put_id AND event_name = 'created'
    GROUP BY s.put_id, put_ts
)
SELECT put_ts::DATE AS put_date, count(*) AS uploads, count(*) FILTER (notices = 0) AS unannounced,
    count(*) FILTER (notices > 1) AS announced_twice, count(*) FILTER (delay > 300) AS late,
    max(delay) AS max_delay_seconds
FROM uploads GROUP BY put_date
"""

FILE_LINEAGE = f"""
WITH names AS (
    SELECT filename FROM stage_files
    UNION SELECT filename FROM {NEW_DOCUMENTS} UNION SELECT filename FROM landing_parked
    UNION SELECT filename FROM {NEW_FLAT_ROWS} UNION SELECT filename FROM flat_parked
    UNION SELECT dw_source_create_nm FROM forecast_history
), counted AS (
    SELECT filename,
        (SELECT count(*) FROM stage_files t WHERE t.filename = n.filename) AS uploads,
        (SELECT count(*) FROM {NEW_DOCUMENTS} t WHERE t.filename = n.filename) AS landing_rows,
        (SELECT count(*) FROM landing_parked t WHERE t.filename = n.filename) AS landing_parked_rows,
        (SELECT count(*) FROM {NEW_FLAT_ROWS} t WHERE t.filename = n.filename) AS flat_rows,
        (SELECT count(*) FROM flat_parked t WHERE t.filename = n.filename) AS flat_parked_rows,
        (SELECT count(*) FROM forecast_history WHERE dw_source_create_nm = n.filename) AS history_rows,
        (SELECT count(*) FROM forecast_history WHERE dw_source_create_nm = n.filename AND {IS_ACTIVE}) AS active_rows
    FROM names n
)
SELECT *, CASE WHEN history_rows > 0 THEN 'history' WHEN flat_rows > 0 OR flat_parked_rows > 0 THEN 'flat'
    WHEN landing_rows > 0 OR landing_parked_rows > 0 THEN 'landing' ELSE 'stage' END AS furthest_layer
FROM counted
"""

IGNORED_DELETES_REPORT = f"""
SELECT filename, layer, count(*) FILTER (metadata_action = 'DELETE') AS deleted_rows,
    count(*) FILTER (metadata_action = 'INSERT') AS inserted_rows,
    max(changed_ts) FILTER (metadata_action = 'DELETE') AS last_deleted,
    (SELECT count(*) FROM forecast_history WHERE dw_source_create_nm = filename AND {IS_ACTIVE}) AS active_rows
FROM (SELECT filename, 'landing' AS layer, metadata_action, created_ts AS changed_ts FROM forecast_landing
    UNION ALL SELECT filename, 'flat', metadata_action, dw_createts FROM forecast_flat)
GROUP BY filename, layer HAVING deleted_rows > 0
"""
