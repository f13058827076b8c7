"""DuckDB SQL queries for the final results of the jobs in `loads`, excluding wall-clock load timestamps."""

from isobarn.plans.common_sql import (
    IS_COMPLETE,
    IS_UNCONVERTIBLE,
    NEW_DOCUMENTS,
    NEW_FLAT_ROWS,
    build_daily_history,
    parse_file_documents,
    flatten_documents,
    merge_history,
)

_FIRST_NOTIFIED_UPLOADS = """(
    SELECT s.*, sent_ts AS notified_ts FROM stage_files s JOIN file_notices USING (put_id) WHERE event_name = 'created'
    QUALIFY row_number() OVER (PARTITION BY s.filename ORDER BY sent_ts, put_id) = 1
)"""

AUTO_INGEST_STREAM = f"""
SELECT filename, put_id, doc_no, src_json, local_time, notified_ts FROM {parse_file_documents(_FIRST_NOTIFIED_UPLOADS)}
"""

LOAD_FLAT_TABLE_STREAM = (
    f"SELECT * EXCLUDE (created_ts) FROM {flatten_documents(NEW_DOCUMENTS)}"
)

_LOADABLE = f"""(
    SELECT *, dw_createts + INTERVAL 20 MINUTE AS run_ts FROM {NEW_FLAT_ROWS}
    WHERE {IS_COMPLETE} AND NOT {IS_UNCONVERTIBLE}
)"""

LOAD_FORECAST_HISTORY_STREAM = f"FROM {merge_history(_LOADABLE)}"

LANDING_TO_HISTORY_STREAM = f"FROM {build_daily_history(NEW_DOCUMENTS)}"
