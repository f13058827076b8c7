"""DuckDB reference queries for the jobs in `flows`."""

from isobarn.plans.common_sql import (
    IS_ACTIVE,
    build_daily_history,
    parse_file_documents,
)
from isobarn.plans.ingest_sql import FIRST_UPLOADS, STORED_CALLS
from isobarn.schemas import FORECAST_SCHEMA

_UPLOADED_DOCUMENTS = f"(SELECT filename, src_json, put_ts AS created_ts FROM {parse_file_documents(FIRST_UPLOADS)})"

FILES_TO_ACTIVE_FORECAST = f"""
WITH uploaded AS MATERIALIZED {_UPLOADED_DOCUMENTS}
SELECT {", ".join(FORECAST_SCHEMA)}, dw_first_effective_dt, dw_source_create_nm
FROM {build_daily_history("uploaded")} WHERE {IS_ACTIVE}
"""

API_REPLIES_TO_HISTORY = f"""
WITH first_replies AS MATERIALIZED (
    SELECT filename, body AS src_json, called_ts AS created_ts FROM {STORED_CALLS}
    QUALIFY row_number() OVER (PARTITION BY place, called_ts::DATE ORDER BY called_ts, call_id) = 1
)
SELECT country, region, dw_first_effective_dt, dw_last_effective_dt, count(DISTINCT dw_source_create_nm) AS files,
    count(*) AS loaded_rows, min(time) AS first_time, max(time) AS last_time
FROM {build_daily_history("first_replies")} GROUP BY ALL
"""
