"""DuckDB reference queries for the jobs in `ingest`. Load timestamps are excluded."""

from isobarn.plans.common_sql import parse_file_documents, extract_json_string

STORED_CALLS = """(
    SELECT *, called_ts::DATE + 1 AS forecast_date,
        place || '/forecast_details_' || strftime(called_ts::DATE + 1, '%Y-%m-%d') || '.json' AS filename
    FROM api_responses WHERE json_valid(body)
)"""

FIRST_UPLOADS = "(FROM stage_files QUALIFY row_number() OVER (PARTITION BY filename ORDER BY put_ts, put_id) = 1)"

LAND_API_RESPONSES = f"""
SELECT filename, forecast_date, call_id, count(*) OVER (PARTITION BY filename) AS stored_calls, body,
    {extract_json_string("body", "$.location.localtime")} AS local_time
FROM {STORED_CALLS}
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY called_ts DESC, call_id DESC) = 1
"""

PRODUCER_CALL_STATUS = f"""
SELECT call_id, forecast_date, 200 AS status_code, 'Success' AS status,
    json_type(body, '$.location') IS NULL AS wrong_payload, 'stored the forecast for ' || forecast_date AS message
FROM {STORED_CALLS}
UNION ALL
SELECT call_id, called_ts::DATE + 1, 500, 'Failure', false,
    coalesce(error_text, CASE WHEN body IS NULL THEN 'no reply' ELSE 'the reply is not JSON' END)
FROM api_responses WHERE json_valid(body) IS NOT TRUE
"""

INGEST_STAGE_FILES = f"SELECT filename, put_id, doc_no, src_json, local_time FROM {parse_file_documents(FIRST_UPLOADS)}"

_NEVER_LOADED = """(
    FROM stage_files
    WHERE filename NOT IN (SELECT filename FROM forecast_landing UNION SELECT filename FROM landing_parked)
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY put_ts DESC, put_id DESC) = 1
)"""

BACKFILL_STAGE_FILES = f"SELECT filename, put_id, doc_no, src_json, local_time FROM {parse_file_documents(_NEVER_LOADED)}"


def _json_type_at(path: str) -> str:
    json_type_sql = f"lower(json_type(src_json, '{path}'))"
    return f"regexp_replace(replace({json_type_sql}, 'varchar', 'string'), 'u?bigint|double', 'number')"


_FIRST_TEMPERATURE_PATH = "$.forecast.forecastday[0].hour[0].temp_c"

CONVERT_LANDING_TO_VARIANT = f"""
    SELECT origin, filename, created_ts, metadata_action, src_json, {_json_type_at("$")} AS root_type,
        {_json_type_at("$.location")} AS location_type, {extract_json_string("src_json", "$.location.localtime")} AS local_time,
        CASE WHEN {_json_type_at(_FIRST_TEMPERATURE_PATH)} = 'number'
            THEN json_extract(src_json, '{_FIRST_TEMPERATURE_PATH}')::DOUBLE END AS first_temp_c
    FROM (SELECT 'landing' AS origin, * FROM forecast_landing UNION ALL SELECT 'parked', * FROM landing_parked)
"""
