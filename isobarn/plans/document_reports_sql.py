"""DuckDB reference queries for the jobs in `document_reports`."""

from isobarn.plans.common_sql import (
    NEW_DOCUMENTS,
    extract_json_members,
    extract_json_string,
)

_FORECAST_DAYS = extract_json_members("src_json", "$.forecast.forecastday")


def _json_type(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type({value}) = 'VARCHAR' THEN 'string' ELSE lower(json_type({value})) END"""


def _extract_json_number(value: str, path: str) -> str:
    extracted = f"json_extract({value}, '{path}')"
    return f"CASE WHEN {_json_type(extracted)} = 'number' THEN {extracted}::DOUBLE END"


DOCUMENT_SECTIONS = f"""
SELECT filename, created_ts, e.key AS section, {_json_type("e.value")} AS json_type,
    len({extract_json_members("e.value")})::INT AS members, e.value::VARCHAR AS value_json
FROM {NEW_DOCUMENTS}, json_each(src_json) e
WHERE json_type(src_json) = 'OBJECT' AND e.key != 'current'
"""

TAGGED_DAY_PAYLOADS = f"""
WITH day_rows AS (SELECT filename, unnest({_FORECAST_DAYS}) AS one_day FROM {NEW_DOCUMENTS}
), tagged AS (
    SELECT *, 'astro' AS tag, json_extract(one_day, '$.astro') AS payload FROM day_rows
    UNION ALL
    SELECT *, 'hourly', json_extract(one_day, '$.hour') FROM day_rows
)
SELECT filename, {extract_json_string("one_day", "$.date")} AS day_date, tag,
    coalesce(len({extract_json_members("payload")}), 0)::INT AS members, nullif(payload::VARCHAR, 'null') AS payload_json
FROM tagged
"""

DOCUMENT_SHAPE_AUDIT = f"""
WITH sized AS (
    SELECT *, coalesce(len({_FORECAST_DAYS}), 0) AS day_count,
        coalesce(list_sum(list_transform({_FORECAST_DAYS}, lambda d: len({extract_json_members("d", "$.hour")}))), 0) AS hour_count
    FROM {NEW_DOCUMENTS}
), shaped AS (
    SELECT *, CASE WHEN json_type(src_json) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN NOT list_contains(json_keys(src_json), 'location') THEN 'no_location'
        WHEN day_count = 0 THEN 'no_days' WHEN hour_count = 0 THEN 'no_hours'
        WHEN day_count > 1 THEN 'multi_day' ELSE 'single_day' END AS shape
    FROM sized
)
SELECT created_ts::DATE AS load_date, shape, count(*) AS documents, sum(hour_count)::BIGINT AS hours,
    sum(if(shape IN ('not_object', 'no_location'), 0, greatest(day_count, 1) * greatest(hour_count, 1)))::BIGINT
        AS flat_rows
FROM shaped GROUP BY load_date, shape
"""

DOCUMENT_PATH_CENSUS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT doc_id, created_ts, t.id, t.parent, t.key, {_json_type("t.value")} AS json_type
    FROM (SELECT row_number() OVER () AS doc_id, * FROM {NEW_DOCUMENTS}), json_tree(src_json) t
), walked AS (
    SELECT doc_id, id, created_ts, json_type, '$' AS path FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.doc_id, n.id, n.created_ts, n.json_type, w.path || if(w.json_type = 'array', '[]', '.' || n.key)
    FROM walked w JOIN nodes n ON n.doc_id = w.doc_id AND n.parent = w.id
)
SELECT path, json_type, count(*) AS occurrences, count(DISTINCT doc_id) AS documents,
    min(created_ts) AS first_seen, max(created_ts) AS last_seen
FROM walked w WHERE NOT EXISTS (FROM nodes n WHERE n.doc_id = w.doc_id AND n.parent = w.id)
GROUP BY path, json_type
"""

FORECAST_ERROR_VS_CURRENT = f"""
WITH located AS (
    SELECT src_json, {extract_json_string("src_json", "$.location.country")} AS country,
        {extract_json_string("src_json", "$.location.region")} AS region,
        {_extract_json_number("src_json", "$.location.lat")} AS lat, {_extract_json_number("src_json", "$.location.lon")} AS lon,
        {_extract_json_number("src_json", "$.location.localtime_epoch")} AS fetched
    FROM {NEW_DOCUMENTS}
), observed AS (
    SELECT DISTINCT country, region, lat, lon, {_extract_json_number("src_json", "$.current.last_updated_epoch")} AS moment,
        {_extract_json_number("src_json", "$.current.temp_c")} AS observed_c
    FROM located
), day_rows AS (SELECT * EXCLUDE (src_json), unnest({_FORECAST_DAYS}) AS one_day FROM located
), hour_rows AS (SELECT * EXCLUDE (one_day), unnest({extract_json_members("one_day", "$.hour")}) AS one_hour FROM day_rows
), forecast AS (
    SELECT * EXCLUDE (one_hour), {_extract_json_number("one_hour", "$.time_epoch")} AS hour_start,
        {_extract_json_number("one_hour", "$.temp_c")} AS forecast_c
    FROM hour_rows
), errors AS (
    SELECT country, abs(forecast_c - observed_c) AS miss
    FROM observed JOIN forecast USING (country, region, lat, lon)
    WHERE hour_start <= moment AND hour_start > moment - 3600 AND fetched < moment
        AND forecast_c IS NOT NULL AND observed_c IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, region, lat, lon, moment, observed_c ORDER BY fetched DESC, forecast_c DESC) = 1
)
SELECT country, count(*) AS observations, avg(miss) AS mean_abs_error, max(miss) AS max_abs_error
FROM errors GROUP BY country
"""
