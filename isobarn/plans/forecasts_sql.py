"""DuckDB reference queries for the jobs in `forecasts`."""

from isobarn.plans.common_sql import (
    IS_ACTIVE,
    seconds_between,
    roll_back_history,
    to_utc,
)
from isobarn.schemas import FORECAST_SCHEMA

_POINT_KEY = "country, region, latitude, longitude"


def _parse_astro_time(clock: str) -> str:
    return f"""CASE WHEN regexp_full_match({clock}, '(0[1-9]|1[0-2]):[0-5][0-9] (AM|PM)')
        THEN forecast_date + try_strptime({clock}, '%I:%M %p')::TIME END AS {clock}_ts"""


ACTIVE_FORECAST = f"""
SELECT {", ".join(FORECAST_SCHEMA)}, dw_create_ts, dw_first_effective_dt, dw_source_create_nm
FROM forecast_history WHERE {IS_ACTIVE}
"""

FORECAST_AS_OF_DATE = f"""
SELECT {", ".join(FORECAST_SCHEMA)}, dw_first_effective_dt, dw_last_effective_dt, dw_source_create_nm
FROM forecast_history WHERE DATE '2024-03-13' BETWEEN dw_first_effective_dt AND dw_last_effective_dt - 1
"""

_ROW_COLUMNS = f"{', '.join(FORECAST_SCHEMA)}, dw_create_ts, dw_source_create_nm"

ACTIVE_FORECAST_CHANGES = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM forecast_history
), active_then AS (SELECT row_id FROM {roll_back_history("numbered", "2024-03-24")} WHERE {IS_ACTIVE})
SELECT 'INSERT' AS metadata_action, dw_create_ts AS changed_ts, {_ROW_COLUMNS}
FROM numbered WHERE {IS_ACTIVE} AND row_id NOT IN (FROM active_then)
UNION ALL
SELECT 'DELETE', dw_last_update_ts, {_ROW_COLUMNS} FROM numbered WHERE NOT {IS_ACTIVE} AND row_id IN (FROM active_then)
"""

LOCATION_VERSION_TIMELINE = f"""
SELECT country, region, dw_create_ts, (row_number() OVER loads)::INT AS version_no, count(*) AS version_rows,
    count(*) FILTER {IS_ACTIVE} AS active_rows, count(DISTINCT dw_source_create_nm) AS files,
    min(time) AS first_time, max(time) AS last_time,
    {seconds_between("dw_create_ts", "lead(dw_create_ts) OVER loads")} AS seconds_to_next
FROM forecast_history GROUP BY country, region, dw_create_ts
WINDOW loads AS (PARTITION BY country, region ORDER BY dw_create_ts)
"""

FORECAST_REVISIONS = f"""
WITH per_load AS (
    SELECT {_POINT_KEY}, time, dw_create_ts, temp_c FROM forecast_history WHERE temp_c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_POINT_KEY}, time, dw_create_ts
        ORDER BY dw_source_create_nm DESC, temp_c DESC) = 1
)
SELECT *, lag(dw_create_ts) OVER loads AS previous_create_ts, lag(temp_c) OVER loads AS previous_temp_c,
    temp_c - lag(temp_c) OVER loads AS change_c
FROM per_load
WINDOW loads AS (PARTITION BY {_POINT_KEY}, time ORDER BY dw_create_ts)
QUALIFY row_number() OVER loads > 1
"""

DAILY_FORECAST_SUMMARY = f"""
WITH used AS (
    FROM forecast_history
    QUALIFY row_number() OVER (PARTITION BY {_POINT_KEY}, forecast_date, time ORDER BY dw_create_ts DESC,
        dw_source_create_nm DESC, temp_c DESC NULLS LAST, precip_mm DESC NULLS LAST, gust_kph DESC NULLS LAST) = 1
)
SELECT {_POINT_KEY}, forecast_date, count(*) AS hours, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
    avg(temp_c) AS avg_temp_c, sum(precip_mm)::DECIMAL(22,2) AS total_precip_mm, max(gust_kph) AS max_gust_kph
FROM used GROUP BY ALL
"""

ASTRO_CALENDAR = f"""
WITH timed AS (
    SELECT {_POINT_KEY}, forecast_date, {", ".join(map(_parse_astro_time, ("sunrise", "sunset", "moonrise", "moonset")))}
    FROM (SELECT DISTINCT {_POINT_KEY}, forecast_date, sunrise, sunset, moonrise, moonset
        FROM forecast_history WHERE {IS_ACTIVE})
)
SELECT *, (date_diff('minute', sunrise_ts, sunset_ts) + if(sunset_ts < sunrise_ts, 1440, 0))::INT AS daylight_minutes
FROM timed
"""

FORECAST_HOURS_IN_UTC = f"""
WITH converted AS (
    SELECT h.*, {to_utc("time", "z.name")} AS utc_time
    FROM forecast_history h
    LEFT JOIN (FROM pg_timezone_names() WHERE name LIKE '%/%' OR name IN ('UTC', 'GMT', 'EST', 'MST', 'HST')) z
        ON z.name = h.timezone_id
)
SELECT country, region, dw_source_create_nm, time, timezone_id, utc_time,
    CASE WHEN regexp_full_match(time_epoch, '[0-9]{{1,12}}')
        THEN try_cast(time_epoch AS BIGINT) - floor(epoch(utc_time))::BIGINT END AS drift_seconds
FROM converted
"""

SORTED_MEASURE_VALUES = """
SELECT country, measure, list(amount ORDER BY amount) AS amounts
FROM forecast_history UNPIVOT (amount FOR measure IN (temp_c, wind_kph, precip_mm)) GROUP BY country, measure
"""
