"""DuckDB reference queries for the jobs in `history_checks`."""

from isobarn.plans.common_sql import IS_ACTIVE, OPEN_END_DATE

PRIMARY_KEY_DUPLICATES = """
SELECT country, region, forecast_date, dw_first_effective_dt, dw_last_effective_dt, count(*) AS key_rows,
    count(DISTINCT time) AS distinct_hours, count(DISTINCT dw_source_create_nm) AS files,
    count(*) - count(DISTINCT time) AS surplus_rows
FROM forecast_history GROUP BY ALL HAVING count(*) > 1
"""

HISTORY_INTEGRITY_AUDIT = f"""
WITH broken AS (
    SELECT country, region, unnest([
        if(country IS NULL OR region IS NULL OR forecast_date IS NULL OR time IS NULL
            OR dw_first_effective_dt IS NULL OR dw_last_effective_dt IS NULL, 'required_null', NULL),
        if(dw_current_version_ind IS NULL OR dw_logical_delete_ind IS NULL, 'flag_null', NULL),
        if(dw_last_effective_dt = {OPEN_END_DATE} AND dw_current_version_ind IS FALSE, 'open_not_current', NULL),
        if(dw_last_effective_dt != {OPEN_END_DATE} AND dw_current_version_ind IS TRUE, 'closed_but_current', NULL),
        if(dw_last_effective_dt < dw_first_effective_dt, 'ends_before_start', NULL),
        if({IS_ACTIVE} AND dw_create_ts < last_load, 'missed_close', NULL)]) AS rule_name
    FROM (SELECT *, max(dw_create_ts) OVER (PARTITION BY country, region) AS last_load FROM forecast_history)
)
SELECT rule_name, (SELECT count(*) FROM broken b WHERE b.rule_name = r.rule_name) AS bad_rows,
    (SELECT count(DISTINCT (country, region)) FROM broken b WHERE b.rule_name = r.rule_name) AS bad_locations
FROM (VALUES ('required_null'), ('flag_null'), ('open_not_current'), ('closed_but_current'), ('ends_before_start'),
    ('missed_close')) r(rule_name)
"""

INCOMPLETE_FORECAST_DAYS = """
SELECT dw_source_create_nm, dw_create_ts, forecast_date, len(present)::INT AS present_hours,
    list_filter(range(24), lambda h: NOT list_contains(present, h))::INT[] AS missing_hours
FROM (SELECT dw_source_create_nm, dw_create_ts, forecast_date, list(DISTINCT hour(time)) AS present
    FROM forecast_history GROUP BY ALL)
WHERE len(present) < 24
"""

REPEATED_ACTIVE_HOURS = f"""
SELECT country, region, latitude, longitude, time, count(*) AS active_rows,
    count(DISTINCT dw_source_create_nm) AS files, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c
FROM forecast_history WHERE {IS_ACTIVE} GROUP BY ALL HAVING count(*) > 1
"""

STALE_ACTIVE_LOCATIONS = f"""
SELECT country, region, max(forecast_date) AS last_forecast_date, (today - max(forecast_date))::INT AS days_stale,
    max(dw_create_ts) AS last_loaded, count(*) AS active_rows
FROM (SELECT *, max(dw_first_effective_dt) OVER () AS today FROM forecast_history)
WHERE {IS_ACTIVE} GROUP BY country, region, today HAVING max(forecast_date) < today
"""

LATE_FILE_TAKEOVERS = """
WITH fetched AS (
    SELECT country, region, dw_create_ts, max(try_cast(localtime_epoch AS BIGINT)) AS fetched_epoch
    FROM forecast_history WHERE regexp_full_match(localtime_epoch, '[0-9]{1,12}') GROUP BY ALL
)
SELECT v.*, p.dw_create_ts AS previous_create_ts, p.fetched_epoch AS previous_epoch,
    p.fetched_epoch - v.fetched_epoch AS seconds_older
FROM fetched v ASOF JOIN fetched p ON v.country = p.country AND v.region = p.region AND v.dw_create_ts > p.dw_create_ts
WHERE v.fetched_epoch < p.fetched_epoch
"""

LOCATION_SPELLING_VARIANTS = f"""
SELECT country, region, trim(lower(nfc_normalize(country)), ' ') AS normal_country,
    trim(lower(nfc_normalize(region)), ' ') AS normal_region,
    count(*) OVER (PARTITION BY normal_country, normal_region) AS spellings,
    count(*) AS history_rows, count(*) FILTER {IS_ACTIVE} AS active_rows
FROM forecast_history GROUP BY country, region QUALIFY spellings > 1
"""

UNIT_PAIR_AUDIT = """
WITH compared AS (
    SELECT dw_source_create_nm,
        abs(temp_f - 1.8 * temp_c - 32) > 0.2 AS temp,
        abs(dewpoint_f - 1.8 * dewpoint_c - 32) > 0.2 AS dewpoint,
        abs(feelslike_f - 1.8 * feelslike_c - 32) > 0.2 AS feelslike,
        abs(heatindex_f - 1.8 * heatindex_c - 32) > 0.2 AS heatindex,
        abs(windchill_f - 1.8 * windchill_c - 32) > 0.2 AS windchill,
        abs(wind_kph - 1.609344 * wind_mph::DECIMAL(24,2)) > 0.2 AS wind,
        abs(gust_kph - 1.609344 * gust_mph::DECIMAL(24,2)) > 0.2 AS gust,
        abs(precip_mm - 25.4 * precip_in) > 0.2 AS precip,
        abs(pressure_mb - 33.8639 * pressure_in) > 0.5 AS pressure,
        abs(vis_km - 1.609344 * vis_miles::DECIMAL(24,2)) > 1 AS vis
    FROM forecast_history
)
SELECT dw_source_create_nm, measure, count(*) AS compared_rows, count(*) FILTER (mismatch) AS mismatched_rows
FROM compared UNPIVOT (mismatch FOR measure IN (COLUMNS(* EXCLUDE (dw_source_create_nm))))
GROUP BY dw_source_create_nm, measure HAVING bool_or(mismatch)
"""

IMPLAUSIBLE_MEASURES = """
SELECT country, region, time, dw_create_ts, dw_source_create_nm, column_name, bad_value
FROM forecast_history UNPIVOT (bad_value FOR column_name IN (humidity, cloud, chance_of_rain, chance_of_snow,
    moon_illumination, temp_c, wind_kph, gust_kph, precip_mm, wind_degree, latitude, longitude))
WHERE NOT CASE WHEN column_name = 'temp_c' THEN bad_value BETWEEN -90 AND 60
    WHEN column_name IN ('wind_kph', 'gust_kph', 'precip_mm') THEN bad_value BETWEEN 0 AND 500
    WHEN column_name = 'wind_degree' THEN bad_value BETWEEN 0 AND 360
    WHEN column_name = 'latitude' THEN abs(bad_value) <= 90
    WHEN column_name = 'longitude' THEN abs(bad_value) <= 180
    ELSE bad_value BETWEEN 0 AND 100 END
"""
