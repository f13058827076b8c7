"""DuckDB reference queries for the jobs in `history_loads`."""

from isobarn.plans.common_sql import (
    IS_ACTIVE,
    IS_COMPLETE,
    IS_UNCONVERTIBLE,
    NEW_FLAT_ROWS,
    OPEN_END_DATE,
    TYPED_COLUMNS,
    PENDING_FLAT_ROWS,
    merge_history,
    schedule_pending_rows,
    parse_timestamp,
    filter_unblocked_rows,
    roll_back_history,
)
from isobarn.schemas import NUMBER_COLUMNS

_POINT_HOUR_KEY = "country, region, latitude, longitude, time"
_ORDER_BY_MEASURES_DESC = (
    "temp_c DESC NULLS LAST, precip_mm DESC NULLS LAST, wind_kph DESC NULLS LAST"
)
_HAS_TIME = f"{IS_COMPLETE} AND {parse_timestamp('flat.time')} IS NOT NULL"
_BACKLOG = (
    f"(SELECT *, TIMESTAMP '2024-04-04 08:20:00' AS run_ts FROM {PENDING_FLAT_ROWS})"
)

LOAD_FORECAST_HISTORY = (
    f"FROM {merge_history(filter_unblocked_rows(schedule_pending_rows()))}"
)

_CONVERTIBLE_BACKLOG = (
    f"(FROM {_BACKLOG} WHERE {IS_COMPLETE} AND NOT {IS_UNCONVERTIBLE})"
)

MERGE_BATCH_WITH_QUARANTINE = f"FROM {merge_history(_CONVERTIBLE_BACKLOG)}"

_LATEST_FILES = f"""(
    FROM {_BACKLOG} flat WHERE {_HAS_TIME}
    QUALIFY rank() OVER (PARTITION BY country, region, latitude, longitude ORDER BY dw_createts DESC, filename DESC) = 1
)"""

MERGE_LATEST_FILE_ONLY = f"""
SELECT {_POINT_HOUR_KEY}, temp_c, dw_first_effective_dt, dw_last_effective_dt, dw_source_create_nm, dw_logical_delete_ind,
    dw_current_version_ind
FROM {merge_history(_LATEST_FILES)}
"""

_PLACEHOLDERS_TO_NULL = ", ".join(
    f"if({name} IN ('', '--', 'N/A', 'NaN'), NULL, {name}) AS {name}"
    for name in NUMBER_COLUMNS
)
_CORRECTED_RUN_ROWS = f"""(
    FROM (SELECT * REPLACE ({_PLACEHOLDERS_TO_NULL}), dw_createts + INTERVAL 20 MINUTE AS run_ts
        FROM {PENDING_FLAT_ROWS})
    WHERE {IS_COMPLETE} AND NOT {IS_UNCONVERTIBLE}
)"""

RELEASE_QUARANTINED_ROWS = f"FROM {merge_history(_CORRECTED_RUN_ROWS)}"

UNDO_HISTORY_LOADS = f"FROM {roll_back_history('forecast_history', '2024-03-20')}"

REPAIR_HISTORY_INTERVALS = f"""
WITH followed AS (
    SELECT *, (SELECT min(l.dw_create_ts) FROM (SELECT DISTINCT country, region, dw_create_ts FROM forecast_history) l
        WHERE l.country = h.country AND l.region = h.region AND l.dw_create_ts > h.dw_create_ts) AS successor
    FROM forecast_history h
), counted AS (
    SELECT country, region, dw_create_ts, successor, count(*) AS version_rows,
        count(*) FILTER (dw_last_update_ts IS DISTINCT FROM successor
            OR dw_last_effective_dt IS DISTINCT FROM coalesce(successor::DATE, {OPEN_END_DATE})
            OR dw_current_version_ind IS DISTINCT FROM (successor IS NULL)
            OR dw_logical_delete_ind IS DISTINCT FROM (successor IS NOT NULL)) AS repaired_rows
    FROM followed GROUP BY ALL
)
SELECT country, region, dw_create_ts, successor AS dw_last_update_ts,
    coalesce(successor::DATE, {OPEN_END_DATE}) AS dw_last_effective_dt, successor IS NULL AS dw_current_version_ind,
    successor IS NOT NULL AS dw_logical_delete_ind, version_rows, repaired_rows
FROM counted
"""

MERGE_CHANGED_HOURS = f"""
WITH readings AS (
    FROM (SELECT {TYPED_COLUMNS}, filename, dw_createts FROM {NEW_FLAT_ROWS} flat WHERE {_HAS_TIME})
    QUALIFY row_number() OVER (PARTITION BY {_POINT_HOUR_KEY}, dw_createts ORDER BY filename DESC, {_ORDER_BY_MEASURES_DESC}) = 1
), stretches AS (
    SELECT *, lead(dw_createts) OVER (PARTITION BY {_POINT_HOUR_KEY} ORDER BY dw_createts) AS next_load,
        row_number() OVER (PARTITION BY {_POINT_HOUR_KEY} ORDER BY dw_createts)
        - row_number() OVER (PARTITION BY {_POINT_HOUR_KEY}, temp_c, precip_mm, wind_kph ORDER BY dw_createts) AS stretch
    FROM readings
)
SELECT {_POINT_HOUR_KEY}, min(dw_createts) AS valid_from, last(next_load ORDER BY dw_createts) AS valid_to,
    temp_c, precip_mm, wind_kph, count(*) AS loads
FROM stretches GROUP BY {_POINT_HOUR_KEY}, temp_c, precip_mm, wind_kph, stretch
"""

UPSERT_LATEST_FORECAST = f"""
WITH readings AS (
    SELECT {TYPED_COLUMNS}, dw_createts AS loaded_ts, filename, true AS is_new
    FROM {PENDING_FLAT_ROWS} flat WHERE {_HAS_TIME}
    UNION ALL BY NAME
    SELECT *, dw_create_ts AS loaded_ts, dw_source_create_nm AS filename, false AS is_new FROM forecast_history
)
SELECT {_POINT_HOUR_KEY}, temp_c, precip_mm, wind_kph, loaded_ts, filename,
    CASE WHEN bool_and(is_new) OVER same_hour THEN 'inserted' WHEN bool_or(is_new) OVER same_hour THEN 'updated'
        ELSE 'kept' END AS outcome
FROM readings
WINDOW same_hour AS (PARTITION BY {_POINT_HOUR_KEY})
QUALIFY row_number() OVER (same_hour ORDER BY is_new DESC, loaded_ts DESC, filename DESC, {_ORDER_BY_MEASURES_DESC}) = 1
"""

# Document contents are covered by a round-trip test that flattens the exports again.
EXPORTED_DOCUMENT_LIST = f"""
SELECT country, region, latitude, longitude, forecast_date,
    'forecast_details_' || forecast_date || '.json' AS filename, count(*) AS hours
FROM forecast_history WHERE {IS_ACTIVE} GROUP BY ALL
"""
