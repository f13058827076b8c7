"""Merges at the forecast point and hour grain, which is finer than the history's location grain."""

from pyspark.sql import DataFrame

from isobarn.functions import exprs
from isobarn.functions.conversion import to_decimal
from isobarn.operators.conform import filter_and_parse_time
from isobarn.schemas import LOCATION_KEY, POINT_HOUR_KEY

TRACKED_MEASURES = ("temp_c", "precip_mm", "wind_kph")

_MEASURES = ", ".join(TRACKED_MEASURES)
_POINT_HOUR_WINDOW = f"PARTITION BY {', '.join(POINT_HOUR_KEY)}"


def flat_to_readings(flat_df: DataFrame) -> DataFrame:
    """Select the point, hour, tracked measures, loaded_ts and filename from flat rows; invalid numbers become null."""
    casts = (
        f"{to_decimal(name)} AS {name}"
        for name in ("latitude", "longitude", *TRACKED_MEASURES)
    )
    return filter_and_parse_time(flat_df).selectExpr(
        *LOCATION_KEY, "time", *casts, "dw_createts AS loaded_ts", "filename"
    )


def history_to_readings(history: DataFrame) -> DataFrame:
    """Project history rows to the output schema of `flat_to_readings`."""
    return history.selectExpr(
        *POINT_HOUR_KEY,
        *TRACKED_MEASURES,
        "dw_create_ts AS loaded_ts",
        "dw_source_create_nm AS filename",
    )


def upsert(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Upsert readings by point and hour, adding an `outcome` of 'inserted', 'updated' or 'kept'.

    New rows take precedence over existing ones; ties are broken by the latest load, then the greatest file name and
    measures. A single aggregation covers both inputs, so duplicates are partially aggregated before the shuffle.
    """
    readings = existing_df.selectExpr("*", "false AS is_new").unionByName(
        new_df.selectExpr("*", "true AS is_new")
    )
    outcome = "CASE WHEN only_new THEN 'inserted' WHEN winner.is_new THEN 'updated' ELSE 'kept' END AS outcome"
    return (
        readings.groupBy(*POINT_HOUR_KEY)
        .agg(
            *exprs(
                f"max(struct(is_new, loaded_ts, filename, {_MEASURES})) AS winner",
                "min(is_new) AS only_new",
            )
        )
        .selectExpr(
            *POINT_HOUR_KEY,
            *(
                f"winner.{name}"
                for name in (*TRACKED_MEASURES, "loaded_ts", "filename")
            ),
            outcome,
        )
    )


def build_scd2_versions(readings: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows with valid_from and valid_to, starting a new version whenever an hour's measures change.

    Readings are first deduplicated by point, hour and load, so a window partition has at most one row per load.
    `sightings` lists each version's loads and files; `versions_to_readings` expands it back into readings.
    """
    load_window = f"OVER ({_POINT_HOUR_WINDOW} ORDER BY loaded_ts)"
    return (
        readings.groupBy(*POINT_HOUR_KEY, "loaded_ts")
        .agg(
            *exprs(f"max(struct(filename, struct({_MEASURES}) AS measures)) AS winner")
        )
        .selectExpr(*POINT_HOUR_KEY, "loaded_ts", "winner.*")
        .selectExpr("*", f"NOT (measures <=> lag(measures) {load_window}) AS changed")
        .selectExpr(
            "*", f"max(if(changed, loaded_ts, NULL)) {load_window} AS valid_from"
        )
        .groupBy(*POINT_HOUR_KEY, "valid_from", "measures")
        .agg(*exprs("collect_list(struct(loaded_ts, filename)) AS sightings"))
        .selectExpr(
            *POINT_HOUR_KEY,
            "valid_from",
            f"lead(valid_from) OVER ({_POINT_HOUR_WINDOW} ORDER BY valid_from) AS valid_to",
            "measures.*",
            "CAST(size(sightings) AS BIGINT) AS loads",
            "sightings",
        )
    )


def versions_to_readings(versions: DataFrame) -> DataFrame:
    """Expand the output of `build_scd2_versions` back into readings."""
    return versions.selectExpr(*POINT_HOUR_KEY, *TRACKED_MEASURES, "inline(sightings)")
