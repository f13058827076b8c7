"""Forecast history queries: current and point-in-time views, version changes, and hourly and daily reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions import exprs
from isobarn.functions.conversion import clock_to_minutes, to_epoch
from isobarn.functions.times import (
    timestamp_at_minute,
    epoch_seconds,
    seconds_between,
    timestamp,
)
from isobarn.functions.zones import to_utc
from isobarn.operators.profile import profile_columns
from isobarn.operators.versions import IS_ACTIVE, as_of
from isobarn.schemas import FORECAST_SCHEMA, POINT_KEY, POINT_HOUR_KEY, VERSION_KEY
from isobarn.sources.tables import Tables, read_table

AS_OF_DATE = date(2024, 3, 13)
LAST_SYNC = datetime(2024, 3, 24)

_QUANTILE_MEASURES = ("temp_c", "wind_kph", "precip_mm")
_PERCENTILES = (1, 50, 95, 99)
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_ASTRO_TIME_COLUMNS = ("sunrise", "sunset", "moonrise", "moonset")
_MINUTES_PER_DAY = 24 * 60


def active_forecast(spark: SparkSession, data: Tables) -> DataFrame:
    """Return the active forecast: history rows that are flagged current and have an open end date."""
    active_df = read_table(spark, data, "forecast_history").filter(IS_ACTIVE)
    return active_df.selectExpr(
        *FORECAST_SCHEMA, "dw_create_ts", "dw_first_effective_dt", "dw_source_create_nm"
    )


def forecast_as_of_date(
    spark: SparkSession, data: Tables, day: date = AS_OF_DATE
) -> DataFrame:
    """Return a point-in-time snapshot of the forecast as of the end of `day`."""
    as_of_df = as_of(read_table(spark, data, "forecast_history"), day)
    return as_of_df.selectExpr(
        *FORECAST_SCHEMA,
        "dw_first_effective_dt",
        "dw_last_effective_dt",
        "dw_source_create_nm",
    )


def active_forecast_changes(
    spark: SparkSession, data: Tables, since: datetime = LAST_SYNC
) -> DataFrame:
    """Return net changes to the active forecast at or after `since`, for incrementally syncing a replica.

    `metadata_action` is 'INSERT' for new active rows and 'DELETE' for older rows expired in that period. Rows both
    inserted and expired in the period are excluded. Changes come from the audit timestamps, avoiding a snapshot diff.
    """
    is_inserted = f"dw_create_ts >= {timestamp(since)} AND {IS_ACTIVE}"
    is_expired = f"dw_create_ts < {timestamp(since)} AND dw_last_update_ts >= {timestamp(since)} AND NOT {IS_ACTIVE}"
    return (
        read_table(spark, data, "forecast_history")
        .filter(f"({is_inserted}) OR ({is_expired})")
        .selectExpr(
            f"if({IS_ACTIVE}, 'INSERT', 'DELETE') AS metadata_action",
            f"if({IS_ACTIVE}, dw_create_ts, dw_last_update_ts) AS changed_ts",
            *FORECAST_SCHEMA,
            "dw_create_ts",
            "dw_source_create_nm",
        )
    )


def location_version_timeline(spark: SparkSession, data: Tables) -> DataFrame:
    """Number each location's versions in load order and report their coverage and the time until the next load.

    The window runs after aggregation, so it processes one row per load regardless of a location's row count.
    """
    load_window = "OVER (PARTITION BY country, region ORDER BY dw_create_ts)"
    return (
        read_table(spark, data, "forecast_history")
        .groupBy(*VERSION_KEY)
        .agg(
            *exprs(
                "count(*) AS version_rows",
                f"count_if({IS_ACTIVE}) AS active_rows",
                "count(DISTINCT dw_source_create_nm) AS files",
                "min(time) AS first_time",
                "max(time) AS last_time",
            )
        )
        .selectExpr(
            *VERSION_KEY,
            f"row_number() {load_window} AS version_no",
            f"* EXCEPT ({', '.join(VERSION_KEY)})",
            f"{seconds_between('dw_create_ts', f'lead(dw_create_ts) {load_window}')} AS seconds_to_next",
        )
    )


def forecast_revisions(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute the change in forecast temperature between consecutive loads for each point and hour.

    Each load is deduplicated by greatest filename, then highest temperature, so each window partition has one row
    per load.
    """
    load_window = (
        f"OVER (PARTITION BY {', '.join(POINT_HOUR_KEY)} ORDER BY dw_create_ts)"
    )
    return (
        read_table(spark, data, "forecast_history")
        .filter("temp_c IS NOT NULL")
        .groupBy(*POINT_HOUR_KEY, "dw_create_ts")
        .agg(*exprs("max(struct(dw_source_create_nm, temp_c)).temp_c AS temp_c"))
        .selectExpr(
            "*",
            f"lag(dw_create_ts) {load_window} AS previous_create_ts",
            f"lag(temp_c) {load_window} AS previous_temp_c",
        )
        .filter("previous_create_ts IS NOT NULL")
        .selectExpr("*", "temp_c - previous_temp_c AS change_c")
    )


def daily_forecast_summary(spark: SparkSession, data: Tables) -> DataFrame:
    """Aggregate the history to one row per point and day, using the latest loaded forecast for each hour.

    Ties within a load are broken by greatest filename, then greatest measures, so duplicates do not affect the result.
    """
    return (
        read_table(spark, data, "forecast_history")
        .groupBy(*POINT_HOUR_KEY, "forecast_date")
        .agg(
            *exprs(
                "max(struct(dw_create_ts, dw_source_create_nm, temp_c, precip_mm, gust_kph)) AS latest"
            )
        )
        .groupBy(*POINT_KEY, "forecast_date")
        .agg(
            *exprs(
                "count(*) AS hours",
                "min(latest.temp_c) AS min_temp_c",
                "max(latest.temp_c) AS max_temp_c",
                "try_divide(double(sum(latest.temp_c)), count(latest.temp_c)) AS avg_temp_c",
                "sum(latest.precip_mm) AS total_precip_mm",
                "max(latest.gust_kph) AS max_gust_kph",
            )
        )
    )


def astro_calendar(spark: SparkSession, data: Tables) -> DataFrame:
    """Parse the active forecast's sunrise, sunset, moonrise and moonset into timestamps and compute daylight minutes.

    Values such as 'No moonrise' parse to null. A sunset earlier than the sunrise is treated as after midnight when
    computing daylight minutes.
    """
    return (
        read_table(spark, data, "forecast_history")
        .filter(IS_ACTIVE)
        .selectExpr(*POINT_KEY, "forecast_date", *_ASTRO_TIME_COLUMNS)
        .distinct()
        .selectExpr(
            *POINT_KEY,
            "forecast_date",
            *(f"{clock_to_minutes(name)} AS {name}" for name in _ASTRO_TIME_COLUMNS),
        )
        .selectExpr(
            *POINT_KEY,
            "forecast_date",
            *(
                f"{timestamp_at_minute('forecast_date', name)} AS {name}_ts"
                for name in _ASTRO_TIME_COLUMNS
            ),
            f"pmod(sunset - sunrise, {_MINUTES_PER_DAY}) AS daylight_minutes",
        )
    )


def forecast_hours_in_utc(spark: SparkSession, data: Tables) -> DataFrame:
    """Convert each forecast hour from its local time zone to UTC and compare it with the API's epoch.

    `drift_seconds` is the epoch minus the converted time. An unknown time zone yields null for `utc_time` and
    `drift_seconds` instead of raising an error.
    """
    utc_time = to_utc(spark, "time", "timezone_id")
    return (
        read_table(spark, data, "forecast_history")
        .selectExpr(
            "country",
            "region",
            "dw_source_create_nm",
            "time",
            "timezone_id",
            f"{utc_time} AS utc_time",
            "time_epoch",
        )
        .selectExpr(
            "* EXCEPT (time_epoch)",
            f"{to_epoch('time_epoch')} - {epoch_seconds('utc_time')} AS drift_seconds",
        )
    )


def approx_measure_quantiles(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute approximate percentiles of forecast temperature, wind and precipitation per country.

    The 1st, 50th, 95th and 99th percentiles come from mergeable sketches, which avoids a full sort per country.
    """
    probabilities = ", ".join(str(percentile / 100) for percentile in _PERCENTILES)
    profile_df = profile_columns(
        read_table(spark, data, "forecast_history"),
        ["country"],
        _QUANTILE_MEASURES,
        {
            "value_count": "count({0})",
            "estimates": f"percentile_approx({{0}}, array({probabilities}), {_QUANTILE_ACCURACY})",
        },
    )
    return (
        profile_df.filter("value_count > 0")
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array{_PERCENTILES}, estimates)) AS (pct, estimate)",
        )
        .selectExpr(
            "country", "column_name AS measure", "pct", "value_count", "estimate"
        )
    )
