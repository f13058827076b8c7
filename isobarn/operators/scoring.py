"""Match observed conditions to the latest preceding forecast."""

from pyspark.sql import DataFrame

from isobarn.functions import exprs
from isobarn.functions.json import as_number, as_string, variant_at
from isobarn.operators.flatten import forecast_hours, parse_documents

_POINT_KEY = ("country", "region", "lat", "lon")
_SECONDS_PER_HOUR = 3600


def compute_forecast_errors(documents: DataFrame) -> DataFrame:
    """Return the point, `epoch` and temperature `error` (forecast minus observed) for each observation with a forecast.

    An observation is a distinct point, timestamp and temperature from a document's `current` section. It is matched to
    the forecast hour covering that point and timestamp, from the latest document fetched before the observation. Ties
    are broken by the highest temperature.

    This implements an as-of join using window functions. Both event types are ordered by time within each point and
    forecast hour, with forecasts at their fetch time, and each observation takes the preceding forecast. A window
    partition contains only the distinct events of one point and clock hour, which avoids a self-join on documents.
    """
    point_columns = ", ".join(_POINT_KEY)
    # A forecast hour covering a timestamp starts in either the same clock hour or the previous one.
    clock_hours_expr = f"""if(hour_start IS NULL,
        array(floor(epoch / {_SECONDS_PER_HOUR}), floor(epoch / {_SECONDS_PER_HOUR} - 1)),
        array(floor(hour_start / {_SECONDS_PER_HOUR})))"""
    hour_starts_expr = f"""if(hour_start IS NULL,
        filter(starts, start -> start <= epoch AND epoch - start < {_SECONDS_PER_HOUR}),
        array(hour_start))"""
    # Observations sort first on equal timestamps, so only strictly earlier forecasts match.
    latest_forecast_expr = f"""max(if(is_forecast, struct(epoch, temp_c), NULL))
        OVER (PARTITION BY {point_columns}, clock_hour, timeline ORDER BY epoch, is_forecast)"""
    return (
        _extract_events(documents)
        .selectExpr("*", f"explode({clock_hours_expr}) AS clock_hour")
        .selectExpr(
            "*",
            f"collect_set(hour_start) OVER (PARTITION BY {point_columns}, clock_hour) AS starts",
        )
        .selectExpr(
            "*",
            "hour_start IS NOT NULL AS is_forecast",
            f"explode({hour_starts_expr}) AS timeline",
        )
        .selectExpr(
            *_POINT_KEY,
            "epoch",
            "temp_c",
            "is_forecast",
            f"{latest_forecast_expr} AS forecast",
        )
        .filter("NOT is_forecast AND forecast IS NOT NULL")
        .groupBy(*_POINT_KEY, "epoch", "temp_c")
        .agg(*exprs("max(forecast) AS forecast"))
        .selectExpr(*_POINT_KEY, "epoch", "forecast.temp_c - temp_c AS error")
    )


def _extract_events(documents: DataFrame) -> DataFrame:
    """Extract distinct observations (hour_start is null) and forecast hours (epoch is the fetch time) in one parse."""

    def extract_number(column: str, path: str) -> str:
        return as_number(variant_at(column, path))

    observation_expr = f"""named_struct('hour_start', CAST(NULL AS DOUBLE),
        'epoch', {extract_number("document", "$.current.last_updated_epoch")},
        'temp_c', {extract_number("document", "$.current.temp_c")})"""
    hours_expr = forecast_hours("STRUCT<time_epoch: VARIANT, temp_c: VARIANT>")
    forecasts_expr = f"""filter(
        transform({hours_expr}, one_hour -> named_struct('hour_start', {as_number("one_hour.time_epoch")},
            'epoch', fetched, 'temp_c', {as_number("one_hour.temp_c")})),
        event -> event.hour_start IS NOT NULL)"""
    return (
        parse_documents(documents)
        .selectExpr(
            "document",
            f"{as_string(variant_at('document', '$.location.country'))} AS country",
            f"{as_string(variant_at('document', '$.location.region'))} AS region",
            f"{extract_number('document', '$.location.lat')} AS lat",
            f"{extract_number('document', '$.location.lon')} AS lon",
            f"{extract_number('document', '$.location.localtime_epoch')} AS fetched",
        )
        .selectExpr(
            *_POINT_KEY, f"inline(concat(array({observation_expr}), {forecasts_expr}))"
        )
        .dropna(subset=[*_POINT_KEY, "epoch", "temp_c"])
        .distinct()
    )
