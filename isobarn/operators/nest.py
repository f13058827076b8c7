"""Rebuild nested forecast documents from history rows: the inverse of flattening."""

from pyspark.sql import DataFrame

from isobarn.functions import exprs
from isobarn.functions.times import format_to_minute
from isobarn.operators.replies import daily_file_name_sql
from isobarn.schemas import DECIMAL, HOUR_FIELDS, POINT_KEY

_DOCUMENT_SCHEMA = f"""
    location STRUCT<country: STRING, region: STRING, lat: {DECIMAL}, lon: {DECIMAL}>,
    forecast STRUCT<forecastday: ARRAY<STRUCT<date: STRING, hour: ARRAY<STRUCT<time: STRING>>>>>"""


def nest_history(history: DataFrame) -> DataFrame:
    """Return forecast_date and a single-line JSON `body` for each point and date, with hours sorted by time.

    Duplicate hours are counted first and expanded during serialization, so only distinct hours are collected.
    """
    # Time is the first field, so the serialized hours sort chronologically.
    fields = ", ".join(
        [
            f"{format_to_minute('time')} AS time",
            *(name for name in HOUR_FIELDS if name != "time"),
        ]
    )
    hours_json = "transform(sort_array(hours), item -> concat(item.text, repeat(concat(',', item.text), item.repeats)))"
    body_expr = f"""concat(
        '{{"location":', {_to_json("country, region, latitude AS lat, longitude AS lon")},
        ',"forecast":{{"forecastday":[{{"date":"', CAST(forecast_date AS STRING),
        '","hour":[', array_join({hours_json}, ','), ']}}]}}}}')"""
    return (
        history.selectExpr(*POINT_KEY, "forecast_date", f"{_to_json(fields)} AS text")
        .groupBy(*POINT_KEY, "forecast_date", "text")
        .agg(*exprs("CAST(count(*) - 1 AS INT) AS repeats"))
        .groupBy(*POINT_KEY, "forecast_date")
        .agg(*exprs("collect_list(struct(text, repeats)) AS hours"))
        .selectExpr("forecast_date", f"{body_expr} AS body")
    )


def _to_json(fields: str) -> str:
    return f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"


def add_document_metadata(documents: DataFrame) -> DataFrame:
    """Return each `body` produced by `nest_history` with its point, date, file name and hour count."""
    return (
        documents.selectExpr(
            "body", f"from_json(body, '{_DOCUMENT_SCHEMA}') AS outline"
        )
        .selectExpr(
            "body", "outline.location.*", "outline.forecast.forecastday[0] AS only_day"
        )
        .selectExpr(
            "country",
            "region",
            "lat AS latitude",
            "lon AS longitude",
            "CAST(only_day.date AS DATE) AS forecast_date",
            f"{daily_file_name_sql('only_day.date')} AS filename",
            "CAST(size(only_day.hour) AS BIGINT) AS hours",
            "body",
        )
    )
