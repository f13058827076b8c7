"""Reports on raw landed documents, before flattening imposes a schema.

Documents that exceed Spark's parser limits are included, with nulls for the parts that are too deep or too long.
"""

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions import exprs
from isobarn.functions.json import (
    EMPTY_STRUCT,
    as_string,
    entries,
    is_object,
    json_type,
    member_count,
    members,
)
from isobarn.operators.census import profile_json_paths
from isobarn.operators.flatten import (
    DAYS_PATH,
    HAS_LOCATION,
    forecast_days,
    parse_documents,
    parse_with_fallback,
)
from isobarn.operators.scoring import compute_forecast_errors
from isobarn.sources.tables import Tables, read_landed_documents


def document_sections(spark: SparkSession, data: Tables) -> DataFrame:
    """Explode landed JSON objects into one row per top-level key, excluding the current conditions."""
    return (
        parse_documents(parse_with_fallback(read_landed_documents(spark, data)))
        .selectExpr(
            "filename",
            "created_ts",
            f"explode({entries('document')}) AS (section, content)",
        )
        .filter("section != 'current'")
        .selectExpr(
            "*",
            f"{member_count('content')} AS members",
            "to_json(content) AS value_json",
        )
        .selectExpr(
            "filename",
            "created_ts",
            "section",
            f"{json_type('value_json')} AS json_type",
            "members",
            "value_json",
        )
    )


def tagged_day_payloads(spark: SparkSession, data: Tables) -> DataFrame:
    """Unpivot each forecast day into two rows: its astronomy data, tagged 'astro', and its hours, tagged 'hourly'."""
    days = members(
        "document", DAYS_PATH, "STRUCT<date: VARIANT, astro: VARIANT, hour: VARIANT>"
    )
    payloads = (
        "stack(2, 'astro', one_day.astro, 'hourly', one_day.hour) AS (tag, payload)"
    )
    return (
        parse_documents(parse_with_fallback(read_landed_documents(spark, data)))
        .selectExpr("filename", f"explode({days}) AS one_day")
        .selectExpr("filename", f"{as_string('one_day.date')} AS day_date", payloads)
        .selectExpr(
            "filename",
            "day_date",
            "tag",
            f"{member_count('payload')} AS members",
            "if(is_variant_null(payload), NULL, to_json(payload)) AS payload_json",
        )
    )


def document_shape_audit(spark: SparkSession, data: Tables) -> DataFrame:
    """Count landed documents by load date and shape, showing which are silently dropped or fan out when flattened."""
    shape = """CASE
        WHEN NOT is_object THEN 'not_object'
        WHEN NOT has_location THEN 'no_location'
        WHEN day_count = 0 THEN 'no_days'
        WHEN hour_count = 0 THEN 'no_hours'
        WHEN day_count > 1 THEN 'multi_day'
        ELSE 'single_day'
    END"""
    return (
        parse_documents(parse_with_fallback(read_landed_documents(spark, data)))
        .selectExpr("*", f"{forecast_days(EMPTY_STRUCT)} AS all_days")
        .selectExpr(
            "CAST(created_ts AS DATE) AS load_date",
            f"{is_object('document')} AS is_object",
            f"{HAS_LOCATION} AS has_location",
            "CAST(size(all_days) AS BIGINT) AS day_count",
            "size(flatten(all_days.hours)) AS hour_count",
        )
        .groupBy(*exprs("load_date", f"{shape} AS shape"))
        .agg(
            *exprs(
                "count(*) AS documents",
                "sum(hour_count) AS hours",
                "sum(if(has_location, greatest(day_count, 1) * greatest(hour_count, 1), 0)) AS flat_rows",
            )
        )
    )


def document_path_census(spark: SparkSession, data: Tables) -> DataFrame:
    """List every leaf path in the landed documents with its types and when it was seen, to detect schema drift.

    Paths look like `$.forecast.forecastday[].hour[].temp_c`.
    """
    return profile_json_paths(read_landed_documents(spark, data))


def forecast_error_vs_current(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute temperature forecast error per country against later observations at the same coordinates."""
    return (
        compute_forecast_errors(parse_with_fallback(read_landed_documents(spark, data)))
        .selectExpr("country", "abs(error) AS miss")
        .groupBy("country")
        .agg(
            *exprs(
                "count(*) AS observations",
                "avg(miss) AS mean_abs_error",
                "max(miss) AS max_abs_error",
            )
        )
    )
