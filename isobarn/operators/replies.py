"""Derive the producer's call status and target file name from API responses."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from isobarn.functions.json import is_json, may_exceed_parser_limits
from isobarn.functions.large_json import has_key

# A daily file is named <place>/forecast_details_<yyyy-MM-dd>.json.
FILE_PREFIX = "forecast_details_"
FILE_SUFFIX = ".json"


def daily_file_name_sql(date_expr: str) -> str:
    """Build SQL for a forecast date's file name, without the directory."""
    return f"concat('{FILE_PREFIX}', CAST({date_expr} AS STRING), '{FILE_SUFFIX}')"


def with_target_file(responses: DataFrame) -> DataFrame:
    """Add forecast_date (the day after the call) and the filename for that place and date."""
    dated_df = responses.selectExpr(
        "*", "date_add(CAST(called_ts AS DATE), 1) AS forecast_date"
    )
    return dated_df.selectExpr(
        "*", f"concat(place, '/', {daily_file_name_sql('forecast_date')}) AS filename"
    )


def get_call_status(responses: DataFrame) -> DataFrame:
    """Return one status row per API call, without the response body.

    A call succeeds if its body is valid JSON, regardless of HTTP status, so API error responses are stored like
    forecasts and flagged with `wrong_payload`.
    """
    message_expr = """CASE
        WHEN stored THEN concat('stored the forecast for ', CAST(forecast_date AS STRING))
        ELSE coalesce(error_text, if(body IS NULL, 'no reply', 'the reply is not JSON'))
    END"""
    return (
        _with_has_location(with_target_file(responses))
        .selectExpr("*", "has_location IS NOT NULL AS stored")
        .selectExpr(
            "call_id",
            "called_ts",
            "filename",
            "forecast_date",
            "if(stored, 200, 500) AS status_code",
            "if(stored, 'Success', 'Failure') AS status",
            "stored AND NOT has_location AS wrong_payload",
            f"{message_expr} AS message",
        )
    )


def _with_has_location(responses: DataFrame) -> DataFrame:
    """Add `has_location`, which is null unless the body is valid JSON.

    Only bodies that Spark's parser may have rejected for their size or depth fall back to Python.
    """

    def check_has_location(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [body and has_key(body, "location") for body in bodies.to_pylist()],
            pa.bool_(),
        )

    checked_df = responses.selectExpr("*", f"{is_json('body')} AS parsed").selectExpr(
        "* EXCEPT (parsed)",
        "if(parsed, array_contains(json_object_keys(body), 'location') IS TRUE, NULL) AS has_location",
        f"if(NOT parsed AND {may_exceed_parser_limits('body')}, body, NULL) AS doubtful",
    )
    fallback_expr = arrow_udf(check_has_location, "BOOLEAN")("doubtful")
    return checked_df.withColumn(
        "has_location", coalesce("has_location", fallback_expr)
    ).drop("doubtful")


def without_repeated_keys(text: str) -> str:
    """Deduplicate JSON object keys, keeping the last value, so that the document can be ingested.

    The text is returned unchanged if it has no duplicate keys, is not valid JSON, or exceeds the Python parser's
    limits on nesting depth or number length.
    """
    has_duplicates = False

    def deduplicate_keys(pairs: list[tuple[str, object]]) -> dict:
        nonlocal has_duplicates
        entries = dict(pairs)
        has_duplicates = has_duplicates or len(entries) < len(pairs)
        return entries

    try:
        value = json.loads(text, object_pairs_hook=deduplicate_keys)
        return json.dumps(value) if has_duplicates else text
    except (RecursionError, ValueError):
        return text
