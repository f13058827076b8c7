"""Flatten nested forecast documents into string-typed rows, one per forecast hour.

A document's location, days and hours are all extracted from the same input row, so flattening takes one scan and one
parse per document, with no join or shuffle.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    expr,
    lit,
    map_filter,
    nullif,
    pandas_udf,
    to_json,
    try_element_at,
)

from isobarn.functions.json import (
    EMPTY_STRUCT,
    variant_at,
    entries,
    members,
    parse,
    parse_for_text,
    read_as,
    string_struct_type,
)
from isobarn.functions.large_json import within_limits
from isobarn.operators.stored_documents import holds_variants
from isobarn.schemas import ASTRO_FIELDS, HOUR_FIELDS, LOCATION_FIELDS, SOURCE_NAME

Pairing = Literal["document", "day"]

DAYS_PATH = "$.forecast.forecastday"
HAS_LOCATION = f"{variant_at('document', '$.location')} IS NOT NULL"

# The flat columns that precede the hourly fields.
_LEADING_COLUMNS = (
    "filename",
    f"'{SOURCE_NAME}' AS source",
    *(f"place.{key} AS {name}" for name, key in LOCATION_FIELDS.items()),
    "astro.*",
)


def forecast_days(hour_type: str, astro_type: str = EMPTY_STRUCT) -> str:
    """Build SQL that extracts the days of `document`, each with `astro` and an `hours` array of the given types.

    Days and hours are the elements of an array or, rarely, the values of an object.
    """
    array_expr = members(
        "document", DAYS_PATH, f"STRUCT<astro: {astro_type}, hour: ARRAY<{hour_type}>>"
    )
    map_expr = members("document", DAYS_PATH, f"STRUCT<hour: MAP<STRING, {hour_type}>>")
    day_expr = "named_struct('astro', listed.astro, 'hours', coalesce(listed.hour, map_values(keyed.hour), array()))"
    return f"zip_with({array_expr}, {map_expr}, (listed, keyed) -> {day_expr})"


def forecast_hours(hour_type: str) -> str:
    """Build SQL that extracts the hours of all days in `document` as a single array."""
    return f"flatten({forecast_days(hour_type)}.hours)"


def parse_documents(documents: DataFrame, *, for_text: bool = False) -> DataFrame:
    """Replace `src_json` (string or variant) with a `document` variant, keeping unparseable text in `unparsed`."""
    if holds_variants(documents):
        fallback_expr = (
            "src_text" if "src_text" in documents.columns else "CAST(NULL AS STRING)"
        )
        return documents.withColumnRenamed("src_json", "document").selectExpr(
            "*", f"{fallback_expr} AS unparsed"
        )
    parse_expr = parse_for_text("src_json") if for_text else parse("src_json")
    # Exploding a one-element array prevents the optimizer from inlining the parse into downstream filters.
    parsed_df = documents.selectExpr("*", f"explode(array({parse_expr})) AS document")
    return parsed_df.selectExpr(
        "* EXCEPT (src_json)", "if(document IS NULL, src_json, NULL) AS unparsed"
    )


def prune_unparsed(df: DataFrame) -> DataFrame:
    """Replace `unparsed` with a `src_json` column pruned to the depth and length limits of Spark's parser."""

    def prune_json(texts: pd.Series) -> pd.Series:
        return texts.map(within_limits, na_action="ignore")

    return df.withColumn("src_json", pandas_udf(prune_json, "STRING")("unparsed")).drop(
        "unparsed"
    )


def parse_with_fallback(documents: DataFrame, *, for_text: bool = False) -> DataFrame:
    """Parse every `src_json` to a variant in a single pass, for jobs that write no intermediate output to reprocess.

    Only documents that Spark's parser rejects fall back to Python, where parts that are too deep or too long are
    replaced with JSON nulls.
    """
    df = prune_unparsed(
        parse_documents(documents, for_text=for_text)
    ).withColumnRenamed("src_json", "reduced")
    variant_expr = (
        f"explode(array(coalesce(document, {parse_for_text('reduced')}))) AS src_json"
    )
    return df.selectExpr("* EXCEPT (document, reduced)", variant_expr).drop("src_text")


def flatten(
    documents: DataFrame, pairing: Pairing = "document", keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten documents into the columns filename through windchill_f, followed by the input columns in `keep`.

    Only objects with a `location` key produce rows; missing days or hours produce a row with nulls in those columns.
    `pairing` controls how astronomy data is matched to hours. "document" pairs each hour with every day in its
    document, as the flat table requires, so two days of 24 hours produce 96 rows. "day" uses only the hour's own day.

    If `keep` includes `unparsed`, a document that Spark cannot parse also produces a row, with its text in that column.
    """
    hours_df = _explode_hours(documents, pairing, string_struct_type(HOUR_FIELDS), keep)
    return hours_df.selectExpr(*_LEADING_COLUMNS, "one_hour.*", *keep)


def flatten_wide(
    documents: DataFrame, extra_columns: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten documents like `flatten`, but preserve every hourly field.

    `extra_columns` maps additional column names to hour keys. Unmapped keys are collected in
    `other_hour_fields`, a JSON object that is null when there are none.
    """
    # Keys come from the data, so they are passed as literals and never interpolated into SQL.
    mapped_keys = concat(expr(f"array{HOUR_FIELDS}"), lit(list(extra_columns.values())))
    fields = col("all_fields")
    unmapped_fields = map_filter(
        fields, lambda key, _: ~array_contains(mapped_keys, key)
    )
    extra_exprs = {
        name: try_element_at(fields, lit(key)).cast("string")
        for name, key in extra_columns.items()
    }
    return (
        _explode_hours(documents, "document", "VARIANT", keep)
        .selectExpr(
            "*",
            f"{read_as('one_hour', '$', string_struct_type(HOUR_FIELDS))} AS measures",
        )
        .selectExpr(
            *_LEADING_COLUMNS,
            "measures.*",
            *keep,
            f"{entries('one_hour')} AS all_fields",
        )
        .withColumns(
            {
                **extra_exprs,
                "other_hour_fields": nullif(to_json(unmapped_fields), lit("{}")),
            }
        )
        .drop("all_fields")
    )


def count_hour_keys(documents: DataFrame) -> DataFrame:
    """Return each hourly `key` found in flattenable documents, with the number of `documents` that contain it."""
    hours_expr = forecast_hours(f"MAP<STRING, {EMPTY_STRUCT}>")
    keys = f"array_distinct(flatten(transform({hours_expr}, one_hour -> coalesce(map_keys(one_hour), array()))))"
    keys_df = (
        parse_documents(parse_with_fallback(documents))
        .where(HAS_LOCATION)
        .selectExpr(f"explode({keys}) AS key")
    )
    return keys_df.groupBy("key").agg(expr("count(*) AS documents"))


def _explode_hours(
    documents: DataFrame, pairing: Pairing, hour_type: str, keep: Sequence[str]
) -> DataFrame:
    """Explode documents into rows of filename, the `keep` columns, the `place` and `astro` structs, and `one_hour`."""
    if pairing not in ("document", "day"):
        raise ValueError(f"pairing must be 'document' or 'day', not {pairing!r}")
    passthrough_columns = ("filename", *keep)
    hours_column = "all_hours" if pairing == "document" else "one_day.hours"
    return (
        parse_documents(documents, for_text=True)
        .where(
            f"{HAS_LOCATION} OR unparsed IS NOT NULL"
            if "unparsed" in keep
            else HAS_LOCATION
        )
        .selectExpr(
            *passthrough_columns,
            f"{read_as('document', '$.location', string_struct_type(LOCATION_FIELDS.values()))} AS place",
            f"{forecast_days(hour_type, string_struct_type(ASTRO_FIELDS))} AS all_days",
        )
        .selectExpr("*", "flatten(all_days.hours) AS all_hours")
        .selectExpr(
            *passthrough_columns,
            "place",
            "all_hours",
            "explode_outer(all_days) AS one_day",
        )
        .selectExpr(
            *passthrough_columns,
            "place",
            "one_day.astro",
            f"explode_outer({hours_column}) AS one_hour",
        )
    )
