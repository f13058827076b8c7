"""Validate string-typed flat rows and cast them to the history schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from isobarn.functions.conversion import (
    all_decimals,
    checked_decimal,
    to_decimal,
    to_time,
)
from isobarn.schemas import FORECAST_SCHEMA, NUMBER_COLUMNS, REQUIRED_COLUMNS, TIMESTAMP

IS_COMPLETE = "({})".format(
    " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
)
"""The row has every required column. Empty text counts as present."""

HAS_VALID_TIME = f"({to_time('time')} IS NOT NULL)"

IS_CONVERTIBLE = f"({HAS_VALID_TIME} AND {all_decimals(NUMBER_COLUMNS)})"
"""The row's time and all its numeric values can be parsed. Never null."""

VALIDATION_STATUS = f"CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete' WHEN {IS_CONVERTIBLE} THEN 'loadable' ELSE 'unconvertible' END"

MISSING_COLUMNS = "concat_ws(',', {})".format(
    ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in REQUIRED_COLUMNS)
)
"""The required columns that the row lacks, joined by commas."""

Corrections = Mapping[str, str | None]
"""A mapping from unparseable numeric strings to their replacements."""

NULL_PLACEHOLDERS: Corrections = dict.fromkeys(("", "--", "N/A", "NaN"))
"""Corrections that turn the usual placeholders for a missing number into null."""


def convert_validated(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the typed forecast columns, dw_source_create_nm and `keep` for rows already validated as loadable."""
    numeric_exprs = {name: checked_decimal(name) for name in NUMBER_COLUMNS}
    parsed_time_df = df.selectExpr(
        "* EXCEPT (time)", f"CAST(time AS {TIMESTAMP}) AS time"
    )
    return parsed_time_df.selectExpr(*_forecast_columns(numeric_exprs), *keep)


def filter_and_parse_time(df: DataFrame) -> DataFrame:
    """Filter to complete rows with a valid `time` and cast it to a timestamp. Numeric columns remain strings."""
    return df.filter(f"{IS_COMPLETE} AND {HAS_VALID_TIME}").selectExpr(
        "* EXCEPT (time)", f"try_cast(time AS {TIMESTAMP}) AS time"
    )


def convert_leniently(parsed_time_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert the output of `filter_and_parse_time` to the same columns as `convert_validated`.

    Unparseable numbers become null and are counted in an additional `bad_values` column.
    """
    typed_df = parsed_time_df.selectExpr(
        "*", *(f"{to_decimal(name)} AS typed_{name}" for name in NUMBER_COLUMNS)
    )
    failure_count = " + ".join(
        f"CAST({name} IS NOT NULL AND typed_{name} IS NULL AS INT)"
        for name in NUMBER_COLUMNS
    )
    numeric_exprs = {name: f"typed_{name}" for name in NUMBER_COLUMNS}
    return typed_df.selectExpr(
        *_forecast_columns(numeric_exprs), f"{failure_count} AS bad_values", *keep
    )


def correct_numbers(df: DataFrame, corrections: Corrections) -> DataFrame:
    """Replace exact string matches in the numeric columns, such as '12,5' with '12.5' or 'N/A' with null."""
    return df.replace(dict(corrections), subset=list(NUMBER_COLUMNS))


def find_unconvertible_values(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return column_name, raw_value and `keep` for each unconvertible value in a complete row."""
    converters = {"time": to_time, **dict.fromkeys(NUMBER_COLUMNS, to_decimal)}
    map_args = ", ".join(f"'{name}', {name}" for name in converters)
    is_invalid = f"if(column_name = 'time', {to_time('raw_value')} IS NULL, {to_decimal('raw_value')} IS NULL)"
    return (
        df.filter(f"{IS_COMPLETE} AND NOT {IS_CONVERTIBLE}")
        .selectExpr(f"explode(map({map_args})) AS (column_name, raw_value)", *keep)
        .filter(f"raw_value IS NOT NULL AND {is_invalid}")
    )


def _forecast_columns(numeric_exprs: dict[str, str]) -> list[str]:
    derived_exprs = {"forecast_date": "CAST(time AS DATE)", **numeric_exprs}
    columns = [
        f"{derived_exprs[name]} AS {name}" if name in derived_exprs else name
        for name in FORECAST_SCHEMA
    ]
    return [*columns, "filename AS dw_source_create_nm"]
