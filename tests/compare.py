"""Helpers for comparing results regardless of row order."""

import json
from collections import Counter
from pathlib import Path

import duckdb

from isobarn.schemas import INPUT_TABLES

# JSON string columns, compared by parsed value so that formatting is ignored.
_JSON_COLUMNS = {"body", "src_json", "value_json", "payload_json"}


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def values(df, *columns):
    """Collect columns or SQL expressions into a sorted list: scalars for one column, tuples for several."""
    collected = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.selectExpr(*columns).collect()
    ]
    return sorted(collected, key=str)


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if hasattr(table, "toArrow") else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    if _equal_when_sorted(actual, expected):
        return
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{actual.column_names}\nsurplus: {extra[:3]}\nmissing: {missing[:3]}"


def _get_column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _equal_when_sorted(actual, expected):
    """Compare sorted tables as a fast path for large results. On a mismatch, the caller compares row by row."""
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type.num_fields == 0
    ]
    return actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns


def _row_counts(table):
    columns = [
        [_normalize_value(name, value) for value in table[name].to_pylist()]
        for name in table.column_names
    ]
    return Counter(zip(*columns, strict=True))


def _normalize_value(column_name, value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, str) and column_name in _JSON_COLUMNS:
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value
