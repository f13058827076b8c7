"""Deduplicate uploads by filename, validate their JSON and split them into documents."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, pandas_udf

from isobarn.functions import exprs
from isobarn.functions.json import (
    as_string,
    variant_at,
    non_blank_lines,
    is_object,
    may_exceed_parser_limits,
    parse_strict,
)
from isobarn.functions.large_json import check_lines, check_record
from isobarn.operators.joins import fetch_by_id

UNCHECKED = "unchecked"

# Columns that only chunked files have, with their defaults for files that were read whole.
_WHOLE_FILE_DEFAULTS = {"docs_before": "0", "problem": "CAST(NULL AS STRING)"}
_RECORDS_TYPE = "ARRAY<STRUCT<text: STRING, sound: BOOLEAN, is_object: BOOLEAN, local_time: STRING>>"


def as_uploads(files: DataFrame, upload_id_col: str = "put_id") -> DataFrame:
    """Map staged files to the ingest schema: filename, upload_id, arrived_ts and body."""
    return files.selectExpr(
        "filename", f"{upload_id_col} AS upload_id", "put_ts AS arrived_ts", "body"
    )


def get_earliest_uploads(uploads: DataFrame) -> DataFrame:
    """Return filename, arrived_ts and upload_id of the earliest upload per filename; ties go to the lowest id."""
    return _deduplicate_by_filename(uploads, "min")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return filename, arrived_ts and upload_id of the latest upload per filename, which overwrites earlier ones."""
    return _deduplicate_by_filename(uploads, "max")


def _deduplicate_by_filename(uploads: DataFrame, agg_func: str) -> DataFrame:
    # Aggregate instead of using a window: each task shuffles only one row per filename, however many uploads it has.
    agg_expr = f"{agg_func}(struct(arrived_ts, upload_id)) AS upload"
    return (
        uploads.groupBy("filename")
        .agg(*exprs(agg_expr))
        .selectExpr("filename", "upload.*")
    )


def attach_bodies(selected_uploads: DataFrame, uploads: DataFrame) -> DataFrame:
    """Join the selected uploads to their bodies, which are not read before this step."""
    return fetch_by_id(
        uploads.drop("arrived_ts"),
        selected_uploads.select("upload_id", "arrived_ts"),
        "upload_id",
    )


def validate_files(files: DataFrame, *, unlimited: bool = False) -> DataFrame:
    """Parse each string or binary `body` once, and add `records`, `good_lines` and `skip_reason`.

    A body must be one JSON value or one per non-blank line, with no duplicate keys in any object. `records` holds the
    text and fetch time (location.localtime) of each. One invalid record rejects the whole file. `skip_reason` is:

    * the `problem` that prevented reading the body: 'absent', 'damaged' or 'too_large' for a Spark row;
    * 'not_utf8';
    * 'empty': only spaces, tabs and line breaks;
    * 'partly_valid': some lines, counted in `good_lines`, are valid objects;
    * 'invalid'.

    Spark's parser also rejects input beyond its depth and length limits. Files that may have hit those limits get the
    reason `UNCHECKED`, and the caller retries those few with `unlimited`, which parses in Python.
    """
    needs_fallback = (
        "false" if unlimited else may_exceed_parser_limits("CAST(body AS STRING)")
    )
    skip_reason = f"""CASE
        WHEN body IS NULL THEN coalesce(problem, 'damaged')
        WHEN records IS NULL THEN 'not_utf8'
        WHEN size(records) = 0 THEN 'empty'
        WHEN forall(records, item -> item.sound) THEN NULL
        WHEN {needs_fallback} THEN '{UNCHECKED}'
        ELSE if(good_lines > 0, 'partly_valid', 'invalid')
    END"""
    defaults = (
        f"{value} AS {name}"
        for name, value in _WHOLE_FILE_DEFAULTS.items()
        if name not in files.columns
    )
    records = (
        array(pandas_udf(_parse_records_python, _RECORDS_TYPE)("utf8"))
        if unlimited
        else _parse_records_native()
    )
    return (
        files.selectExpr(
            "*", *defaults, "try_validate_utf8(CAST(body AS STRING)) AS utf8"
        )
        # Exploding the one-element array keeps the optimizer from inlining the parse into downstream filters.
        .withColumn("records", explode(records))
        .selectExpr(
            "* EXCEPT (utf8)",
            "size(filter(records, item -> item.is_object)) AS good_lines",
        )
        .selectExpr("* EXCEPT (problem)", f"{skip_reason} AS skip_reason")
    )


def split_documents(files: DataFrame, *, unlimited: bool = False) -> DataFrame:
    """Explode each valid file into one row per document, with doc_no (1-based), src_json and local_time.

    Any other file yields a single row with its skip_reason and its body as binary.
    """
    passthrough_cols = [
        *(
            name
            for name in files.columns
            if name not in ("body", *_WHOLE_FILE_DEFAULTS)
        ),
        "docs_before",
        "skip_reason",
    ]
    return (
        validate_files(files, unlimited=unlimited)
        .selectExpr(
            *passthrough_cols,
            "if(skip_reason IS NULL, NULL, CAST(body AS BINARY)) AS body",
            "if(skip_reason IS NULL, records, NULL) AS records",
        )
        .selectExpr(
            *passthrough_cols, "body", "posexplode_outer(records) AS (position, record)"
        )
        .selectExpr(
            *passthrough_cols,
            "body",
            "docs_before + position + 1 AS doc_no",
            "record.text AS src_json",
            "record.local_time",
        )
    )


def _parse_records_native() -> Column:
    fetch_time = as_string(variant_at("parsed", "$[0].location.localtime"))

    def build_record_expr(text: str) -> str:
        record_struct = f"""named_struct('text', {text}, 'sound', parsed IS NOT NULL,
            'is_object', {is_object("parsed", "$[0]")}, 'local_time', {fetch_time})"""
        return f"transform(array({parse_strict(text)}), parsed -> {record_struct})[0]"

    line_records = (
        f"transform({non_blank_lines('utf8')}, single -> {build_record_expr('single')})"
    )
    return expr(
        f"transform(array({build_record_expr('utf8')}), whole -> if(whole.sound, array(whole), {line_records}))"
    )


def _parse_records_python(texts: pd.Series) -> pd.Series:
    def parse_records(text: str) -> list[dict]:
        file_record = check_record(text)
        return [
            record._asdict()
            for record in ([file_record] if file_record.sound else check_lines(text))
        ]

    return pd.Series(
        [None if text is None else parse_records(text) for text in texts], dtype=object
    )
