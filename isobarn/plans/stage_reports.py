"""Stage reports: file listings, files that ingestion would reject or miss, and file lineage."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions import exprs
from isobarn.functions.times import seconds_between
from isobarn.operators.joins import join_lookup
from isobarn.operators.replies import FILE_PREFIX, FILE_SUFFIX
from isobarn.operators.uploads import UNCHECKED, validate_files
from isobarn.operators.versions import IS_ACTIVE
from isobarn.session import checkpoint
from isobarn.sources import stage
from isobarn.sources.tables import Tables, filter_inserts, read_table

_DAILY_FILE_PATTERN = (
    rf"(?s)\A(.*)/{FILE_PREFIX}((?!0000)\d{{4}}-\d\d-\d\d){re.escape(FILE_SUFFIX)}\z"
)


def list_stage_files(spark: SparkSession, data: Tables) -> DataFrame:
    """List the currently staged files with their size, checksum, modification time and upload count."""
    # Compute size and checksum during the scan to avoid shuffling file bodies.
    upload_struct = "struct(put_ts, put_id, CAST(octet_length(body) AS BIGINT) AS size_bytes, md5(body) AS md5)"
    return (
        read_table(spark, data, "stage_files")
        .selectExpr("filename", f"{upload_struct} AS upload")
        .groupBy("filename")
        .agg(*exprs("max(upload) AS latest", "count(*) AS uploads"))
        .selectExpr(
            "filename",
            "latest.put_id",
            "latest.put_ts AS last_modified",
            "latest.size_bytes",
            "latest.md5",
            "uploads",
        )
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files in a stage folder with stored size and modification time, without opening them."""
    return stage.list_files(spark, folder).withColumnRenamed("put_ts", "last_modified")


def skipped_file_report(spark: SparkSession, data: Tables) -> DataFrame:
    """List uploads that would yield no documents, with the skip reason and whether a later upload fixes the file."""
    validated_df = validate_files(read_table(spark, data, "stage_files", spread=True))
    upload_columns = ("put_id", "filename", "put_ts")
    result_columns = ("good_lines", "skip_reason")
    unchecked_body_expr = f"if(skip_reason = '{UNCHECKED}', body, NULL) AS body"
    results_df = checkpoint(
        validated_df.selectExpr(*upload_columns, *result_columns, unchecked_body_expr)
    )
    unchecked_df = results_df.filter("body IS NOT NULL").drop(*result_columns)
    results_df = results_df.filter("body IS NULL").drop("body")
    if not unchecked_df.isEmpty():
        results_df = results_df.union(
            checkpoint(
                validate_files(unchecked_df, unlimited=True).select(
                    *upload_columns, *result_columns
                )
            )
        )
    latest_valid_df = (
        results_df.groupBy("filename")
        .agg(
            *exprs(
                "max(if(skip_reason IS NULL, struct(put_ts, put_id), NULL)) AS good",
                "count(skip_reason) AS bad",
            )
        )
        .filter("bad > 0 AND good IS NOT NULL")
        .drop("bad")
    )
    return join_lookup(
        results_df.filter("skip_reason IS NOT NULL"), latest_valid_df, ["filename"]
    ).selectExpr(
        "put_id",
        "filename",
        "CAST(good_lines AS BIGINT) AS good_lines",
        "skip_reason AS reason",
        "coalesce(good > struct(put_ts, put_id), false) AS mended",
    )


def overwritten_file_report(spark: SparkSession, data: Tables) -> DataFrame:
    """Find files uploaded more than once. Ingestion loads each filename only once, so it misses the newer content.

    File bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    return (
        read_table(spark, data, "stage_files")
        .selectExpr("filename", "put_ts", "put_id", "sha2(body, 256) AS digest")
        .groupBy("filename")
        .agg(
            *exprs(
                "count(*) AS uploads",
                "count(DISTINCT digest) AS distinct_bodies",
                "min(struct(put_ts, put_id, digest)) AS earliest",
                "max(struct(put_ts, put_id, digest)) AS latest",
            )
        )
        .filter("uploads > 1")
        .selectExpr(
            "filename",
            "uploads",
            "distinct_bodies",
            "earliest.put_id AS first_put_id",
            "latest.put_id AS last_put_id",
            "earliest.digest != latest.digest AS content_changed",
            f"{seconds_between('earliest.put_ts', 'latest.put_ts')} AS seconds_between",
        )
    )


def missing_daily_files(spark: SparkSession, data: Tables) -> DataFrame:
    """Find gaps in each place's daily files between its first and last forecast dates.

    Only filenames are read, and they are deduplicated to one row per place and date before the window function.
    """
    return (
        read_table(spark, data, "stage_files")
        .selectExpr(
            f"regexp_extract(filename, r'{_DAILY_FILE_PATTERN}', 1) AS place",
            f"try_cast(nullif(regexp_extract(filename, r'{_DAILY_FILE_PATTERN}', 2), '') AS DATE) AS file_date",
        )
        .filter("file_date IS NOT NULL")
        .distinct()
        .selectExpr(
            "place",
            "date_add(lag(file_date) OVER (PARTITION BY place ORDER BY file_date), 1) AS gap_start",
            "date_sub(file_date, 1) AS gap_end",
        )
        .filter("gap_start <= gap_end")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS missing_days")
    )


def notice_delivery_audit(
    spark: SparkSession, data: Tables, late_after_seconds: int = 300
) -> DataFrame:
    """Count uploads per day with late, duplicate or missing notifications. Missing ones require a backfill."""
    notifications_df = (
        read_table(spark, data, "file_notices")
        .filter("event_name = 'created'")
        .groupBy("put_id")
        .agg(
            *exprs(
                "min(sent_ts) AS first_sent", "min(notice_id) < max(notice_id) AS twice"
            )
        )
    )
    return (
        read_table(spark, data, "stage_files")
        .join(notifications_df, "put_id", "left")
        .selectExpr(
            "CAST(put_ts AS DATE) AS put_date",
            "twice",
            f"{seconds_between('put_ts', 'first_sent')} AS delay",
        )
        .groupBy("put_date")
        .agg(
            *exprs(
                "count(*) AS uploads",
                "count_if(delay IS NULL) AS unannounced",
                "count_if(twice) AS announced_twice",
                f"count_if(delay > {late_after_seconds:d}) AS late",
                "max(delay) AS max_delay_seconds",
            )
        )
    )


def file_lineage(spark: SparkSession, data: Tables) -> DataFrame:
    """Count rows per filename in the stage, each layer and both retry queues, and report the furthest layer reached.

    The six tables are unioned and aggregated once instead of joined.
    """
    layers = {
        "uploads": read_table(spark, data, "stage_files"),
        "landing_rows": filter_inserts(read_table(spark, data, "forecast_landing")),
        "landing_parked_rows": read_table(spark, data, "landing_parked"),
        "flat_rows": filter_inserts(read_table(spark, data, "forecast_flat")),
        "flat_parked_rows": read_table(spark, data, "flat_parked"),
    }
    tagged_dfs = [
        df.selectExpr("filename", f"'{name}' AS layer", "false AS active")
        for name, df in layers.items()
    ]
    history_df = read_table(spark, data, "forecast_history").selectExpr(
        "dw_source_create_nm", "'history_rows'", IS_ACTIVE
    )
    count_exprs = [
        f"count_if(layer = '{name}') AS {name}" for name in (*layers, "history_rows")
    ]
    furthest_layer_expr = """CASE
        WHEN history_rows > 0 THEN 'history'
        WHEN flat_rows + flat_parked_rows > 0 THEN 'flat'
        WHEN landing_rows + landing_parked_rows > 0 THEN 'landing'
        ELSE 'stage'
    END"""
    return (
        reduce(DataFrame.union, [*tagged_dfs, history_df])
        .groupBy("filename")
        .agg(*exprs(*count_exprs, "count_if(active) AS active_rows"))
        .selectExpr("*", f"{furthest_layer_expr} AS furthest_layer")
    )


def ignored_deletes_report(spark: SparkSession, data: Tables) -> DataFrame:
    """List files with rows deleted from the landing or flat table. Loads never propagate these deletes downstream.

    For each layer and filename, `inserted_rows` distinguishes a replacement from a plain delete, and `active_rows`
    counts the file's rows that are still active in the history table.
    """
    layer_sources = {
        "landing": ("forecast_landing", "created_ts"),
        "flat": ("forecast_flat", "dw_createts"),
    }
    change_dfs = [
        read_table(spark, data, table).selectExpr(
            "filename",
            f"'{layer}' AS layer",
            "metadata_action = 'DELETE' AS deleted",
            f"{ts_column} AS changed_ts",
        )
        for layer, (table, ts_column) in layer_sources.items()
    ]
    active_df = read_table(spark, data, "forecast_history").filter(IS_ACTIVE)
    layer_structs = ", ".join(
        f"""struct('{layer}' AS layer,
            count_if(layer = '{layer}' AND deleted) AS deleted_rows,
            count_if(layer = '{layer}' AND NOT deleted) AS inserted_rows,
            max(if(layer = '{layer}' AND deleted, changed_ts, NULL)) AS last_deleted)"""
        for layer in layer_sources
    )
    return (
        reduce(
            DataFrame.union,
            [
                *change_dfs,
                active_df.selectExpr(
                    "dw_source_create_nm", "'history'", "NULL", "NULL"
                ),
            ],
        )
        .groupBy("filename")
        .agg(
            *exprs(
                f"array({layer_structs}) AS layers",
                "count_if(layer = 'history') AS active_rows",
            )
        )
        .selectExpr("filename", "inline_outer(layers)", "active_rows")
        .filter("deleted_rows > 0")
    )
