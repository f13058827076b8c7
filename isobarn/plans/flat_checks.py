"""Data quality checks on flat rows pending the history load. None of them modifies the history."""

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions import exprs
from isobarn.functions.conversion import to_time
from isobarn.functions.times import HISTORY_SCHEDULE, timestamp
from isobarn.operators import runs
from isobarn.operators.conform import (
    IS_COMPLETE,
    MISSING_COLUMNS,
    convert_leniently,
    find_unconvertible_values,
    filter_and_parse_time,
)
from isobarn.operators.profile import profile_columns
from isobarn.operators.versions import IS_ACTIVE
from isobarn.schemas import (
    EXTRACTED_COLUMNS,
    FLAT_SCHEMA,
    LOCATION_KEY,
    REQUIRED_COLUMNS,
)
from isobarn.sources.tables import (
    Tables,
    read_new_flat_rows,
    read_parked_flat_rows,
    read_table,
    read_pending_flat_rows,
)
from isobarn.warehouse import Warehouse

_LOAD_DATE = "CAST(dw_createts AS DATE) AS load_date"

# 2 ** 14 buckets per sketch give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def typed_forecast_batch(
    spark: SparkSession, data: Tables, warehouse: str | None = None
) -> DataFrame:
    """Build the typed work table from new and parked flat rows, casting invalid numbers to null instead of failing.

    `bad_values` counts the invalid numbers per row. The table is sorted by location and date, then by hour descending.
    """
    parsed_rows = filter_and_parse_time(read_pending_flat_rows(spark, data))
    # Sort before converting, since the sort samples its input in a separate pass.
    # The last sort key lets rows with the same hour be split across partitions.
    sorted_rows = parsed_rows.orderBy(
        *exprs("country", "region", "CAST(time AS DATE)"),
        parsed_rows["time"].desc(),
        *exprs("spark_partition_id()"),
    )
    return Warehouse(spark, warehouse).work.replace(
        "typed batch", convert_leniently(sorted_rows)
    )


def rejected_flat_rows(
    spark: SparkSession, data: Tables, warehouse: str | None = None
) -> DataFrame:
    """Save the full rows that the history load drops for missing required fields, and report the missing fields."""
    new_rows = read_new_flat_rows(spark, data).selectExpr("'new' AS origin", "*")
    parked_rows = read_parked_flat_rows(spark, data).selectExpr(
        "'parked' AS origin", "*"
    )
    rejects = (
        new_rows.unionByName(parked_rows)
        .filter(f"NOT {IS_COMPLETE}")
        .selectExpr("*", f"{MISSING_COLUMNS} AS missing_columns")
    )
    saved_rejects = Warehouse(spark, warehouse).work.replace("rejects", rejects)
    return saved_rejects.selectExpr(
        "origin", "filename", "dw_createts", *REQUIRED_COLUMNS, "missing_columns"
    )


def conversion_failure_report(spark: SparkSession, data: Tables) -> DataFrame:
    """Report the values that would fail the strict history load, by column, with source file details."""
    return (
        find_unconvertible_values(
            read_pending_flat_rows(spark, data), keep=["filename", "dw_createts"]
        )
        .groupBy("column_name", "raw_value")
        .agg(
            *exprs(
                "count(*) AS failed_rows",
                "count(DISTINCT filename) AS files",
                "min(filename) AS first_file",
                "min(dw_createts) AS first_seen",
            )
        )
    )


def flat_null_profile(spark: SparkSession, data: Tables) -> DataFrame:
    """Count null and blank values per extracted column and load date, flagging the columns the history requires."""
    profile = profile_columns(
        read_new_flat_rows(spark, data),
        [_LOAD_DATE],
        EXTRACTED_COLUMNS,
        {
            "total_rows": "count(*)",
            "null_rows": "count(*) - count({0})",
            "blank_rows": "count_if(trim({0}) = '')",
        },
    )
    return profile.selectExpr("*", f"column_name IN {REQUIRED_COLUMNS} AS is_required")


def approx_flat_cardinality(spark: SparkSession, data: Tables) -> DataFrame:
    """Estimate the distinct count of each extracted column per load date, to detect constant or drifting columns."""
    # Hash the values first because the HLL sketch ignores empty strings.
    estimate = f"hll_sketch_estimate(hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {_HLL_LG_CONFIG_K}))"
    return profile_columns(
        read_new_flat_rows(spark, data),
        [_LOAD_DATE],
        EXTRACTED_COLUMNS,
        {"filled_rows": "count({0})", "distinct_estimate": estimate},
    )


def merge_impact_preview(spark: SparkSession, data: Tables) -> DataFrame:
    """Preview per location what merging the pending rows would add, replace or leave unchanged.

    `hours_lost` counts the active hours that would be closed without a replacement forecast.
    """
    batch = (
        read_pending_flat_rows(spark, data)
        .filter(IS_COMPLETE)
        .selectExpr(*LOCATION_KEY, f"{to_time('time')} AS time", "true AS in_batch")
    )
    active_rows = (
        read_table(spark, data, "forecast_history")
        .filter(IS_ACTIVE)
        .selectExpr(*LOCATION_KEY, "time", "false")
    )
    effect = "CASE WHEN active_rows = 0 THEN 'new' WHEN batch_rows = 0 THEN 'untouched' ELSE 'replaced' END"
    return (
        batch.union(active_rows)
        .groupBy(*LOCATION_KEY, "time")
        .agg(*exprs("count_if(in_batch) AS batch", "count_if(NOT in_batch) AS active"))
        .groupBy(*LOCATION_KEY)
        .agg(
            *exprs(
                "sum(batch) AS batch_rows",
                "sum(active) AS active_rows",
                "count_if(batch = 0) AS uncovered",
            )
        )
        .selectExpr(
            "* EXCEPT (uncovered)",
            f"{effect} AS effect",
            "if(batch_rows > 0, uncovered, 0) AS hours_lost",
        )
    )


def rerun_queue_ledger(
    spark: SparkSession, data: Tables, warehouse: str | None = None
) -> DataFrame:
    """Reconcile pending row counts across the daily history runs: received, dropped, loaded, or parked and retried.

    The rows that are still parked after the last run are written to the work table 'rerun queue'.
    """
    new_rows = read_new_flat_rows(spark, data, spread=True)
    parked_rows = read_parked_flat_rows(spark, data)
    work_tables = Warehouse(spark, warehouse).work
    batch = runs.build_pending_batch(
        new_rows, parked_rows, HISTORY_SCHEDULE.next_due("dw_createts")
    )
    if batch is None:
        # Without new rows there is no run: the ledger is empty and the queue is unchanged.
        ledger = work_tables.replace(
            "ledger",
            runs.build_run_ledger(
                new_rows.selectExpr("*", "dw_createts AS run_ts", "true AS is_new")
            ),
        )
    else:
        ledger = work_tables.replace("ledger", runs.build_run_ledger(batch))
        first_failure_ts = (
            ledger.filter("run_state = 'FAILED'").selectExpr("min(run_ts)").first()[0]
        )
        parked_rows = batch.filter(
            f"run_ts >= {timestamp(first_failure_ts)}" if first_failure_ts else "false"
        )
    work_tables.replace("rerun queue", parked_rows.selectExpr(*FLAT_SCHEMA))
    return ledger.selectExpr(
        f"{HISTORY_SCHEDULE.local_date('run_ts')} AS run_date", "* EXCEPT (run_ts)"
    )
