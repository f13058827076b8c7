"""Assign pending flat rows to history load runs and determine the outcome of each run."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from isobarn.functions import exprs
from isobarn.functions.times import timestamp
from isobarn.operators.conform import VALIDATION_STATUS
from isobarn.schemas import LOCATION_KEY, POINT_KEY

# Maximum number of load times whose run `build_pending_batch` precomputes; the rest are computed per row.
_MAX_LISTED_LOADS = 100


def build_pending_batch(
    new_df: DataFrame, parked_df: DataFrame, run_ts_expr: str
) -> DataFrame | None:
    """Union new and parked flat rows, adding `run_ts` and `is_new`. Return None (no run) if there are no new rows.

    `run_ts_expr` is SQL that maps a new row's dw_createts to its run and must be monotonically non-decreasing. Parked
    rows are assigned to the first run.
    """
    load_times_df = new_df.select("dw_createts").distinct().orderBy("dw_createts")
    loads = load_times_df.selectExpr("dw_createts", f"{run_ts_expr} AS run_ts").take(
        _MAX_LISTED_LOADS
    )
    if not loads:
        return None
    # Evaluating a schedule takes several time zone conversions per row; precomputed loads need only a comparison.
    last_load_by_run = {timestamp(run): timestamp(load) for load, run in loads}
    when_clauses = " ".join(
        f"WHEN dw_createts <= {load} THEN {run}"
        for run, load in last_load_by_run.items()
    )
    return new_df.selectExpr(
        "*", f"CASE {when_clauses} ELSE {run_ts_expr} END AS run_ts", "true AS is_new"
    ).unionByName(
        parked_df.selectExpr(
            "*", f"{timestamp(loads[0].run_ts)} AS run_ts", "false AS is_new"
        )
    )


def get_latest_files(batch_df: DataFrame) -> DataFrame:
    """Return each forecast point's latest load (`newest_load`) and that load's greatest file name (`newest_file`)."""
    latest_expr = (
        "max(struct(dw_createts AS newest_load, filename AS newest_file)) AS newest"
    )
    return (
        batch_df.groupBy(*POINT_KEY)
        .agg(*exprs(latest_expr))
        .selectExpr(*POINT_KEY, "newest.*")
    )


def count_by_validation_status(batch_df: DataFrame) -> DataFrame:
    """Validate each row once and count rows by location, run and validation status.

    The result contains `flat_rows` and the earliest and latest load times. This is all a load needs before writing to
    determine which runs are blocked, where the bad rows are and which versions will be created.
    """
    return (
        batch_df.selectExpr(
            *LOCATION_KEY, "run_ts", "dw_createts", f"{VALIDATION_STATUS} AS verdict"
        )
        .groupBy(*LOCATION_KEY, "run_ts", "verdict")
        .agg(
            *exprs(
                "count(*) AS flat_rows",
                "min(dw_createts) AS first_load",
                "max(dw_createts) AS last_load",
            )
        )
    )


class ValidationSummary(NamedTuple):
    """Validation results for an entire pending batch. A timestamp is None when there is no matching row."""

    first_run: datetime | None
    last_run: datetime | None
    bad_rows: int
    first_bad_run: datetime | None
    # The earliest load in the first bad run. Strict mode parks all new rows from this load onward.
    first_blocked_load: datetime | None
    # The time range of the loads that contain bad rows.
    first_bad_load: datetime | None
    last_bad_load: datetime | None


def summarize_validation(counts_df: DataFrame) -> ValidationSummary:
    """Aggregate the output of `count_by_validation_status` into a single summary."""
    bad_row_filter = "FILTER (WHERE verdict = 'unconvertible')"
    run_stats_df = counts_df.groupBy("run_ts").agg(
        *exprs(
            f"sum(flat_rows) {bad_row_filter} AS bad_rows",
            "min(first_load) AS first_load",
            f"min(first_load) {bad_row_filter} AS first_bad_load",
            f"max(last_load) {bad_row_filter} AS last_bad_load",
        )
    )
    summary_df = run_stats_df.selectExpr(
        "min(run_ts) AS first_run",
        "max(run_ts) AS last_run",
        "coalesce(sum(bad_rows), 0) AS bad_rows",
        "min(run_ts) FILTER (WHERE bad_rows > 0) AS first_bad_run",
        "min(first_load) FILTER (WHERE bad_rows > 0) AS first_blocked_load",
        "min(first_bad_load) AS first_bad_load",
        "max(last_bad_load) AS last_bad_load",
    )
    return ValidationSummary(**summary_df.first().asDict())


def build_run_ledger(batch_df: DataFrame) -> DataFrame:
    """Compute per-run row counts and states for the output of `build_pending_batch` in strict mode.

    One bad value parks the entire run. Parked rows, including the bad ones, carry over to the next run and fail it too,
    so counts are cumulative from the first bad run onward. The window functions process only one row per run.
    """
    run_stats_df = (
        batch_df.selectExpr("run_ts", "is_new", f"{VALIDATION_STATUS} AS verdict")
        .groupBy("run_ts", "is_new", "verdict")
        .count()
        .groupBy("run_ts")
        .agg(
            *exprs(
                "sum(count) AS work_rows",
                "sum(if(is_new, count, 0)) AS new_rows",
                "sum(if(verdict = 'incomplete', count, 0)) AS invalid_rows",
                "sum(if(verdict = 'unconvertible', count, 0)) AS bad_rows",
            )
        )
        .selectExpr("*", "sum(bad_rows) OVER (ORDER BY run_ts) > 0 AS failed")
    )
    running_totals = [
        f"if(failed, sum(if(failed, {name}, 0)) OVER (ORDER BY run_ts), {name}) AS {name}"
        for name in ("work_rows", "invalid_rows", "bad_rows")
    ]
    return run_stats_df.selectExpr(
        "run_ts", "new_rows", "failed", *running_totals
    ).selectExpr(
        "run_ts",
        "new_rows",
        "work_rows - new_rows AS parked_in",
        "invalid_rows",
        "bad_rows",
        "if(failed, 0, work_rows - invalid_rows) AS loaded_rows",
        "if(failed, work_rows, 0) AS parked_out",
        "if(failed, 'FAILED', 'SUCCEEDED') AS run_state",
    )
