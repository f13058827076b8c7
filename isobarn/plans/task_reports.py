"""Reports on the task run log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions import exprs
from isobarn.functions.times import (
    FLAT_SCHEDULE,
    HISTORY_SCHEDULE,
    TASK_SCHEDULES,
    seconds_between,
    timestamp,
)
from isobarn.operators.streaks import find_failure_streaks
from isobarn.sources.tables import Tables, read_table

REPORT_TIME = datetime(2024, 4, 3, 8, 30)


def recent_task_runs(
    spark: SparkSession, data: Tables, now: datetime = REPORT_TIME, limit: int = 10
) -> DataFrame:
    """Return each task's most recent runs scheduled in the hour up to `now`.

    Spark applies the top-N limit within each input partition before the shuffle.
    """
    return (
        read_table(spark, data, "task_runs")
        .filter(
            f"scheduled_ts BETWEEN {timestamp(now - timedelta(hours=1))} AND {timestamp(now)}"
        )
        .selectExpr(
            "task_name",
            "row_number() OVER (PARTITION BY task_name ORDER BY scheduled_ts DESC, run_id DESC) AS run_rank",
            "run_id",
            "feed_name",
            "scheduled_ts",
            "completed_ts",
            "run_state",
            "error_message",
        )
        .filter(f"run_rank <= {limit:d}")
    )


def task_failures_by_step(spark: SparkSession, data: Tables) -> DataFrame:
    """Count failed runs by task and step, where the step is the error message prefix before the first ': '."""
    step_expr = "if(contains(error_message, ': '), substring_index(error_message, ': ', 1), 'unlabelled')"
    return (
        read_table(spark, data, "task_runs")
        .filter("run_state = 'FAILED'")
        .groupBy(*exprs("task_name", f"{step_expr} AS step"))
        .agg(
            *exprs(
                "count(*) AS failed_runs",
                "count(DISTINCT feed_name) AS feeds",
                "min(scheduled_ts) AS first_failure",
                "max(scheduled_ts) AS last_failure",
                "max_by(error_message, struct(scheduled_ts, run_id)) AS last_message",
            )
        )
    )


def task_outages(spark: SparkSession, data: Tables) -> DataFrame:
    """Find periods of consecutive task failures, during which rows stayed parked, and the recovery time of each."""
    return find_failure_streaks(read_table(spark, data, "task_runs")).selectExpr(
        "first_run.run_id AS first_run_id",
        "feed_name",
        "task_name",
        "first_run.scheduled_ts AS began_ts",
        "failed_runs",
        "next_success.scheduled_ts AS recovered_ts",
        f"{seconds_between('first_run.scheduled_ts', 'next_success.scheduled_ts')} AS outage_seconds",
    )


def missed_task_runs(spark: SparkSession, data: Tables) -> DataFrame:
    """Find dates on which a daily task had no run at its due time, which shifts in UTC with daylight saving time.

    Each run date is exploded to cover the gap until the next run date, which avoids joining a calendar table.
    """
    task_key = ("feed_name", "task_name")
    run_date_cases = " ".join(
        f"WHEN '{name}' THEN {schedule.local_date('scheduled_ts')}"
        for name, schedule in TASK_SCHEDULES.items()
    )

    def build_due_ts_expr(date_expr: str) -> str:
        cases = " ".join(
            f"WHEN '{name}' THEN {schedule.due_on(date_expr)}"
            for name, schedule in TASK_SCHEDULES.items()
        )
        return f"CASE task_name {cases} END"

    next_date_expr = (
        "lead(run_date) OVER (PARTITION BY feed_name, task_name ORDER BY run_date)"
    )
    return (
        read_table(spark, data, "task_runs")
        .filter(f"task_name IN {tuple(TASK_SCHEDULES)}")
        .selectExpr(
            *task_key,
            "scheduled_ts",
            f"CASE task_name {run_date_cases} END AS run_date",
        )
        .groupBy(*task_key, "run_date")
        .agg(
            *exprs(
                "count(*) AS runs",
                f"bool_or(scheduled_ts = {build_due_ts_expr('run_date')}) AS met",
            )
        )
        .selectExpr(
            "*", f"coalesce(date_sub({next_date_expr}, 1), run_date) AS silent_until"
        )
        .filter("NOT met OR silent_until > run_date")
        .selectExpr(
            "*", "explode(sequence(0, datediff(silent_until, run_date))) AS days_later"
        )
        .filter("NOT met OR days_later > 0")
        .selectExpr(
            *task_key,
            "date_add(run_date, days_later) AS due_date",
            "if(days_later = 0, runs, 0) AS other_runs",
        )
        .selectExpr(
            *task_key,
            "due_date",
            f"{build_due_ts_expr('due_date')} AS due_ts",
            "other_runs",
        )
    )


def task_handover_margins(spark: SparkSession, data: Tables) -> DataFrame:
    """Report the daily margin between the end of the flat task and the start of the history task.

    The tasks have no explicit dependency and are ordered only by their schedules. A `handover` is a feed's pair of
    runs scheduled at their due times, where the history run has started. It is `overtaken` if the flat run had not
    finished by then, which delays its rows by a day.
    """
    is_on_schedule = f"""CASE task_name
        WHEN 'flat_load' THEN scheduled_ts = {FLAT_SCHEDULE.due_on("run_date")}
        WHEN 'history_load' THEN scheduled_ts = {HISTORY_SCHEDULE.due_on("run_date")}
    END"""
    return (
        read_table(spark, data, "task_runs")
        .selectExpr("*", f"{FLAT_SCHEDULE.local_date('scheduled_ts')} AS run_date")
        .filter(is_on_schedule)
        .selectExpr("*", "task_name = 'flat_load' AS is_flat")
        .groupBy("feed_name", "run_date")
        .agg(
            *exprs(
                "bool_or(is_flat) AS has_flat",
                "max(if(is_flat, completed_ts, NULL)) AS flat_ended",
                "min(if(is_flat, NULL, started_ts)) AS history_started",
            )
        )
        .filter("has_flat AND history_started IS NOT NULL")
        .selectExpr(
            "run_date", f"{seconds_between('flat_ended', 'history_started')} AS margin"
        )
        .groupBy("run_date")
        .agg(
            *exprs(
                "count(*) AS handovers",
                "count_if(margin IS NULL OR margin < 0) AS overtaken",
                "min(margin) AS least_margin_seconds",
                "avg(margin) AS mean_margin_seconds",
            )
        )
    )
