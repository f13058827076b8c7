"""Find streaks of consecutive failed runs without shuffling a task's entire log into one partition."""

from pyspark.sql import DataFrame

from isobarn.functions import exprs

_TASK_KEY = ("feed_name", "task_name")


def find_failure_streaks(
    runs: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Find each maximal sequence of FAILED runs with no SUCCEEDED run in between, per feed and task.

    The result contains `first_run` and `next_success`, both (scheduled_ts, run_id) structs, and `failed_runs`.
    `next_success` is null while the task is still failing.

    Failures belong to the same streak if they have the same next success. To avoid skew from large tasks, the log is
    range-partitioned into `num_partitions` evenly sized partitions (chosen by Spark by default), and streaks are
    computed within each. Only the first and last can cross a partition boundary, so only those are merged.
    """
    task_columns = ", ".join(_TASK_KEY)
    sort_key = (*_TASK_KEY, "scheduled_ts", "run_id")
    df = runs.filter("run_state IN ('FAILED', 'SUCCEEDED')").selectExpr(
        *sort_key, "run_state = 'FAILED' AS failed"
    )
    partitioned_df = (
        df.repartitionByRange(*sort_key)
        if num_partitions is None
        else df.repartitionByRange(num_partitions, *sort_key)
    )
    partial_streaks_df = (
        partitioned_df.selectExpr(
            *_TASK_KEY,
            "spark_partition_id() AS slice",
            "struct(scheduled_ts, run_id) AS run",
            "failed",
        )
        .selectExpr(
            "*",
            f"min(if(failed, NULL, run)) OVER (PARTITION BY {task_columns}, slice ORDER BY run DESC) AS next_success",
        )
        .groupBy(*_TASK_KEY, "slice", "next_success")
        .agg(*exprs("min(run) AS first_run", "count_if(failed) AS failed_runs"))
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {task_columns}, slice ORDER BY first_run) AS piece_no",
        )
    )
    # Interior streaks each get their own key; those at a partition boundary share a null key within their task.
    merge_key = "if(piece_no = 1 OR next_success IS NULL, NULL, first_run.run_id)"
    next_success_expr = f"min(next_success) OVER (PARTITION BY {task_columns}, {merge_key} ORDER BY first_run DESC) AS next_success"
    return (
        partial_streaks_df.selectExpr(
            *_TASK_KEY, "first_run", "failed_runs", next_success_expr
        )
        .filter("failed_runs > 0")
        .groupBy(*_TASK_KEY, "next_success")
        .agg(*exprs("min(first_run) AS first_run", "sum(failed_runs) AS failed_runs"))
    )
