"""Scheduled execution of the daily flat and history tasks, with a status logged for each run."""

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from isobarn.functions import exprs
from isobarn.functions.times import FLAT_SCHEDULE, HISTORY_SCHEDULE
from isobarn.operators.conform import IS_COMPLETE
from isobarn.schemas import FLAT_SCHEMA, HISTORY_SCHEMA
from isobarn.sources.changes import Changes, read_input_changes
from isobarn.sources.tables import table_path
from isobarn.warehouse import BlockedRunError, Outcome, Warehouse
from isobarn.warehouse.flat import FlatLayer

_LOG_NAME = "scheduled runs"
_COUNT_COLUMNS = ("new_rows", "added_rows", "closed_rows", "parked_rows")
_LOG_SCHEMA = pa.schema(
    {
        "run_date": pa.date32(),
        "task_name": pa.string(),
        "status": pa.string(),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        "failed_step": pa.string(),
    }
)
_ONE_DAY = timedelta(days=1)


class _RunResult(NamedTuple):
    status: str
    new_rows: int = 0
    added_rows: int = 0
    closed_rows: int = 0
    parked_rows: int = 0
    failed_step: str | None = None


def run_scheduled_tasks(
    spark: SparkSession, data: str, warehouse: str | None = None
) -> DataFrame:
    """Run the daily flat and history tasks on unprocessed landing rows and return the full run log.

    The log has one row per task and day, from the first day with new rows to the day after the last. The status is
    'Done', 'Skipped' if there were no new rows, or 'Failed' (with the failed step) if the rows were parked for retry.
    Each task processes all due days in one pass and one commit. Late-arriving rows are picked up by the next run.
    """
    store = Warehouse(spark, warehouse)
    store.flat.adopt(table_path(data, "landing_parked"))
    store.history.adopt(
        table_path(data, "forecast_history"), table_path(data, "flat_parked")
    )
    run_log = (
        store.work.read(_LOG_NAME).toArrow().to_pylist()
        if store.work.snapshot.parts(_LOG_NAME)
        else []
    )
    resume_date = max(
        (run["run_date"] + _ONE_DAY for run in run_log if run["new_rows"]), default=None
    )

    parked_counts = {"flat_load": 0, "history_load": store.history.parked().count()}
    documents = read_input_changes(
        data, "forecast_landing", store.flat.snapshot, spread=True
    )
    runs = {
        "flat_load": _summarize_flat_runs(store.flat, documents, resume_date),
        "history_load": dict(_summarize_history_runs(store)),
    }
    if run_dates := [day for runs_by_day in runs.values() for day in runs_by_day]:
        start_date = min(resume_date or date.max, *run_dates)
        run_log = [run for run in run_log if run["run_date"] < start_date]
        for day in (
            start_date + offset * _ONE_DAY
            for offset in range((max(run_dates) - start_date).days + 2)
        ):
            for task, runs_by_day in runs.items():
                run = runs_by_day.get(
                    day, _RunResult(Outcome.SKIPPED, parked_rows=parked_counts[task])
                )
                parked_counts[task] = run.parked_rows
                run_log.append({"run_date": day, "task_name": task, **run._asdict()})
    return store.work.replace(
        _LOG_NAME,
        spark.createDataFrame(pa.Table.from_pylist(run_log, _LOG_SCHEMA)).coalesce(1),
    )


def _summarize_flat_runs(
    flat: FlatLayer, documents: Changes, min_run_date: date | None
) -> dict[date, _RunResult]:
    run_date_expr = FLAT_SCHEDULE.local_date(FLAT_SCHEDULE.next_due("created_ts"))
    if min_run_date is not None:
        run_date_expr = f"greatest({run_date_expr}, DATE '{min_run_date}')"
    input_counts = _count_by_day(documents.rows, run_date_expr)
    if not input_counts:
        return {}
    prior_part_count = len(flat.snapshot.parts("flat"))
    flat.load(
        documents,
        FLAT_SCHEDULE.due_on(
            f"if(is_new, {run_date_expr}, DATE '{min(input_counts)}')"
        ),
    )
    added_df = flat.snapshot.read_parts(
        flat.snapshot.parts("flat")[prior_part_count:], FLAT_SCHEMA
    )
    added_counts = _count_by_day(added_df, FLAT_SCHEDULE.local_date("dw_createts"))
    return {
        day: _RunResult(Outcome.DONE, new_rows, added_counts.get(day, 0))
        for day, new_rows in input_counts.items()
    }


def _summarize_history_runs(store: Warehouse) -> Iterator[tuple[date, _RunResult]]:
    history = store.history
    count_exprs = exprs("count(*)", f"count_if({IS_COMPLETE})")
    changes = store.flat.changes_for(history)
    prior_closed_parts = history.snapshot.parts("closed")
    pending_df = changes.rows.selectExpr("*", f"{history.scheduled_run()} AS run_ts")
    daily_counts = sorted(
        pending_df.groupBy(*exprs("run_ts", HISTORY_SCHEDULE.local_date("run_ts")))
        .agg(*count_exprs)
        .collect()
    )
    parked_rows, complete_parked_rows = history.parked().agg(*count_exprs).first()

    first_blocked_ts, failed_step = datetime.max, None
    try:
        history.load_on_schedule(changes)
    except BlockedRunError as error:
        first_blocked_ts, failed_step = error.first_run, error.step
    new_closed_parts = [
        part
        for part in history.snapshot.parts("closed")
        if part not in prior_closed_parts
    ]
    closed_counts = _count_by_day(
        history.snapshot.read_parts(new_closed_parts, HISTORY_SCHEMA),
        HISTORY_SCHEDULE.local_date("dw_last_update_ts"),
    )

    for run_ts, day, new_rows, complete_rows in daily_counts:
        if run_ts < first_blocked_ts:
            yield day, _RunResult(
                Outcome.DONE,
                new_rows,
                complete_rows + complete_parked_rows,
                closed_counts.get(day, 0),
            )
            parked_rows = complete_parked_rows = 0
        else:
            parked_rows += new_rows
            yield day, _RunResult(
                "Failed", new_rows, parked_rows=parked_rows, failed_step=failed_step
            )


def _count_by_day(rows: DataFrame, day: str) -> dict[date, int]:
    return dict(rows.groupBy(*exprs(day)).count().collect())
