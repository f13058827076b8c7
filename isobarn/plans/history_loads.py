"""Jobs for the second pipeline step: load flattened rows into the SCD Type 2 history table and maintain it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions.times import RUN_AFTER_LOAD, timestamp
from isobarn.operators.conform import NULL_PLACEHOLDERS, Corrections
from isobarn.operators.versions import IS_ACTIVE
from isobarn.schemas import POINT_HOUR_KEY
from isobarn.sources.changes import read_input_changes
from isobarn.sources.tables import Tables, read_parked_flat_rows, read_table, table_path
from isobarn.warehouse import Warehouse, tolerating_blocked_runs
from isobarn.warehouse.history import HistoryLayer

BACKLOG_RUN_TS = datetime(2024, 4, 4, 8, 20)
ROLLBACK_CUTOFF = datetime(2024, 3, 20)


def load_forecast_history(
    spark: SparkSession, data: str, warehouse: str | None = None
) -> DataFrame:
    """Merge pending flat rows into the history in scheduled daily runs, and return the history.

    Each run expires the active rows for its locations and inserts the new rows. An unconvertible value sends the
    entire run and all later runs to the retry queue. This logs a failed run and a warning instead of raising.
    """
    history = _init_history_layer(spark, data, warehouse)
    with tolerating_blocked_runs():
        history.load_on_schedule(
            read_input_changes(data, "forecast_flat", history.snapshot, spread=True)
        )
    return history.rows()


def merge_batch_with_quarantine(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    run_ts: datetime = BACKLOG_RUN_TS,
) -> DataFrame:
    """Clear a blocked backlog in one run: quarantine the unconvertible rows, load the rest, and return the history."""
    history = _init_history_layer(spark, data, warehouse)
    pending_changes = read_input_changes(
        data, "forecast_flat", history.snapshot, spread=True
    )
    history.load_with_quarantine(pending_changes, timestamp(run_ts))
    return history.rows()


def merge_latest_file_only(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    run_ts: datetime = BACKLOG_RUN_TS,
) -> DataFrame:
    """Merge a backlog in one run so that only the latest file for each forecast point becomes active.

    Writes the full history but returns only its key, temperature and version columns.
    """
    history = _init_history_layer(spark, data, warehouse)
    history.load_latest_files(
        read_input_changes(data, "forecast_flat", history.snapshot), run_ts
    )
    return history.rows().selectExpr(
        *POINT_HOUR_KEY,
        "temp_c",
        "dw_first_effective_dt",
        "dw_last_effective_dt",
        "dw_source_create_nm",
        "dw_logical_delete_ind",
        "dw_current_version_ind",
    )


def release_quarantined_rows(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    corrections: Corrections = NULL_PLACEHOLDERS,
) -> DataFrame:
    """Reprocess quarantined rows after correcting their invalid values, and return the history.

    Pending rows are merged first, one run per flat load, and unconvertible rows are quarantined. Rows fixed by
    `corrections` are then backfilled into their original runs; the rest stay in quarantine.
    """
    history = _init_history_layer(spark, data, warehouse)
    pending_changes = read_input_changes(
        data, "forecast_flat", history.snapshot, spread=True
    )
    history.load_with_quarantine(pending_changes, RUN_AFTER_LOAD)
    history.release_quarantine(corrections)
    return history.rows()


def undo_history_loads(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    cut: datetime = ROLLBACK_CUTOFF,
) -> DataFrame:
    """Roll back bad loads: delete rows inserted since the cutoff `cut` and reactivate rows expired since then.

    Files from the rolled-back loads stay marked as processed so the next scheduled run does not reload the bad rows.
    To reprocess a file, rewrite it with corrections or copy it to a new name.
    """
    history = _init_history_layer(spark, data, warehouse)
    history.undo(cut)
    return history.rows()


def repair_history_intervals(
    spark: SparkSession, data: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the history's end dates and flags from its load order, and report the repairs per version."""
    history = _init_history_layer(spark, data, warehouse)
    history.repair()
    return history.last_repair()


def merge_changed_hours(
    spark: SparkSession, data: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain a history per point and hour, adding a version only when temperature, precipitation or wind changes."""
    table = Warehouse(spark, warehouse).changed_hours
    table.merge(read_input_changes(data, "forecast_flat", table.snapshot))
    return table.rows()


def upsert_latest_forecast(
    spark: SparkSession, data: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert pending flat rows into a table with one row per point and hour.

    The table is seeded from the history. The retry queue is included in the first batch only.
    """
    table = Warehouse(spark, warehouse).latest_hours
    pending_changes = read_input_changes(data, "forecast_flat", table.snapshot)
    if table.snapshot.version == 0:
        pending_changes = pending_changes.with_rows(
            pending_changes.rows.unionByName(read_parked_flat_rows(spark, data))
        )
    table.upsert(pending_changes, history=read_table(spark, data, "forecast_history"))
    return table.rows()


def export_forecast_documents(
    spark: SparkSession, data: Tables, warehouse: str | None = None
) -> DataFrame:
    """Export the active forecast as one JSON document per point and date, overwriting exports for those dates."""
    exports = Warehouse(spark, warehouse).exports
    exports.export(read_table(spark, data, "forecast_history").filter(IS_ACTIVE))
    return exports.documents()


def _init_history_layer(
    spark: SparkSession, data: str, warehouse: str | None
) -> HistoryLayer:
    history = Warehouse(spark, warehouse).history
    history.adopt(table_path(data, "forecast_history"), table_path(data, "flat_parked"))
    return history
