"""End-to-end pipelines from API responses or files to the history. Each layer is written and feeds the next."""

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions import exprs
from isobarn.operators.conform import NULL_PLACEHOLDERS, Corrections
from isobarn.operators.uploads import as_uploads
from isobarn.schemas import FORECAST_SCHEMA, LOCATION_KEY
from isobarn.sources.changes import Changes
from isobarn.sources.tables import Tables, read_table
from isobarn.warehouse import Warehouse, tolerating_blocked_runs


def files_to_active_forecast(
    spark: SparkSession, data: Tables, warehouse: str | None = None
) -> DataFrame:
    """Load staged uploads through the landing, flat and history layers in daily runs, and return the active forecast.

    Each day's uploads form one run. A day with an unconvertible value is parked along with all later days, so the
    result is the forecast as of the last successful run. `folder_to_active_forecast` does the same for a directory.
    """
    store = Warehouse(spark, warehouse)
    store.landing.ingest_first_uploads(
        as_uploads(read_table(spark, data, "stage_files", spread=True))
    )
    return _active_after_runs(store)


def folder_to_active_forecast(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Load the plain or compressed JSON files in `folder` through all layers, and return the active forecast.

    A file's arrival date is its modification date. Reruns are incremental and ingest only new files.
    """
    store = Warehouse(spark, warehouse)
    store.landing.ingest_folder(folder)
    return _active_after_runs(store)


def api_replies_to_history(
    spark: SparkSession, data: Tables, warehouse: str | None = None
) -> DataFrame:
    """Stage raw API responses as dated files, load them through all layers, and summarize each history version.

    A file is ingested as soon as it first appears, so later responses overwrite the staged file but are not loaded.
    """
    store = Warehouse(spark, warehouse)
    store.producer.land(
        read_table(spark, data, "api_responses"),
        on_new_files=lambda files: store.landing.ingest_folder(
            store.stage_folder, Changes(files)
        ),
    )
    with tolerating_blocked_runs():
        store.advance()
    return (
        store.history.rows()
        .groupBy(*LOCATION_KEY, "dw_first_effective_dt", "dw_last_effective_dt")
        .agg(
            *exprs(
                "count(DISTINCT dw_source_create_nm) AS files",
                "count(*) AS loaded_rows",
                "min(time) AS first_time",
                "max(time) AS last_time",
            )
        )
    )


def clear_backlog(
    spark: SparkSession, folder: str, corrections: Corrections = NULL_PLACEHOLDERS
) -> DataFrame:
    """Unblock the history load of the warehouse in `folder`, and return the rows that remain in quarantine.

    Parked rows are reprocessed with one run per original load. Unconvertible rows are quarantined, and those that
    `corrections` fixes are then loaded too. Rerun with more corrections as the remaining values are diagnosed.
    """
    store = Warehouse.existing(spark, folder)
    store.history.load_with_quarantine(
        store.flat.changes_for(store.history), "dw_createts"
    )
    store.history.release_quarantine(corrections)
    return store.history.quarantined()


def _active_after_runs(store: Warehouse) -> DataFrame:
    with tolerating_blocked_runs():
        store.advance()
    return store.history.active().selectExpr(
        *FORECAST_SCHEMA, "dw_first_effective_dt", "dw_source_create_nm"
    )
