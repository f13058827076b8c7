"""Streaming jobs for ingestion and for the landing-to-flat and flat-to-history loads."""

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions import exprs
from isobarn.functions.times import RUN_AFTER_LOAD, end_of_day
from isobarn.operators.joins import fetch_by_id
from isobarn.operators.uploads import as_uploads, attach_bodies, get_earliest_uploads
from isobarn.sources.changes import Changes
from isobarn.sources.tables import filter_inserts, read_stream, read_table, table_path
from isobarn.streaming.announced import ingest_from_notifications
from isobarn.streaming.follow import AVAILABLE_NOW, Pace, follow
from isobarn.warehouse import Warehouse, tolerating_blocked_runs


def auto_ingest_stream(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load staged files into the landing table as their notifications arrive, and return that table.

    For each filename, only the upload with the earliest 'created' notification is attempted. Use
    `backfill_stage_files` for uploads that have no notification.
    """
    landing = Warehouse(spark, warehouse).landing

    def ingest_batch(batch: Changes) -> None:
        uploads_df = as_uploads(read_table(spark, data, "stage_files", spread=True))
        # Deduplicate before the join, since a notification can be redelivered any number of times.
        arrivals_df = batch.rows.groupBy("upload_id").agg(
            *exprs("min(sent_ts) AS arrived_ts")
        )
        notified_df = get_earliest_uploads(
            fetch_by_id(
                uploads_df.select("upload_id", "filename"), arrivals_df, "upload_id"
            )
        )
        landing.ingest(
            batch.with_rows(notified_df),
            lambda pending_df: attach_bodies(pending_df, uploads_df),
        )

    notifications_df = read_stream(
        spark, data, "file_notices", files_per_batch=pace.files_per_batch
    )
    created_df = notifications_df.filter(
        "event_name = 'created' AND put_id IS NOT NULL"
    )
    follow(
        created_df.selectExpr("put_id AS upload_id", "sent_ts"),
        "file_notices",
        landing,
        ingest_batch,
        pace,
    )
    return landing.documents().selectExpr(
        "filename",
        "upload_id AS put_id",
        "doc_no",
        "src_json",
        "local_time",
        "arrived_ts AS notified_ts",
    )


def auto_ingest_folder_stream(
    spark: SparkSession,
    data: str,
    stage: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load files from a stage directory as their notifications arrive, and return the landing table.

    Each notified file is opened once, regardless of compression, and the directory is never listed. Invalid or missing
    files are skipped and recorded with the reason.
    """
    notifications_df = read_stream(
        spark, data, "file_notices", files_per_batch=pace.files_per_batch
    )
    return ingest_from_notifications(
        notifications_df.filter("event_name = 'created'"),
        stage,
        Warehouse(spark, warehouse),
        pace,
    )


def load_flat_table_stream(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream landing changes, append each document's hourly rows to the flat table once, and return that table."""
    flat = Warehouse(spark, warehouse).flat
    follow(
        _read_insert_stream(spark, data, "forecast_landing", pace),
        "forecast_landing",
        flat,
        flat.load,
        pace,
    )
    return flat.rows()


def load_forecast_history_stream(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream flat table changes, merge each load into the history table once, and return that table.

    A load is the set of rows with the same dw_createts; its run timestamp is 20 minutes later. Rows that fail type
    conversion are quarantined so they do not block the stream. Loads that arrive late or span multiple micro-batches
    are still ordered correctly in the history.
    """
    history = Warehouse(spark, warehouse).history
    history.adopt(table_path(data, "forecast_history"))
    changes_df = _read_insert_stream(spark, data, "forecast_flat", pace)
    follow(
        changes_df,
        "forecast_flat",
        history,
        lambda batch: history.load_with_quarantine(batch, RUN_AFTER_LOAD),
        pace,
    )
    return history.rows()


def landing_to_history_stream(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream landing changes through the flat table into the history table, and return the history table.

    Each landing day is one strict run, regardless of how its rows are ordered or batched. The history load tracks its
    own offset in the flat table's commits. It runs after every micro-batch when a trigger interval is set, otherwise
    only after the last one.
    """
    dwh = Warehouse(spark, warehouse)

    def load_history() -> None:
        with tolerating_blocked_runs():
            dwh.history.follow(dwh.flat)

    def process_batch(documents: Changes) -> None:
        dwh.flat.load(documents, end_of_day("created_ts"))
        if pace.every:
            load_history()

    follow(
        _read_insert_stream(spark, data, "forecast_landing", pace),
        "forecast_landing",
        dwh.flat,
        process_batch,
        pace,
    )
    load_history()
    return dwh.history.rows()


def _read_insert_stream(
    spark: SparkSession, data: str, name: str, pace: Pace
) -> DataFrame:
    # Skip small-table repartitioning for long-running streams, since the table may grow.
    return filter_inserts(
        read_stream(
            spark,
            data,
            name,
            files_per_batch=pace.files_per_batch,
            spread=not pace.every,
        )
    )
