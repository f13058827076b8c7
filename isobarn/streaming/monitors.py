"""Running counts over the notification and flat streams, independent of arrival order, batching and restarts."""

from pyspark.sql import DataFrame, SparkSession

from isobarn.schemas import REQUIRED_COLUMNS
from isobarn.sources.tables import filter_inserts, read_stream
from isobarn.streaming.follow import AVAILABLE_NOW, Pace, follow
from isobarn.warehouse import Warehouse


def stream_active_forecast(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the latest load per location. Late-arriving rows never overwrite a newer load."""
    monitor = Warehouse(spark, warehouse).newest_loads
    flat_df = filter_inserts(
        read_stream(spark, data, "forecast_flat", files_per_batch=pace.files_per_batch)
    )
    follow(
        flat_df.select(*REQUIRED_COLUMNS, "filename", "dw_createts"),
        "forecast_flat",
        monitor,
        monitor.update,
        pace,
    )
    return monitor.rows()


def stream_file_arrivals(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count file arrivals and removals per clock hour from the notification stream, deduplicating redeliveries."""
    monitor = Warehouse(spark, warehouse).arrivals
    notifications_df = read_stream(
        spark, data, "file_notices", files_per_batch=pace.files_per_batch
    )
    follow(
        notifications_df.drop("put_id"), "file_notices", monitor, monitor.update, pace
    )
    return monitor.rows()


def stream_validation_counts(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Classify flat table changes as loadable, incomplete or unconvertible, and return the counts per load."""
    monitor = Warehouse(spark, warehouse).validation
    changes_df = read_stream(
        spark,
        data,
        "forecast_flat",
        files_per_batch=pace.files_per_batch,
        spread=not pace.every,
    )
    follow(changes_df, "forecast_flat", monitor, monitor.update, pace)
    return monitor.counts()
