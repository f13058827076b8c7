"""Ingest files from a stage directory, driven by any stream of file notifications."""

from pyspark.sql import DataFrame

from isobarn.functions import exprs
from isobarn.sources.changes import Changes
from isobarn.streaming.follow import AVAILABLE_NOW, Pace, follow
from isobarn.warehouse import Warehouse


def ingest_from_notifications(
    notifications_df: DataFrame,
    folder: str,
    warehouse: Warehouse,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume a stream of `filename` and `sent_ts`, attempt each filename once, and return the landing table."""

    def ingest_batch(batch: Changes) -> None:
        files_df = batch.rows.groupBy("filename").agg(
            *exprs("min(sent_ts) AS arrived_ts")
        )
        warehouse.landing.ingest_folder(
            folder,
            batch.with_rows(
                files_df.selectExpr("*", "CAST(NULL AS BIGINT) AS upload_id")
            ),
        )

    follow(
        notifications_df.select("filename", "sent_ts"),
        "announced_files",
        warehouse.landing,
        ingest_batch,
        trigger,
    )
    return warehouse.landing.documents().select(
        "filename", "doc_no", "src_json", "local_time", "created_ts"
    )
