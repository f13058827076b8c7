"""Write a stream's micro-batches to a warehouse layer."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from isobarn.sources.changes import Changes
from isobarn.warehouse.layer import Layer


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    `files_per_batch` limits the micro-batch size. If `every` is set (e.g. '1 minute'), the job polls for new files at
    that interval until stopped; otherwise it processes the available data and returns.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def follow(
    stream_df: DataFrame,
    name: str,
    layer: Layer,
    batch_handler: Callable[[Changes], object],
    trigger: Pace,
) -> None:
    """Run a streaming query that calls `batch_handler` for each non-empty micro-batch.

    The Spark checkpoint, stored with the layer, records the files in each batch so an incomplete batch is replayed.
    The layer commits the batch number together with its output, so replaying a completed batch is a no-op.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            batch_handler(
                Changes(batch_df, f"stream {name}", batch_id + 1, replayed=True)
            )

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", f"{layer.snapshot.root}/streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
