"""Base classes for warehouse layers, providing a snapshot, a run log and, for the two load stages, a retry queue."""

import functools
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions.times import utc_now
from isobarn.schemas import Schema
from isobarn.sources.changes import Changes
from isobarn.sources.folders import Folder
from isobarn.sources.snapshots import Part, Snapshot
from isobarn.warehouse.run_log import Outcome, RunLog, StepError, step

TableParts = Mapping[str, list[Part]]


class Layer:
    """A group of tables committed atomically. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str, run_log: RunLog):
        self.spark = spark
        self.run_log = run_log
        self.snapshot = Snapshot.latest(spark, folder)

    @property
    def holds_variants(self) -> bool:
        """Whether the layer's documents, if any, were converted from JSON text to VARIANT."""
        return self.snapshot.notes.get("variants", False)

    def _publish(
        self, tables: TableParts, metadata: Mapping[str, Any] | None = None
    ) -> None:
        with step("publish"):
            self.snapshot = self.snapshot.publish(tables, metadata)


def log_task_run(
    task_name: str,
) -> Callable[[Callable[..., Outcome]], Callable[..., Outcome]]:
    """Decorate a layer method to record each call in the run log as SUCCEEDED, SKIPPED or FAILED."""

    def decorator(method: Callable[..., Outcome]) -> Callable[..., Outcome]:
        @functools.wraps(method)
        def wrapper(layer: Layer, *args: Any, **kwargs: Any) -> Outcome:
            start_ts = utc_now()
            try:
                outcome = method(layer, *args, **kwargs)
            except Exception as error:
                layer.run_log.record(task_name, start_ts, "FAILED", str(error))
                raise
            layer.run_log.record(
                task_name,
                start_ts,
                "SUCCEEDED" if outcome is Outcome.DONE else "SKIPPED",
            )
            return outcome

        return wrapper

    return decorator


class RetryQueueLayer(Layer):
    """A layer that writes the rows of failed loads to a retry queue for the next load to reprocess.

    The queue, the target table and the change feed offset are committed atomically, so each row is always in exactly
    one state: unconsumed, queued or loaded.
    """

    queue_schema: Schema

    def parked(self) -> DataFrame:
        """Return the retry queue, or an empty DataFrame if it was never written."""
        return self.snapshot.read("parked", self.queue_schema)

    def _adopt(self, paths: Mapping[str, str | None]) -> None:
        """Initialize a new layer by registering existing Parquet tables in place; missing tables start empty.

        This is a no-op if the layer has already published a snapshot.
        """
        if self.snapshot.version > 0:
            return
        folders = {
            table: Folder(self.spark, path) for table, path in paths.items() if path
        }
        tables = {
            table: [Part(folder.path)]
            for table, folder in folders.items()
            if folder.exists()
        }
        if tables:
            self._publish(tables)

    def _untaken(self, changes: Changes) -> Changes | None:
        """Return `changes` if not yet applied; otherwise an empty batch, or None if the retry queue is also empty."""
        if not changes.applied_in(self.snapshot):
            return changes
        return (
            Changes(changes.rows.limit(0), replayed=True)
            if self.snapshot.parts("parked")
            else None
        )

    def _new_rows(self, changes: Changes) -> DataFrame:
        """Select the queue schema's columns from the changes and validate their types.

        Mismatches are rejected because a timezone-aware timestamp would silently shift run times.
        """
        df = changes.rows.selectExpr(*self.queue_schema)
        for name, dtype in df.dtypes:
            if dtype != self.queue_schema[name].lower():
                raise TypeError(
                    f"{name} is {dtype.upper()}, not {self.queue_schema[name]}"
                )
        return df

    def _work_set(self, changes: Changes) -> DataFrame:
        return self._new_rows(changes).union(self.parked())

    def _write_parked(self, df: DataFrame) -> Part:
        with step("park rows"):
            return self.snapshot.write(df.selectExpr(*self.queue_schema))

    @contextmanager
    def _parking_on_failure(self, changes: Changes) -> Iterator[None]:
        """Append the new rows to the retry queue if a step in the block fails, unless their source will replay them."""
        try:
            yield
        except StepError:
            if not changes.replayed:
                queue_parts = [
                    *self.snapshot.parts("parked"),
                    self._write_parked(self._new_rows(changes)),
                ]
                self._publish({"parked": queue_parts}, changes.notes)
            raise
