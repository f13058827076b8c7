"""Load reporting: outcomes, errors that identify the failed step, and the task run log."""

import json
import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from enum import StrEnum
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions.times import utc_now
from isobarn.schemas import TASK_RUNS_SCHEMA, to_ddl
from isobarn.sources.folders import Folder, literal_path


class Outcome(StrEnum):
    """Result of a load that finished without an error."""

    DONE = "Done"
    SKIPPED = "Skipped"


class StepError(RuntimeError):
    """Raised when a load step fails. The message format is '<step>: <cause>'."""

    def __init__(self, step_name: str, cause: object):
        super().__init__(f"{step_name}: {cause}")
        self.step = step_name


class BlockedRunError(StepError):
    """Raised when a strict history run contains values that cannot be cast.

    Earlier runs are loaded; the failing run and all later ones are parked in the rerun queue.
    """

    def __init__(self, cause: str, first_run: datetime):
        super().__init__(
            "convert rows", f"{cause}; the runs from {first_run} on are parked"
        )
        self.first_run = first_run


@contextmanager
def step(name: str) -> Iterator[None]:
    """Wrap any exception in a `StepError` with this step's name. An existing `StepError` propagates unchanged."""
    try:
        yield
    except StepError:
        raise
    except Exception as error:
        raise StepError(name, error) from error


@contextmanager
def tolerating_blocked_runs() -> Iterator[None]:
    """Downgrade a `BlockedRunError` to a logged warning.

    This is safe because the blocked rows remain in the rerun queue and the history stays consistent.
    """
    try:
        yield
    except BlockedRunError as error:
        logging.getLogger(__name__).warning("history load blocked at %s", error)


class RunLog:
    """Stores one small JSON file per run, using the `task_runs` schema so that the task reports can read it."""

    def __init__(self, spark: SparkSession, log_dir: str, feed_name: str):
        self._spark = spark
        self._folder = Folder(spark, log_dir)
        self._feed_name = feed_name

    def record(
        self,
        task_name: str,
        started_ts: datetime,
        run_state: str,
        error_message: str | None = None,
    ) -> None:
        """Record a finished run, using the current time as its completion timestamp."""
        run = {
            "run_id": secrets.randbits(63),
            "task_name": task_name,
            "feed_name": self._feed_name,
            "scheduled_ts": started_ts.isoformat(),
            "started_ts": started_ts.isoformat(),
            "completed_ts": utc_now().isoformat(),
            "run_state": run_state,
            "error_message": error_message,
        }
        self._folder.create_text(
            f"{started_ts:%Y%m%d-%H%M%S}-{run['run_id']}.json", json.dumps(run)
        )

    def since(self, cutoff_ts: datetime) -> list[dict]:
        """Return the runs started at or after `cutoff_ts`, ordered by start time. Intended for recent cutoffs."""
        filenames = [
            name
            for name in self._folder.names()
            if name >= f"{cutoff_ts:%Y%m%d-%H%M%S}"
        ]
        runs = sorted(
            (json.loads(self._folder.read_text(name)) for name in filenames),
            key=itemgetter("started_ts"),
        )
        return [
            run
            for run in runs
            if datetime.fromisoformat(run["started_ts"]) >= cutoff_ts
        ]

    def runs(self) -> DataFrame:
        """Return all recorded runs as a DataFrame."""
        if not self._folder.exists():
            return self._spark.createDataFrame([], to_ddl(TASK_RUNS_SCHEMA))
        return self._spark.read.schema(to_ddl(TASK_RUNS_SCHEMA)).json(
            literal_path(self._folder.path)
        )
