"""The warehouse: a single directory containing every table the loads write, organized by layer."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions.times import end_of_day
from isobarn.operators.stored_documents import variant_schema
from isobarn.schemas import LANDING_SCHEMA
from isobarn.session import new_scratch_path
from isobarn.sources import stage
from isobarn.sources.folders import Folder
from isobarn.warehouse.exports import ExportLayer
from isobarn.warehouse.flat import FlatLayer
from isobarn.warehouse.history import HistoryLayer
from isobarn.warehouse.hourly import ChangedHoursLayer, LatestHoursLayer
from isobarn.warehouse.landing import LandingLayer
from isobarn.warehouse.monitors import (
    ArrivalMonitor,
    LatestLoadMonitor,
    ValidationMonitor,
)
from isobarn.warehouse.producer import Producer
from isobarn.warehouse.run_log import (
    BlockedRunError,
    Outcome,
    RunLog,
    StepError,
    tolerating_blocked_runs,
)
from isobarn.warehouse.work import WorkLayer

__all__ = [
    "BlockedRunError",
    "Outcome",
    "StepError",
    "Warehouse",
    "tolerating_blocked_runs",
]


class Warehouse:
    """Entry point to the layers under `folder`, which defaults to a new scratch directory on shared cluster storage.

    Each layer is opened lazily and from then on reflects only its own commits. Reopen the warehouse to see later
    commits from other jobs.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)
        self.stage_folder = f"{self.folder}/stage"
        self.run_log = RunLog(
            spark, f"{self.folder}/run_log", feed_name=self.folder.rsplit("/", 1)[-1]
        )

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Open an existing warehouse. Raises if there is none, so a mistyped path is not read as an empty warehouse."""
        if not Folder(spark, f"{folder}/run_log").exists():
            raise FileNotFoundError(f"no warehouse at {folder}")
        return cls(spark, folder)

    @cached_property
    def producer(self) -> Producer:
        """Staged files and the API call log."""
        return Producer(
            self.spark, f"{self.folder}/producer", self.run_log, self.stage_folder
        )

    @cached_property
    def landing(self) -> LandingLayer:
        """Landed documents and skipped files."""
        return LandingLayer(self.spark, f"{self.folder}/landing", self.run_log)

    @cached_property
    def flat(self) -> FlatLayer:
        """The flat table, with forecast values stored as strings."""
        return FlatLayer(self.spark, f"{self.folder}/flat", self.run_log)

    @cached_property
    def history(self) -> HistoryLayer:
        """The SCD Type 2 history table."""
        return HistoryLayer(self.spark, f"{self.folder}/history", self.run_log)

    @cached_property
    def latest_hours(self) -> LatestHoursLayer:
        """The latest reading per point and hour."""
        return LatestHoursLayer(self.spark, f"{self.folder}/latest_hours", self.run_log)

    @cached_property
    def changed_hours(self) -> ChangedHoursLayer:
        """Version history per point and hour."""
        return ChangedHoursLayer(
            self.spark, f"{self.folder}/changed_hours", self.run_log
        )

    @cached_property
    def exports(self) -> ExportLayer:
        """Forecasts exported as JSON."""
        return ExportLayer(self.spark, f"{self.folder}/exports", self.run_log)

    @cached_property
    def work(self) -> WorkLayer:
        """Work tables, overwritten on each run."""
        return WorkLayer(self.spark, f"{self.folder}/work", self.run_log)

    @cached_property
    def newest_loads(self) -> LatestLoadMonitor:
        """The monitor that tracks the latest load per location."""
        return LatestLoadMonitor(
            self.spark, f"{self.folder}/newest_loads", self.run_log
        )

    @cached_property
    def arrivals(self) -> ArrivalMonitor:
        """The monitor that counts file notifications per hour."""
        return ArrivalMonitor(self.spark, f"{self.folder}/arrivals", self.run_log)

    @cached_property
    def validation(self) -> ValidationMonitor:
        """The monitor that routes flat table changes by validation result."""
        return ValidationMonitor(self.spark, f"{self.folder}/validation", self.run_log)

    def advance(self) -> Outcome:
        """Load newly landed documents into the flat and history tables, as one end-of-day run per arrival date.

        Each load consumes its upstream layer's commits, so call this again to resume if either is interrupted. If a
        run is blocked, loads the preceding runs and then raises `BlockedRunError`.
        """
        landing_changes = self.landing.changes_for(self.flat)
        arrivals_df = landing_changes.rows.selectExpr(
            "* EXCEPT (created_ts)", "arrived_ts AS created_ts"
        )
        self.flat.load(landing_changes.with_rows(arrivals_df), end_of_day("created_ts"))
        return self.history.follow(self.flat)

    def tables(self) -> dict[str, DataFrame]:
        """Return the warehouse tables keyed by input table name, to pass to a report instead of a data directory."""
        columns = (
            variant_schema(LANDING_SCHEMA)
            if self.landing.holds_variants
            else LANDING_SCHEMA
        )
        action_expr = "if(deleted, 'DELETE', 'INSERT') AS metadata_action"
        insert_only_tables = {
            "landing_parked": self.flat.parked(),
            "forecast_flat": self.flat.rows(),
            "flat_parked": self.history.parked(),
        }
        return {
            "stage_files": stage.read_stage_table(self.spark, self.stage_folder),
            "forecast_landing": self.landing.stored_documents().selectExpr(
                *columns, action_expr
            ),
            **{
                name: df.selectExpr("*", "'INSERT' AS metadata_action")
                for name, df in insert_only_tables.items()
            },
            "forecast_history": self.history.rows(),
            "task_runs": self.run_log.runs(),
        }
