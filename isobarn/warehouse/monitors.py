"""Monitoring tables updated incrementally by streaming queries.

They must accept arbitrarily late data, which rules out watermarks, and without watermarks Spark's streaming state
would grow unbounded. Each monitor therefore stores its state in tables, committed together with the stream offset, and
a batch reads only the state that it affects.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from isobarn.functions import exprs
from isobarn.functions.times import start_of_hour, timestamp
from isobarn.operators.conform import IS_COMPLETE, VALIDATION_STATUS
from isobarn.operators.joins import join_lookup
from isobarn.schemas import FLAT_SCHEMA, LOCATION_KEY, TIMESTAMP
from isobarn.sources.changes import Changes
from isobarn.sources.snapshots import Part, filter_parts_by_label
from isobarn.warehouse.layer import Layer, log_task_run
from isobarn.warehouse.run_log import Outcome, step

_LOCATION_SCHEMA = dict.fromkeys(LOCATION_KEY, "STRING")
_FILE_COUNTS_SCHEMA = {
    **_LOCATION_SCHEMA,
    "dw_createts": TIMESTAMP,
    "filename": "STRING",
    "flat_rows": "BIGINT",
}
LATEST_LOADS_SCHEMA = {
    **_LOCATION_SCHEMA,
    "latest_load": TIMESTAMP,
    "active_rows": "BIGINT",
    "files": "BIGINT",
    "last_file": "STRING",
    "replaced_rows": "BIGINT",
}

_NOTICE_SCHEMA = {
    "window_start": TIMESTAMP,
    "notice_id": "BIGINT",
    "event_name": "STRING",
    "filename": "STRING",
}
_DELIVERIES_SCHEMA = {**_NOTICE_SCHEMA, "deliveries": "BIGINT"}
ARRIVALS_SCHEMA = {
    "window_start": TIMESTAMP,
    **dict.fromkeys(("created", "removed", "files", "redeliveries"), "BIGINT"),
}

_VERDICT_KEY_SCHEMA = {"dw_createts": TIMESTAMP, "verdict": "STRING"}
VERDICT_COUNTS_SCHEMA = {**_VERDICT_KEY_SCHEMA, "flat_rows": "BIGINT"}


class LatestLoadMonitor(Layer):
    """Tracks the latest load per location. The state holds per-file row counts for that load and the last batch."""

    def rows(self) -> DataFrame:
        """Return the latest load statistics, one row per location."""
        return self.snapshot.read("locations", LATEST_LOADS_SCHEMA)

    @log_task_run("newest_loads")
    def update(self, changes: Changes) -> Outcome:
        """Update the statistics with inserted flat rows, which may arrive out of order."""
        if changes.applied_in(self.snapshot):
            return Outcome.SKIPPED
        file_key = (*LOCATION_KEY, "dw_createts", "filename")
        with step("count files"):
            counts_df = changes.rows.filter(IS_COMPLETE).selectExpr(
                *file_key, "1L AS flat_rows"
            )
            if self.snapshot.version > 0:
                counts_df = counts_df.unionByName(self._files_of_newest_loads())
            files_part = self.snapshot.write(
                counts_df.groupBy(*file_key).agg(*exprs("sum(flat_rows) AS flat_rows"))
            )

        with step("load table"):
            # Treat previously replaced rows as one load with a null timestamp, which sorts before every real load.
            replaced_df = self.rows().selectExpr(
                *LOCATION_KEY, "replaced_rows AS flat_rows"
            )
            locations_df = (
                self.snapshot.read_parts([files_part], _FILE_COUNTS_SCHEMA)
                .unionByName(replaced_df, allowMissingColumns=True)
                .groupBy(*LOCATION_KEY, *exprs("dw_createts AS latest_load"))
                .agg(
                    *exprs(
                        "sum(flat_rows) AS active_rows",
                        "count(*) AS files",
                        "max(filename) AS last_file",
                    )
                )
                .groupBy(*LOCATION_KEY)
                .agg(
                    *exprs(
                        "max(struct(latest_load, active_rows, files, last_file)) AS newest",
                        "sum(active_rows) AS all_rows",
                    )
                )
                .selectExpr(
                    *LOCATION_KEY,
                    "newest.*",
                    "all_rows - newest.active_rows AS replaced_rows",
                )
            )
            tables = {
                "files": [files_part],
                "locations": [self.snapshot.write(locations_df)],
            }
        self._publish(tables, changes.notes)
        return Outcome.DONE

    def _files_of_newest_loads(self) -> DataFrame:
        files_df = self.snapshot.read("files", _FILE_COUNTS_SCHEMA)
        joined_df = join_lookup(
            files_df, self.rows().select(*LOCATION_KEY, "latest_load"), LOCATION_KEY
        )
        return joined_df.filter("dw_createts <=> latest_load").drop("latest_load")


class ArrivalMonitor(Layer):
    """Counts file notifications per hourly window.

    The state holds all notifications received; a batch recomputes only the windows in its time range.
    """

    def rows(self) -> DataFrame:
        """Return one row of counts per hour that has notifications."""
        return self.snapshot.read("hours", ARRIVALS_SCHEMA)

    @log_task_run("file_arrivals")
    def update(self, notifications: Changes) -> Outcome:
        """Update the hourly counts with notifications, which may be out of order or redelivered."""
        if notifications.applied_in(self.snapshot):
            return Outcome.SKIPPED
        with step("count notices"):
            windowed_df = notifications.rows.selectExpr(
                "*", f"{start_of_hour('sent_ts')} AS window_start"
            )
            new_part = self.snapshot.write(
                windowed_df.groupBy(*_NOTICE_SCHEMA).agg(
                    *exprs("count(*) AS deliveries")
                )
            )
            bounds_df = self.snapshot.read_parts([new_part], _NOTICE_SCHEMA).selectExpr(
                "min(window_start)", "max(window_start)"
            )
            first_window, last_window = bounds_df.first()
        if first_window is None:
            return Outcome.SKIPPED

        with step("load table"):
            all_parts = [
                *self.snapshot.parts("notices"),
                Part(new_part.path, last_window.isoformat()),
            ]
            recent_parts = [
                part
                for part in all_parts
                if datetime.fromisoformat(part.label) >= first_window
            ]
            is_affected = f"window_start BETWEEN {timestamp(first_window)} AND {timestamp(last_window)}"
            recomputed_df = (
                self.snapshot.read_parts(recent_parts, _DELIVERIES_SCHEMA)
                .filter(is_affected)
                .groupBy(*_NOTICE_SCHEMA)
                .agg(*exprs("sum(deliveries) AS deliveries"))
                .groupBy("window_start")
                .agg(
                    *exprs(
                        "count_if(event_name = 'created') AS created",
                        "count_if(event_name = 'removed') AS removed",
                        "count(DISTINCT if(event_name = 'created', filename, NULL)) AS files",
                        "sum(deliveries - 1) AS redeliveries",
                    )
                )
            )
            hours_part = self.snapshot.write(
                recomputed_df.unionByName(self.rows().filter(f"NOT {is_affected}"))
            )
        self._publish(
            {"notices": all_parts, "hours": [hours_part]}, notifications.notes
        )
        return Outcome.DONE


class ValidationMonitor(Layer):
    """Routes flat changes by validation status: 'ignored' (not an insert), 'incomplete', 'unconvertible' or 'loadable'."""

    def rows(self, status: str) -> DataFrame:
        """Return the flat rows with the given validation status."""
        return self.snapshot.read_parts(
            filter_parts_by_label(self.snapshot.parts("routed"), status), FLAT_SCHEMA
        )

    def counts(self) -> DataFrame:
        """Return the running row count per load and validation status."""
        return self.snapshot.read("counts", VERDICT_COUNTS_SCHEMA)

    @log_task_run("validate_rows")
    def update(self, changes: Changes) -> Outcome:
        """Route and count flat changes, which must include metadata_action. Each row is validated once, on write."""
        if changes.applied_in(self.snapshot):
            return Outcome.SKIPPED
        with step("route rows"):
            validated_df = changes.rows.selectExpr(
                "*",
                f"if(metadata_action = 'INSERT', {VALIDATION_STATUS}, 'ignored') AS verdict",
            )
            routed_parts = self.snapshot.write_split(validated_df, "verdict")
        with step("count rows"):
            new_df = self.snapshot.read_parts(
                routed_parts, _VERDICT_KEY_SCHEMA
            ).selectExpr("*", "1L AS flat_rows")
            totals_df = (
                new_df.union(self.counts())
                .groupBy(*_VERDICT_KEY_SCHEMA)
                .agg(*exprs("sum(flat_rows) AS flat_rows"))
            )
            counts_part = self.snapshot.write(totals_df)
        self._publish(
            {
                "routed": self.snapshot.parts("routed") + routed_parts,
                "counts": [counts_part],
            },
            changes.notes,
        )
        return Outcome.DONE
