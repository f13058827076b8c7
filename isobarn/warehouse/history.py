"""The history layer, loaded by the second pipeline stage: typed forecast rows stored as SCD Type 2 versions.

Active and closed rows are stored separately, and active rows are bucketed by a hash of their location. A load rewrites
only the affected buckets and appends the rows it closes, so its cost does not grow with the history. Each closed part
is labelled with its latest change timestamp, which lets a rollback, a repair or a late-arriving load skip older parts.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from isobarn.functions.times import HISTORY_SCHEDULE, DailySchedule, timestamp
from isobarn.operators import runs, versions
from isobarn.operators.conform import (
    IS_COMPLETE,
    IS_CONVERTIBLE,
    Corrections,
    convert_validated,
    convert_leniently,
    correct_numbers,
    filter_and_parse_time,
)
from isobarn.operators.joins import join_lookup
from isobarn.operators.versions import IS_ACTIVE, STATE_COLUMNS
from isobarn.schemas import (
    FLAT_SCHEMA,
    HISTORY_SCHEMA,
    LOCATION_KEY,
    POINT_KEY,
    TIMESTAMP,
    VERSION_KEY,
)
from isobarn.session import checkpoint
from isobarn.sources.changes import Changes
from isobarn.sources.snapshots import Part, filter_parts_by_label
from isobarn.warehouse.flat import FlatLayer
from isobarn.warehouse.layer import RetryQueueLayer, TableParts, log_task_run
from isobarn.warehouse.run_log import BlockedRunError, Outcome, step

BUCKETS_SETTING = "spark.isobarn.activeBuckets"
_DEFAULT_BUCKETS = 8

QUARANTINE_SCHEMA = {**FLAT_SCHEMA, "run_ts": TIMESTAMP}
REPAIRS_SCHEMA = {
    **{name: HISTORY_SCHEMA[name] for name in (*VERSION_KEY, *STATE_COLUMNS)},
    "version_rows": "BIGINT",
    "repaired_rows": "BIGINT",
}


class HistoryLayer(RetryQueueLayer):
    """The SCD Type 2 history table, with its retry queue and quarantine table."""

    queue_schema = FLAT_SCHEMA

    def adopt(self, history_path: str, retry_queue_path: str | None = None) -> None:
        """Initialize a new layer from an existing history table and retry queue.

        The files are read in place, never copied or modified, so they must not be moved. Subsequent loads may arrive
        out of order, but should be newer than every change in the adopted history.
        """
        self._adopt(
            {"active": history_path, "closed": history_path, "parked": retry_queue_path}
        )

    def rows(self) -> DataFrame:
        """Return the full history, both active and closed rows."""
        return self._with_closed(self.snapshot.parts("closed"))

    def active(self) -> DataFrame:
        """Return the active rows (the latest forecast) without reading closed parts."""
        return self.snapshot.read("active", HISTORY_SCHEMA).filter(IS_ACTIVE)

    def quarantined(self) -> DataFrame:
        """Return the unmodified flat rows that failed type conversion, with their original run timestamp."""
        return self.snapshot.read("quarantine", QUARANTINE_SCHEMA)

    def last_repair(self) -> DataFrame:
        """Return each version's expected state and repaired row count from the last `repair`."""
        return self.snapshot.read("last repair", REPAIRS_SCHEMA)

    @property
    def last_run(self) -> datetime | None:
        """The timestamp of the latest run, whether loaded or blocked."""
        last_run_iso = self.snapshot.notes.get("last run")
        return datetime.fromisoformat(last_run_iso) if last_run_iso else None

    def scheduled_run(self, schedule: DailySchedule = HISTORY_SCHEDULE) -> str:
        """Return a SQL expression for the first pending scheduled run after a flat row's load time."""
        lower_bound_expr = "dw_createts"
        if self.last_run is not None:
            lower_bound_expr = f"greatest(dw_createts, {timestamp(self.last_run + timedelta(microseconds=1))})"
        return schedule.next_due(lower_bound_expr)

    def load_on_schedule(
        self, changes: Changes, schedule: DailySchedule = HISTORY_SCHEDULE
    ) -> Outcome:
        """Call `load`, assigning each row to its `scheduled_run`."""
        return self.load(changes, self.scheduled_run(schedule))

    @log_task_run("history_load")
    def load(self, changes: Changes, run_ts_expr: str = "dw_createts") -> Outcome:
        """Load changes in strict mode. `run_ts_expr` is SQL over dw_createts that assigns each new row to a run.

        Queued rows are retried in the first run; without new rows, no run takes place. A run with an unconvertible
        value loads nothing and is queued in full, as are all later runs, which would inherit the value. Earlier runs
        are loaded, and `BlockedRunError` is raised after the result has been published.
        """
        if changes.applied_in(self.snapshot):
            return Outcome.SKIPPED
        with step("build work set"):
            batch_df = runs.build_pending_batch(
                self._new_rows(changes), self.parked(), run_ts_expr
            )
        if batch_df is None:
            return Outcome.SKIPPED

        with self._parking_on_failure(changes):
            counts_df, summary = _validate_batch(batch_df)
            tables = {"parked": self.snapshot.parts("parked")}
            is_blocked, version_keys_df = "false", _get_loaded_versions(counts_df)
            if summary.bad_rows:
                is_blocked = f"(is_new AND dw_createts >= {timestamp(summary.first_blocked_load)})"
                version_keys_df = version_keys_df.filter(
                    f"dw_create_ts < {timestamp(summary.first_bad_run)}"
                )
            if summary.first_bad_run != summary.first_run:
                typed_df = convert_validated(
                    batch_df.filter(f"{IS_COMPLETE} AND NOT {is_blocked}"),
                    keep=["run_ts"],
                )
                tables = {
                    **self._merge(typed_df, version_keys_df, summary.first_run),
                    "parked": [],
                }
            if summary.bad_rows:
                tables["parked"].append(self._write_parked(batch_df.filter(is_blocked)))
        self._publish_run(tables, changes, summary.last_run)

        if summary.bad_rows:
            raise BlockedRunError(
                f"{summary.bad_rows} rows cannot be converted", summary.first_bad_run
            )
        return Outcome.DONE

    @log_task_run("history_load")
    def follow(self, flat_layer: FlatLayer) -> Outcome:
        """Incrementally load a flat table in strict mode, treating each load time as a run.

        The result is independent of batching: the history always holds the runs before the first one with an
        unconvertible value, and the retry queue holds the rest. A late-arriving row is merged into its original run;
        an invalid row rolls back that run and all later ones if they were already published.
        """
        changes = flat_layer.changes_for(self)
        if changes.applied_in(self.snapshot):
            return Outcome.SKIPPED
        batch_df = changes.rows.selectExpr("*", "dw_createts AS run_ts")
        counts_df, summary = _validate_batch(batch_df)
        if summary.first_run is None:
            return Outcome.SKIPPED

        prev_blocked_iso = self.snapshot.parts("parked") and self.snapshot.notes.get(
            "blocked"
        )
        prev_blocked_ts = (
            datetime.fromisoformat(prev_blocked_iso)
            if prev_blocked_iso
            else datetime.max
        )
        blocked_ts = min(prev_blocked_ts, summary.first_bad_run or datetime.max)
        tables = {}
        is_blocked = f"dw_createts >= {timestamp(blocked_ts)}"
        if summary.first_run < prev_blocked_ts:
            typed_df = convert_validated(
                batch_df.filter(f"{IS_COMPLETE} AND NOT {is_blocked}"), keep=["run_ts"]
            )
            version_keys_df = _get_loaded_versions(counts_df).filter(
                f"dw_create_ts < {timestamp(blocked_ts)}"
            )
            tables |= self._merge(
                typed_df,
                version_keys_df,
                summary.first_run,
                blocked_ts if blocked_ts < prev_blocked_ts else None,
            )
        if blocked_ts < prev_blocked_ts:
            tables["parked"] = [
                self._write_parked(flat_layer.rows().filter(is_blocked))
            ]
            if self.snapshot.parts("quarantine"):
                with step("park rows"):
                    tables["quarantine"] = [
                        self.snapshot.write(
                            self.quarantined().filter(f"NOT {is_blocked}")
                        )
                    ]
        elif summary.last_run >= blocked_ts:
            tables["parked"] = [
                *self.snapshot.parts("parked"),
                self._write_parked(batch_df.filter(is_blocked)),
            ]
        self._publish_run(
            tables, changes, summary.last_run, blocked=blocked_ts.isoformat()
        )

        if summary.last_run >= blocked_ts:
            raise BlockedRunError(
                f"{summary.bad_rows or 'parked'} rows cannot be converted", blocked_ts
            )
        return Outcome.DONE

    @log_task_run("history_load")
    def load_with_quarantine(self, changes: Changes, run_ts_expr: str) -> Outcome:
        """Load new and queued rows, quarantine those that fail type conversion, and clear the retry queue.

        `run_ts_expr` assigns each row to a run: a SQL expression over dw_createts, or a literal for a single run.
        """
        changes = self._untaken(changes)
        if changes is None:
            return Outcome.SKIPPED
        with step("build work set"):
            batch_df = (
                self._work_set(changes)
                .filter(IS_COMPLETE)
                .selectExpr("*", f"{run_ts_expr} AS run_ts")
            )

        tables = {"parked": []}
        with self._parking_on_failure(changes):
            counts_df, summary = _validate_batch(batch_df)
            is_invalid = "false"
            if summary.bad_rows:
                # Revalidate only the range of loads in which validation found invalid rows.
                range_filter = f"dw_createts BETWEEN {timestamp(summary.first_bad_load)} AND {timestamp(summary.last_bad_load)}"
                is_invalid = f"({range_filter} AND NOT {IS_CONVERTIBLE})"
                with step("quarantine rows"):
                    tables["quarantine"] = [
                        *self.snapshot.parts("quarantine"),
                        self.snapshot.write(batch_df.filter(is_invalid)),
                    ]
            if summary.first_run is not None:
                typed_df = convert_validated(
                    batch_df.filter(f"NOT {is_invalid}"), keep=["run_ts"]
                )
                tables.update(
                    self._merge(
                        typed_df, _get_loaded_versions(counts_df), summary.first_run
                    )
                )
        self._publish_run(tables, changes, summary.last_run)
        return Outcome.DONE

    @log_task_run("history_load")
    def load_latest_files(self, changes: Changes, run_ts: datetime) -> Outcome:
        """Load a backlog in one run, keeping only the latest file per forecast point, and clear the retry queue.

        Unparseable numbers become null; rows without a parseable time are dropped.
        """
        changes = self._untaken(changes)
        if changes is None:
            return Outcome.SKIPPED
        with step("build work set"):
            batch_df = filter_and_parse_time(self._work_set(changes))

        with self._parking_on_failure(changes):
            with step("convert rows"):
                latest_files_df = checkpoint(runs.get_latest_files(batch_df))
                latest_df = join_lookup(batch_df, latest_files_df, POINT_KEY).filter(
                    "dw_createts = newest_load AND filename = newest_file"
                )
                typed_df = convert_leniently(latest_df).selectExpr(
                    "* EXCEPT (bad_values)", f"{timestamp(run_ts)} AS run_ts"
                )
            version_keys_df = latest_files_df.selectExpr(
                *LOCATION_KEY, f"{timestamp(run_ts)} AS dw_create_ts"
            ).distinct()
            tables = {**self._merge(typed_df, version_keys_df, run_ts), "parked": []}
        self._publish_run(tables, changes, run_ts)
        return Outcome.DONE

    @log_task_run("quarantine_release")
    def release_quarantine(self, corrections: Corrections) -> Outcome:
        """Apply `corrections` to malformed numeric strings and load the quarantined rows that become valid.

        The rows are merged into their original runs, so the history ends up as if they had always been valid. All
        other rows stay in quarantine, unchanged.
        """
        with step("convert rows"):
            corrected_df = correct_numbers(
                self.quarantined().selectExpr("*", "struct(*) AS original"), corrections
            )
            validated_df = checkpoint(
                corrected_df.selectExpr("*", f"{IS_CONVERTIBLE} AS mended")
            )
            valid_df = validated_df.filter("mended")
            first_run = valid_df.selectExpr("min(run_ts)").first()[0]
        if first_run is None:
            return Outcome.SKIPPED
        version_keys_df = valid_df.selectExpr(
            *LOCATION_KEY, "run_ts AS dw_create_ts"
        ).distinct()
        tables = self._merge(
            convert_validated(valid_df, keep=["run_ts"]), version_keys_df, first_run
        )
        with step("quarantine rows"):
            quarantine_part = self.snapshot.write(
                validated_df.filter("NOT mended").selectExpr("original.*")
            )
        self._publish({**tables, "quarantine": [quarantine_part]})
        return Outcome.DONE

    @log_task_run("history_undo")
    def undo(self, cutoff_ts: datetime) -> Outcome:
        """Roll back all inserts and closures made at or after `cutoff_ts`."""
        affected_parts = self._closed_since(cutoff_ts)
        with step("undo loads"):
            tables = self._write(
                versions.roll_back_history(
                    self._with_closed(affected_parts), cutoff_ts
                ),
                replacing=affected_parts,
            )
        self._publish(tables)
        return Outcome.DONE

    @log_task_run("history_repair")
    def repair(self) -> Outcome:
        """Recompute every row's end dates and flags from its location's load order; see `last_repair`."""
        with step("check versions"):
            stored_states_df = checkpoint(versions.count_stored_states(self.rows()))
            tables = {
                "last repair": [
                    self.snapshot.write(
                        versions.compute_expected_states(stored_states_df)
                    )
                ]
            }
            expected_df = self.snapshot.read_parts(
                tables["last repair"], REPAIRS_SCHEMA
            )
            first_mismatch_ts = (
                expected_df.filter("repaired_rows > 0")
                .selectExpr("min(dw_create_ts)")
                .first()[0]
            )
        if first_mismatch_ts is not None:
            affected_parts = self._closed_since(first_mismatch_ts)
            with step("repair versions"):
                tables.update(
                    self._write(
                        versions.repair(self._with_closed(affected_parts), expected_df),
                        replacing=affected_parts,
                    )
                )
        self._publish(tables)
        return Outcome.DONE

    def _merge(
        self,
        typed_df: DataFrame,
        version_keys_df: DataFrame,
        first_run: datetime,
        rollback_ts: datetime | None = None,
    ) -> TableParts:
        """Merge the runs in `typed_df` into the history and write the result without publishing it.

        `version_keys_df` identifies the versions being loaded. Published runs at or after `rollback_ts`, which must
        not precede `first_run`, are rolled back.
        """
        with step("load table"):
            is_late = self.last_run is not None and first_run <= self.last_run
            needs_rollback = (
                is_late and rollback_ts is not None and rollback_ts <= self.last_run
            )
            unaffected_parts = (
                [] if needs_rollback else self._buckets_without(version_keys_df)
            )
            active_parts = [
                part
                for part in self.snapshot.parts("active")
                if part not in unaffected_parts
            ]
            existing_df = self.snapshot.read_parts(active_parts, HISTORY_SCHEMA).filter(
                IS_ACTIVE
            )
            new_df, closed_parts = versions.open_versions(typed_df), []
            if is_late:
                # Roll back to the late rows' run, then replay the rows added since together with the late rows.
                closed_parts = [
                    part
                    for part in self._closed_since(first_run)
                    if part.label is not None
                ]
                closed_df = self.snapshot.read_parts(closed_parts, HISTORY_SCHEMA)
                is_unaffected = expr(self._bucket).isin(
                    [int(part.label) for part in unaffected_parts]
                )
                recent_df = existing_df.union(closed_df.filter(~is_unaffected))
                replay_df = versions.get_rows_added_since(recent_df, first_run)
                replay_df = (
                    replay_df.filter(f"dw_create_ts < {timestamp(rollback_ts)}")
                    if needs_rollback
                    else replay_df
                )
                existing_df = versions.roll_back_history(recent_df, first_run).union(
                    closed_df.filter(is_unaffected)
                )
                new_df, version_keys_df = (
                    new_df.unionByName(replay_df),
                    version_keys_df.unionByName(
                        replay_df.select(*VERSION_KEY)
                    ).distinct(),
                )
            return self._write(
                versions.apply_loads(existing_df, new_df, version_keys_df),
                replacing=closed_parts,
                sparing=unaffected_parts,
            )

    @property
    def _buckets(self) -> int:
        """The number of buckets, fixed from the session config when the history is first written."""
        return self.snapshot.notes.get("buckets") or int(
            self.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS))
        )

    @property
    def _bucket(self) -> str:
        return f"pmod(xxhash64({', '.join(LOCATION_KEY)}), {self._buckets})"

    def _buckets_without(self, locations_df: DataFrame) -> list[Part]:
        """Return the active parts that none of the locations hash to. Adopted parts are unlabelled, so are excluded."""
        parts = [
            part
            for part in self.snapshot.parts("active")
            if (part.label or "").isdigit()
        ]
        affected_buckets = (
            {
                row[0]
                for row in locations_df.selectExpr(self._bucket).distinct().collect()
            }
            if parts
            else set()
        )
        return [part for part in parts if int(part.label) not in affected_buckets]

    def _closed_since(self, cutoff_ts: datetime) -> list[Part]:
        """Return the closed parts that may hold rows added or closed at or after `cutoff_ts`.

        Adopted parts have no label to prune on, so they are always included.
        """
        closed_parts = self.snapshot.parts("closed")
        return [
            part
            for part in closed_parts
            if part.label is None or datetime.fromisoformat(part.label) >= cutoff_ts
        ]

    def _with_closed(self, parts: list[Part]) -> DataFrame:
        """Return the union of the active rows and the closed rows in `parts`."""
        if parts == self.snapshot.parts("active"):
            # A newly adopted history stores active and closed rows in the same files.
            return self.snapshot.read_parts(parts, HISTORY_SCHEMA)
        return self.active().union(
            self.snapshot.read_parts(parts, HISTORY_SCHEMA).filter(f"NOT {IS_ACTIVE}")
        )

    def _write(
        self, df: DataFrame, replacing: list[Part], sparing: Sequence[Part] = ()
    ) -> TableParts:
        """Write `df` to replace the closed parts in `replacing` and all active parts not in `sparing`."""
        label_expr = f"if({IS_ACTIVE}, CAST({self._bucket} AS STRING), 'closed')"
        new_parts = self.snapshot.write_split(df, label_expr, gather=self._bucket)
        retained_parts = [
            part for part in self.snapshot.parts("closed") if part not in replacing
        ]
        closed_parts = [
            Part(part.path, self._last_change(part).isoformat())
            for part in filter_parts_by_label(new_parts, "closed")
        ]
        return {
            "active": [
                *sparing,
                *(part for part in new_parts if part.label != "closed"),
            ],
            "closed": retained_parts + closed_parts,
        }

    def _last_change(self, part: Part) -> datetime:
        df = self.snapshot.read_parts(
            [part], dict.fromkeys(("dw_create_ts", "dw_last_update_ts"), TIMESTAMP)
        )
        return df.selectExpr("max(greatest(dw_create_ts, dw_last_update_ts))").first()[
            0
        ]

    def _publish(
        self, tables: TableParts, metadata: Mapping[str, Any] | None = None
    ) -> None:
        super()._publish(tables, {**(metadata or {}), "buckets": self._buckets})

    def _publish_run(
        self,
        tables: TableParts,
        changes: Changes,
        run_ts: datetime | None,
        **metadata: str,
    ) -> None:
        latest_run = max(filter(None, (self.last_run, run_ts)), default=None)
        self._publish(
            tables,
            {
                **changes.notes,
                **metadata,
                "last run": latest_run and latest_run.isoformat(),
            },
        )


def _validate_batch(batch_df: DataFrame) -> tuple[DataFrame, runs.ValidationSummary]:
    """Validate a batch before any writes, returning row counts by validation status and their summary."""
    with step("convert rows"):
        counts_df = checkpoint(runs.count_by_validation_status(batch_df))
        return counts_df, runs.summarize_validation(counts_df)


def _get_loaded_versions(counts_df: DataFrame) -> DataFrame:
    return counts_df.filter("verdict = 'loadable'").selectExpr(
        *LOCATION_KEY, "run_ts AS dw_create_ts"
    )
