"""Tables with one row, or one version history, per forecast point and hour.

The tables are partitioned by the week of the forecast hour. A batch covers a few days, so it rewrites one or two
partitions and does not read the rest.
"""

from pyspark.sql import DataFrame

from isobarn.operators import hours
from isobarn.schemas import HISTORY_SCHEMA, POINT_HOUR_KEY, TIMESTAMP
from isobarn.sources.changes import Changes
from isobarn.sources.snapshots import Part, Snapshot
from isobarn.warehouse.layer import Layer, log_task_run
from isobarn.warehouse.run_log import Outcome, step

_WEEK_PARTITION_EXPR = "CAST(trunc(CAST(time AS DATE), 'WEEK') AS STRING)"

_KEY_SCHEMA = {name: HISTORY_SCHEMA[name] for name in POINT_HOUR_KEY}
_MEASURES_SCHEMA = {name: HISTORY_SCHEMA[name] for name in hours.TRACKED_MEASURES}
READINGS_SCHEMA = {
    **_KEY_SCHEMA,
    **_MEASURES_SCHEMA,
    "loaded_ts": TIMESTAMP,
    "filename": "STRING",
}
HOUR_VERSIONS_SCHEMA = {
    **_KEY_SCHEMA,
    "valid_from": TIMESTAMP,
    "valid_to": TIMESTAMP,
    **_MEASURES_SCHEMA,
    "loads": "BIGINT",
}
_SIGHTINGS_SCHEMA = {
    "sightings": f"ARRAY<STRUCT<loaded_ts: {TIMESTAMP}, filename: STRING>>"
}


class LatestHoursLayer(Layer):
    """The latest reading per point and hour. Existing hours missing from a batch are retained."""

    def rows(self) -> DataFrame:
        """Return all readings, with the last upsert's action on each row in `outcome`."""
        unaffected_df = self.snapshot.read("untouched", READINGS_SCHEMA).selectExpr(
            "*", "'kept' AS outcome"
        )
        return self.snapshot.read(
            "rewritten", {**READINGS_SCHEMA, "outcome": "STRING"}
        ).union(unaffected_df)

    @log_task_run("upsert_hours")
    def upsert(self, changes: Changes, history: DataFrame | None = None) -> Outcome:
        """Upsert flat rows. The first upsert seeds the table from `history`, if given."""
        if changes.applied_in(self.snapshot):
            return Outcome.SKIPPED
        with step("load table"):
            new_df = hours.flat_to_readings(changes.rows)
            unaffected_parts, affected_parts = _split_by_affected_weeks(
                self.snapshot.parts("untouched") + self.snapshot.parts("rewritten"),
                new_df,
            )
            if history is not None and self.snapshot.version == 0:
                existing_df = hours.history_to_readings(history)
            else:
                existing_df = self.snapshot.read_parts(affected_parts, READINGS_SCHEMA)
            rewritten_parts = _write_week_partitions(
                self.snapshot, hours.upsert(existing_df, new_df)
            )
        self._publish(
            {"untouched": unaffected_parts, "rewritten": rewritten_parts}, changes.notes
        )
        return Outcome.DONE


class ChangedHoursLayer(Layer):
    """An SCD Type 2 history per point and hour that opens a version only when a tracked measure changes."""

    def rows(self) -> DataFrame:
        """Return all versions."""
        return self.snapshot.read("versions", HOUR_VERSIONS_SCHEMA)

    @log_task_run("merge_hours")
    def merge(self, changes: Changes) -> Outcome:
        """Merge flat rows. The merge is idempotent and independent of load order and batching."""
        if changes.applied_in(self.snapshot):
            return Outcome.SKIPPED
        with step("load table"):
            new_df = hours.flat_to_readings(changes.rows)
            unaffected_parts, affected_parts = _split_by_affected_weeks(
                self.snapshot.parts("versions"), new_df
            )
            existing_df = hours.versions_to_readings(
                self.snapshot.read_parts(
                    affected_parts, {**HOUR_VERSIONS_SCHEMA, **_SIGHTINGS_SCHEMA}
                )
            )
            rewritten_parts = _write_week_partitions(
                self.snapshot,
                hours.build_scd2_versions(new_df.unionByName(existing_df)),
            )
        self._publish({"versions": unaffected_parts + rewritten_parts}, changes.notes)
        return Outcome.DONE


def _split_by_affected_weeks(
    parts: list[Part], batch_df: DataFrame
) -> tuple[list[Part], list[Part]]:
    """Split parts into (unaffected, affected) by the batch's weeks. Only distinct weeks are collected to the driver."""
    weeks = (
        {
            row[0]
            for row in batch_df.selectExpr(_WEEK_PARTITION_EXPR).distinct().collect()
        }
        if parts
        else set()
    )
    return [part for part in parts if part.label not in weeks], [
        part for part in parts if part.label in weeks
    ]


def _write_week_partitions(snapshot: Snapshot, df: DataFrame) -> list[Part]:
    return snapshot.write_split(
        df, _WEEK_PARTITION_EXPR, name="week", gather=_WEEK_PARTITION_EXPR
    )
