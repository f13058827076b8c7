"""The flat layer: landed documents flattened to one row per forecast hour, with values stored as strings."""

import itertools
import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from isobarn.functions.times import timestamp, utc_now
from isobarn.operators.flatten import (
    flatten,
    flatten_wide,
    count_hour_keys,
    prune_unparsed,
)
from isobarn.operators.stored_documents import as_text, as_variant, variant_schema
from isobarn.schemas import FLAT_SCHEMA, HOUR_FIELDS, LANDING_SCHEMA, Schema
from isobarn.sources.changes import Changes, read_appended_changes
from isobarn.sources.snapshots import Part, filter_parts_by_label
from isobarn.warehouse.layer import Layer, RetryQueueLayer, log_task_run
from isobarn.warehouse.run_log import Outcome, step

_RESERVED_NAMES = frozenset(
    {*FLAT_SCHEMA, "other_hour_fields", "metadata_action", "all_fields"}
)


class FlatLayer(RetryQueueLayer):
    """The append-only flat table and the retry queue for the landing-to-flat load."""

    @property
    def queue_schema(self) -> Schema:
        """The schema of documents in the retry queue."""
        return variant_schema(LANDING_SCHEMA) if self.holds_variants else LANDING_SCHEMA

    def adopt(self, retry_queue_path: str) -> None:
        """Bootstrap a new layer with the documents left in a legacy system's retry queue."""
        self._adopt({"parked": retry_queue_path})

    def rows(self) -> DataFrame:
        """Read the flat table with its 50 standard columns."""
        return self.snapshot.read("flat", FLAT_SCHEMA)

    def wide_rows(self) -> DataFrame:
        """Read the flat table including columns added by schema evolution, which are null in earlier rows."""
        added_schema = dict.fromkeys(
            [*self.added_columns, "other_hour_fields"], "STRING"
        )
        return self.snapshot.read("flat", {**FLAT_SCHEMA, **added_schema})

    @property
    def added_columns(self) -> dict[str, str]:
        """A mapping of each added column to its JSON key in the hourly data."""
        return dict(self.snapshot.notes.get("added columns", {}))

    def changes_for(self, consumer: Layer) -> Changes:
        """Return the committed rows that the consumer has not yet processed."""
        return read_appended_changes(
            self.snapshot, "flat", FLAT_SCHEMA, consumer.snapshot
        )

    @log_task_run("flat_load")
    def load(
        self,
        documents: Changes,
        load_ts_expr: str | None = None,
        *,
        widen: bool = False,
    ) -> Outcome:
        """Append hourly rows from new and queued documents, then clear the retry queue.

        On failure, nothing is appended and all documents are queued for retry.

        `load_ts_expr` is a SQL expression for dw_createts that can reference the document columns and `is_new`; it
        defaults to the current time. `widen` enables schema evolution, adding a column for each new key in the hourly
        data. Once added, a column is populated by all later loads.
        """
        documents = self._untaken(documents)
        if documents is None:
            return Outcome.SKIPPED
        with step("build work set"):
            new_df = self._new_rows(documents)
            retry_df = self.parked()
            pending_df = new_df.selectExpr("*", "true AS is_new").union(
                retry_df.selectExpr("*", "false")
            )
        with self._parking_on_failure(documents), step("load table"):
            added_columns = (
                self._with_new_keys(pending_df) if widen else self.added_columns
            )
            parts = self._write(
                pending_df.selectExpr(
                    "*", f"{load_ts_expr or timestamp(utc_now())} AS dw_createts"
                ),
                added_columns,
            )
            if unparsed_parts := filter_parts_by_label(parts, "unparsed"):
                schema = {
                    "filename": "STRING",
                    "dw_createts": FLAT_SCHEMA["dw_createts"],
                    "unparsed": "STRING",
                }
                parts += self._write(
                    prune_unparsed(self.snapshot.read_parts(unparsed_parts, schema)),
                    added_columns,
                )
        tables = {
            "flat": self.snapshot.parts("flat") + filter_parts_by_label(parts, "flat"),
            "parked": [],
        }
        self._publish(tables, {**documents.notes, "added columns": added_columns})
        return Outcome.DONE

    @log_task_run("convert_queue")
    def convert(self) -> Outcome:
        """Migrate the retry queue to store current and future documents as VARIANT."""
        if self.holds_variants:
            return Outcome.SKIPPED
        with step("convert documents"):
            parts = (
                [self.snapshot.write(as_variant(self.parked()))]
                if self.snapshot.parts("parked")
                else []
            )
        self._publish({"parked": parts}, {"variants": True})
        return Outcome.DONE

    def _new_rows(self, changes: Changes) -> DataFrame:
        return super()._new_rows(
            changes.with_rows(
                (as_variant if self.holds_variants else as_text)(changes.rows)
            )
        )

    def _write(
        self, documents_df: DataFrame, added_columns: dict[str, str]
    ) -> list[Part]:
        """Write the flattened rows, with documents that Spark could not parse in a separate partition."""
        passthrough_columns = ["dw_createts", "unparsed"]
        flat_df = (
            flatten_wide(documents_df, added_columns, passthrough_columns)
            if added_columns
            else flatten(documents_df, keep=passthrough_columns)
        )
        return self.snapshot.write_split(
            flat_df, "if(unparsed IS NULL, 'flat', 'unparsed')"
        )

    def _with_new_keys(self, documents_df: DataFrame) -> dict[str, str]:
        added_columns = self.added_columns
        new_keys_df = count_hour_keys(documents_df).filter(
            ~col("key").isin(*HOUR_FIELDS, *added_columns.values())
        )
        for key in sorted(row.key for row in new_keys_df.collect()):
            added_columns[
                _make_unique_column_name(key, {*_RESERVED_NAMES, *added_columns})
            ] = key
        return added_columns


def _make_unique_column_name(key: str, existing_names: Collection[str]) -> str:
    """Convert a JSON key to a unique snake_case column name: 'Snow cm' becomes snow_cm, or snow_cm_2 on collision."""
    base_name = re.sub(r"[^a-z0-9]+", "_", key.lower()).strip("_")
    if not base_name[:1].isalpha():
        base_name = f"field_{base_name}".rstrip("_")
    candidates = itertools.chain(
        [base_name], (f"{base_name}_{suffix}" for suffix in itertools.count(2))
    )
    return next(name for name in candidates if name not in existing_names)
