"""The landing layer: one row per document, plus a table of skipped files. Each filename is attempted once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from isobarn.functions.json import as_string, variant_at
from isobarn.functions.times import timestamp, utc_now
from isobarn.operators.joins import semi_join
from isobarn.operators.stored_documents import as_text, as_variant, variant_schema
from isobarn.operators.uploads import (
    UNCHECKED,
    attach_bodies,
    get_earliest_uploads,
    split_documents,
)
from isobarn.schemas import LANDING_SCHEMA, TIMESTAMP, Schema
from isobarn.session import checkpoint
from isobarn.sources import stage
from isobarn.sources.changes import Changes, read_appended_changes
from isobarn.sources.snapshots import Part, filter_parts_by_label
from isobarn.warehouse.layer import Layer, log_task_run
from isobarn.warehouse.run_log import Outcome, step

FetchFn = Callable[[DataFrame], DataFrame]
"""A function that adds the `body` column to a DataFrame of uploads."""

_ORIGIN_SCHEMA = {"upload_id": "BIGINT", "arrived_ts": TIMESTAMP}
_FLAGS_SCHEMA = {"backfilled": "BOOLEAN", "deleted": "BOOLEAN"}
DOCUMENTS_SCHEMA = {
    **LANDING_SCHEMA,
    **_ORIGIN_SCHEMA,
    "doc_no": "INT",
    "local_time": "STRING",
    **_FLAGS_SCHEMA,
}
SKIPPED = {
    "filename": "STRING",
    "skip_reason": "STRING",
    "body": "BINARY",
    "created_ts": TIMESTAMP,
    **_ORIGIN_SCHEMA,
}
_UNCHECKED_FILES_SCHEMA = {
    "filename": "STRING",
    **_ORIGIN_SCHEMA,
    "body": "BINARY",
    "docs_before": "INT",
}
_TARGET_TABLE_EXPR = f"if(skip_reason IS NULL, 'documents', if(skip_reason = '{UNCHECKED}', skip_reason, 'skipped'))"


class LandingLayer(Layer):
    """The `documents` and `skipped` tables, which each ingest appends to."""

    def documents(self) -> DataFrame:
        """Return all landed documents as JSON text, with their source upload metadata."""
        return as_text(self.stored_documents().filter("deleted IS NOT TRUE"))

    def stored_documents(self) -> DataFrame:
        """Return documents in their storage format (text or VARIANT), including deletes from a converted table."""
        return self.snapshot.read("documents", self._schemas["documents"])

    def skipped(self) -> DataFrame:
        """Return the files that produced no documents, with their skip reasons."""
        return self.snapshot.read("skipped", SKIPPED)

    def changes_for(self, consumer: Layer) -> Changes:
        """Return the documents that the consumer has not processed yet."""
        changes = read_appended_changes(
            self.snapshot, "documents", self._schemas["documents"], consumer.snapshot
        )
        return changes.with_rows(changes.rows.filter("deleted IS NOT TRUE"))

    @log_task_run("ingest")
    def ingest(self, uploads: Changes, fetch: FetchFn) -> Outcome:
        """Load the uploads (filename, upload_id, arrived_ts; one per filename) whose filenames were never attempted.

        Only those are passed to `fetch`, so no other bodies are read. Ties on arrival time go to the lower upload ID,
        even across batches: that upload then replaces the one already stored in these tables.
        """
        if uploads.applied_in(self.snapshot):
            return Outcome.SKIPPED
        tables = {name: self.snapshot.parts(name) for name in self._schemas}
        pending_df = uploads.rows
        if any(tables.values()):
            with step("choose files"):
                incoming_df = checkpoint(uploads.rows)
                attempted_df = checkpoint(self._tried(incoming_df))
                is_superseded = "(tried.arrived_ts = arrived_ts AND tried.upload_id > upload_id) IS TRUE"
                pending_df = incoming_df.join(
                    attempted_df.filter(f"NOT ({is_superseded})"),
                    "filename",
                    "left_anti",
                )
                tables = self._without(attempted_df.filter(is_superseded))
        return self._append(tables, fetch, pending_df, uploads.notes)

    @log_task_run("backfill")
    def backfill(self, uploads_df: DataFrame, fetch: FetchFn) -> Outcome:
        """Load uploads whose filenames have no documents yet, even if another upload of that filename was skipped."""
        tables = {name: self.snapshot.parts(name) for name in self._schemas}
        if any(tables.values()):
            with step("choose files"):
                uploads_df = checkpoint(uploads_df)
                processed_df = self._tried(uploads_df).filter(
                    "tried.loaded OR tried.upload_id <=> upload_id"
                )
                uploads_df = uploads_df.join(processed_df, "filename", "left_anti")
        return self._append(tables, fetch, uploads_df, {}, backfilled=True)

    def ingest_first_uploads(self, uploads_df: DataFrame) -> Outcome:
        """Load the earliest upload of each new filename from a table of uploads that includes their bodies."""
        return self.ingest(
            Changes(get_earliest_uploads(uploads_df)),
            lambda pending_df: attach_bodies(pending_df, uploads_df),
        )

    def ingest_folder(self, folder: str, files: Changes | None = None) -> Outcome:
        """Load a folder's unprocessed files, compressed or not, optionally limited to the uploads in `files`."""
        if files is None:
            columns = (
                "filename",
                "CAST(NULL AS BIGINT) AS upload_id",
                "put_ts AS arrived_ts",
                "size_bytes",
            )
            files = Changes(stage.list_files(self.spark, folder).selectExpr(*columns))
        return self.ingest(
            files, lambda pending_df: stage.read_file_chunks(pending_df, folder)
        )

    @log_task_run("convert_landing")
    def convert(self, changes: Changes) -> Outcome:
        """Migrate document storage to VARIANT and append the inserts and deletes from another landing table."""
        if self.holds_variants and changes.applied_in(self.snapshot):
            return Outcome.SKIPPED
        parts = self.snapshot.parts("documents")
        with step("convert documents"):
            if not self.holds_variants:
                # Rewrite parts one-to-one, because consumers track their offset as a part count.
                parts = [
                    self.snapshot.write(
                        as_variant(self.snapshot.read_parts([part], DOCUMENTS_SCHEMA))
                    )
                    for part in parts
                ]
            if not changes.applied_in(self.snapshot):
                documents_df = as_variant(changes.rows).selectExpr(
                    "* EXCEPT (metadata_action)",
                    "created_ts AS arrived_ts",
                    "1 AS doc_no",
                    f"{as_string(variant_at('src_json', '$.location.localtime'))} AS local_time",
                    "metadata_action = 'DELETE' AS deleted",
                )
                parts.append(self.snapshot.write(documents_df))
        self._publish({"documents": parts}, {**changes.notes, "variants": True})
        return Outcome.DONE

    @property
    def _schemas(self) -> dict[str, Schema]:
        return {
            "documents": (
                variant_schema(DOCUMENTS_SCHEMA)
                if self.holds_variants
                else DOCUMENTS_SCHEMA
            ),
            "skipped": SKIPPED,
        }

    def _tried(self, uploads_df: DataFrame) -> DataFrame:
        """Return the uploads whose filenames were already attempted, with the previous attempt in `tried`.

        Past attempts far outnumber a batch's uploads, so they are filtered to the batch's filenames before any shuffle.
        """

        def select_attempts(df: DataFrame, is_loaded: bool) -> DataFrame:
            return df.selectExpr(
                "filename",
                f"struct(upload_id, arrived_ts, {is_loaded} AS loaded) AS tried",
            )

        attempts_df = select_attempts(
            self.stored_documents().filter("doc_no = 1"), True
        ).union(select_attempts(self.skipped(), False))
        return uploads_df.join(
            semi_join(attempts_df, uploads_df, "filename"), "filename"
        )

    def _without(self, files_df: DataFrame) -> dict[str, list[Part]]:
        """Return each table's parts with the given files' rows removed. Rewritten parts keep their list position."""
        tables = {}
        counts = dict(files_df.groupBy("tried.loaded").count().collect())
        for name, schema in self._schemas.items():
            tables[name] = parts = self.snapshot.parts(name)
            remaining_count = counts.get(name == "documents", 0)
            for index in reversed(range(len(parts))):
                if remaining_count <= 0:
                    break
                part_df = self.snapshot.read_parts([parts[index]], schema)
                if (
                    matched_count := semi_join(
                        part_df.select("filename"), files_df, "filename"
                    )
                    .distinct()
                    .count()
                ):
                    parts[index] = self.snapshot.write(
                        part_df.join(files_df, "filename", "left_anti")
                    )
                    remaining_count -= matched_count
        return tables

    def _append(
        self,
        tables: dict[str, list[Part]],
        fetch: FetchFn,
        uploads_df: DataFrame,
        metadata: dict,
        *,
        backfilled: bool = False,
    ) -> Outcome:
        def write_parts(df: DataFrame) -> list[Part]:
            output_df = df.selectExpr(
                "*",
                f"{timestamp(utc_now())} AS created_ts",
                f"{backfilled} AS backfilled",
            )
            return self.snapshot.write_split(
                as_variant(output_df) if self.holds_variants else output_df,
                _TARGET_TABLE_EXPR,
            )

        with step("load files"):
            new_parts = write_parts(split_documents(fetch(uploads_df)))
            if unchecked_parts := filter_parts_by_label(new_parts, UNCHECKED):
                new_parts += write_parts(
                    split_documents(
                        self.snapshot.read_parts(
                            unchecked_parts, _UNCHECKED_FILES_SCHEMA
                        ),
                        unlimited=True,
                    )
                )
        if not new_parts:
            return Outcome.SKIPPED
        self._publish(
            {
                name: parts + filter_parts_by_label(new_parts, name)
                for name, parts in tables.items()
            },
            metadata,
        )
        return Outcome.DONE
