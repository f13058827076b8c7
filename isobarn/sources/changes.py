"""Incremental batches that carry their change feed offset, enabling exactly-once loads."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame

from isobarn.schemas import Schema
from isobarn.sources.folders import Folder
from isobarn.sources.snapshots import Snapshot
from isobarn.sources.tables import filter_inserts, read_files, read_table, table_path

_MAX_CONCURRENT_REQUESTS = 16


@dataclass(frozen=True)
class Changes:
    """A batch of new rows to load.

    A load commits the offset (`position`) together with its output and skips batches at or before its committed offset
    in `feed`. Batches without a feed are always processed. `replayed` means the feed redelivers the rows after a
    failure, so the load does not need to park them for retry. `bookmarks` are committed with the offset.
    """

    rows: DataFrame
    feed: str | None = None
    position: int = 1
    replayed: bool = False
    bookmarks: Mapping[str, Any] = field(default_factory=dict)

    def with_rows(self, df: DataFrame) -> "Changes":
        """Return a copy of this batch with the transformed rows in `df` and the same feed offset."""
        return replace(self, rows=df)

    def applied_in(self, snapshot: Snapshot) -> bool:
        """Return whether this batch has already been applied to the snapshot."""
        return self.feed is not None and self.position <= _get_offset(
            snapshot, self.feed
        )

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata that marks this batch as processed."""
        return (
            {}
            if self.feed is None
            else {_offset_key(self.feed): self.position, **self.bookmarks}
        )


def read_input_changes(
    data: str,
    table: str,
    consumer: Snapshot,
    *,
    spread: bool = False,
    with_deletes: bool = False,
) -> Changes:
    """Read the inserts from input table files that the consumer has not processed yet.

    A file counts as new if its path is new or its content has changed. A new modification time alone does not count.
    """
    spark = consumer.spark
    feed = Folder(spark, table_path(data, table)).path
    processed_files = consumer.notes.get(f"files of {feed}", {})

    def get_fingerprint(path: str) -> dict:
        file = Folder(spark, path)
        previous = processed_files.get(path, {})
        file_stat = file.stamp()
        return (
            previous
            if previous.get("stamp") == file_stat
            else {"stamp": file_stat, "digest": file.tail_digest()}
        )

    paths = sorted(unquote(uri) for uri in read_table(spark, data, table).inputFiles())
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        current_files = dict(zip(paths, pool.map(get_fingerprint, paths), strict=True))
    new_paths = [
        path
        for path in paths
        if processed_files.get(path, {}).get("digest") != current_files[path]["digest"]
    ]
    df = read_files(spark, new_paths, table, spread=spread)
    offset = _get_offset(consumer, feed) + bool(new_paths)
    return Changes(
        df if with_deletes else filter_inserts(df),
        feed,
        offset,
        bookmarks={f"files of {feed}": current_files},
    )


def read_appended_changes(
    source: Snapshot, table: str, schema: Schema, consumer: Snapshot
) -> Changes:
    """Read the rows committed to an append-only table since the consumer's offset, without scanning older parts."""
    feed = f"table {table}"
    parts = source.parts(table)
    return Changes(
        source.read_parts(parts[_get_offset(consumer, feed) :], schema),
        feed,
        len(parts),
        replayed=True,
    )


def _offset_key(feed: str) -> str:
    return f"position in {feed}"


def _get_offset(snapshot: Snapshot, feed: str) -> int:
    return snapshot.notes.get(_offset_key(feed), 0)
