"""Fetch and decompress file bodies inside tasks, which Spark's built-in functions cannot do."""

import io
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from isobarn.functions.compression import CorruptFileError, iter_decompressed_chunks
from isobarn.functions.large_json import check_lines

PIECE_BYTES = 8 << 20
_BATCH_BYTES = 16 << 20
# A Spark row is limited to 2 GiB, and a file's row holds its text twice.
_LARGEST_VALUE_BYTES = 1_000 << 20

_PART_SCHEMA = pa.schema(
    {"body": pa.binary(), "docs_before": pa.int32(), "problem": pa.string()}
)


class FilePart(NamedTuple):
    """A file's decompressed content, a chunk of its lines with the count of preceding documents, or a failure reason."""

    body: bytes | None
    docs_before: int = 0
    problem: str | None = None


def split_file(open_file: Callable[[], BinaryIO]) -> Iterable[FilePart]:
    """Split a large JSON Lines file into multiple parts, or return any other file as a single part.

    One malformed line invalidates the whole file, so a large file is read twice: once to validate it, then lazily to
    yield its parts.
    """

    def read_chunks() -> Iterator[bytes]:
        with open_file() as file:
            yield from _split_at_line_boundaries(iter_decompressed_chunks(file))

    try:
        first_pass = read_chunks()
        if len(initial_chunks := list(islice(first_pass, 2))) < 2:
            return [FilePart(b"".join(initial_chunks))]
        doc_offsets = [0]
        for chunk in chain(initial_chunks, first_pass):
            records = list(check_lines(chunk.decode()))
            if not all(record.sound for record in records):
                # If an earlier line was a complete JSON value, the file cannot be a single multiline value either.
                return [
                    (
                        FilePart(None, problem="partly_valid")
                        if doc_offsets[-1]
                        else FilePart(_concat_chunks(read_chunks()))
                    )
                ]
            doc_offsets.append(doc_offsets[-1] + len(records))
    except FileNotFoundError:
        return [FilePart(None, problem="absent")]
    except CorruptFileError:
        return [FilePart(None, problem="damaged")]
    except UnicodeDecodeError:
        return [FilePart(None, problem="not_utf8")]
    except OverflowError:
        return [FilePart(None, problem="too_large")]
    parts = map(FilePart, read_chunks(), doc_offsets)
    return (
        (part for part in parts if part.body.strip(b" \t\r\n"))
        if doc_offsets[-1]
        else [FilePart(b"")]
    )


def explode_parts(
    files: DataFrame,
    source: str,
    read_parts: Callable[[list], Iterable[Iterable[FilePart]]],
) -> DataFrame:
    """Explode each row into one row per part that `read_parts` yields for its `source` value, adding the part's fields.

    A body can be far larger than the file name or archive it comes from, so output batches are sized by bytes rather
    than by row count.
    """
    passthrough_schema = files.drop("body").schema

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts_by_row = enumerate(read_parts(batch.column(source).to_pylist()))
            for part_batch in _batch_by_bytes(
                (row_index, part) for row_index, parts in parts_by_row for part in parts
            ):
                rows = batch.select(passthrough_schema.names).take(
                    [row_index for row_index, _ in part_batch]
                )
                part_fields = pa.RecordBatch.from_pylist(
                    [part._asdict() for _, part in part_batch], _PART_SCHEMA
                )
                yield pa.record_batch(
                    rows.columns + part_fields.columns,
                    names=passthrough_schema.names + _PART_SCHEMA.names,
                )

    return files.mapInArrow(
        explode_batches,
        StructType([*passthrough_schema, *from_arrow_schema(_PART_SCHEMA)]),
    )


def decompress_bodies(files: DataFrame) -> DataFrame:
    """Replace each `body` with its decompressed parts, detecting the codec from its magic bytes."""
    return explode_parts(
        files,
        "body",
        lambda bodies: (split_file(partial(io.BytesIO, body)) for body in bodies),
    )


def _split_at_line_boundaries(chunks: Iterable[bytes]) -> Iterator[bytes]:
    buffer = bytearray()
    for chunk in chunks:
        search_start = len(buffer)
        buffer += chunk
        while split_offset := buffer.find(b"\n", max(search_start, PIECE_BYTES)) + 1:
            yield bytes(buffer[:split_offset])
            del buffer[:split_offset]
            search_start = 0
        _check_value_size(buffer)
    if buffer:
        yield bytes(buffer)


def _concat_chunks(chunks: Iterable[bytes]) -> bytes:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        _check_value_size(buffer)
    return bytes(buffer)


def _check_value_size(value: bytearray) -> None:
    if len(value) > _LARGEST_VALUE_BYTES:
        raise OverflowError("one document is larger than a row can be")


def _batch_by_bytes(
    parts: Iterable[tuple[int, FilePart]],
) -> Iterator[list[tuple[int, FilePart]]]:
    batch, batch_bytes = [], 0
    for row_index, part in parts:
        batch.append((row_index, part))
        batch_bytes += len(part.body or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
