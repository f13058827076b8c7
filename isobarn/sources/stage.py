"""Executor-side listing, reading and writing of the stage, a directory with one JSON file per place and forecast date.

Spark's built-in file sources are unsuitable here: they skip filenames starting with '_' or '.', give no control over
output filenames, and hold the entire listing in one process. Here the listing is a DataFrame, so previously loaded
files can be filtered out with a join before any file is opened.
"""

import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from isobarn.functions.compression import unpack
from isobarn.operators.bodies import FilePart, split_file, explode_parts
from isobarn.session import checkpoint
from isobarn.sources.folders import Folder

# Reserved stage subdirectories for in-progress writes and for files whose names are not safe relative paths.
_TEMP_PREFIX = ".isobarn/drafts/"
_ESCAPED_PREFIX = ".isobarn/escaped/"
_MAX_SEGMENT_BYTES = 240

# Object stores have high latency but handle parallel requests well, so each task issues this many concurrently.
_MAX_CONCURRENT_REQUESTS = 16

# Target bytes per task. Each file adds a fixed open cost, which is the only size estimate for unlisted files.
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 64 << 10
_ENTRIES_PER_BATCH = 10_000

_ENTRY_SCHEMA = (
    "filename STRING, is_folder BOOLEAN, size_bytes BIGINT, put_ts TIMESTAMP_NTZ"
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "filename": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "put_ts": pa.timestamp("us"),
    }
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, returning filename (relative to `folder`), size_bytes and put_ts (last modified, UTC).

    Entries are streamed through the tasks in batches. Top-level entries are repartitioned first; the receiving tasks
    then fetch sizes and modification times and traverse the subdirectories. No file is opened.
    """
    uri = Folder(spark, folder).uri
    root_df = spark.sql(
        "SELECT '' AS filename, true AS is_folder, 0L AS size_bytes, NULL::TIMESTAMP_NTZ AS put_ts"
    )
    top_level_df = _repartition_filenames(
        root_df.mapInArrow(partial(_list_top_level, uri), _ENTRY_SCHEMA)
    )
    return top_level_df.mapInArrow(partial(_list_recursively, uri), _ENTRY_SCHEMA).drop(
        "is_folder"
    )


def read_file_chunks(files: DataFrame, folder: str) -> DataFrame:
    """Read the files in the `filename` column as `split_file` chunks, scaling parallelism to file count and size."""
    uri = Folder(files.sparkSession, folder).uri

    def read_chunks(filenames: list[str]) -> Iterator[Iterable[FilePart]]:
        store, root = _resolve_filesystem(uri)
        return _map_concurrently(
            lambda filename: split_file(partial(_open, store, root, filename)),
            filenames,
        )

    files = checkpoint(files)
    size_expr = "size_bytes" if "size_bytes" in files.columns else "0"
    total_bytes = files.selectExpr(
        f"coalesce(sum({size_expr} + {_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    return explode_parts(
        _repartition_filenames(
            files.drop("size_bytes"), total_bytes // _TASK_BYTES + 1
        ),
        "filename",
        read_chunks,
    )


def read_bodies(files: DataFrame, folder: str) -> DataFrame:
    """Add a `body` column with the decompressed bytes of each `filename`, or null if the compressed data is corrupt.

    The column is subject to column pruning, so queries that do not use it open no files.
    """
    uri = Folder(files.sparkSession, folder).uri

    def read_batch(filenames: pa.Array) -> pa.Array:
        store, root = _resolve_filesystem(uri)

        def read_file(filename: str) -> bytes | None:
            with _open(store, root, filename) as file:
                return unpack(file.read())

        return pa.array(
            _map_concurrently(read_file, filenames.to_pylist()), pa.binary()
        )

    return _repartition_filenames(files).withColumn(
        "body", arrow_udf(read_batch, "BINARY")("filename")
    )


def read_stage_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's files with the `stage_files` table schema, for use in the stage reports.

    A directory holds only the latest upload of each filename, so the filename hash serves as put_id.
    """
    files = read_bodies(list_files(spark, folder), folder)
    return files.selectExpr(
        "xxhash64(filename) AS put_id",
        "filename",
        "put_ts",
        "CAST(body AS STRING) AS body",
    )


def write_files(
    files: DataFrame, folder: str, formatter: Callable[[str], str] | None = None
) -> None:
    """Write each row's `body` (bytes or text) to its `filename`, overwriting any existing file.

    If given, `formatter` is applied to the text first. Filenames must be unique. Each file is written atomically, so
    task retries are idempotent.
    """
    uri = Folder(files.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _resolve_filesystem(uri)

        def write_file(row: dict) -> None:
            content = (
                formatter(row["body"].decode()).encode() if formatter else row["body"]
            )
            _write_atomically(store, root, encode_path(row["filename"]), content)

        for batch in batches:
            num_written = sum(
                1 for _ in _map_concurrently(write_file, batch.to_pylist())
            )
            yield pa.record_batch({"written": [num_written]})

    contents_df = files.selectExpr("filename", "CAST(body AS BINARY) AS body")
    contents_df.mapInArrow(write_partition, "written BIGINT").write.format("noop").mode(
        "append"
    ).save()


def encode_path(filename: str) -> str:
    """Return the storage path for a filename, relative to the stage.

    Filenames are used as is, unless they could allow path traversal or are invalid paths; those are hex-encoded.
    """
    segments = filename.split("/")
    unsafe = "\0" in filename or filename.startswith((_TEMP_PREFIX, _ESCAPED_PREFIX))
    if not unsafe and all(
        segment not in ("", ".", "..") and len(segment.encode()) <= 255
        for segment in segments
    ):
        return filename
    hex_chunks = batched(filename.encode().hex(), _MAX_SEGMENT_BYTES)
    return _ESCAPED_PREFIX + "/".join("".join(chunk) for chunk in hex_chunks) + ".json"


def _decode_path(path: str) -> str:
    if not path.startswith(_ESCAPED_PREFIX):
        return path
    return bytes.fromhex(
        path.removeprefix(_ESCAPED_PREFIX).removesuffix(".json").replace("/", "")
    ).decode()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    store, root = fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
    return store, root.rstrip("/")


def _map_concurrently(action: Callable, items: Iterable) -> Iterator:
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        for batch in batched(items, _MAX_CONCURRENT_REQUESTS):
            yield from pool.map(action, batch)


def _write_atomically(
    store: fs.FileSystem, root: str, path: str, content: bytes
) -> None:
    target_path = f"{root}/{path}"
    # Object store uploads are already atomic; file systems need a temporary file and a rename.
    needs_rename = store.type_name in ("local", "hdfs")
    write_path = (
        f"{root}/{_TEMP_PREFIX}{uuid.uuid4().hex}" if needs_rename else target_path
    )
    if needs_rename:
        store.create_dir(posixpath.dirname(write_path))
        store.create_dir(posixpath.dirname(target_path))
    with store.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if needs_rename:
        store.move(write_path, target_path)


def _repartition_filenames(names: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition by filename. A listing is tiny compared to its files, so Spark would create too few partitions."""
    return names.repartition(
        max(names.sparkSession.sparkContext.defaultParallelism, min_partitions),
        "filename",
    )


def _open(store: fs.FileSystem, root: str, filename: str) -> pa.NativeFile:
    path = f"{root}/{encode_path(filename)}"
    try:
        return store.open_input_file(path)
    except OSError as error:
        if store.get_file_info(path).is_file:
            raise
        raise FileNotFoundError(path) from error


def _list_entries(
    store: fs.FileSystem, root: str, folder: str, *, recursive: bool
) -> Iterator[dict]:
    """Yield directory entries with stage-relative paths. Local listings are lazy and omit sizes and timestamps."""
    dir_path = f"{root}/{folder}".rstrip("/")
    if store.type_name != "local":
        for info in store.get_file_info(
            fs.FileSelector(dir_path, allow_not_found=True, recursive=recursive)
        ):
            yield _file_info_to_entry(info, root)
    elif os.path.isdir(dir_path):
        with os.scandir(dir_path) as entries:
            for entry in entries:
                path = posixpath.join(folder, entry.name)
                yield {"filename": path, "is_folder": entry.is_dir()}
                if recursive and entry.is_dir():
                    yield from _list_entries(store, root, path, recursive=True)


def _file_info_to_entry(info: fs.FileInfo, root: str) -> dict:
    metadata = (
        {"size_bytes": info.size, "put_ts": info.mtime_ns // 1000}
        if info.is_file
        else {}
    )
    return {
        "filename": info.path.removeprefix(f"{root}/"),
        "is_folder": not info.is_file,
        **metadata,
    }


def _list_top_level(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, root = _resolve_filesystem(uri)
    folders = (folder for batch in batches for folder in batch["filename"].to_pylist())
    return _to_record_batches(
        entry
        for folder in folders
        for entry in _list_entries(store, root, folder, recursive=False)
    )


def _list_recursively(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, root = _resolve_filesystem(uri)

    def walk_files(top: dict) -> Iterator[dict]:
        for entry in (
            _list_entries(store, root, top["filename"], recursive=True)
            if top["is_folder"]
            else [top]
        ):
            if not entry["is_folder"] and entry.get("size_bytes") is None:
                entry = _file_info_to_entry(
                    store.get_file_info(f"{root}/{entry['filename']}"), root
                )
            if not entry["is_folder"] and not entry["filename"].startswith(
                _TEMP_PREFIX
            ):
                yield {**entry, "filename": _decode_path(entry["filename"])}

    return _to_record_batches(
        file
        for batch in batches
        for top in batch.to_pylist()
        for file in walk_files(top)
    )


def _to_record_batches(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch), _ENTRY_ARROW_SCHEMA)
        for batch in batched(entries, _ENTRIES_PER_BATCH)
    )
