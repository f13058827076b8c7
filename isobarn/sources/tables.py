"""Batch and streaming readers for the input tables, using their declared schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from isobarn.schemas import INPUT_TABLES, to_ddl
from isobarn.sources.folders import Folder, literal_path

Tables = str | Mapping[str, DataFrame]
"""A directory containing `<table>.parquet` files or directories, or a mapping of table names to DataFrames."""

# Spark's minimum file split size (the default of spark.sql.files.openCostInBytes).
_SMALLEST_SPLIT_BYTES = 4 << 20
# Compressed input size that justifies a separate task when every row is parsed or converted.
_BUSY_TASK_BYTES = 320 << 10
_MAX_SPREAD_PARTITIONS = 64
_SPREAD_CHUNK_ROWS = 16


def table_path(data: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data}/{name}.parquet"


def read_table(
    spark: SparkSession, data: Tables, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table.

    Set `spread` for CPU-intensive jobs: it repartitions a table whose scan is too small to use the available cores.
    It never shuffles larger tables.
    """
    if isinstance(data, Mapping):
        if name not in data:
            raise LookupError(
                f"this job needs the table {name}, which is not among {', '.join(data)}"
            )
        return data[name]
    return read_files(spark, [table_path(data, name)], name, spread=spread)


def read_files(
    spark: SparkSession, paths: Sequence[str], name: str, *, spread: bool = False
) -> DataFrame:
    """Read the given paths of an input table. `spread` is ignored for multiple paths, which scan in parallel anyway."""
    df = spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        *map(literal_path, paths)
    )
    return _spread(df, paths[0]) if spread and len(paths) == 1 else df


def read_stream(
    spark: SparkSession,
    data: str,
    name: str,
    *,
    files_per_batch: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read an input table as a stream that processes each Parquet file once."""
    path = table_path(data, name)
    if not Folder(spark, path).exists():
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Unlike a plain path, a glob pattern can match either a single file or a directory.
    df = reader.parquet(table_path(literal_path(str(data)), f"{{{name}}}"))
    return _spread(df, path) if spread else df


def filter_inserts(changes_df: DataFrame) -> DataFrame:
    """Filter a change feed to inserts and drop the action column. The loads ignore deletes."""
    return changes_df.filter("metadata_action = 'INSERT'").drop("metadata_action")


def read_landed_documents(spark: SparkSession, data: Tables) -> DataFrame:
    """Read the documents newly inserted into the landing table."""
    return filter_inserts(read_table(spark, data, "forecast_landing", spread=True))


def read_new_flat_rows(
    spark: SparkSession, data: Tables, *, spread: bool = False
) -> DataFrame:
    """Read the rows newly inserted into the flat table."""
    return filter_inserts(read_table(spark, data, "forecast_flat", spread=spread))


def read_parked_flat_rows(spark: SparkSession, data: Tables) -> DataFrame:
    """Read the flat rows that a failed history load left in its retry queue."""
    return read_table(spark, data, "flat_parked").drop("metadata_action")


def read_pending_flat_rows(spark: SparkSession, data: Tables) -> DataFrame:
    """Read all input for the next history load: new rows plus rows queued for retry."""
    return read_new_flat_rows(spark, data).unionByName(
        read_parked_flat_rows(spark, data)
    )


def _spread(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    num_files, total_bytes = Folder(spark, path).measure()
    num_partitions = min(
        spark.sparkContext.defaultParallelism,
        _MAX_SPREAD_PARTITIONS,
        total_bytes // _BUSY_TASK_BYTES,
    )
    if num_partitions <= 2 * (num_files + total_bytes // _SMALLEST_SPLIT_BYTES):
        return rows
    # Partitioning by row index is balanced and deterministic, and avoids the sort that a plain `repartition` needs.
    partition_key = (
        f"_metadata.file_size + _metadata.row_index DIV {_SPREAD_CHUNK_ROWS}"
    )
    return rows.repartitionById(
        num_partitions, expr(f"CAST(({partition_key}) % {num_partitions} AS INT)")
    )
