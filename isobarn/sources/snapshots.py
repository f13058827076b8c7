"""Atomic commits across multiple Parquet tables, with snapshot isolation for readers.

Spark writes each result to a new directory that no snapshot references yet. The commit is the creation of a small,
versioned JSON manifest listing the directories of every table. Nothing is overwritten or deleted, so a job that fails
midway leaves the last snapshot intact, and a reader keeps a consistent view for as long as it runs.
"""

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from isobarn.schemas import Schema, to_ddl
from isobarn.sources.folders import Folder, literal_path


class Part(NamedTuple):
    """A directory of data files. Its label identifies the rows it contains, so later updates can skip reading it."""

    path: str
    label: str | None = None


class ConcurrentChangeError(RuntimeError):
    """Raised when another job committed first. None of this job's changes are visible; retry the job."""


@dataclass(frozen=True)
class Snapshot:
    """One version of the tables under `root`, with its commit metadata (such as change feed offsets) in `notes`."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, list[Part]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Snapshot":
        """Load the latest committed snapshot, or return version 0 (all tables empty) if there is none."""
        versions_dir = Folder(spark, f"{root}/versions")
        root = versions_dir.path.removesuffix("/versions")
        manifest_names = [
            name for name in versions_dir.names() if name.endswith(".json")
        ]
        if not manifest_names:
            return cls(spark, root)
        manifest = json.loads(versions_dir.read_text(manifest_names[-1]))
        tables = {
            table: [
                Part(path if ":/" in path else f"{root}/{path}", label)
                for path, label in parts
            ]
            for table, parts in manifest["tables"].items()
        }
        return cls(
            spark,
            root,
            int(manifest_names[-1].removesuffix(".json")),
            tables,
            manifest["notes"],
        )

    def parts(self, table: str) -> list[Part]:
        """Return a table's parts, oldest first."""
        return list(self.tables.get(table, ()))

    def read(
        self, table: str, schema: Schema, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table as of this snapshot."""
        return self.read_parts(self.parts(table), schema, file_format)

    def read_parts(
        self, parts: Iterable[Part], schema: Schema, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the given parts, committed or not. Columns missing from a part are read as null."""
        paths = [literal_path(part.path) for part in parts]
        if not paths:
            empty_rows_expr = f"inline(CAST(NULL AS ARRAY<STRUCT<{to_ddl(schema)}>>))"
            return self.spark.sql(f"SELECT {empty_rows_expr}").limit(0)
        return self.spark.read.schema(to_ddl(schema)).format(file_format).load(paths)

    def write(self, rows: DataFrame) -> Part:
        """Write rows to a new part, which is not visible to readers until it is committed."""
        path = self._new_path()
        rows.write.parquet(path)
        return Part(path)

    def write_split(
        self,
        rows: DataFrame,
        label_expr: str,
        *,
        name: str = "part",
        file_format: str = "parquet",
        gather: str = "",
    ) -> list[Part]:
        """Write rows in a single pass, partitioned by the SQL expression `label_expr`, and return one part per value.

        Each task writes one file per partition value it sees (e.g. a state, date or week). For more than a few values,
        set `gather` to an expression to rebalance by first; adaptive query execution then splits skewed partitions.
        """
        path = self._new_path()
        df = rows.withColumn(name, expr(label_expr))
        if gather:
            df = (
                df.withColumn("gathered", expr(gather))
                .hint("rebalance", "gathered")
                .drop("gathered")
            )
        df.write.partitionBy(name).format(file_format).save(path)
        prefix = f"{name}="
        partition_dirs = [
            entry
            for entry in Folder(self.spark, path).names()
            if entry.startswith(prefix)
        ]
        return [
            Part(f"{path}/{entry}", unquote(entry.removeprefix(prefix)))
            for entry in partition_dirs
        ]

    def publish(
        self,
        tables: Mapping[str, list[Part]],
        metadata: Mapping[str, Any] | None = None,
    ) -> "Snapshot":
        """Commit and return the next snapshot, replacing the given tables and metadata keys and keeping the rest."""
        next_snapshot = replace(
            self,
            version=self.version + 1,
            tables={**self.tables, **tables},
            notes={**self.notes, **(metadata or {})},
        )
        # Store paths under the root as relative paths so that the root directory can be relocated.
        manifest_tables = {
            table: [
                (part.path.removeprefix(f"{self.root}/"), part.label) for part in parts
            ]
            for table, parts in next_snapshot.tables.items()
        }
        manifest = json.dumps(
            {"tables": manifest_tables, "notes": next_snapshot.notes}, indent=1
        )
        try:
            Folder(self.spark, f"{self.root}/versions").create_text(
                f"{next_snapshot.version:010d}.json", manifest
            )
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{self.root} has moved on from version {self.version}"
            ) from error
        return next_snapshot

    def unused_folders(self) -> list[str]:
        """List directories this snapshot does not reference, written by older versions or by failed or running jobs."""
        data_dir = f"{self.root}/data/"
        used_dirs = {
            part.path.removeprefix(data_dir).split("/")[0]
            for parts in self.tables.values()
            for part in parts
        }
        return [
            data_dir + name
            for name in Folder(self.spark, data_dir).names()
            if name not in used_dirs
        ]

    def _new_path(self) -> str:
        return f"{self.root}/data/{self.version + 1:010d}-{uuid.uuid4().hex}"


def filter_parts_by_label(parts: Iterable[Part], label: str) -> list[Part]:
    """Return the parts with the given label."""
    return [part for part in parts if part.label == label]
