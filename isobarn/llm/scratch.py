"""Temporary storage that lets the intermediate tables of a multi-phase job survive executor loss."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from isobarn.session import new_scratch_path
from isobarn.sources.folders import literal_path

_PHASE_SETTINGS = (
    # Shuffle files are not needed once a table is written. Cleaning them up immediately limits peak disk usage to that
    # of the largest phase rather than the sum of all phases.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # A retried task may receive its rows in different batches and aggregate them differently. With checksums enabled,
    # Spark reruns the downstream stage instead of mixing output from the two attempts.
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


class ScratchDir:
    """A new folder below `spark.checkpoint.dir`, which is removed when the `with` block ends.

    Whatever leaves the block must therefore be checkpointed or collected.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame in this directory with `materialize_parquet`."""
        return materialize_parquet(df, f"{self._folder}/{next(self._numbers)}")


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet to a new directory and read it back."""
    spark = df.sparkSession
    with _temporarily_enable(spark, _PHASE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


@contextmanager
def _temporarily_enable(spark: SparkSession, settings: Iterable[str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in settings}
    try:
        for name in original_values:
            spark.conf.set(name, "true")
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
