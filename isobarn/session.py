"""Spark session defaults and the shared checkpoint directory for data that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# All of these are optional: job results do not depend on session settings, including the time zone.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Loads write only a few partitions (active or closed, loaded or skipped); concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Fifty-column projections exceed the JVM's method size limit for JIT compilation; Spark splits them instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One pass through all layers generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def session_builder(app_name: str = "isobarn") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="isobarn-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/isobarn-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the checkpoint directory. Use for expensive results that are read more than once."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
