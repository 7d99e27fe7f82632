"""Shared scratch storage for checkpoints and intermediate results. Data written here survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override session config within a ``with`` block. Keys already at the requested value are neither set nor restored."""
    previous = {
        key: current
        for key, value in overrides.items()
        if (current := spark.conf.get(key, None)) != value
    }
    try:
        for key in previous:
            spark.conf.set(key, overrides[key])
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes and newly built DataFrames delete their shuffle files right after execution."""
    return settings(spark, _SHUFFLE_CLEANUP_CONF)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``, using Spark's Hadoop configuration."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_partition_values(spark: SparkSession, location: str, column: str) -> list[str]:
    """List the ``column=VALUE`` partition values directly under ``location``. Only word characters and dashes are matched."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    # Fetch the listing as a single string to avoid one JVM call per entry.
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(children)
    return re.findall(rf"/{column}=([\w-]+)(?:,|\}}\Z)", listing)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI. Paths without a scheme resolve to Spark's default file system."""
    if "://" in location:
        return location
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory as a fully qualified URI. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetsnap-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return qualify_path(spark, checkpoint_dir).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to avoid recomputing results that are reused or have side effects."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back. Its shuffle files are cleaned up immediately.

    Iterative algorithms use this instead of a checkpoint so that Spark plans the next step with the table's actual size
    rather than an estimate that is squared by every self-join.
    """
    spark = df.sparkSession
    location = new_scratch_path(spark, "scratch")
    with shuffle_cleanup(spark):
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_and_count(
    df: DataFrame, counting: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, or the count of rows matching the ``counting`` predicate."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            count_if(lit(True) if counting is None else counting).alias("n"),
        )
    )
    return materialized_df, observation.get["n"]
