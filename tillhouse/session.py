"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Applied to every session that runs a job, unless overridden by the user.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Carts are exploded into lines after a join, so use lower skew thresholds than Spark's defaults.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # The JVM and Python hold several off-heap copies of each Arrow batch of long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming state grows with the number of keys, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read to every write. State size in bytes is still reported.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition instead of four for stream-stream joins.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# These take effect only at application startup.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Let iterative jobs reuse generated code instead of recompiling it on each iteration.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Approximate bounds for tasks that hold rows in memory: the maximum caps memory use, the minimum justifies task overhead.
MAX_TASK_ROWS = 500_000
MIN_TASK_ROWS = 20_000

# Storage folder of each DataFrame returned by ``materialize``.
_STEP_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for these jobs; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply runtime defaults for any settings not already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count for ``rows`` that uses the available cores and bounds the rows per task."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_TASK_ROWS)
    return max(1, parallelism, math.ceil(rows / MAX_TASK_ROWS))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return spark.sparkContext.getCheckpointDir()


def unique_folder_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/tillhouse/{label}_{uuid.uuid4().hex[:12]}"


def get_file_system(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def materialize(rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back. The files are deleted on application exit.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the result supports column
    pruning, and Spark bases broadcast decisions on its actual size. In a loop, pass an earlier result
    of this function that is no longer needed as ``replacing`` to delete it after the write.
    """
    spark = rows.sparkSession
    folder = unique_folder_path(spark, "step")
    rows.write.mode("errorifexists").parquet(folder)
    fs, path = get_file_system(spark, folder)
    fs.deleteOnExit(path)
    if replacing in _STEP_FOLDERS:
        fs.delete(get_file_system(spark, _STEP_FOLDERS.pop(replacing))[1], True)
    materialized = spark.read.schema(rows.schema).parquet(folder)
    _STEP_FOLDERS[materialized] = folder
    return materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
