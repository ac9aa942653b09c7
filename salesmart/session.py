"""Spark session settings the jobs are designed for.

On a cluster the session comes from the platform; :func:`configure` only
fills in settings that are unset. :func:`local_session` builds a local
session for development and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI semantics, UTC calendar dates, and AQE
# for run-time join selection, partition coalescing and skew splitting.
JOB_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` where the session leaves them unset."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only for a local master.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` and be
    shared storage; a machine-local folder is never chosen there.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """A shared folder for tables the jobs write: the checkpoint folder's ``tables``."""
    return ensure_checkpoint_dir(spark).rstrip("/") + "/tables"


def list_many_folders(spark: SparkSession) -> None:
    """Let Spark list many folders at a time in one task, unless the session has its own setting.

    By default each folder is a task, which takes far longer to start than to
    list the few small files in it.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, 8 * spark.sparkContext.defaultParallelism)


def stored(df: DataFrame, **options: str | int) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, survives lost executors, and leaves the rows
    without a partitioning, so that a later join can split a hot key. Zstandard
    frees its buffers with each file; the default codec keeps them outside the
    heap until a collection, which adds up over many small files. ``options``
    go to the Parquet writer.
    """
    path = f"{work_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "salesmart",
                  scratch: str | None = None) -> SparkSession:
    """A local session for development: UI off, checkpoints under a fresh scratch folder."""
    scratch = scratch or tempfile.mkdtemp(prefix="salesmart-")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    return spark
