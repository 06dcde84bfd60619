"""Spark session defaults and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "vitrine", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, taken from the session's checkpoint setting.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. Only a local session without the
    setting gets a fresh folder of its own (local mode has a single machine, so it is shared).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="vitrine-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``; nothing else writes there."""
    base = shared_dir(spark)
    path = os.path.join(_local_path(base), "runs", job, uuid.uuid4().hex)
    return path


def store_dir(spark: SparkSession, name: str) -> str:
    """A stable folder under the shared folder for state that outlives a run (caches, logs)."""
    base = shared_dir(spark)
    return os.path.join(_local_path(base), "store", name)


def _local_path(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_folders(spark: SparkSession, most: int = 4):
    """Within it, a task that writes into up to ``most`` partition folders keeps a file open in each, instead of first sorting its
    whole rows by folder. Sorting wide rows, such as photos, takes far more memory and disk than writing them."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", most)


def small_files(spark: SparkSession):
    """Within it, a task reads up to thousands of small files. By default Spark counts each as 4 MB and gives a task about 30."""
    return _setting(spark, "spark.sql.files.openCostInBytes", 64 << 10)


def small_transfers(spark: SparkSession):
    """Within it, rows go to Python in batches of about 4 MB. By default these hold up to 10,000 rows or 64 MB, which both the executor
    and its Python workers keep in memory for every running task, outside the heap."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)


def materialize(spark: SparkSession, df, name: str, partition_by: list[str] | None = None,
                options: dict[str, str] | None = None):
    """Write ``df`` as parquet into a fresh run folder and return the table read back.

    Used where a result is read by several later steps (it is computed once) and to cut long lineage:
    a lost executor then re-reads the stored files instead of recomputing the whole plan.
    """
    path = os.path.join(run_dir(spark, name), name)
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_folders(spark):
        writer.parquet(path)
    return spark.read.parquet(path)
