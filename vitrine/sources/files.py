"""File-system steps through Hadoop's FileSystem, so the same code works on local disks and on the
shared storage of a cluster: existence checks, listing, atomic publication of a written folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` and its parents where they are missing."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (one metadata operation on HDFS-like storage)."""
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise RuntimeError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this job created itself in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def assert_unique(df: DataFrame, keys: list[str], what: str = "table") -> None:
    """Fail when two rows of ``df`` share ``keys``. Reads only the key columns."""
    dup = df.select(*keys).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {keys} is not unique, e.g. {dup[0].asDict()}")


def publish_parquet(spark: SparkSession, df: DataFrame, path: str, unique: list[str] | None = None,
                    partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` all or nothing.

    The rows go to a staging folder next to ``path``; when ``unique`` names key columns, the staged
    rows are checked (only those columns are read back) before the folder is moved into place. A stop
    at any point leaves either no table or the whole one. ``path`` must not exist yet.
    """
    if exists(spark, path):
        raise FileExistsError(path)
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    if unique:
        try:
            assert_unique(spark.read.schema(df.schema).parquet(staging), unique, path)
        except ValueError:
            delete_own(spark, staging)
            raise
    rename(spark, staging, path)


def append_absent(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                  partition_by: list[str] | None = None) -> int:
    """Append the rows of ``df`` whose ``keys`` are not yet in the table at ``path``; return how many.

    Existing rows always win and are never rewritten. The new rows are staged first, so the table is
    not read and written by the same job, and a rerun over the same input appends nothing.
    """
    if not exists(spark, path):
        publish_parquet(spark, df, path, unique=keys, partition_by=partition_by)
        return spark.read.schema(df.schema).parquet(path).count()
    existing = spark.read.schema(df.schema).parquet(path).select(*keys)
    fresh = df.join(existing, keys, "left_anti")
    staging = f"{path.rstrip('/')}.append-{uuid.uuid4().hex}"
    writer = fresh.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    # read with the known schema: a write of no rows into partition folders leaves no data files
    staged = spark.read.schema(fresh.schema).parquet(staging)
    n = staged.count()
    if n:
        writer = staged.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    delete_own(spark, staging)
    return n
