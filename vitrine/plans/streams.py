"""Streaming jobs over the delivery folders: listing ingest and the metric-log monitor."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import run_dir
from vitrine.sources import tables
from vitrine.sources.files import is_dir
from vitrine.streaming import listings as ls
from vitrine.streaming import metrics as ms


def listing_stream_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest the listing files as a stream into the products table and return the table."""
    target = target or run_dir(spark, "listing_stream")
    ls.run_ingest(spark, _files_of(spark, root, "listings"), target)
    return ls.read_products(spark, target, tables.listing_labels(spark, root))


def run_metrics_stream_monitor(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Follow the metric-log files as a stream; return each run's latest epoch, best validation loss and
    early-stop status."""
    target = target or run_dir(spark, "metrics_stream")
    ms.run_monitor(spark, _files_of(spark, root, "run_metrics"), target)
    return ms.read_monitor(spark, target)


def _files_of(spark: SparkSession, root: str, name: str) -> str:
    """A glob matching the table's files: the table itself or, for a folder, the files inside it.

    The stream source watches the folder that holds the glob, so new files of the table are picked up.
    """
    path = tables.table_path(root, name)
    return os.path.join(path, "*.parquet") if is_dir(spark, path) else os.path.join(root, f"{name}.parquet*")
