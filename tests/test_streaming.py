"""Streaming ingest and monitor: any batching, arrival order or restart gives the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from vitrine.operators import catalog as cat
from vitrine.sources import tables
from vitrine.streaming import listings as ls
from vitrine.streaming import metrics as ms


def _split_files(spark, df, parts, seed):
    """Write ``df`` as ``parts`` files in a random order of rows; returns the folder."""
    folder = tempfile.mkdtemp(prefix="vitrine-stream-src-")
    chunks = df.orderBy(F.rand(seed)).randomSplit([1.0] * parts, seed)
    for i, c in enumerate(chunks):
        c.coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder


def _move_in(folder, names, target):
    os.makedirs(target, exist_ok=True)
    for n in names:
        src = os.path.join(folder, n)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(target, f"{n}-{f}"))


def test_listing_stream_equals_batch_with_restart(spark, odd):
    listings = tables.listings(spark, odd)
    labels = tables.listing_labels(spark, odd)
    folder = _split_files(spark, listings, 5, 7)
    incoming = tempfile.mkdtemp(prefix="vitrine-stream-in-")
    target = tempfile.mkdtemp(prefix="vitrine-stream-out-")
    names = sorted(os.listdir(folder))
    _move_in(folder, names[:2], incoming)
    ls.run_ingest(spark, os.path.join(incoming, "*.parquet"), target)
    _move_in(folder, names[2:], incoming)
    ls.run_ingest(spark, os.path.join(incoming, "*.parquet"), target)
    got = sorted(ls.read_products(spark, target, labels).collect())
    keys = listings.select(F.col("row_key").alias("id")).distinct()
    want = cat.products(listings, labels).join(keys, "id", "left_semi")
    assert got == sorted(want.collect())


def test_a_batch_reads_only_the_parts_of_its_runs(spark, tmp_path):
    clock = dt.datetime(2026, 1, 1)
    for number, run in enumerate(["a", "b"]):
        rows = [(run, "val_loss", step, 1.0 / (step + 1), clock) for step in range(3)]
        spark.createDataFrame(rows, tables.RUN_METRICS).coalesce(1).write.parquet(str(tmp_path / "log" / str(number)))
        ms.run_monitor(spark, str(tmp_path / "log" / "*" / "*.parquet"), str(tmp_path / "out"))
    last = ms._touched_runs(spark, str(tmp_path / "out"), f"batch={1:012d}")
    assert {r.run_id for r in last.select("run_id").collect()} == {"b"}
    assert "PartitionFilters: [isnotnull(part#" in last._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r)[:2] for r in ms.read_monitor(spark, str(tmp_path / "out")).collect()} == {("a", 2), ("b", 2)}
