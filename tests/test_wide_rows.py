"""Wide rows are encoded compactly and written without being sorted."""

from __future__ import annotations

import glob
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from vitrine.session import materialize, small_files


def test_rows_are_not_sorted_by_folder(spark):
    rows = spark.range(0, 100, 1, 1).select("id", (F.col("id") % 3).alias("split"))
    assert materialize(spark, rows, "unsorted_rows", partition_by=["split"]).count() == 100
    plans = spark._jsparkSession.sharedState().statusStore().executionsList()
    written = [p for p in (plans.apply(i).physicalPlanDescription() for i in range(plans.size())) if "unsorted_rows" in p]
    assert written and not any("Sort" in p for p in written)


def test_a_task_reads_many_small_files(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"{i}.txt").write_text("made up")
    with small_files(spark):
        assert spark.read.format("binaryFile").load(str(tmp_path)).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
