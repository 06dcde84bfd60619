"""Rows are dropped by exact comparison, while the others stay in their partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.llm import lookups


def test_rows_that_stay_are_not_shuffled(spark):
    rows = spark.range(0, 5000, 1, 4).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.floor(F.col("id") / 1250).alias("home"))
    known = spark.range(0, 5000, 50).select(F.col("id").alias("__id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        left = lookups.drop_known(rows, known, F.xxhash64("doc_id"), F.xxhash64("__id"), F.col("doc_id") == F.col("__id"))
        assert left.columns == ["doc_id", "home"]
        found = left.withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.doc_id for r in found), key=lambda i: i or 0) == [None, *(i for i in range(1, 5000) if i % 50)]
    assert sum(r.now == r.home for r in found) > 0.95 * len(found)
