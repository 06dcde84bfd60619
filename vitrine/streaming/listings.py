"""Streaming ingest of listing deliveries into the products table.

The stream keeps, per listing key, the earliest delivered row (ties: smallest title, then description
with nulls first) in Spark's checkpointed state store. Each micro-batch emits the keys whose kept row
changed; ``foreachBatch`` writes them into a folder named after the batch id, replacing that folder
if the batch is replayed after a restart, so every batch lands exactly once. A key is written again
only when a row that sorts before its kept row arrives late, and a reader takes each key's row from
the newest batch. The result is therefore the same for any batching, arrival order or restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import catalog as cat
from vitrine.sources import tables

LOG = "kept_rows"


def kept_rows_stream(listings: DataFrame) -> DataFrame:
    """A streaming aggregation: the kept row of every key seen so far."""
    return cat.kept_listings(listings).drop("copies")


def run_ingest(spark: SparkSession, source_glob: str, target: str, max_files_per_trigger: int = 1000) -> None:
    """Process every listing file matching ``source_glob`` now available, then stop.

    Progress lives in ``<target>/_checkpoint``; rerunning after a stop resumes from the last committed
    batch.
    """
    stream = (spark.readStream.schema(tables.LISTINGS).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_glob))
    log_root = os.path.join(target, LOG)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(log_root, f"batch={batch_id:012d}")))

    query = (kept_rows_stream(stream).writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(target, "_checkpoint"))
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()


def read_products(spark: SparkSession, target: str, labels: DataFrame) -> DataFrame:
    """The products table: each key's row from the newest batch, with its code from the labels."""
    log = spark.read.parquet(os.path.join(target, LOG))
    newest = log.groupBy("row_key").agg(F.max_by(F.struct(*cat.LISTING_FIELDS), "batch_id").alias("r"))
    rows = newest.select("row_key", *[F.col(f"r.{c}").alias(c) for c in cat.LISTING_FIELDS])
    rows = rows.join(cat.key_codes(labels), "row_key", "left")
    return rows.select(
        F.col("row_key").alias("id"),
        cat.blank_as_empty(F.col("designation")).alias("designation"),
        cat.blank_as_empty(F.col("description")).alias("description"),
        cat.catalog_text(F.col("designation"), F.col("description")).alias("text"),
        F.col("productid").cast("string").alias("productid"),
        F.col("imageid").cast("string").alias("imageid"),
        "prdtypecode",
        cat.image_name(F.col("imageid"), F.col("productid")).alias("image_name"),
    )
