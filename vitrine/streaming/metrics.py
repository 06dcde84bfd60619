"""Following the training metric log as a stream.

Spark's checkpointed state store keeps, per (run, metric, step), the latest logged value (ties: the
larger value, NaN largest), so re-logged and late rows replace what they should and copies change
nothing. Each micro-batch writes the changed entries to a folder named after the batch id (replaced if
the batch is replayed after a restart), then recomputes the summary of the runs it touched and writes
it under the same batch id. The clean log is partitioned by a hash of the run, so a batch reads only the
parts that hold its runs. Readers take each run's newest summary.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import history as hist
from vitrine.sources import tables

CLEAN = "clean_log"
SUMMARY = "summary"
#: Parts of the clean log.
PARTS = 256
CLEAN_LOG = "run_id string, key string, step int, value double, logged_at timestamp, batch_id long, part int"


def monitor_summary(clean: DataFrame) -> DataFrame:
    """Per run with val_loss: last step, best non-NaN val_loss, early-stop step and status."""
    val = clean.where(F.col("key") == "val_loss").groupBy("run_id").agg(
        F.max("step").cast("int").alias("last_step"),
        F.min(F.when(~F.isnan("value"), F.col("value"))).alias("best_val_loss"))
    stops = hist.early_stop(clean).select("run_id", "stop_step")
    out = val.join(stops, "run_id", "left")
    status = F.when(F.col("stop_step").isNotNull(), F.lit("stopped")).otherwise(F.lit("running"))
    return out.select("run_id", "last_step", "best_val_loss", F.col("stop_step").cast("int"), status.alias("status"))


def _touched_runs(spark: SparkSession, target: str, batch: str) -> DataFrame:
    """The newest clean entries of all runs that have entries in ``batch``."""
    log = spark.read.schema(CLEAN_LOG).parquet(os.path.join(target, CLEAN))
    touched = spark.read.schema(CLEAN_LOG).parquet(os.path.join(target, CLEAN, batch)).select("part", "run_id").distinct()
    parts = [row.part for row in touched.select("part").distinct().collect()]  # PARTS at most
    log = log.where(F.col("part").isin(parts)).join(touched.select("run_id"), "run_id", "left_semi")
    newest = log.groupBy("run_id", "key", "step").agg(F.max_by(F.struct("value", "logged_at"), "batch_id").alias("r"))
    return newest.select("run_id", "key", "step", F.col("r.value").alias("value"), F.col("r.logged_at").alias("logged_at"))


def run_monitor(spark: SparkSession, source_glob: str, target: str, max_files_per_trigger: int = 1000) -> None:
    """Process every metric-log file matching ``source_glob`` now available, then stop."""
    stream = (spark.readStream.schema(tables.RUN_METRICS).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_glob))
    latest = stream.groupBy("run_id", "key", "step").agg(F.max(F.struct("logged_at", "value")).alias("last"))
    changed = latest.select("run_id", "key", "step", F.col("last.value").alias("value"),
                            F.col("last.logged_at").alias("logged_at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:012d}"
        part = F.pmod(F.xxhash64("run_id"), F.lit(PARTS)).cast("int")
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("part", part).repartition("part").write.mode(
            "overwrite").partitionBy("part").parquet(os.path.join(target, CLEAN, name))
        monitor_summary(_touched_runs(spark, target, name)).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(target, SUMMARY, name))

    query = (changed.writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(target, "_checkpoint"))
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()


def read_monitor(spark: SparkSession, target: str) -> DataFrame:
    """Each run's newest summary."""
    s = spark.read.parquet(os.path.join(target, SUMMARY))
    newest = s.groupBy("run_id").agg(F.max_by(F.struct("last_step", "best_val_loss", "stop_step", "status"),
                                              "batch_id").alias("r"))
    return newest.select("run_id", "r.last_step", "r.best_val_loss", "r.stop_step", "r.status")
