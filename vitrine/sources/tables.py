"""Reading the catalog's parquet tables with declared schemas.

Every table lives at ``<root>/<name>.parquet``. Reads go through ``spark.read.schema(...).parquet`` so
that the columns and their types are fixed by the job, not by whatever a file says, and so that column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("row_key", T.LongType()),
    T.StructField("designation", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("productid", T.LongType()),
    T.StructField("imageid", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
])

LISTING_LABELS = T.StructType([
    T.StructField("row_key", T.LongType()),
    T.StructField("prdtypecode", T.IntegerType()),
    T.StructField("delivered_at", T.TimestampType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("member_path", T.StringType()),
    T.StructField("archive", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

SHIPPED_CODE_MAP = T.StructType([
    T.StructField("label_key", T.StringType()),
    T.StructField("prdtypecode", T.StringType()),
])

RUN_METRICS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

RUN_PARAMS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

PREDICTIONS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("row_key", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
])

SCORING_RUNS = T.StructType([
    T.StructField("scoring_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
])

SCORED_LISTINGS = T.StructType([
    T.StructField("scoring_id", T.StringType()),
    T.StructField("row_key", T.LongType()),
    T.StructField("prediction", T.IntegerType()),
])

LEMMA_FORMS = T.StructType([T.StructField("form", T.StringType()), T.StructField("lemma", T.StringType())])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "listings": LISTINGS,
    "listing_labels": LISTING_LABELS,
    "image_files": IMAGE_FILES,
    "shipped_code_map": SHIPPED_CODE_MAP,
    "run_metrics": RUN_METRICS,
    "run_params": RUN_PARAMS,
    "predictions": PREDICTIONS,
    "scoring_runs": SCORING_RUNS,
    "scored_listings": SCORED_LISTINGS,
    "lemma_forms": LEMMA_FORMS,
    "stop_words": STOP_WORDS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def listing_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_labels")


def image_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_files")


def shipped_code_map(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shipped_code_map")


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_metrics")


def run_params(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_params")


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "predictions")


def scoring_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scoring_runs")


def scored_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scored_listings")


def lemma_forms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lemma_forms")


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")
