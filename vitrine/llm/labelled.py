"""Labelled documents for training, and the rule that keeps some of them for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in so many is held out.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: crc32 of its id as text is divisible by `FOLDS` (null: false)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_labels(labels: DataFrame, column: str, most: int) -> DataFrame:
    """(doc_id, label) of at most `most` labelled documents that aren't held out, chosen by a hash of the id.

    Null ids and labels are left out; of repeated ids the largest label counts.
    """
    known = labels.select("doc_id", F.col(column).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    one_each = known.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("label").alias("label"))
    return one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
