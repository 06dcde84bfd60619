"""Subword jobs: encoding catalog text with a pretrained SentencePiece model, per-split encoded
datasets, and a classifier over the encodings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import catalog as cat
from vitrine.operators import models as md
from vitrine.operators import subwords as sw
from vitrine.plans.text import split_catalog
from vitrine.session import materialize, run_dir
from vitrine.sources import tables


def subword_encode(spark: SparkSession, root: str, model_path: str | None = None, max_len: int = 512) -> DataFrame:
    """Each listing's catalog text encoded into ``max_len`` subword ids with start and end tokens and
    an attention mask (text as delivered: no cleaning steps)."""
    texts = cat.listing_text(tables.listings(spark, root))
    return sw.encode(texts, F.col("text"), model_path or sw.default_model_path(), max_len).select(
        "id", "input_ids", "attention_mask", "length")


def subword_dataset(spark: SparkSession, root: str, seed: int = 42, model_path: str | None = None,
                    max_len: int = 512) -> DataFrame:
    """``id, split, input_ids, attention_mask, length, label`` for every catalog key."""
    rows = split_catalog(spark, root, seed).select("id", "split", "label", "text")
    return sw.encode(rows, F.col("text"), model_path or sw.default_model_path(), max_len).drop("text")


def subword_dataset_build(spark: SparkSession, root: str, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """Write the subword-encoded catalog per split and return it."""
    ds = materialize(spark, subword_dataset(spark, root, seed, model_path), "subword_dataset", partition_by=["split"])
    return ds.select("id", "split", "input_ids", "attention_mask", "label")


def subword_classifier_train_eval(spark: SparkSession, root: str, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """Fit a classifier on the unmasked subword ids of the training split and report test metrics."""
    from vitrine.plans.models import labelled, log_run

    folder = run_dir(spark, "subword_classifier")
    ds = materialize(spark, subword_dataset(spark, root, seed, model_path), "subword_dataset", partition_by=["split"])
    ids = ds.withColumn("token_ids", F.slice("input_ids", 2, F.col("length") - 2).cast("array<bigint>"))
    model = md.fit_labels(md.subword_classifier(), labelled(ids, "train"))
    model.write().save(os.path.join(folder, "model"))
    report = materialize(spark, md.test_report(md.scored(model, labelled(ids, "test"))
                                               .withColumn("label", F.col("label").cast("int"))), "subword_report")
    log_run(spark, "subword_naive_bayes", {"max_len": 512, "split_seed": seed}, report, folder)
    return report
