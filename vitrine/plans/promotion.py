"""Retraining the text classifier, and which of the saved models is in use.

A store holds saved models and numbered entries that say which one is in use; the highest number counts. An entry is
written after its model is complete and appears by one rename, so a stop at any point leaves the model before it in use.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import metrics as mt
from vitrine.operators import models as md
from vitrine.plans.models import coded_tokens, log_run
from vitrine.plans.splits import catalog_split
from vitrine.session import materialize
from vitrine.sources import tables
from vitrine.sources.files import child_dirs, publish_parquet

IN_USE = "in_use"


def fit_and_save(spark: SparkSession, train: DataFrame, store: str) -> tuple[str, int]:
    """Fit the text classifier on ``train`` (``id, tokens, code``) and save it in ``store``; return its name and number of rows.

    Tokens are hashed, so the model has no vocabulary from elsewhere, and its classes are the codes of ``train``.
    """
    name, rows = uuid.uuid4().hex, train.count()
    md.fit_codes(md.text_classifier(), train.withColumnRenamed("tokens", "token_ids")).write().save(os.path.join(store, "models", name))
    return name, rows


def put_in_use(spark: SparkSession, store: str, name: str, train_rows: int) -> None:
    """Make the saved model ``name`` the one in use."""
    entries = _entries(spark, store)
    row = spark.createDataFrame([(name, train_rows)], "name string, train_rows long")
    publish_parquet(spark, row.coalesce(1), os.path.join(store, IN_USE, f"{entries[-1] + 1 if entries else 0:06d}"))


def in_use(spark: SparkSession, store: str) -> tuple[str, int]:
    """The name of the model in use and the number of rows that it was fitted on."""
    entries = _entries(spark, store)
    if not entries:
        raise FileNotFoundError(f"no model is in use in {store}")
    return tuple(spark.read.parquet(os.path.join(store, IN_USE, f"{entries[-1]:06d}")).select("name", "train_rows").first())


def _entries(spark: SparkSession, store: str) -> list[int]:
    # folders of entries that were never finished have other names
    return sorted(int(name) for name in child_dirs(spark, os.path.join(store, IN_USE)) if name.isdigit())


def retrain_and_promote(spark: SparkSession, root: str, store: str, seed: int = 42) -> DataFrame:
    """Refit the text classifier on all deliveries and put it in use if its F1 beats that of the model in use in ``store``.

    Both predict the same test listings; a code that a model never saw counts as missed. Returns one row per model:
    ``model, train_rows, test_rows, accuracy, f1, in_use``. Parameters and test metrics of both are logged in ``store``.
    """
    split = catalog_split(spark, root, seed).select("id", "split")
    rows = coded_tokens(tables.listings(spark, root), tables.listing_labels(spark, root)).join(split, "id")
    rows = materialize(spark, rows, "coded_texts", partition_by=["split"])
    models = {"current": in_use(spark, store), "retrained": fit_and_save(spark, rows.where("split = 'train'").drop("split"), store)}
    test, found = rows.where("split = 'test'").withColumnRenamed("tokens", "token_ids"), {}
    for model, (name, train_rows) in models.items():
        predicted = PipelineModel.load(os.path.join(store, "models", name)).transform(test).select(F.lit(model).alias("model"), "code", "predicted_code")
        report = materialize(spark, mt.evaluate(predicted, ["model"], label="code", prediction="predicted_code", scores=None), "test_report")
        log_run(spark, "text_naive_bayes", {"saved_as": name, "train_rows": train_rows, "split_seed": seed}, report.drop("model"), store)
        found[model] = report.first()
    better = bool(found["retrained"]) and found["retrained"].f1 > found["current"].f1
    if better:
        put_in_use(spark, store, *models["retrained"])
    out = [(model, models[model][1], row.rows if row else 0, row.accuracy if row else None, row.f1 if row else None, (model == "retrained") == better)
           for model, row in found.items()]
    return spark.createDataFrame(out, "model string, train_rows long, test_rows long, accuracy double, f1 double, in_use boolean")
