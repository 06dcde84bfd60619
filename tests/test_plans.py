"""Plan checks: native cleaners stay on the JVM, scans read only the columns they need, and total
orders are not computed in a single partition."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.functions import text as tx
from vitrine.operators import catalog as cat
from vitrine.operators import splits as sp
from vitrine.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaners_and_tokenizer_need_no_python(spark, small):
    texts = cat.listing_text(tables.listings(spark, small))
    plan = _plan(texts.select(tx.word_tokens(tx.clean_pipeline(F.col("text"), tx.ENCODE_STEPS))))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_are_pruned(spark, small):
    plan = _plan(cat.label_coverage(tables.listings(spark, small), tables.listing_labels(spark, small)))
    assert "ReadSchema: struct<row_key:bigint>" in plan
    assert "designation" not in plan


def test_split_rank_is_not_a_single_partition_window(spark, small):
    keys = cat.catalog_keys(tables.listings(spark, small), tables.listing_labels(spark, small))
    df = sp.ratio_split(keys)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert windows and all("__bucket0" in w for w in windows)
