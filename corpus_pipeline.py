"""The training corpus as a pipeline of five stages over a table of documents.

Each stage is a function (spark, docs, root) -> DataFrame, where `root` is the folder of the input tables. Its result is
stored and read again as the next stage's documents, so a stage can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.contamination import without_contamination
from vitrine.llm.language import keep_identified, learn_profiles
from vitrine.llm.mixing import mix_texts
from vitrine.llm.near_duplicates import without_near_duplicates
from vitrine.llm.secrets import without_secrets
from vitrine.session import materialize, small_transfers
from vitrine.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents in a known language."""
    return keep_identified(docs, learn_profiles(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return without_contamination(docs, read_table(spark, root, "benchmark"))


def drop_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents in which a credential is reported."""
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their weights: the texts of every pass, cut where a source's budget ends."""
    return mix_texts(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_items),
    ("secrets", drop_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table `documents` below `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        with small_transfers(spark):
            docs = materialize(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
