"""Split jobs: which catalog keys train, validate and test, and checks of what each split holds.

The split is a pure function of the key and the seed (an MD5 order), so it never depends on how rows
arrive or are partitioned, and any engine can reproduce it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.text import ENCODE_STEPS, clean_pipeline, word_tokens
from vitrine.operators import catalog as cat
from vitrine.operators import splits as sp
from vitrine.operators.graph import connected_components
from vitrine.session import materialize, run_dir
from vitrine.sources import tables
from vitrine.sources.files import publish_parquet


def catalog_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """``id, split, position`` for every catalog key (listings and labels together)."""
    keys = cat.catalog_keys(tables.listings(spark, root), tables.listing_labels(spark, root))
    return sp.ratio_split(keys, 0.8, 0.1, 0.1, seed=seed)


def ratio_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Assign every catalog key to train, val or test (exact 0.8/0.1/0.1 sizes); write and return it."""
    path = os.path.join(run_dir(spark, "split"), "split_assignment")
    # one row per key by construction (the keys are distinct before they are ranked)
    publish_parquet(spark, catalog_split(spark, root, seed), path, partition_by=["split"])
    return spark.read.parquet(path).select("id", "split", "position")


def leak_free_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Assign every catalog key to a split so that listings of one product, photo or text stay together; write and return it.

    Keys are linked when their kept rows share the product, the photo or the tokens of a text that has any. Links
    form groups over chains of any length, each named by its smallest key.
    """
    listings = tables.listings(spark, root)
    kept = cat.kept_listings(listings)
    tokens = word_tokens(clean_pipeline(cat.catalog_text(F.col("designation"), F.col("description")), ENCODE_STEPS))
    text = F.when(F.size(tokens) > 0, F.sha2(F.array_join(tokens, " "), 256))
    shared = {"product": F.col("productid").cast("string"), "photo": F.col("imageid").cast("string"), "text": text}
    traits = kept.select(F.col("row_key").alias("id"), F.explode(F.create_map(*[c for k, v in shared.items() for c in (F.lit(k), v)])).alias("kind", "trait"))
    traits = materialize(spark, traits.where("trait IS NOT NULL"), "shared_traits")
    # every key is tied to the smallest one with the same trait, so a trait of many keys gives one link a key
    first = traits.groupBy("kind", "trait").agg(F.min("id").alias("first"))
    groups = connected_components(traits.join(first, ["kind", "trait"]).select(F.col("id").alias("a"), F.col("first").alias("b")))
    keys = cat.catalog_keys(listings, tables.listing_labels(spark, root))
    grouped = keys.join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", F.coalesce("component", "id").alias("group_id"))
    return materialize(spark, sp.grouped_split(materialize(spark, grouped, "linked_keys"), seed), "leak_free_split", partition_by=["split"]).select(
        "id", "group_id", "split")


def seeded_shuffle(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A reproducible permutation of the train keys, independent of the split's own order."""
    train = catalog_split(spark, root, seed).where(F.col("split") == "train").select("id")
    return sp.seeded_shuffle(train, seed=seed)


def class_distribution(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Keys per type code and split, with the code's share of its split."""
    split = catalog_split(spark, root, seed)
    codes = cat.key_codes(tables.listing_labels(spark, root)).withColumnRenamed("row_key", "id")
    per = split.join(codes, "id", "left").groupBy("prdtypecode", "split").agg(F.count(F.lit(1)).alias("rows"))
    # one row per (code, split): the window over a split holds at most the number of codes
    total = F.sum("rows").over(Window.partitionBy("split"))
    return per.select("prdtypecode", "split", F.col("rows").cast("long"),
                      (F.col("rows") / total).cast("double").alias("share"))


def split_null_check(spark: SparkSession, root: str, seed: int = 42, strict: bool = False) -> DataFrame:
    """Per split: keys, keys without a listing, keys whose kept description is missing, and ``ok``.

    With ``strict`` the job fails when a split holds a key without a listing.
    """
    split = catalog_split(spark, root, seed)
    kept = cat.kept_listings(tables.listings(spark, root)).select(
        F.col("row_key").alias("id"), F.lit(True).alias("listed"),
        (F.col("description").isNull() | (F.col("description") == "NA")).alias("no_description"),
    )
    out = split.join(kept, "id", "left").groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("listed").isNull()).alias("no_listing"),
        F.count_if(F.col("no_description")).alias("null_description"),
    ).select("split", F.col("rows").cast("long"), F.col("no_listing").cast("long"),
             F.col("null_description").cast("long"), (F.col("no_listing") == 0).alias("ok"))
    if strict and (bad := [r.split for r in out.where(~F.col("ok")).collect()]):
        raise ValueError(f"splits hold keys without a listing: {sorted(bad)}")
    return out


# SQL (DuckDB) stating what the split jobs return, over the input tables registered as views; the
# tests compare the jobs with it.

SPLIT_SQL = """
    keys AS (SELECT row_key AS id FROM listings UNION SELECT row_key FROM listing_labels),
    ordered AS (SELECT id, row_number() OVER (ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) - 1 AS position,
                       count(*) OVER () AS n FROM keys),
    split AS (SELECT id, CASE WHEN position < floor(0.8 * n) THEN 'train'
                              WHEN position < floor(0.8 * n) + floor(0.5 * (n - floor(0.8 * n))) THEN 'val'
                              ELSE 'test' END AS split, position FROM ordered)
"""

RATIO_SPLIT_SQL = f"WITH {SPLIT_SQL} SELECT id, split, position FROM split"

SEEDED_SHUFFLE_SQL = f"""
WITH {SPLIT_SQL}
SELECT id, row_number() OVER (ORDER BY md5('shuffle:42:' || CAST(id AS VARCHAR)), id) - 1 AS position
FROM split WHERE split = 'train'
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {SPLIT_SQL},
    codes AS (SELECT row_key, CAST(max(prdtypecode) AS VARCHAR) AS prdtypecode FROM listing_labels GROUP BY row_key),
    per AS (SELECT c.prdtypecode, s.split, count(*) AS rows FROM split s LEFT JOIN codes c ON s.id = c.row_key
            GROUP BY c.prdtypecode, s.split)
SELECT prdtypecode, split, rows, CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY split) AS share FROM per
"""

SPLIT_NULL_CHECK_SQL = f"""
WITH {SPLIT_SQL},
    kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY delivered_at, designation,
             description NULLS FIRST, productid, imageid) AS rn FROM listings) WHERE rn = 1)
SELECT split, count(*) AS rows, count(*) FILTER (WHERE k.row_key IS NULL) AS no_listing,
       count(*) FILTER (WHERE k.row_key IS NOT NULL AND (k.description IS NULL OR k.description = 'NA')) AS null_description,
       count(*) FILTER (WHERE k.row_key IS NULL) = 0 AS ok
FROM split s LEFT JOIN kept k ON s.id = k.row_key GROUP BY split
"""
