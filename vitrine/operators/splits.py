"""Reproducible splits, shuffles and class-balanced samples.

Every order here is a seeded MD5 of the key, so a key's place never depends on row order, repeats or
partitioning, and SQL engines can reproduce it. Positions come from ``ranking.dense_positions``; the
bucket is a prefix of the digest, which keeps the order and spreads keys evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.catalog import with_scalars
from vitrine.operators.ranking import dense_positions, hash_bucket

SPLITS = ("train", "val", "test")


def seeded_digest(key: Column, prefix: str) -> Column:
    """Lower-case hex MD5 of ``prefix`` followed by the key in decimal."""
    return F.md5(F.concat(F.lit(prefix), key.cast("string")))


def ordered_positions(keys: DataFrame, prefix: str, id_col: str = "id", digits: int = 4, total: str | None = None) -> DataFrame:
    """Add ``position``: the key's 0-based place when keys are ordered by digest, then key."""
    h = seeded_digest(F.col(id_col), prefix)
    staged = keys.withColumn("__h", h)
    out = dense_positions(
        staged,
        order=[F.col("__h"), F.col(id_col)],
        buckets=[hash_bucket(F.col("__h"), digits)],
        name="position",
        total=total,
        broadcast_offsets=True,  # at most 16**digits bucket rows
    )
    return out.drop("__h")


def ratio_split(keys: DataFrame, train: float = 0.8, val: float = 0.1, test: float = 0.1, seed: int = 42,
                id_col: str = "id") -> DataFrame:
    """Assign each distinct key to ``train``, ``val`` or ``test`` with exact sizes.

    Train takes ``floor(train·n)`` keys, validation ``floor(val/(val+test)·rest)``, test the remainder,
    computed in doubles. Returns ``id, split, position``.
    """
    if abs(train + val + test - 1.0) > 1e-9:
        raise ValueError("split fractions must sum to 1")
    ranked = ordered_positions(keys.select(F.col(id_col).alias("id")).distinct(), f"{seed}:", total="__keys")
    n = F.col("__keys").cast("double")
    a = F.floor(F.lit(float(train)) * n)
    b = F.floor(F.lit(float(val) / float(val + test)) * (n - a))
    split = (
        F.when(F.col("position") < a, F.lit("train"))
        .when(F.col("position") < a + b, F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return ranked.select("id", split.alias("split"), "position")


def grouped_split(grouped: DataFrame, seed: int = 42) -> DataFrame:
    """Split keys (``id, group_id``) so that no group is torn apart: ``id, group_id, split``.

    Groups of over a hundredth of all keys train, since they would upset the sizes of the other splits. The rest are taken
    in seeded order: about a tenth of all keys test, the next tenth validate, and the others train.
    """
    keys = grouped.agg(F.count(F.lit(1)).alias("keys"))
    sizes = with_scalars(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("size")), keys)
    digest = seeded_digest(F.col("group_id"), f"group:{seed}:")
    small = sizes.where("100 * size <= keys").withColumn("digest", digest)
    placed = dense_positions(small, order=[F.col("digest"), F.col("group_id")], buckets=[hash_bucket(F.col("digest"))], name="before",
                             broadcast_offsets=True, weight="size")
    split = F.expr("CASE WHEN 10 * before < keys THEN 'test' WHEN 5 * before < keys THEN 'val' ELSE 'train' END")
    return grouped.join(placed.select("group_id", split.alias("split")), "group_id", "left").select(
        "id", "group_id", F.coalesce("split", F.lit("train")).alias("split"))


def seeded_shuffle(keys: DataFrame, seed: int = 42, salt: str = "shuffle", id_col: str = "id") -> DataFrame:
    """Permute keys reproducibly: ``id, position`` with positions 0 to count - 1."""
    ranked = ordered_positions(keys.select(F.col(id_col).alias("id")).distinct(), f"{salt}:{seed}:")
    return ranked.select("id", "position")


def class_samples(rows: DataFrame, class_col: str, n_train: int = 600, n_val: int = 50, seed: int = 42,
                  salt: str = "sample", strict: bool = False, disjoint: bool = False) -> DataFrame:
    """Class-balanced train, validation and test sets.

    Per class, keys ordered by digest then key: ranks 1..n_train are ``train`` and the next ``n_val``
    ``val``; every key not in train is ``test`` (so validation rows are also test rows). A class with
    fewer than ``n_train + n_val`` keys takes what there is and is marked ``short``; ``strict`` fails
    instead. Only the first ``n_train + n_val`` keys of a class are ranked, and Spark limits each class
    per partition before the shuffle, so a class holding most rows does not load one task.
    Returns ``rows`` columns plus ``split`` and ``short``; one row per (key, split).
    """
    need = n_train + n_val
    h = seeded_digest(F.col("id"), f"{salt}:{seed}:")
    rank = F.row_number().over(Window.partitionBy(class_col).orderBy(h, F.col("id")))
    top = rows.select("id", class_col).withColumn("__rank", rank).where(F.col("__rank") <= need)
    sizes = rows.groupBy(class_col).agg(F.count(F.lit(1)).alias("__size"))
    short = F.col("__size") < need
    if strict and (small := sizes.where(short).first()):
        raise ValueError(f"class {small[class_col]} has too few rows for the sample: {small['__size']}")
    sizes = sizes.select(class_col, short.alias("short"))
    picked = top.select(
        "id", F.when(F.col("__rank") <= n_train, F.lit("train")).otherwise(F.lit("val")).alias("split")
    )
    held = picked.select("id") if disjoint else picked.where(F.col("split") == "train").select("id")
    rest = rows.join(held, "id", "left_anti").withColumn("split", F.lit("test"))
    sampled = rows.join(picked, "id")
    return sampled.unionByName(rest).join(sizes, class_col, "left")
