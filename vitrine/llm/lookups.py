"""Joins with a table of facts about keys, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, facts: DataFrame, keys: list[str], hot: Column) -> DataFrame:
    """`rows` with the columns of their key in `facts` (one row a key); rows of unknown keys are left out.

    Keys where `hot` is true are broadcast, so their rows stay where they are. The caller's condition must bound their
    number, such as "held by more than a thousandth of all rows". Only rows of the other keys are shuffled.
    """
    few = F.broadcast(facts.where(hot))
    others = rows.join(few.select(*keys), keys, "left_anti").join(facts.where(~hot), keys)
    return rows.join(few, keys).unionByName(others)


#: The hashes of rows to drop fall into so many slots, which lie in groups. A broadcast table of them has 4 bytes for each slot taken, 64 MB at most.
GROUPS, SLOTS = 1 << 14, 1 << 10


def drop_known(rows: DataFrame, known: DataFrame, key: Column, known_key: Column, same: Column) -> DataFrame:
    """`rows` without those for which `known` has a row that meets the condition `same`.

    `key` and `known_key` are hashes that are equal wherever the condition is met. Rows whose hash falls into no taken slot stay where
    they are. Only the others, those to drop and a few more, may be shuffled to be compared, so most texts never are.
    """
    group = lambda value: F.pmod(value, F.lit(GROUPS)).cast("int")
    slot = lambda value: F.pmod(F.shiftright(value, 32), F.lit(SLOTS)).cast("int")
    taken = known.select(group(known_key).alias("__group"), slot(known_key).alias("__slot")).groupBy("__group").agg(F.collect_set("__slot").alias("__slots"))
    looked_up = rows.join(F.broadcast(taken), group(key) == F.col("__group"), "left")
    met = F.coalesce(F.array_contains("__slots", slot(key)), F.lit(False))
    clear, others = (looked_up.where(pick).drop("__group", "__slots") for pick in (~met, met))
    return clear.unionByName(others.join(known, same, "left_anti"))
