"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge to another one; a component is named by its smallest node.

    `edges` has columns a and b. Each pass ties every node's neighbours to the smallest of them, first the larger
    neighbours and then the smaller ones, until only stars are left. A pass is stored, so a lost executor costs no
    more than that.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    now, seen = materialize(edges.sparkSession, now, "edges"), None
    while (state := _state(now)) != seen:
        seen = state
        both = now.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(now.select(F.col("low").alias("u"), F.col("high").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        now = materialize(edges.sparkSession, small.unionByName(least.select("high", F.col("least").alias("low"))).distinct(), "edges")
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
