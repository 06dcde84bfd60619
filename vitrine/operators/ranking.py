"""Exact, dense positions under a total order without a single-partition window.

A window with no ``partitionBy`` sends every row to one task. Instead rows are cut into buckets by a
deterministic function that never decreases along the order; each bucket is ranked on its own, bucket
sizes are counted, and running offsets over the (small) bucket table are joined back. Counting and
ranking see the same buckets because the bucket is a pure function of the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_bucket(hex_digest: Column, digits: int = 4) -> Column:
    """Bucket of a lower-case hex digest: its first ``digits`` hex digits as a number (order kept)."""
    return F.conv(F.substring(hex_digest, 1, digits), 16, 10).cast("int")


def dense_positions(
    df: DataFrame,
    order: Sequence[Column],
    buckets: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
    total: str | None = None,
    broadcast_offsets: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Add ``name``, the 0-based place of each row under ``order`` within ``partition_by`` groups.

    ``order`` must be a total order. ``buckets`` are columns whose ascending lexicographic order never
    contradicts ``order``. ``total`` optionally names a column with the group's row count. Set
    ``broadcast_offsets`` only when the number of buckets has a fixed bound. With ``weight``, rows count as
    much as that column says: ``name`` is then the sum of the weights before a row.
    """
    bnames = [f"__bucket{i}" for i in range(len(buckets))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(buckets, bnames)])
    keys = list(partition_by) + bnames

    in_bucket = Window.partitionBy(*keys).orderBy(*order)
    inner = F.sum(weight).over(in_bucket) - F.col(weight) if weight else F.row_number().over(in_bucket) - 1
    ranked = keyed.withColumn("__inner", inner)

    counts = keyed.groupBy(*keys).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("__n"))
    before = Window.partitionBy(*partition_by).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(*partition_by)).alias("__total"),
    )
    if broadcast_offsets:
        offsets = F.broadcast(offsets)
    out = ranked.join(offsets, keys).withColumn(name, (F.col("__offset") + F.col("__inner")).cast("long"))
    if total:
        out = out.withColumn(total, F.col("__total").cast("long"))
    drop = [c for c in (*bnames, "__inner", "__offset", "__total", "__n") if c != total]
    return out.drop(*drop)


# Ranges holding about this many rows each keep every ranking task small; the number of ranges is kept
# between MIN_BUCKETS and MAX_BUCKETS so the broadcast table of bucket offsets stays small.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 256
MAX_BUCKETS = 1 << 16


def bucket_count(n_rows: int) -> int:
    """How many value ranges to cut ``n_rows`` rows into."""
    return int(min(MAX_BUCKETS, max(MIN_BUCKETS, -(-n_rows // ROWS_PER_BUCKET))))


def quantile_bucketizer(df: DataFrame, column: str, n_buckets: int | None = None, rel_error: float = 1e-3) -> list[float]:
    """Cut points that split ``column`` into about ``n_buckets`` equal parts (sized from the row count
    when not given)."""
    if n_buckets is None:
        n_buckets = bucket_count(df.count())
    probs = [i / n_buckets for i in range(1, n_buckets)]
    values = df.select(F.col(column).cast("double").alias(column))
    cuts = values.approxQuantile(column, probs, min(rel_error, 0.5 / n_buckets)) if probs else []
    # two ranges at least: without rows or with one bucket, any cut point will do
    return [float("-inf")] + (sorted(set(cuts)) or [0.0]) + [float("inf")]


def bucketize(df: DataFrame, column: str, splits: list[float], out: str) -> DataFrame:
    """Add ``out``: the index of the range of ``splits`` holding ``column`` (never decreases with it)."""
    tmp = f"__{out}_in"
    staged = df.withColumn(tmp, F.col(column).cast("double"))
    result = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(staged)
    return result.withColumn(out, F.col(out).cast("int")).drop(tmp)


def ranked_desc(df: DataFrame, column: str, k: int | None = None, name: str = "rank",
                n_buckets: int | None = None) -> DataFrame:
    """Add ``name``: 1 for the largest ``column`` value, counting up (values must be distinct).

    With ``k`` only the first ``k`` rows are kept: a top-k sort (each task keeps its own top ``k``) and a
    rank over at most ``k`` rows. Without ``k`` every row is ranked by ``dense_positions`` over value
    ranges taken from approximate quantiles (about a million rows per range), so no task ranks more than
    one range.
    """
    if k is not None:
        top = df.orderBy(F.col(column).desc()).limit(k)
        return top.withColumn(name, F.row_number().over(Window.orderBy(F.col(column).desc())).cast("long"))
    splits = quantile_bucketizer(df.select(column), column, n_buckets)
    staged = bucketize(df, column, splits, "__rb")
    out = dense_positions(staged, order=[F.col(column).desc()], buckets=[-F.col("__rb")], name=name,
                          broadcast_offsets=True)
    return out.withColumn(name, F.col(name) + 1).drop("__rb")
