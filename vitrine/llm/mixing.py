"""Mixing the documents of several sources to target weights, exact to the word and repeatable.

Each document gets a random key by a hash of its id. Within its source the documents are ordered by that key,
and a distributed running sum of their words tells which of them the budget reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.words import WORD
from vitrine.session import materialize
from vitrine.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
#: Documents of one source that are summed in one task, about.
PER_CELL = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = 3) -> DataFrame:
    """Add `target` to one row per source (source, source_size): its share of all words by weight.

    Sources in order of their name, null last, take the weights in turn. No target is above `epochs` times the
    source's size; what is over goes to the others by weight. So a source is full exactly if the ratio of its limit
    to its weight is at most the level at which the remaining words meet the remaining weights.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
    limited = weighed.withColumn("limit", F.col("source_size") * float(epochs))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything, before = Window.partitionBy(), by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limited.withColumn("level", words_left / weight_left).withColumn("full", F.col("limit") / F.col("weight") <= F.col("level"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight"))).select("source", "source_size", "target")


def mix(docs: DataFrame, size: Column, weights: tuple[float, ...] = WEIGHTS, epochs: int = 3, seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) of every row of `docs` (doc_id, source, and what `size` needs).

    `taken` is how many words the mix takes of the document: its size for each whole pass over the source, and
    in the last, partial pass what the budget still allows when its turn comes. The taken words of a source add up to its
    target, rounded. Repeated rows are documents of their own; those without words take nothing.
    """
    taken = F.col("whole") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest")))
    return _placed(docs, size, F.lit(0), weights, epochs, seed).select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_texts(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus: each row of `docs` once for every pass that takes it, with all its columns and `epoch`, the pass from 1.

    The passes take of each document the words that `mix` counts. Where a source's budget ends within a document, `text` is cut
    after the last word taken; the other columns still describe the whole document. If `docs` has a column `epoch`, the pass
    is called `epoch_`, and so on.
    """
    epoch = "epoch"
    while epoch in map(str.lower, docs.columns):
        epoch += "_"
    spark = docs.sparkSession
    words, digest = word_count(F.col("text")), F.xxhash64("text")
    placed = _placed(docs, words, digest, weights, epochs, seed)
    # one row a source: its whole passes, and the first document that the partial pass doesn't take whole
    first = F.min(F.when(F.col("rest") < F.col("size"), F.struct(F.struct("key", "doc_id", "size", "digest").alias("place"), "copy", "rest")))
    ends = F.broadcast(materialize(spark, placed.groupBy("name").agg(F.max("whole").alias("whole"), first.alias("end")), "ends"))
    place = F.struct(_key(seed).alias("key"), "doc_id", words.alias("size"), digest.alias("digest"))
    rows = docs.select(F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in docs.columns)).alias("doc"), _name().alias("name"), place.alias("place"))
    rows = rows.where("place.size > 0").join(ends, "name")
    whole = rows.where("place != end.place").withColumn("last", F.col("whole") + (F.col("place") < F.col("end.place")).cast("int")).withColumn("cut", F.lit(None).cast("int"))
    # equal rows share a place, so they are counted off
    copy = F.row_number().over(Window.partitionBy("name", "place").orderBy("name")) - 1
    at_end = rows.where("place = end.place").withColumn("copy", copy)
    is_cut = (F.col("copy") == F.col("end.copy")) & (F.col("end.rest") > 0)
    at_end = at_end.withColumn("last", F.col("whole") + ((F.col("copy") < F.col("end.copy")) | is_cut).cast("int")).withColumn("cut", F.when(is_cut, F.col("end.rest")).cast("int"))
    passes = whole.unionByName(at_end.drop("copy")).where("last > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("last").cast("int"))))
    text = F.when(F.col("cut").isNotNull() & (F.col("pass") == F.col("last")), first_words(F.col("doc.text"), F.col("cut"))).otherwise(F.col("doc.text"))
    return passes.select(*(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns), F.col("pass").alias(epoch))


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def _name() -> Column:
    """The source's name, which may be null, as a join key, which may not."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _placed(docs: DataFrame, size: Column, digest: Column, weights: tuple[float, ...], epochs: int, seed: int) -> DataFrame:
    """Every row of `docs` with its place in its source, the `whole` passes over the source, and the words that the partial pass has left (`rest`) when its turn comes.

    Rows are ordered by key, doc_id, size and digest; `copy` counts the rows before it that are equal in all of them.
    """
    rows = materialize(docs.sparkSession, docs.select("doc_id", "source", size.cast("long").alias("size"), _key(seed).alias("key"), digest.alias("digest")), "sizes")
    cells = 1
    while cells * PER_CELL < rows.count():
        cells *= 2
    # the key's highest bits: cells follow each other as keys do
    rows = rows.withColumn("cell", F.floor(F.col("key") / (2.0**64 / cells)).cast("int")).withColumn("name", _name())
    sums = rows.groupBy("name", "source", "cell").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, epochs)
    earlier = Window.partitionBy("name").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("s")
    starts = starts.join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select("name", "cell", "start", "source_size", "target")
    order = Window.partitionBy("name", "cell").orderBy("key", "doc_id", "size", "digest")
    before = F.col("start") + F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.join(starts, ["name", "cell"]).withColumn("before", before).withColumn("copy", F.row_number().over(order) - F.rank().over(order))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return placed.withColumn("whole", whole).withColumn("rest", budget - F.col("whole") * F.col("source_size") - F.col("before"))


def first_words(text: Column, count: Column) -> Column:
    """A text up to the end of its word number `count`, which must exist."""
    after = F.element_at(F.split(text, WORD, count + 1), -1)
    return F.substring(text, F.lit(1), F.length(text) - F.length(after))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    taken = mix(read_table(spark, root, "documents"), word_count(F.col("text")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")
