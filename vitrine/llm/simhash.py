"""Near-duplicates by SimHash fingerprints that differ in at most two bits.

Each bit of a fingerprint is the majority's bit among the hashes of a text's shingles. Two fingerprints at most two
bits apart meet in the middle: some value is at most one bit away from both. So every distinct fingerprint is sent to
itself and to its 64 neighbours at one bit, and those that arrive at the same value are linked. At most 65
fingerprints can meet at one value, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.lookups import look_up
from vitrine.llm.words import Words, joined, small_batches
from vitrine.operators.graph import connected_components
from vitrine.session import materialize
from vitrine.sources.tables import read_table

SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 18


def shingle_hashes(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of `length` words of each text, and where each text's hashes start; a shorter text is one run."""
    words = Words(texts, lower=True)
    body, begin, end = joined(words)
    counts = np.diff(words.rows)
    runs = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(starts[-1]) + np.repeat(words.rows[:-1] - starts[:-1], runs)
    last = first + np.repeat(np.minimum(counts, length) - 1, runs)
    view, digest = memoryview(body), xxhash.xxh64_intdigest
    hashes = (digest(view[a:b], SEED) for a, b in zip(begin[first].tolist(), end[last].tolist(), strict=True))
    return np.fromiter(hashes, np.uint64, len(first)), starts


def fingerprints(texts: pa.Array, length: int) -> np.ndarray:
    """A 64-bit fingerprint of each text: a bit is set if it is set in over half of the text's hashes."""
    hashes, starts = shingle_hashes(texts, length)
    counts, ones = np.diff(starts), np.zeros((len(texts), 64), np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        of = owner[at : at + BLOCK]
        heads = np.flatnonzero(np.diff(of, prepend=-1))
        ones[of[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def with_fingerprints(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, fingerprint) of every row of `docs`."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = pa.array(fingerprints(batch.column("text"), length).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def links(values: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct values of the column `fingerprint` at most two bits apart.

    Whatever meets at a value is at most two bits apart, so one of them is linked with each of the others.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long") for bit in range(64)])
    sent = values.select("fingerprint", F.explode(flips).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    met = sent.groupBy("middle").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    pairs = met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)


def similar_fingerprints(docs: DataFrame, length: int = 5) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of `docs`: documents connected by fingerprints at most two bits apart.

    A fingerprint is a long, made of all runs of `length` words, repeats included; a text with fewer words is one run.
    Null texts and texts without words have fingerprint 0 and are linked like any other. A component is named by its
    smallest doc_id. Rows without an id get a fingerprint but no component and link nothing. Rows that share an id
    but not a text are grouped like separate documents, each by its own fingerprint.
    """
    spark = docs.sparkSession
    rows = materialize(spark, with_fingerprints(docs, length), "simhash")
    named = rows.where("doc_id IS NOT NULL")
    classes = materialize(spark, named.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")), "simhash-classes")
    parts = materialize(spark, connected_components(links(classes)), "simhash-components")
    placed = classes.join(parts, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", "n", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    facts = materialize(spark, placed.join(smallest, "component").select("fingerprint", "n", "component_id"), "simhash-facts")
    # at most a thousand fingerprints are held by over a thousandth of all rows each
    many = facts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // 1000
    found = look_up(named, facts, ["fingerprint"], F.col("n") > max(many, 1000)).select("doc_id", "fingerprint", "component_id")
    return found.unionByName(rows.where("doc_id IS NULL").withColumn("component_id", F.col("doc_id")))


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by SimHash fingerprints of their word triples."""
    found = similar_fingerprints(read_table(spark, root, "documents"), length=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
