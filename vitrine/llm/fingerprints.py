"""Document fingerprints by one-permutation MinHash.

Each shingle (five consecutive words, or all words of a shorter text) is hashed once. Its hash names a bin, and
each bin keeps its smallest hash. An empty bin takes the value of another one, probing bins in an order of its own
that is the same for all texts. A fingerprint stores the low eight bits of each bin as hex digits; the
likeness of two fingerprints is their share of equal bins, less the share that is equal by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import Words, shingles, small_batches
from vitrine.operators.ranking import MAX_BUCKETS, bucketize, quantile_bucketizer
from vitrine.sources.tables import read_table

BINS, SHINGLE = 256, 5
#: Share of unequal bins whose low eight bits agree by chance.
CHANCE = 2.0**-8
#: For each bin, all bins in the order in which it looks for a value.
PROBES = np.stack([np.random.default_rng(b).permutation(BINS) for b in range(BINS)])
EMPTY = np.uint64(2**64 - 1)


def sketches(texts: pa.Array) -> np.ndarray:
    """A row of `BINS` bytes for each text, and a last byte that is 0 if the text has no words."""
    hashes, starts = shingles(Words(texts), SHINGLE)
    bins = np.full((len(texts), BINS), EMPTY)
    of = np.repeat(np.arange(len(texts)) * BINS, np.diff(starts)) + (hashes >> np.uint64(56)).astype(np.int64)
    np.minimum.at(bins.reshape(-1), of, hashes & np.uint64(2**56 - 1))
    some = np.diff(starts) > 0
    row, column = np.nonzero((bins == EMPTY) & some[:, None])
    filled = bins.copy()
    for probe in PROBES.T:
        if not len(row):
            break
        filled[row, column] = bins[row, probe[column]]
        left = filled[row, column] == EMPTY
        row, column = row[left], column[left]
    out = np.zeros((len(texts), BINS + 1), np.uint8)
    out[:, :BINS], out[:, BINS] = filled & np.uint64(255), some
    out[~some] = 0
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles of the texts behind each pair of sketches; 1 if neither has any words."""
    raw = (a[:, :BINS] == b[:, :BINS]).mean(axis=1)
    both = a[:, BINS] + b[:, BINS]
    return np.where(both == 2, np.clip((raw - CHANCE) / (1 - CHANCE), 0, 1), (both == 0).astype(float))


def spelled(rows: np.ndarray) -> list[str]:
    """Sketches as hex digits; empty for a text without words."""
    return [r[:BINS].tobytes().hex() if r[BINS] else "" for r in rows]


def with_successors(docs: DataFrame, per_range: int = 1000) -> DataFrame:
    """`docs` (doc_id, text) dealt by ranges of doc_id, each range sorted downwards and closed by its successor.

    Adds `range` and `closing`: true for the copy of the next range's first document (after the last range: of
    the first document of all) that ends a range. Equal ids are ordered by a hash of their text; null ids come last.
    """
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    ranges = min(MAX_BUCKETS, ids.count() // per_range)
    splits = quantile_bucketizer(ids, "doc_id", ranges) if ranges > 1 else [float("-inf"), 0.0, float("inf")]
    dealt = bucketize(docs.select("doc_id", "text"), "doc_id", splits, "range").withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("range")))
    heads = dealt.groupBy("range").agg(F.max("doc_id").alias("head")).orderBy(F.desc("range")).collect()
    closes = [(r.head, heads[i - 1].range) for i, r in enumerate(heads)]
    closing = docs.sparkSession.createDataFrame(closes, f"head {docs.schema['doc_id'].dataType.simpleString()}, before int")
    places = F.array(F.struct(F.col("range"), F.lit(False).alias("closing")))
    more = F.when(F.col("before").isNotNull(), F.concat(places, F.array(F.struct(F.col("before").alias("range"), F.lit(True).alias("closing"))))).otherwise(places)
    copies = dealt.join(F.broadcast(closing), F.col("doc_id").eqNullSafe(F.col("head")), "left").select("doc_id", "text", F.inline(more))
    return copies.repartition("range").sortWithinPartitions("range", "closing", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last third gives way to the start of the next document.

    Documents follow each other by falling doc_id, and the first follows the last. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness to the edited text and to the
    next document). Null texts count as empty; an empty text's fingerprint is empty and is like other empty ones only.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in small_batches(batches):
            batch = batch.select(["doc_id", "text", "range", "closing"])
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            last = batch.slice(len(batch) - 1)
            texts, places = [t or "" for t in table["text"].to_pylist()], table["range"].to_numpy()
            own = sketches(pa.array(texts, pa.large_string()))
            use = np.flatnonzero(~np.asarray(table["closing"].to_pylist(), bool)[:-1] & (places[1:] == places[:-1]))
            edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for a, b in ((texts[i], texts[i + 1]) for i in use)]
            new = sketches(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                table["doc_id"].combine_chunks().take(pa.array(use)) if len(table) else table["doc_id"],
                pa.array([len(texts[i]) for i in use], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array(spelled(own[use]), pa.string()),
                pa.array(spelled(new), pa.string()),
                pa.array(likeness(own[use], new), pa.float64()),
                pa.array(likeness(own[use], own[use + 1]), pa.float64()),
            ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_successors(docs).mapInArrow(compare, columns)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and compare it with its edited copy and its successor."""
    return compare_with_edits(read_table(spark, root, "documents"))
