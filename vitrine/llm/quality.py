"""Quality classifier: gradient-boosted histogram trees over statistics of a document's whole text.

Spark fits the trees on binned statistics of a bounded sample of labelled documents. The fitted trees are laid
out as flat arrays, so that scoring walks all rows of a batch down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.labelled import held_out, training_labels
from vitrine.llm.words import Words, small_batches
from vitrine.session import materialize, run_dir
from vitrine.sources.tables import read_table

#: Bytes counted for the statistics of the same name, as shares of the text.
KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?",
    "shouts": b"!",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~",
    "lines": b"\n",
}
STATISTICS = ["bytes", "words", "word_length", "distinct", "repeats", "commonest", "distinct_pairs", *KINDS]


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of `STATISTICS` for each text; zeros for null and empty texts."""
    words = Words(column, lower=True)
    size, count = np.diff(words.texts), np.diff(words.rows)
    some, any_word = np.maximum(size, 1), np.maximum(count, 1)
    row = np.repeat(np.arange(len(count)), count)
    same = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    distinct, most = _distinct(row, words.hashes, len(count))
    pairs, starts = words.sequences(2)
    n_pairs = np.diff(starts)
    distinct_pairs, _ = _distinct(np.repeat(np.arange(len(count)), n_pairs), pairs, len(count))
    out = [
        np.log1p(size),
        np.log1p(count),
        np.minimum(size / any_word, 1000),
        distinct / any_word,
        np.bincount(row[1:][same], minlength=len(count)) / any_word,
        most / any_word,
        distinct_pairs / np.maximum(n_pairs, 1),
    ]
    for kind in KINDS.values():
        table = np.zeros(256, bool)
        table[list(kind)] = True
        seen = np.concatenate([[0], np.cumsum(table[words.data], dtype=np.int64)])
        out.append(np.diff(seen[words.texts]) / some)
    return np.stack(out, axis=1).astype(np.float32)


def _distinct(row: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how many different hashes it has and how often its commonest one occurs."""
    keys = np.sort(row.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    of, most = (keys[first] >> np.uint64(40)).astype(np.int64), np.zeros(rows, np.int64)
    np.maximum.at(most, of, np.diff(first, append=len(keys)))
    return np.bincount(of, minlength=rows), most


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every row of `docs`."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = text_statistics(batch.column("text"))
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows], ["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, statistics array<float>")


@dataclass
class Trees:
    """Boosted trees as arrays over all nodes: a leaf is its own child; `roots` and `weights` are of trees."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    weights: np.ndarray
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        margin = np.zeros(len(rows))
        each = np.arange(len(rows))
        for root, weight in zip(self.roots, self.weights, strict=True):
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = np.where(rows[each, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            margin += weight * self.value[node]
        return 1 / (1 + np.exp(-2 * margin))


def constant(probability: float) -> Trees:
    """One leaf that gives every row the same probability."""
    p, zero = min(max(probability, 1e-6), 1 - 1e-6), np.zeros(1, np.int64)
    return Trees(zero, np.zeros(1), zero, zero, np.array([np.log(p / (1 - p)) / 2]), zero, np.ones(1), 0)


def fit_trees(rows: DataFrame, trees: int = 20, depth: int = 4, bins: int = 64) -> Trees:
    """Fit boosted trees to (statistics, label) rows; a constant if only one label occurs, 0.5 without rows."""
    shares = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(shares) < 2:
        return constant(float(next(iter(shares), 0.5)))
    data = rows.select(array_to_vector(F.col("statistics").cast("array<double>")).alias("features"), F.col("label").cast("double")).coalesce(4)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=bins, stepSize=0.3, seed=1).fit(data.cache())
    path = f"{run_dir(rows.sparkSession, 'quality-trees')}/model"
    model.save(path)
    data.unpersist()
    return flatten(rows.sparkSession.read.parquet(f"{path}/data"), list(model.treeWeights), depth)


def flatten(nodes: DataFrame, weights: list[float], depth: int) -> Trees:
    """Lay out the node table of a saved tree ensemble as arrays."""
    found = nodes.select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    at = {(r.treeID, r.id): i for i, r in enumerate(found)}
    child = lambda r, side: at[r.treeID, r[side]] if r[side] >= 0 else at[r.treeID, r.id]
    return Trees(
        np.array([max(r.split.featureIndex, 0) for r in found]),
        np.array([(r.split.leftCategoriesOrThreshold or [0.0])[0] for r in found]),
        np.array([child(r, "leftChild") for r in found]),
        np.array([child(r, "rightChild") for r in found]),
        np.array([r.prediction for r in found]),
        np.array([at[t, 0] for t in range(len(weights))]),
        np.array(weights),
        depth,
    )


def score_statistics(rows: DataFrame, trees: Trees) -> DataFrame:
    """(doc_id, score) of rows of `with_statistics`."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column("statistics").flatten()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.probability(values))], ["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) of every row of `docs`: how likely its text is of good quality.

    Learned from at most `sample` rows of `labels` (doc_id, quality) that aren't held out. Null and empty texts
    are scored like any other, from statistics that are all 0. Repeated rows get equal scores. Without labels
    every score is 0.5.
    """
    rows = materialize(docs.sparkSession, with_statistics(docs), "text-statistics")
    known = rows.join(training_labels(labels, "quality", sample), "doc_id").select("statistics", "label")
    scored = score_statistics(rows, fit_trees(known))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document."""
    scored = score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
