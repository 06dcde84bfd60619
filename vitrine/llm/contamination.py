"""Benchmark decontamination: every passage of every document is a query against an index of the test items.

Items are ranked by BM25. The inverted index lists for each word the items that hold it, in blocks that know their
highest weight. Most passages are done at once: to reach the threshold, a passage needs some of an item's rarest words. For
the others the search (WAND) skips every block that can't reach it. What is retrieved counts only if the passage also shares most word
triples of both the item's question and its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import Words, small_batches
from vitrine.session import materialize
from vitrine.sources.tables import read_table

K1, B = 1.2, 0.75
#: Items of one index, which is sent to every task; more items make more indexes.
SHARD = 10_000
BLOCK = 16
TRIPLE = 3
#: An answer has so many words at least.
ANSWER = 8
#: Share of an item's score that its rarest words, which are looked up first, make up at least.
RARE = 0.9


class Index:
    """Test items by word, with weights as shares of what the item scores against its own text."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = _words(pa.array(texts, pa.large_string()))
        self.ids, sizes = ids, np.diff(words.rows)
        item = np.repeat(np.arange(len(ids)), sizes)
        pairs, counts = np.unique(np.stack([words.hashes, item.astype(np.uint64)]), axis=1, return_counts=True)
        self.words, word, spread = np.unique(pairs[0], return_inverse=True, return_counts=True)
        self.items = pairs[1].astype(np.int64)
        idf = np.log1p((len(ids) - spread + 0.5) / (spread + 0.5))[word]
        weights = idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[self.items] / max(sizes.mean(), 1)))
        self.weights = weights / np.bincount(self.items, weights, len(ids))[self.items]
        self.postings = self.items.tolist(), self.weights.tolist()
        self.starts = np.concatenate([[0], np.cumsum(spread)])
        self.highest = np.maximum.reduceat(self.weights, self.starts[:-1]) if len(self.words) else self.weights
        self.longest = int(max(sizes, default=0))
        order = np.lexsort((self.words[word], spread[word], self.items))
        before = np.cumsum(self.weights[order]) - self.weights[order]
        before -= before[np.searchsorted(self.items[order], self.items[order])]
        rare = np.zeros(len(order), bool)
        rare[order] = before < RARE
        self.rare_items, self.rare_weights = self.items[rare], self.weights[rare]
        self.rare_starts = np.concatenate([[0], np.cumsum(np.bincount(word[rare], minlength=len(self.words)))])
        self.common = 1 - np.bincount(self.rare_items, self.rare_weights, len(ids))
        # the answer is the item's last sentence, or its last words if that is shorter; short items are both at once
        ends = [min(max(t.rstrip(" \n.?!").rfind(c) for c in ".?!\n") + 1, len(t) - len("".join(re.split(r"(\s+)", t.rstrip())[-2 * ANSWER + 1 :]))) for t in texts]
        parts = [[t[:e] or t for t, e in zip(texts, ends, strict=True)], [t[e:] for t, e in zip(texts, ends, strict=True)]]
        self.parts = [_triples(_words(pa.array(p, pa.large_string()))) for p in parts]

    def search(self, words: np.ndarray, least: float) -> dict[int, float]:
        """Items whose score for a passage, given by the places of its distinct words in the index, is at least `least`."""
        at, ends = self.starts[words].tolist(), self.starts[words + 1].tolist()
        highest, (items, weights), found = self.highest[words].tolist(), self.postings, {}
        lists = list(range(len(at)))
        while lists:
            lists.sort(key=lambda i: items[at[i]])
            bound, pivot = 0.0, None
            for i in lists:
                bound += highest[i]
                if bound >= least:
                    pivot = items[at[i]]
                    break
            if pivot is None:
                break
            stop = (pivot // BLOCK + 1) * BLOCK
            spans = [(a := bisect_left(items, pivot, at[i], ends[i]), bisect_left(items, stop, a, ends[i])) for i in lists]
            if sum(max(weights[a:b]) for a, b in spans if b > a) >= least:
                score = sum(weights[a] for a, b in spans if b > a and items[a] == pivot)
                if score >= least:
                    found[pivot] = score
                stop = pivot + 1
            for i in lists:
                at[i] = bisect_left(items, stop, at[i], ends[i])
            lists = [i for i in lists if at[i] < ends[i]]
        return found


def _words(texts: pa.Array) -> Words:
    """Words in lower case, letters with accents too, since copies may have been set in capitals."""
    return Words(pc.utf8_lower(texts))


def _triples(words: Words) -> list[np.ndarray]:
    """The distinct word triples of each text; all words of a shorter one as single words."""
    runs, rows = words.sequences(TRIPLE)
    return [np.unique(runs[a:b]) if b > a else words.hashes[c:d] for a, b, c, d in zip(rows[:-1], rows[1:], words.rows[:-1], words.rows[1:], strict=True)]


def _overlap(part: np.ndarray, seen: np.ndarray) -> float:
    """Share of an item's part that is among the passage's triples and words; 1 for an empty part."""
    return float(np.isin(part, seen).mean()) if len(part) else 1.0


def search_texts(index: Index, texts: pa.Array, least: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """(text, item, score, question overlap, answer overlap) of the best passage of each text for each item.

    Passages have twice as many words as the longest item and start at every half, so one holds any copy whole.
    """
    words = _words(texts)
    at = np.minimum(np.searchsorted(index.words, words.hashes), len(index.words) - 1)
    known = index.words[at] == words.hashes
    counts = np.maximum(-(-np.diff(words.rows) // index.longest) - 1, np.diff(words.rows) > 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = words.rows[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * index.longest
    last = np.minimum(first + 2 * index.longest, words.rows[text + 1])
    triples, best = None, {}
    for i in _hopeful(index, at, known, first, last, least):
        a, b = first[i], last[i]
        mine = np.unique(at[a:b][known[a:b]])
        if index.highest[mine].sum() < least:
            continue
        for item, score in index.search(mine, least).items():
            triples = words.runs(TRIPLE) if triples is None else triples
            seen = np.concatenate([triples[a : max(a, b - TRIPLE + 1)], words.hashes[a:b]])
            question, answer = (_overlap(part[item], seen) for part in index.parts)
            if min(question, answer) >= overlap:
                best[text[i], item] = max(best.get((text[i], item), (0.0, 0.0, 0.0)), (score, question, answer))
    return ((int(t), item, *values) for (t, item), values in best.items())


def _hopeful(index: Index, at: np.ndarray, known: np.ndarray, first: np.ndarray, last: np.ndarray, least: float) -> np.ndarray:
    """Passages with enough of some item's rarest words to reach the threshold, if they had all of its common ones."""
    hits = np.flatnonzero(known)
    hits = hits[index.rare_starts[at[hits] + 1] > index.rare_starts[at[hits]]]
    # a word lies in the passage that starts last before it, and mostly in the one before that
    passage = np.searchsorted(first, hits, "right") - 1
    earlier = (passage > 0) & (last[passage - 1] > hits)
    hits, passage = np.concatenate([hits, hits[earlier]]), np.concatenate([passage, passage[earlier] - 1])
    start, count = index.rare_starts[at[hits]], index.rare_starts[at[hits] + 1] - index.rare_starts[at[hits]]
    posting = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
    keys = np.repeat(passage, count) * len(index.ids) + index.rare_items[posting]
    order = np.argsort(keys)
    keys, weights = keys[order], index.rare_weights[posting][order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    if not len(new):
        return new
    enough = np.add.reduceat(weights, new) + index.common[keys[new] % len(index.ids)] >= least - 1e-9
    return np.unique(keys[new][enough] // len(index.ids))


def find_contamination(docs: DataFrame, items: DataFrame, least: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of each document that holds a test item.

    `items` has item_id and text. A passage retrieves an item from a share `least` of the item's own BM25 score, and
    must share `overlap` of the word triples of its question and of its answer (the last sentence). Items and documents
    without words match nothing. Repeated documents are reported each; repeated items too. No items, no rows.
    """
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (items, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, answer_overlap double"
    known = items.select("item_id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    shards = max(1, -(-known.count() // SHARD))
    found = docs.sparkSession.createDataFrame([], schema)
    for shard in range(shards):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).orderBy("item_id", "text").collect()
        if rows:
            found = found.unionByName(_search(docs, Index([r.item_id for r in rows], [r.text for r in rows]), least, overlap, schema))
    return found


def _search(docs: DataFrame, index: Index, least: float, overlap: float, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in small_batches(batches):
            rows = list(search_texts(index, batch.column("text"), least, overlap))
            if rows:
                texts, items, *values = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(texts)), pa.array([index.ids[i] for i in items]), *(pa.array(v, pa.float64()) for v in values)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def without_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` whose text holds no test item, with all their columns."""
    # an id may be null or stand on several texts, so rows are told apart by id and text
    row = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    found = find_contamination(docs.select(row.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("__found")).distinct()
    found = materialize(docs.sparkSession, found, "contaminated").select(F.col("__found.doc_id").alias("__id"), F.col("__found.digest").alias("__digest"))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__digest")), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find every document that holds an item of the benchmark."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
