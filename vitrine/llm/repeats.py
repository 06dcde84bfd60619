"""Removing passages that repeat an earlier document, by suffix automata of the repeated text.

1. Anchors: of the five-word runs in a window, the one with the smallest hash stands for it. Equal windows have equal
   anchors, and neighbours mostly share theirs, so about one word in five is an anchor. An anchor that occurs in
   two documents marks suspect text, and its smallest document names the reference shard that the text belongs to.
2. Reference shards: of the suspect text sent to a shard, windows of two documents are kept once, with the smaller one.
3. Matching: each shard's text is made into a suffix automaton, handed to all groups of documents that were sent there, and
   their suspect text is read through it. Where the last words match at window length in a smaller document, the window goes.

Common passages are in many documents, so a busy shard's documents are dealt to several groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import Words, mix, small_batches
from vitrine.session import materialize
from vitrine.sources.tables import read_table

WINDOW, ANCHOR = 13, 5
#: Documents of a shard that are matched in one group, about.
GROUP = 1000


def window_anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window of `length` words: its first word and its anchor's hash; and where each text's windows start."""
    at, rows = words.windows(length)
    # the low four bits tell the place in the window, so the first of equal runs wins
    runs = words.runs(ANCHOR) & np.uint64(2**64 - 16)
    best = np.full(len(at), 2**64 - 1, np.uint64)
    for place in range(length - ANCHOR + 1):
        np.minimum(best, runs[at + place] | np.uint64(place), out=best)
    return at, best & np.uint64(2**64 - 16), rows


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, doc_id): the distinct anchors of each row."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            _, best, rows = window_anchors(Words(batch.column("text")), length)
            new = np.ones(len(best), bool)
            new[1:] = best[1:] != best[:-1]
            new[rows[:-1][np.diff(rows) > 0]] = True
            text = np.repeat(np.arange(len(batch)), np.diff(rows))[new]
            yield pa.RecordBatch.from_arrays([pa.array(best[new].view(np.int64)), batch.column("doc_id").take(pa.array(text))], ["anchor", "doc_id"])

    return docs.mapInArrow(find, f"anchor long, doc_id {docs.schema['doc_id'].dataType.simpleString()}")


def suspect_text(docs: DataFrame, length: int) -> DataFrame:
    """(shard, part, doc_id, start, words): runs of words whose windows all have anchors of the same shard.

    `start` is the place of the first word; words are hashes. `part` deals a busy shard's documents to groups.
    """
    rows = anchors(docs, length)
    shared = rows.groupBy("anchor").agg(F.min("doc_id").alias("shard"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n")).where("shard < last")
    marked = shared.select("anchor", "shard", F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("n") / GROUP, F.lit(1.0))))).cast("int").alias("parts"))
    marks = rows.join(marked, "anchor").groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "shard", "parts")).alias("marks"))
    kind = docs.schema["doc_id"].dataType

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(b.filter(b.column("marks").is_valid()) for b in batches):
            words = Words(batch.column("text"))
            at, best, rows = window_anchors(words, length)
            short, out = (words.hashes >> np.uint64(16)).astype(np.int64), []
            for i, marks in enumerate(batch.column("marks")):
                known = marks.values
                keys = known.field("anchor").to_numpy()
                order = np.argsort(keys)
                own = best[rows[i] : rows[i + 1]].view(np.int64)
                found = np.minimum(np.searchsorted(keys, own, sorter=order), len(keys) - 1)
                of = order[found]
                shard, parts = known.field("shard").to_numpy()[of], known.field("parts").to_numpy()[of]
                hit = keys[of] == own
                new = np.flatnonzero(np.concatenate([[True], (hit[1:] != hit[:-1]) | (shard[1:] != shard[:-1]) | (parts[1:] != parts[:-1])])) if len(own) else []
                for a, b in zip(new, [*new[1:], len(own)], strict=True):
                    if hit[a]:
                        first = at[rows[i] + a]
                        out.append((shard[a], parts[a], batch.column("doc_id")[i].as_py(), a, short[first : first + b - a + length - 1]))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int32(), batch.schema.field("doc_id").type, pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["shard", "parts", "doc_id", "start", "words"])

    cuts = docs.join(marks, "doc_id", "left").mapInArrow(cut, f"shard long, parts int, doc_id {kind.simpleString()}, start int, words array<long>")
    return cuts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))


class SuffixAutomaton:
    """All runs of words of some texts; each state knows the smallest document that its runs occur in."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [None]

    def add(self, words: list[int], owner: int) -> None:
        """Add a text; `finish` must follow the last one."""
        last = 0
        for word in words:
            last = self._extend(last, word)
            if self.owner[last] is None or owner < self.owner[last]:
                self.owner[last] = owner

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(None)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        moves, link, length = self.next, self.link, self.length
        known = moves[last].get(word)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        new = self._state(length[last] + 1, 0, {})
        while last >= 0 and word not in moves[last]:
            moves[last][word] = new
            last = link[last]
        if last >= 0:
            known = moves[last][word]
            link[new] = known if length[known] == length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Part the runs that end here from the longer ones of the same state."""
        moves, link = self.next, self.link
        copy = self._state(self.length[last] + 1, link[known], dict(moves[known]))
        link[known] = copy
        while last >= 0 and moves[last].get(word) == known:
            moves[last][word] = copy
            last = link[last]
        return copy

    def finish(self) -> None:
        """A run occurs wherever a longer one that ends in it does."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            to, owner = self.link[state], self.owner[state]
            if to > 0 and (self.owner[to] is None or owner < self.owner[to]):
                self.owner[to] = owner

    def owners(self, words: list[int], length: int) -> list[int | None]:
        """For each word, the smallest document with the `length` words that end there; None if there is none."""
        moves, link, lengths, state, size, out = self.next, self.link, self.length, 0, 0, []
        for word in words:
            while state and word not in moves[state]:
                state = link[state]
                size = lengths[state]
            if word in moves[state]:
                state, size = moves[state][word], size + 1
            while lengths[link[state]] >= length if state else False:
                state = link[state]
                size = lengths[state]
            out.append(self.owner[state] if size >= length else None)
        return out


def shared_windows(texts: pa.Table, length: int) -> pa.Table:
    """(shard, parts, doc_id, last, window, words): the windows of a group's texts, by the smallest and largest document with them.

    In a shard of one group, only windows of two documents are kept, and neighbours stay together. Those of a shard of several groups
    are all told apart by their hash, since they may repeat in another group only.
    """
    table = texts.sort_by("doc_id").combine_chunks()
    lists, ids = table["words"].combine_chunks(), table["doc_id"].to_numpy()
    sizes, words = np.asarray(lists.value_lengths()), np.asarray(lists.flatten()).view(np.uint64)
    counts = sizes - length + 1
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(counts.sum()) + (length - 1) * text
    hashes = words
    for step in (1, 2, 4, length - 8):
        hashes = mix(hashes[: len(hashes) - step] * np.uint64(31) + hashes[step:], step)
    hashes = hashes[at]
    head = np.unique(hashes, return_index=True)[1]
    tail = len(hashes) - 1 - np.unique(hashes[::-1], return_index=True)[1]
    if table["parts"][0].as_py() > 1:
        begin, end, last = head, head, ids[text[tail]]
    else:
        head = np.sort(head[ids[text[head]] != ids[text[tail]]])
        new = (np.diff(head, prepend=-2) > 1) | (np.diff(text[head], prepend=-1) > 0)
        begin, end = head[new], head[np.append(new[1:], True)] if len(head) else head
        last = ids[text[begin]]
    runs = [words[a : b + length].view(np.int64) for a, b in zip(at[begin], at[end], strict=True)]
    of = table.select(["shard", "parts", "doc_id"]).take(pa.array(text[begin]))
    return of.append_column("last", pa.array(last)).append_column("window", pa.array(hashes[begin].view(np.int64))).append_column("words", pa.array(runs, pa.list_(pa.int64())))


def busy_reference_text(suspects: DataFrame, length: int) -> DataFrame:
    """(shard, parts, part, doc_id, words): for each group of a shard of several groups, all windows of the shard that occur in two documents.

    `doc_id` is the smallest document of the window.
    """
    kind = suspects.schema["doc_id"].dataType.simpleString()
    found = suspects.where("parts > 1").groupBy("shard", "parts", "part").applyInArrow(
        lambda texts: shared_windows(texts, length), f"shard long, parts int, doc_id {kind}, last {kind}, window long, words array<long>")
    several = found.groupBy("shard", "parts", "window").agg(F.min("doc_id").alias("doc_id"), F.max("last").alias("last"), F.first("words").alias("words"))
    everywhere = several.where("doc_id < last").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return everywhere.select("shard", "parts", "part", "doc_id", "words")


def repeated_windows(suspects: DataFrame, length: int) -> DataFrame:
    """(doc_id, starts): the first words of the windows that also start in a smaller document.

    A shard of one group has all its text in one place, so its reference text is chosen there. Only busy shards are sent theirs.
    """

    def match(texts: pa.Table, reference: pa.Table) -> pa.Table:
        if len(texts) and texts["parts"][0].as_py() == 1:
            reference = shared_windows(texts, length)
        # a shard is named by its smallest document, which repeats no other
        texts = texts.filter(pc.greater(texts["doc_id"], texts["shard"])) if len(reference) else texts.slice(0, 0)
        automaton = SuffixAutomaton()
        if len(texts):
            for owner, words in zip(reference["doc_id"].to_pylist(), reference["words"], strict=True):
                automaton.add(words.values.to_pylist(), owner)
            automaton.finish()
        found = []
        for doc, start, words in zip(texts["doc_id"].to_pylist(), texts["start"].to_pylist(), texts["words"], strict=True):
            owners = automaton.owners(words.values.to_pylist(), length)
            found.append([start + i + 1 - length for i, owner in enumerate(owners) if owner is not None and owner < doc])
        return pa.table({"doc_id": texts["doc_id"], "starts": pa.array(found, pa.list_(pa.int32()))})

    kind = suspects.schema["doc_id"].dataType.simpleString()
    keys = ["shard", "parts", "part"]
    found = suspects.groupBy(*keys).cogroup(busy_reference_text(suspects, length).groupBy(*keys)).applyInArrow(match, f"doc_id {kind}, starts array<int>")
    return found.where(F.size("starts") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def remove_repeats(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every row of `docs`: its words without the repeated ones, joined by single spaces.

    A word goes if some window of `length` words that holds it also starts in a document with a smaller doc_id. All windows are
    judged on the input. Null texts have no words; texts shorter than a window stay. Rows that share an id are
    treated alike, and rows without an id neither lose words nor make others lose any.
    """

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts"), strict=True):
                words = (text or "").encode().split()
                stay = np.zeros(len(words) + length, np.int64)
                if starts.is_valid:
                    first = starts.values.to_numpy()
                    np.add.at(stay, first, 1)
                    np.add.at(stay, first + length, -1)
                stay = np.cumsum(stay)[: len(words)] == 0
                left = words if stay.all() else [w for w, s in zip(words, stay.tolist(), strict=True) if s]
                rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
            sizes, removed, texts = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    texts, spark = docs.select("doc_id", "text"), docs.sparkSession
    suspects = materialize(spark, suspect_text(texts, length), "suspect-text")
    # Spark deletes the shuffled anchors and texts of that step once the driver has collected its garbage
    spark.sparkContext._jvm.System.gc()
    repeated = repeated_windows(suspects, length)
    return texts.join(repeated, "doc_id", "left").mapInArrow(keep, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Count the repeated words of every document and give a digest of the rest."""
    left = remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
