"""Phrases whose words occur together far more often than chance, from all documents.

1. Frequent phrases by hash: occurrences are counted by a hash of language and phrase, in hash partitions. A
   Misra-Gries summary of each partition holds more counters than the partition's occurrences divided by the least
   frequency, so every frequent phrase survives and memory stays bounded. Words come first, then pairs of frequent
   words, then threes made of frequent pairs, then longer phrases made of frequent threes. What survives is kept in a
   bitmap of fixed size.
2. Exact counts: a last pass counts the surviving phrases by their text, so that false survivors and equal hashes drop out.
3. Scores: each phrase is cut in two where its parts explain it best. Phrases that only occur within a longer one are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.lookups import look_up
from vitrine.llm.words import Words, joined, mix, small_batches, text_bytes
from vitrine.session import materialize
from vitrine.sources.tables import read_table

#: Bits of the bitmap that tells frequent phrases; Spark builds it in blocks of `BITMAP_BLOCK` bits.
BITS, BITMAP_BLOCK = 1 << 26, 1 << 15
#: Counters of one summary, how many times as many as needed those are (more let fewer rare phrases survive), and
#: entries that a task gathers before it passes them on.
COUNTERS, SPARE, GATHERED = 1_000_000, 4, 1_000_000
#: Bits of the keys that summaries count. Equal keys only let a rare phrase through to the exact count.
KEY_BITS = 48

_CUT = np.zeros(256, np.int32)
_CUT[[*b".,;:!?", *range(10, 14)]] = 1
_PLAIN = np.where(_CUT == 1, 32, np.arange(256)).astype(np.uint8)


class Summary:
    """Misra-Gries counters of keys: those that occur `least` times or more are always among `survivors`.

    If there are more than `capacity` keys, all counts fall by that of the first key too many. What all keys have lost
    stays below `least`: a summary for more occurrences than capacity times `least` grows where it would reach it.
    """

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.lost = capacity, least, 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge counted keys, which may repeat."""
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        self.keys, self.counts = keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts
        if len(heads) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.lost + cut < self.least:
                self.lost += cut
                stay = self.counts > cut
                self.keys, self.counts = self.keys[stay], self.counts[stay] - cut

    def survivors(self) -> np.ndarray:
        return self.keys[self.counts + self.lost >= self.least]


def gathered(parts: Iterable[tuple[np.ndarray, np.ndarray]], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same (keys, counts) in parts of more than `size` entries; only the last may be smaller."""
    waiting, rows = [], 0
    for part in parts:
        waiting.append(part)
        rows += len(part[0])
        if rows > size:
            yield tuple(map(np.concatenate, zip(*waiting, strict=True)))
            waiting, rows = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting, strict=True)))


def packed(summary: Summary, partitions: int) -> Iterator[pa.RecordBatch]:
    """A summary's sorted counters as one compressed block for each partition, which holds a range of keys."""
    bounds = np.searchsorted(summary.keys, [(i << KEY_BITS) // partitions for i in range(partitions + 1)])
    for i in np.flatnonzero(np.diff(bounds)):
        keys, counts = (column[bounds[i] : bounds[i + 1]] for column in (summary.keys, summary.counts))
        # steps between neighbours are small, so most of their bytes are zero; equal places of all numbers lie together
        planes = np.concatenate([np.diff(keys, prepend=0), counts]).view(np.uint8).reshape(-1, 8).T
        block = pa.compress(planes.tobytes(), "zstd", asbytes=True)
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([len(keys)], pa.int32()), pa.array([block])], ["part", "size", "block"])


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for size, block in zip(batch.column("size").to_pylist(), batch.column("block"), strict=True):
            planes = np.frombuffer(pa.decompress(block.as_buffer(), 16 * size, "zstd"), np.uint8)
            steps, counts = np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).reshape(2, -1)
            yield np.cumsum(steps), counts


class Phrases:
    """The phrases of a batch of texts (text, language); `known` holds a bitmap of the frequent ones for lengths 1, 2, 3 and 4 (4 and more)."""

    def __init__(self, batch: pa.RecordBatch, known: dict[int, np.ndarray]):
        data, starts = text_bytes(batch.column("text"))
        plain = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(_PLAIN[data]))
        self.words, self.known = Words(plain, lower=True), known
        self.text = np.repeat(np.arange(len(batch)), np.diff(self.words.rows))
        # words of one piece have the same number: the cuts and texts before them
        self.piece = np.cumsum(_CUT[data], dtype=np.int32)[self.words.begin] + self.text
        self.language = mix(batch.column("key").to_numpy().view(np.uint64), 77)[self.text]
        self.usual = {n: self._frequent(n, self._keys(n)) for n in (1, 2, 3) if n in known}

    def _keys(self, length: int) -> np.ndarray:
        runs = self.words.runs(length)
        return mix(runs ^ self.language[: len(runs)], 500 + length)

    def _frequent(self, length: int, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> np.uint64(64 - KEY_BITS)) % np.uint64(BITS)
        return (self.known[min(length, 4)][slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def possible(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and keys of all phrases of `length` words that may be frequent, since all their known parts are."""
        keys = self._keys(length)
        fit = self.piece[length - 1 :] == self.piece[: len(keys)] if len(keys) else np.zeros(0, bool)
        part = min(length - 1, 3)
        if part:
            rare = np.concatenate([[0], np.cumsum(~self.usual[part])])
            fit &= rare[length - part + 1 :][: len(keys)] == rare[: len(keys)]
        if min(length, 4) in self.known:
            fit &= self._frequent(length, keys)
        first = np.flatnonzero(fit)
        return first, keys[first].view(np.int64)

    def spell(self, first: np.ndarray, length: int) -> pa.Array:
        """The phrases of `length` words that start at `first`, joined by single spaces."""
        body, begin, end = self.body
        begin, sizes = begin[first], end[first + length - 1] - begin[first]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        letters = body[np.arange(starts[-1]) + np.repeat(begin - starts[:-1], sizes)]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(letters))

    @property
    def body(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not hasattr(self, "_body"):
            self._body = joined(self.words)
        return self._body


def frequent_phrases(texts: DataFrame, lengths: tuple[int, ...], known: dict[int, np.ndarray], least: int, size: int) -> np.ndarray:
    """A bitmap that holds the keys of all phrases of these lengths with `least` occurrences or more, and few others.

    `size` is the number of bytes of all texts; a text has half as many words at most.
    """

    partitions = SPARE * (size // 2) * len(lengths) // (COUNTERS * least) + 1

    def occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        phrases = Phrases(batch, known)
        keys = np.concatenate([phrases.possible(length)[1] for length in lengths]).view(np.uint64) >> np.uint64(64 - KEY_BITS)
        return keys.view(np.int64), np.ones(len(keys), np.int64)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(2**62, least)
        for part in gathered(map(occurrences, small_batches(batches)), GATHERED):
            summary.add(*part)
            if len(summary.keys) > GATHERED:
                yield from packed(summary, partitions)
                summary = Summary(2**62, least)
        yield from packed(summary, partitions)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(COUNTERS, least)
        for part in gathered(unpacked(batches), COUNTERS):
            summary.add(*part)
        yield pa.RecordBatch.from_arrays([pa.array(summary.survivors())], ["key"])

    blocks = texts.mapInArrow(count, "part int, size int, block binary").repartitionById(partitions, "part")
    kept = blocks.mapInArrow(summarise, "key long")
    slot = F.col("key").bitwiseAND(BITS - 1)
    bits = kept.groupBy(F.shiftright(slot, 15).alias("block")).agg(F.bitmap_construct_agg(slot.bitwiseAND(BITMAP_BLOCK - 1)).alias("bits"))
    bitmap = np.zeros(BITS // 8, np.uint8)
    for row in bits.toLocalIterator():
        bitmap[row.block * BITMAP_BLOCK // 8 :][: BITMAP_BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def phrase_counts(texts: DataFrame, longest: int, known: dict[int, np.ndarray], least: int) -> DataFrame:
    """(lang, size, phrase, n): exact counts of all phrases of up to `longest` words that occur `least` times or more.

    A row of size 0 gives the number of all words of a language.
    """

    def merge(rows: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(rows).group_by(["lang", "size", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "size", "phrase", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, waiting = [], 0
        for batch in small_batches(batches):
            phrases, langs = Phrases(batch, known), batch.column("lang").cast(pa.large_string())
            found = [(langs, 0, pa.nulls(len(batch), pa.large_string()), np.diff(phrases.words.rows))]
            for length in range(1, longest + 1):
                first, keys = phrases.possible(length)
                _, head, n = np.unique(keys, return_index=True, return_counts=True)
                first = first[head]
                found.append((langs.take(pa.array(phrases.text[first])), length, phrases.spell(first, length), n))
            rows += [pa.table({"lang": lang, "size": pa.array(np.full(len(n), size, np.int32)), "phrase": phrase, "n": pa.array(n.astype(np.int64))}) for lang, size, phrase, n in found]
            waiting += sum(len(n) for *_, n in found)
            if waiting > GATHERED:
                rows = [merge(rows)]
                if len(rows[0]) > GATHERED // 2:
                    yield from rows[0].to_batches(max_chunksize=100_000)
                    rows = []
                waiting = sum(map(len, rows))
        if rows:
            yield from merge(rows).to_batches(max_chunksize=100_000)

    counted = texts.mapInArrow(count, "lang string, size int, phrase string, n long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= least))


def score_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of each phrase of two words or more in `counts` that isn't always part of a longer one.

    a, l and r count the phrase and the two parts of its weakest cut, n the language's words; the score is
    floor(1000 a n / (l r)). Ties go to the shorter first part.
    """
    totals = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    # at most 10,000 languages exceed this, and 40,000 phrases: those of up to four words occur four times as often as words at most
    hot = totals.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0] // 10_000
    phrases = counts.where("size > 1")
    ends = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    longer = phrases.where("size > 2").select("lang", F.explode(ends).alias("phrase"), "n")
    # part of a longer phrase as often as at all: then it is part of one that is longer by one word as often
    free = phrases.join(longer, ["lang", "phrase", "n"], "left_anti")
    cuts = free.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    for part, name in (("left", "l"), ("right", "r")):
        known = counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
        cuts = look_up(cuts, known, ["lang", part], F.col(name) > hot)
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    cuts = look_up(cuts, totals, ["lang"], F.col("words") > hot).select("lang", "phrase", "a", "k", "l", "r", F.col("words").alias("n"), (F.lit(1000).cast("decimal(38,0)") * exact("a") * exact("words")).alias("top"), (exact("l") * exact("r")).alias("base"))
    scored = cuts.withColumn("score", F.expr("top div base"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `most` best phrases of two to `longest` words of each language.

    `docs` needs the columns text and lang; a null lang counts as "und" and a null text as empty. Letters A-Z count as
    a-z. Phrases don't reach over `.,;:!?` or line ends and occur at least `least` times, overlaps and repeated rows
    included. Higher scores come first, then more frequent phrases, then the byte order of the phrases.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("key"))
    size, known = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0], {}
    for lengths in ((1,), (2,), (3,), tuple(range(4, longest + 1))):
        if lengths and lengths[0] <= longest:
            known |= {lengths[0]: frequent_phrases(texts, lengths, known, least, size)}
    counts = materialize(spark, phrase_counts(texts, longest, known, least), "phrase-counts")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = materialize(spark, score_phrases(counts), "phrase-scores").withColumn("rank", place.cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(read_table(spark, root, "documents"))
