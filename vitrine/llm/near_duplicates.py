"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

1. Sketch: each document's shingles are thrown into bins in rounds, until every bin has a value; values of earlier
   rounds are smaller, so a bin keeps the first and smallest. Rounds that visit each bin in turn end the filling.
2. Banding: documents that agree in all bins of some band are candidates. Documents with the same set of shingles are
   one class and take part once.
3. Verification: candidates that hang together form a group with its most central document as pivot, and each
   member is compared with the pivot on full sets. Members that aren't linked to it (outsiders) can only be linked to a
   document that shares one of the rarest shingles of their difference to the pivot. Documents that hang together by such
   shingles are compared through an index of them, in blocks of bounded size. So a large group of copies costs one
   comparison a document, documents that are merely alike cost none, and no pair is listed without need.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.lookups import drop_known
from vitrine.llm.words import Words, mix, shingles, small_batches
from vitrine.operators.graph import connected_components
from vitrine.session import materialize
from vitrine.sources.tables import read_table

#: Two documents at similarity 0.8 agree in a band of 6 bins with 26%, and so in none of 40 bands with 5 in a million.
BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
#: Shingles that an index block of differences holds, about.
BLOCK = 2_000_000
#: Counters by which rare shingles are told from frequent ones; several shingles may share one.
COUNTERS = 1 << 16


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; letters A-Z count as a-z."""
    hashes, starts = shingles(Words(texts, lower=True), length)
    return [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """A row of `BINS` values for each set; sets that are alike agree in about as many bins as they are similar."""
    bins = np.full(len(sets) * BINS, 2**64 - 1, np.uint64)
    row, items = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate([*sets, np.zeros(0, np.uint64)])
    for turn in range(2 * BINS):
        if not len(items):
            break
        hashes = mix(items, turn + 1)
        at = (hashes >> np.uint64(40)) % np.uint64(BINS) if turn < BINS else np.uint64(turn - BINS)
        np.minimum.at(bins, row * BINS + np.asarray(at).astype(np.int64), np.uint64(turn) << np.uint64(40) | hashes & np.uint64(2**40 - 1))
        unfilled = (bins.reshape(-1, BINS) == 2**64 - 1).any(axis=1)[row]
        row, items = row[unfilled], items[unfilled]
    return bins.reshape(-1, BINS)


def with_bands(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, first, second, bands) of each row.

    `text_key` is a hash of the text, n_shingles the size of its set, first and second a digest of the set, and bands a key for each band.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = shingle_sets(batch.column("text"), length)
            bins = sketch(sets)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for i in range(ROWS):
                keys = mix(keys * np.uint64(31) + bins[:, i::ROWS], i)
            offsets = np.cumsum([0] + [BANDS if len(s) else 0 for s in sets]).astype(np.int32)
            keys = keys[[len(s) > 0 for s in sets]].astype(np.int64) if len(sets) else keys.astype(np.int64)
            digests = [pa.array(np.array([mix(s, seed).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)) for seed in (901, 902)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()), *digests, pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                ["doc_id", "text_key", "n_shingles", "first", "second", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(measure, f"doc_id {kind}, text_key long, n_shingles long, first long, second long, bands array<long>")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """(doc_id, pivot) of the documents of `classes` (doc_id, bands) that share a band with another one.

    Documents that hang together by shared bands have the same pivot: the one that shares bands with the most.
    """
    rows = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialize(classes.sparkSession, rows.join(shared, "band").groupBy("doc_id", "hub").agg(F.sum("n").alias("n")), "band-members")
    groups = connected_components(members.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    central = members.groupBy("doc_id").agg(F.sum("n").alias("n")).join(groups, F.col("doc_id") == F.col("node"))
    pivots = central.groupBy("component").agg(F.max_by("doc_id", F.struct("n", -F.col("doc_id"))).alias("pivot"))
    return groups.join(pivots, "component").select(F.col("node").alias("doc_id"), "pivot")


def compare_with_pivots(groups: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(pivot, doc_id, size, difference, linked) of each member but the pivot, by full sets of shingles."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), length)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    chosen = docs.select("doc_id", "text").join(groups.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = materialize(docs.sparkSession, chosen.mapInArrow(collect, f"doc_id {kind}, items array<long>"), "shingle-sets")
    pivots = sets.join(groups.where("doc_id = pivot").select("doc_id"), "doc_id", "left_semi").select(F.col("doc_id").alias("pivot"), F.col("items").alias("theirs"))
    pairs = sets.join(groups.where("doc_id <> pivot"), "doc_id").join(pivots, "pivot")
    both = pairs.select("pivot", "doc_id", F.size("items").alias("size"), F.size("theirs").alias("other"), F.concat(F.array_except("items", "theirs"), F.array_except("theirs", "items")).alias("difference"))
    return both.withColumn("linked", _similar(F.col("size") + F.col("other"), F.size("difference"), percent)).drop("other")


def _similar(sizes, difference, percent: int):
    """Whether the intersection is at least `percent` of the union, from the sum of both sizes and the size of the symmetric difference."""
    return (100 - percent) * sizes >= (100 + percent) * difference


def rare_differences(compared: DataFrame, percent: int) -> DataFrame:
    """`compared` with `rare`: the rarest items of each difference, as many as two linked documents need to share one.

    A link leaves at most (100 - percent) / percent of a document's size outside of what both differences have in common.
    So one item more, in an order that is the same for all documents, holds the first common item. The order goes
    by counters that items share; it is right whatever they hold, and a fixed number of them is sent to the tasks.
    """
    counter = lambda item: F.pmod(item, F.lit(COUNTERS)).cast("int")
    counts = compared.select(F.explode("difference").alias("item")).groupBy(counter(F.col("item")).alias("counter")).count()
    table = np.zeros(COUNTERS, np.int64)
    for counted in counts.collect():
        table[counted["counter"]] = counted["count"]
    shared = compared.sparkSession.sparkContext.broadcast(table)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = []
            for size, difference in zip(batch.column("size").to_pylist(), batch.column("difference"), strict=True):
                items = difference.values.to_numpy()
                order = np.lexsort((items, shared.value[items % COUNTERS]))
                rare.append(items[order[: (100 - percent) * size // percent + 1]])
            yield batch.append_column("rare", pa.array(rare, pa.list_(pa.int64())))

    kind = compared.schema["doc_id"].dataType.simpleString()
    return compared.select("pivot", "doc_id", "size", "difference", "linked").mapInArrow(choose, f"pivot {kind}, doc_id {kind}, size int, difference array<long>, linked boolean, rare array<long>")


def link_outsiders(compared: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect each outsider with what it is linked to in its group, apart from the pivot.

    An outsider and its partner differ by less than the sum of their differences to the pivot, so these overlap.
    """
    spark = compared.sparkSession
    with_outsiders = compared.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("linked")).alias("outsiders")).where("n > 1 AND outsiders > 0")
    chosen = materialize(spark, rare_differences(compared.join(with_outsiders.select("pivot"), "pivot", "left_semi"), percent), "differences")
    items = chosen.select("pivot", "doc_id", "linked", F.explode("rare").alias("item"))
    meeting = items.groupBy("pivot", "item").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n"), F.bool_and("linked").alias("known")).where("n > 1 AND NOT known")
    ties = items.join(meeting.select("pivot", "item", "hub"), ["pivot", "item"]).select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    together = connected_components(ties).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    rows = materialize(spark, chosen.drop("pivot").join(together, "doc_id"), "families")
    held = F.size("difference")
    stats = rows.groupBy("family").agg(F.sum(held).alias("items"), F.sum(F.when(~F.col("linked"), held).otherwise(0)).alias("outside"))
    blocks = stats.select("family", F.ceil(F.col("items") / BLOCK).cast("int").alias("all_blocks"), F.ceil(F.col("outside") / BLOCK).cast("int").alias("out_blocks"))
    rows = rows.join(blocks, "family")
    block = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    columns = ["family", "doc_id", "size", "difference", "rare", "linked"]
    indexed = rows.select(*columns, block("all_blocks").alias("i"), F.explode(every("out_blocks")).alias("j"), F.lit(False).alias("asks"))
    asking = rows.where("NOT linked").select(*columns, F.explode(every("all_blocks")).alias("i"), block("out_blocks").alias("j"), F.lit(True).alias("asks"))

    def match(table: pa.Table) -> pa.Table:
        asks, linked = (np.asarray(table[name].to_pylist(), bool) for name in ("asks", "linked"))
        names, sizes = table["doc_id"].combine_chunks(), table["size"].to_numpy().astype(np.int64)
        (starts, items), (rare_starts, rare) = (_lists(table[name]) for name in ("difference", "rare"))
        counts = np.diff(starts)
        owner = np.repeat(np.arange(len(asks)), np.diff(rare_starts))
        inside = ~asks[owner]
        order = np.argsort(rare[inside], kind="stable")
        owner, (index, first) = owner[inside][order], np.unique(rare[inside][order], return_index=True)
        last = np.append(first[1:], len(owner))
        # documents known to be connected share a label, and one link to any of them is enough; those linked to the pivot are
        ids, doc = np.unique(names.to_numpy(zero_copy_only=False), return_inverse=True)
        labels = np.arange(len(ids))
        labels[doc[linked]] = -1
        edges, read, settled = [], 0, np.full(len(index), -2)
        for x in np.flatnonzero(asks & (len(index) > 0)):
            wanted = rare[rare_starts[x] : rare_starts[x + 1]]
            mine = np.minimum(np.searchsorted(index, wanted), len(index) - 1)
            mine = mine[index[mine] == wanted]
            mine = mine[settled[mine] != labels[doc[x]]]
            spans = last[mine] - first[mine]
            near = np.unique(owner[np.repeat(first[mine] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())])
            own, joined = np.sort(items[starts[x] : starts[x + 1]]), {labels[doc[x]]}
            for y in near[labels[doc[near]] != labels[doc[x]]]:
                if labels[doc[y]] in joined:
                    continue
                theirs = items[starts[y] : starts[y + 1]]
                common = (own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs).sum()
                if _similar(sizes[x] + sizes[y], counts[x] + counts[y] - 2 * common, percent):
                    joined.add(labels[doc[y]])
                    edges.append((ids[doc[x]], ids[doc[y]]))
            if len(joined) > 1:
                labels[np.isin(labels, list(joined))] = min(joined)
            read += spans.sum()
            if read > 4 * len(owner):
                # an item whose documents are all connected has nothing more to tell them
                low, high = (pick.reduceat(labels[doc[owner]], first) for pick in (np.minimum, np.maximum))
                read, settled = 0, np.where(low == high, low, -2)
        return pa.table({"a": pa.array([a for a, _ in edges], names.type), "b": pa.array([b for _, b in edges], names.type)})

    kind = compared.schema["doc_id"].dataType.simpleString()
    return indexed.unionByName(asking).groupBy("family", "i", "j").applyInArrow(match, f"a {kind}, b {kind}")


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each list starts (one more entry than lists), and the values of all lists on end."""
    lists = column.combine_chunks()
    return np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))]), np.asarray(lists.flatten())


def grouped(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id) of every row of `docs`; see `near_duplicates`."""
    spark = docs.sparkSession
    bands = materialize(spark, with_bands(docs, length), "bands")
    full = bands.where("n_shingles > 0 AND doc_id IS NOT NULL")
    digest = ["n_shingles", "first", "second"]
    # the documents of a class have equal bands
    classes = materialize(spark, full.groupBy(*digest).agg(F.min("doc_id").alias("class"), F.first("bands").alias("bands")), "classes")
    groups = materialize(spark, candidate_groups(classes.select(F.col("class").alias("doc_id"), "bands")), "groups")
    compared = materialize(spark, compare_with_pivots(groups, docs, length, percent), "compared")
    links = compared.where("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).unionByName(link_outsiders(compared, percent))
    components = connected_components(links)
    named = classes.join(components, F.col("class") == F.col("node"), "left").select(*digest, F.coalesce("component", "class").alias("component"))
    rows = bands.join(named, digest, "left").select("doc_id", "text_key", "n_shingles", "component")
    return rows.select("doc_id", "text_key", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of `docs`: documents connected by links of similar texts.

    A link means that two sets of shingles (`length` words each) share at least `percent` of their union. A text
    with fewer words is one shingle. A null text or one without words has none and is linked with nothing, and so is a row
    without an id. Rows that share an id are one document, with the text of any of them. A component is named by its smallest doc_id.
    """
    return grouped(docs, length, percent).drop("text_key")


def without_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` less those that belong to a smaller doc_id's group, with all their columns.

    Rows may share a doc_id. Only those go whose own text belongs to the other group.
    """
    extra = grouped(docs, length, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__text"))
    extra = materialize(docs.sparkSession, extra.distinct(), "extra-copies")
    same = (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__text"))
    return drop_known(docs, extra, F.xxhash64("doc_id"), F.xxhash64("__id"), same)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by similar sets of word pairs and mark the one of each group that stays."""
    found = near_duplicates(read_table(spark, root, "documents"), length=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
