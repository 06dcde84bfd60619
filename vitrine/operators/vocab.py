"""Token counts, the ranked vocabulary, encoding to ids, and vocabulary storage.

Ranking follows the order a reader of the texts would see: most frequent first, equal counts by first
appearance when texts are read by key descending and tokens left to right. Counting is one aggregation
per token with map-side partial aggregation, so a very frequent token costs one partial row per task,
not one row per occurrence in a single task.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.text import TextStep, clean_pipeline, step_name, word_tokens
from vitrine.operators.ranking import bucketize, dense_positions, quantile_bucketizer
from vitrine.session import materialize
from vitrine.sources.files import child_dirs, committed, delete_own, rename

UNK = "<unk>"

# Tokens seen at most this often (the long tail, where most distinct tokens are) are ranked in buckets
# of their first text's key range as well as their count, so the tail is spread over many tasks while
# the table of bucket offsets stays small.
RARE_FREQ = 8

# More than the positions that an array of tokens can have.
POSITIONS = 2**31


def tokenize(texts: DataFrame, steps: Sequence[str | TextStep], text_col: str = "text") -> DataFrame:
    """Add ``tokens``: the cleaned text split into words and punctuation (``[]`` for empty text)."""
    return texts.withColumn("tokens", word_tokens(clean_pipeline(F.col(text_col), steps)))


def occurrences(tokens: DataFrame) -> DataFrame:
    """One row per token occurrence: ``id, pos, token``."""
    return tokens.select("id", F.posexplode("tokens").alias("pos", "token"))


def token_counts(tokens: DataFrame) -> DataFrame:
    """``token, freq, first_id, first_pos`` over rows ``id, tokens``.

    ``first_id``/``first_pos`` locate the first appearance when texts are read by id descending and
    tokens left to right: the largest ``(id, -pos)``. One aggregation per token, partially applied in
    each task, so only one row per distinct token and task is shuffled.
    """
    span = F.lit(POSITIONS).cast("decimal(10,0)")
    # one number that orders like (id, -pos): unlike a struct, it lets Spark aggregate by hashing instead of sorting
    place = F.col("id").cast("decimal(20,0)") * span + (F.lit(POSITIONS - 1) - F.col("pos")).cast("decimal(10,0)")
    agg = occurrences(tokens).groupBy("token").agg(F.count(F.lit(1)).alias("freq"), F.max(place).alias("first"))
    back = F.pmod("first", span)
    return agg.select("token", "freq", ((F.col("first") - back) / span).cast("bigint").alias("first_id"),
                      (F.lit(POSITIONS - 1) - back).cast("int").alias("first_pos"))


def rank_vocabulary(counts: DataFrame, id_splits: list[float], with_unk: bool = True) -> DataFrame:
    """``token, freq, token_id``: ids from 0 by freq descending, then first appearance; ``<unk>`` last.

    Buckets are the count, and for rare tokens also the range of their first text's key, so the
    tokens seen once do not all land in one task.
    """
    staged = bucketize(counts, "first_id", id_splits, "__idb")
    rare_range = F.when(F.col("freq") <= RARE_FREQ, -F.col("__idb")).otherwise(F.lit(0))
    ranked = dense_positions(
        staged,
        order=[F.col("freq").desc(), F.col("first_id").desc(), F.col("first_pos").asc()],
        buckets=[-F.col("freq"), rare_range],
        name="token_id",
    ).select("token", F.col("freq").cast("long").alias("freq"), "token_id")
    if not with_unk:
        return ranked
    unk = ranked.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("token") == F.lit(UNK)).alias("has")
    ).where(F.col("has") == 0).select(
        F.lit(UNK).alias("token"), F.lit(0).cast("long").alias("freq"), F.col("n").cast("long").alias("token_id")
    )
    return ranked.unionByName(unk)


def build_vocabulary(train_texts: DataFrame, steps: Sequence[str | TextStep], id_buckets: int | None = None,
                     with_unk: bool = True) -> DataFrame:
    """The ranked vocabulary of ``train_texts`` (``id, text``) cleaned by ``steps``.

    The token counts (one row per distinct token) are stored once, so the texts are tokenized a single
    time; the key ranges that spread rare tokens come from quantiles of those counts.
    """
    counts = materialize(train_texts.sparkSession, token_counts(tokenize(train_texts, steps)), "token_counts")
    splits = quantile_bucketizer(counts.select("first_id"), "first_id", id_buckets)
    return rank_vocabulary(counts, splits, with_unk=with_unk)


def lookup_ids(occ: DataFrame, vocab: DataFrame, frequent: int = 1_000_000) -> DataFrame:
    """Add ``token_id`` to token occurrences (``token`` and any other columns); null for unknown tokens.

    Ids number tokens from the most frequent on, so the first ``frequent`` entries, which are broadcast, hold every token
    that could overload a task. Only occurrences of the others are shuffled by token, if the vocabulary has others.
    """
    v = vocab.select("token", F.col("token_id").cast("long").alias("token_id"))
    found = occ.join(F.broadcast(v.where(F.col("token_id") < frequent)), "token", "left")
    rare = v.where(F.col("token_id") >= frequent)
    if rare.isEmpty():
        return found
    others = found.where(F.col("token_id").isNull()).drop("token_id").join(rare, "token", "left")
    return found.where(F.col("token_id").isNotNull()).unionByName(others)


def encode_in_tasks(texts: DataFrame, frequent: pa.Array, unknown: int | None = None) -> DataFrame:
    """Replace ``tokens`` with ``token_ids`` without moving a row: an id is a token's place in ``frequent``, which every task gets.

    Tokens that aren't there become ``unknown``, or are dropped. Also adds ``n_tokens``, and ``missed``: how many aren't there.
    """
    schema = T.StructType([*(f for f in texts.schema.fields if f.name != "tokens"), T.StructField("token_ids", T.ArrayType(T.LongType())),
                           T.StructField("n_tokens", T.LongType()), T.StructField("missed", T.LongType())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            tokens = lists.flatten().dictionary_encode()
            ids = pc.index_in(tokens.dictionary, value_set=frequent.cast(tokens.dictionary.type)).take(tokens.indices).cast(pa.int64())
            row = np.repeat(np.arange(len(batch)), sizes)[ids.is_valid().to_numpy(zero_copy_only=False)]
            known = np.bincount(row, minlength=len(batch))
            ids = ids.drop_null() if unknown is None else ids.fill_null(unknown)
            ends = np.cumsum(known if unknown is None else sizes)
            coded = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), ids)
            columns = [batch.column(f.name) for f in schema.fields[:-3]]
            yield pa.RecordBatch.from_arrays([*columns, coded, pa.array(sizes), pa.array(sizes - known)], schema.names)

    return texts.mapInArrow(look_up, schema)


def encode(texts: DataFrame, vocab: DataFrame, steps: Sequence[str | TextStep], text_col: str = "text",
           oov: str = "drop", frequent: int = 1_000_000) -> DataFrame:
    """Replace ``text_col`` with ``token_ids``: vocabulary ids of the cleaned tokens in text order.

    Unknown tokens are dropped (``oov="drop"``, so a text with none known keeps an empty array) or
    become the id of ``<unk>`` (``oov="unk"``). Also adds ``n_tokens`` (tokens before the lookup).

    Tasks look up the ``frequent`` most frequent tokens by themselves. Only if the vocabulary has more, the texts (one row per
    ``id``) with other tokens are taken apart, and these tokens meet the rest of the vocabulary.
    """
    if oov not in ("drop", "unk"):
        raise ValueError("oov must be 'drop' or 'unk'")
    kept = [c for c in texts.columns if c != text_col]
    ids = vocab.select("token", F.col("token_id").cast("long").alias("token_id"))
    first = ids.where(F.col("token_id") < frequent).toArrow().sort_by("token_id")
    # ids without an entry keep their place, so that a token's place stays its id
    places = np.full(int(first["token_id"][-1].as_py()) + 1 if len(first) else 0, -1, np.int64)
    places[first["token_id"].to_numpy()] = np.arange(len(first))
    known = first["token"].combine_chunks().take(pa.array(places, mask=places < 0))
    unknown = None
    if oov == "unk" and (entry := ids.where(F.col("token") == UNK).first()):
        unknown = entry.token_id
    rows = tokenize(texts, steps, text_col).select(*kept, "tokens")
    if ids.where(F.col("token_id") >= frequent).isEmpty():
        return encode_in_tasks(rows, known, unknown).drop("missed")
    looked = encode_in_tasks(rows.withColumn("all_tokens", F.col("tokens")), known)
    looked = materialize(texts.sparkSession, looked.withColumn("all_tokens", F.when(F.col("missed") > 0, F.col("all_tokens"))), "looked_up_texts")
    occ = looked.where("missed > 0").select(*kept, F.posexplode("all_tokens").alias("pos", "token"))
    found = lookup_ids(occ, vocab, frequent).withColumn("token_id", F.coalesce("token_id", F.lit(unknown).cast("long")))
    hits = F.array_sort(F.collect_list(F.when(F.col("token_id").isNotNull(), F.struct("pos", "token_id"))))
    rest = found.groupBy(*kept).agg(F.transform(hits, lambda s: s["token_id"]).alias("token_ids"), F.count("pos").alias("n_tokens"))
    return looked.where("missed = 0").select(*kept, "token_ids", "n_tokens").unionByName(rest)


def step_short_name(step: str | TextStep) -> str:
    """An underscore and the initials of the step's words; the second of exactly two words gives two letters."""
    words = [w for w in step_name(step).split("_") if w]
    sizes = [1, 2] if len(words) == 2 else [1] * len(words)
    return "_" + "".join(w[:n] for w, n in zip(words, sizes, strict=True))


def cache_key(text_column: str, steps: Sequence[str | TextStep]) -> str:
    """``<text column>/<short names>``, or just the column when there are no steps."""
    if not steps:
        return text_column
    return f"{text_column}/" + "".join(step_short_name(s) for s in steps)


def data_version(frames: Sequence[DataFrame]) -> str:
    """A version of the inputs from their files' paths, sizes and modification times.

    Tasks take these from the files that they read, without any column, and send on a sum over the distinct files.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    sums = [df.select(file).distinct().agg(F.count("file"), F.sum(F.col("file").cast("decimal(38,0)"))).first() for df in frames]
    return " ".join(f"{count}:{total}" for count, total in sums)


def fingerprint(steps: Sequence[str | TextStep], seed: int, frames: Sequence[DataFrame]) -> str:
    """Identity of a stored vocabulary: full step names, split seed and the inputs' version."""
    parts = ["|".join(step_name(s) for s in steps), str(seed), data_version(frames)]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def cached_vocabulary(spark: SparkSession, store: str, text_column: str, steps: Sequence[str | TextStep],
                      seed: int, inputs: Sequence[DataFrame], build) -> tuple[DataFrame, bool]:
    """Reuse the vocabulary stored for this key and fingerprint, or build and store it.

    Each build writes a new attempt folder; Spark's ``_SUCCESS`` marker makes an attempt complete, and
    the first complete attempt is the one read, so a build stopped halfway is never used. Returns the
    rows (with ``cache_key``) and whether they came from the store.
    """
    key = cache_key(text_column, steps)
    home = os.path.join(store, key, fingerprint(steps, seed, inputs))
    done = [d for d in child_dirs(spark, home) if committed(spark, os.path.join(home, d))]
    hit = bool(done)
    if not hit:
        attempt = f"{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
        build().withColumn("cache_key", F.lit(key)).write.parquet(os.path.join(home, attempt))
        done = [attempt]
    return spark.read.parquet(os.path.join(home, done[0])).select("cache_key", "token", "freq", "token_id"), hit


def write_vocab_json(vocab: DataFrame, path: str) -> None:
    """Write the file ``path``: one indented JSON object, token -> id in id order, with non-ASCII characters as they are.

    Any JSON reader opens it, so it is a single file, written by one task; a vocabulary has one short line a token.
    """
    spark = vocab.sparkSession
    entry = F.regexp_extract(F.to_json(F.create_map(F.col("token"), F.col("token_id"))), r"(?s)^\{(.*)\}$", 1)
    last = vocab.agg(F.max("token_id")).first()[0]
    comma = F.when(F.col("token_id") < last, ",").otherwise("")
    rows = vocab.select("token_id", F.concat(F.lit("    "), entry, comma).alias("value"))
    ends = spark.createDataFrame([(-1, "{"), (2**62, "}")], "token_id long, value string")
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    rows.unionByName(ends).repartition(1).sortWithinPartitions("token_id").select("value").write.text(staging)
    part = spark.read.text(staging).inputFiles()[0]
    rename(spark, part, path)
    delete_own(spark, staging)


def read_vocab_json(spark: SparkSession, path: str) -> DataFrame:
    """Read ``token, token_id`` rows from a file with one JSON object, on one line or many; anything else fails."""
    whole = spark.read.text(path, wholetext=True)
    if whole.isEmpty():
        raise ValueError(f"{path} is empty")
    entries = F.from_json("value", "map<string,bigint>", {"mode": "FAILFAST"})
    checked = F.coalesce(entries, F.raise_error(F.lit("the vocabulary file holds no JSON object")))
    return whole.select(F.explode(checked).alias("token", "token_id"))
