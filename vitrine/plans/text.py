"""Text jobs: cleaning, tokenizing, the training vocabulary, encoded datasets, batches and text
statistics.

The vocabulary is built from the training split only; encoding maps every catalog text to vocabulary
ids. Both are plain DataFrame plans: regular expressions on the JVM, ``posexplode`` and hash
aggregation for counting, a distributed rank for ids, and a skew-aware join for encoding.
"""

from __future__ import annotations

import datetime as dt
import os
import unicodedata

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.text import ENCODE_STEPS, VOCAB_STEPS, clean_pipeline, remove_html, word_tokens
from vitrine.operators import batching
from vitrine.operators import catalog as cat
from vitrine.operators import splits as sp
from vitrine.operators import vocab as vc
from vitrine.operators.normalize import clean_texts
from vitrine.operators.normalize import normalize_columns as normalize
from vitrine.session import materialize, run_dir, store_dir
from vitrine.sources import tables


def split_catalog(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Every catalog key with its text, code, label and split: ``id, text, prdtypecode, label, split``."""
    return split_products(tables.listings(spark, root), tables.listing_labels(spark, root), seed)


def split_products(listings: DataFrame, labels: DataFrame, seed: int = 42) -> DataFrame:
    """``split_catalog`` of the given deliveries."""
    products = cat.products(listings, labels).select("id", "text", "prdtypecode")
    split = sp.ratio_split(products.select("id"), 0.8, 0.1, 0.1, seed=seed).select("id", "split")
    keyed = products.join(split, "id")
    return cat.attach_label(keyed, cat.label_mapping(labels))


def stored_split_catalog(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """``split_catalog`` written once to the run folder and read back, so the vocabulary and the
    encoding read the same stored texts instead of recomputing the catalog and its split."""
    return materialize(spark, split_catalog(spark, root, seed), "catalog_split")


def train_texts(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """``id, text`` of the training split's catalog keys.

    Only keys are shuffled to form the split. The texts join it where they are grouped by key, so they are shuffled once.
    """
    keys = split_catalog(spark, root, seed).where(F.col("split") == "train").select("id")
    texts = keys.join(cat.listing_text(tables.listings(spark, root)), "id", "left")
    return texts.select("id", F.coalesce("text", F.lit(" ")).alias("text"))  # a key without a listing has empty parts


def train_vocabulary(spark: SparkSession, root: str, seed: int = 42, steps=VOCAB_STEPS,
                     with_unk: bool = True, catalog: DataFrame | None = None) -> DataFrame:
    """The ranked vocabulary (``token, freq, token_id``) of the training split's catalog texts."""
    if catalog is None:
        train = train_texts(spark, root, seed)
    else:
        train = catalog.where(F.col("split") == "train").select("id", "text")
    return vc.build_vocabulary(train, steps, with_unk=with_unk)


def vocabulary_build(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Build the training vocabulary with an ``<unk>`` entry; write and return the table."""
    return materialize(spark, train_vocabulary(spark, root, seed), "vocabulary")


def clean_text(spark: SparkSession, root: str, steps=ENCODE_STEPS) -> DataFrame:
    """Each listing's catalog text after the encoding steps: lowercase, markup, punctuation, trim."""
    texts = cat.listing_text(tables.listings(spark, root))
    return texts.select("id", clean_pipeline(F.col("text"), steps).alias("clean"))


def fold_accents(text: str) -> str:
    """Letters without their accents; ligatures such as œ stay."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")


def clean_text_own_steps(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's catalog text without markup, accents, outer whitespace and capitals: built-in steps around a plain function."""
    texts = cat.listing_text(tables.listings(spark, root))
    return clean_texts(texts, ("remove_html", fold_accents, "remove_white_space", "to_lower")).withColumnRenamed("text", "clean")


def strip_html(spark: SparkSession, root: str) -> DataFrame:
    """The plain text of each listing's description (markup dropped, references decoded)."""
    kept = cat.kept_listings(tables.listings(spark, root))
    return kept.select(F.col("row_key").alias("id"), remove_html(F.col("description")).alias("plain"))


def word_tokenize(spark: SparkSession, root: str, steps=VOCAB_STEPS) -> DataFrame:
    """Each listing's catalog text, cleaned as for the vocabulary, split into word and punctuation tokens."""
    texts = cat.listing_text(tables.listings(spark, root))
    return texts.select("id", word_tokens(clean_pipeline(F.col("text"), steps)).alias("tokens"))


def vocab_cache(spark: SparkSession, root: str, seed: int = 42, steps=VOCAB_STEPS, store: str | None = None) -> DataFrame:
    """The training vocabulary from the store when the same column, steps, seed and inputs built it
    before; otherwise built and stored under its cache key."""
    store = store or store_dir(spark, "vocabulary")
    inputs = [tables.listings(spark, root), tables.listing_labels(spark, root)]
    rows, _ = vc.cached_vocabulary(
        spark, store, "text", steps, seed, inputs, lambda: train_vocabulary(spark, root, seed, steps)
    )
    return rows


def vocab_json_roundtrip(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Write the training vocabulary as one JSON object ``vocab.json`` and read it back."""
    vocab = materialize(spark, train_vocabulary(spark, root, seed), "vocabulary")
    path = os.path.join(run_dir(spark, "vocab_json"), "vocab.json")
    vc.write_vocab_json(vocab, path)
    return vc.read_vocab_json(spark, path)


def text_dataset(spark: SparkSession, root: str, seed: int = 42, vocab: DataFrame | None = None) -> DataFrame:
    """``id, split, token_ids, label, n_tokens`` for every catalog key.

    The vocabulary is the training split's (stored once, then read); texts are encoded with the
    encoding steps (punctuation removed), unknown tokens dropped.
    """
    catalog = stored_split_catalog(spark, root, seed)
    if vocab is None:
        vocab = materialize(spark, train_vocabulary(spark, root, seed, catalog=catalog), "vocabulary")
    rows = catalog.select("id", "split", "label", "text")
    return vc.encode(rows, vocab, ENCODE_STEPS)


def text_dataset_build(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Encode every catalog key into vocabulary ids; write the dataset partitioned by split."""
    ds = materialize(spark, text_dataset(spark, root, seed), "text_dataset", partition_by=["split"])
    return ds.select("id", "split", "token_ids", "label")


def oov_rate(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Per split: encoding tokens, those the training vocabulary knows, their share unknown, and keys
    with no known token."""
    ds = text_dataset(spark, root, seed)
    out = ds.groupBy("split").agg(
        F.sum("n_tokens").alias("tokens"),
        F.sum(F.size("token_ids")).alias("known"),
        F.count_if(F.size("token_ids") == 0).alias("empty_rows"),
    )
    return out.select(
        "split", F.col("tokens").cast("long"), F.col("known").cast("long"),
        F.when(F.col("tokens") > 0, (F.col("tokens") - F.col("known")) / F.col("tokens")).cast("double").alias("oov_share"),
        F.col("empty_rows").cast("long"),
    )


def vocabulary_growth(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Per weekly delivery: token occurrences, tokens never seen before, and occurrences that the training vocabulary lacks.

    Occurrences are counted per token and week first, so later steps see a token at most once a week.
    """
    listings = tables.listings(spark, root)
    week = cat.monday_of(cat.utc_date(F.col("delivered_at"))).alias("delivery_week")
    texts = cat.kept_listings(listings).select(week, cat.catalog_text(F.col("designation"), F.col("description")).alias("text"))
    counts = vc.tokenize(texts, ENCODE_STEPS).select("delivery_week", F.explode("tokens").alias("token")).groupBy(
        "token", "delivery_week").agg(F.count(F.lit(1)).alias("n"))
    known = train_vocabulary(spark, root, seed).select("token", F.lit(True).alias("known"))
    first = F.min("delivery_week").over(Window.partitionBy("token"))
    weekly = counts.withColumn("first", first).join(known, "token", "left").groupBy("delivery_week").agg(
        F.sum("n").alias("tokens"), F.count_if(F.col("first") == F.col("delivery_week")).alias("new_tokens"),
        F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("unknown"))
    out = listings.select(week).distinct().join(weekly, "delivery_week", "left").fillna(0)
    return out.withColumn("unknown_share", F.when(F.col("tokens") > 0, F.col("unknown") / F.col("tokens")))


def code_keywords(spark: SparkSession, root: str, most: int = 20) -> DataFrame:
    """The ``most`` words of each type code that set its listings apart from all others.

    A word's score is the share of the code's listings that have it minus the share among all other listings. Stop words,
    elisions and tokens without a letter don't count. Words are counted per code first, so later steps see a word at
    most once a code.
    """
    codes = cat.key_codes(tables.listing_labels(spark, root)).where("prdtypecode IS NOT NULL").withColumnRenamed("row_key", "id")
    coded = materialize(spark, word_tokenize(spark, root).join(codes, "id").select("prdtypecode", F.array_distinct("tokens").alias("tokens")), "coded_words")
    stop = tables.stop_words(spark, root).select(F.lower("word").alias("word")).distinct()
    words = coded.select("prdtypecode", F.explode("tokens").alias("word")).where(F.col("word").rlike(r"\p{L}") & ~F.col("word").rlike("['\u2019]$"))
    counts = words.groupBy("prdtypecode", "word").agg(F.count(F.lit(1)).alias("with_word")).join(stop, "word", "left_anti")
    sizes = coded.groupBy("prdtypecode").agg(F.count(F.lit(1)).alias("size"))
    sizes = cat.with_scalars(sizes, sizes.agg(F.sum("size").alias("all")))
    elsewhere = F.sum("with_word").over(Window.partitionBy("word")) - F.col("with_word")
    other = F.when(F.col("all") > F.col("size"), F.col("elsewhere") / (F.col("all") - F.col("size"))).otherwise(0.0)
    scores = counts.withColumn("elsewhere", elsewhere).join(sizes, "prdtypecode").withColumn(
        "score", F.round(F.col("with_word") / F.col("size") - other, 9)).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("prdtypecode").orderBy(F.desc("score"), "word"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= most).select("prdtypecode", "rank", "word", "with_word", "score")


def encode_deliveries(spark: SparkSession, root: str, vocab_path: str, since: dt.datetime) -> DataFrame:
    """``id, token_ids, unknown`` of listings first delivered at or after ``since``, by the vocabulary saved in a ``vocab.json``.

    A trained model needs the ids of its own vocabulary, so tokens that the file lacks are dropped and counted as unknown.
    """
    kept = cat.kept_listings(tables.listings(spark, root)).where(F.col("delivered_at") >= F.lit(since))
    texts = kept.select(F.col("row_key").alias("id"), cat.catalog_text(F.col("designation"), F.col("description")).alias("text"))
    vocab = materialize(spark, vc.read_vocab_json(spark, vocab_path), "saved_vocabulary")
    return vc.encode(texts, vocab.where(F.col("token") != vc.UNK), ENCODE_STEPS).select(
        "id", "token_ids", (F.col("n_tokens") - F.size("token_ids")).alias("unknown"))


def sequence_length_stats(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Per split: rows, rows with no id, longest and mean id count, and rows over 512 ids."""
    ds = text_dataset(spark, root, seed)
    n = F.size("token_ids")
    return ds.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(n == 0).cast("long").alias("empty"),
        F.max(n).cast("int").alias("max_len"),
        F.avg(n).cast("double").alias("mean_len"),
        F.count_if(n > 512).cast("long").alias("over_512"),
    )


def text_batch_export(spark: SparkSession, root: str, seed: int = 42, batch_size: int = 32) -> DataFrame:
    """Cut each split's encoded rows into batches (newest key first) padded to the batch's longest;
    write them partitioned by split."""
    ds = materialize(spark, text_dataset(spark, root, seed).drop("n_tokens"), "text_dataset", partition_by=["split"])
    batched = batching.pad_batches(batching.assign_batches(ds, batch_size))
    out = batched.select("id", "split", "batch_id", "pos", "length", "padded_ids", "label")
    return materialize(spark, out, "text_batches", partition_by=["split"]).select(
        "id", "split", "batch_id", "pos", "length", "padded_ids", "label")


def normalize_columns(spark: SparkSession, root: str, max_words: int = 100) -> DataFrame:
    """Title and description of each listing as lemmatized, stop-word-free ASCII word strings."""
    kept = cat.kept_listings(tables.listings(spark, root)).select(
        F.col("row_key").alias("id"), "designation", "description")
    out = normalize(kept, ["designation", "description"], tables.stop_words(spark, root),
                    tables.lemma_forms(spark, root), max_words=max_words)
    return out.select("id", "designation_norm", "description_norm")


def balanced_feature_sets(spark: SparkSession, root: str, n_train: int = 600, n_val: int = 50, seed: int = 42,
                          strict: bool = False) -> DataFrame:
    """Class-balanced train, val and test sets of normalized titles and type codes.

    Rows are listing keys with a code; per code the first ``n_train`` keys in seeded order train, the
    next ``n_val`` validate, and every key not in train also tests. Fails on a null target.
    """
    listings = tables.listings(spark, root)
    labels = tables.listing_labels(spark, root)
    kept = cat.kept_listings(listings).select(F.col("row_key").alias("id"), "designation")
    codes = cat.key_codes(labels).where(F.col("prdtypecode").isNotNull()).select(
        F.col("row_key").alias("id"), F.col("prdtypecode").alias("label"))
    rows = normalize(kept.join(codes, "id"), ["designation"], tables.stop_words(spark, root),
                     tables.lemma_forms(spark, root)).select("id", F.col("designation_norm").alias("target"), "label")
    rows = materialize(spark, rows, "normalized_titles")
    if bad := rows.where("target IS NULL").first():
        raise ValueError(f"a feature set holds a null target: {bad.id}")
    sets = sp.class_samples(rows, "label", n_train=n_train, n_val=n_val, seed=seed, strict=strict)
    return sets.select("id", "split", "target", "label", "short")


def approx_top_tokens(spark: SparkSession, root: str, k: int = 500, seed: int = 42) -> DataFrame:
    """The ``k`` most frequent training tokens and their counts, for a capped vocabulary.

    Counts come from a partially aggregated hash aggregation (each task sends one row per distinct
    token it saw), and the top ``k`` from a bounded per-task sort, so the error bound is met exactly.
    """
    train = split_catalog(spark, root, seed).where(F.col("split") == "train").select("id", "text")
    counts = vc.occurrences(vc.tokenize(train, VOCAB_STEPS)).groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    return counts.orderBy(F.col("freq").desc(), F.col("token")).limit(k).select("token", F.col("freq").cast("long"))


def _split_tokens(spark: SparkSession, root: str, seed: int) -> DataFrame:
    rows = split_catalog(spark, root, seed).select("id", "split", "text")
    return vc.tokenize(rows, VOCAB_STEPS).select("id", "split", "tokens")


def approx_distinct_tokens(spark: SparkSession, root: str, seed: int = 42, rsd: float = 0.01) -> DataFrame:
    """Per split, a HyperLogLog estimate of the distinct tokens in the split's texts."""
    occ = _split_tokens(spark, root, seed).select("split", F.explode("tokens").alias("token"))
    return occ.groupBy("split").agg(F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens"))


def approx_text_length_quantiles(spark: SparkSession, root: str, seed: int = 42, accuracy: int = 10_000) -> DataFrame:
    """Per split, the exact key count and approximate 50th, 90th and 99th percentiles of token counts."""
    lengths = _split_tokens(spark, root, seed).select("split", F.size("tokens").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    out = lengths.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("split", F.col("rows").cast("long"), F.col("q")[0].cast("long").alias("q50"),
                      F.col("q")[1].cast("long").alias("q90"), F.col("q")[2].cast("long").alias("q99"))
