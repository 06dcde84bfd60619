"""The split, the vocabulary and the encoded dataset against a plain Python version over the same
tables (the copy with nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import hashlib
import html
import math
import os

import pandas as pd
import pytest
import regex

from vitrine.operators import vocab
from vitrine.plans import text

WS = r"\t-\r\x1c-\x1f\x85\p{Z}"
MARKUP = regex.compile(r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[/!?]?[a-z][^>]*>")
EDGES = regex.compile(rf"\A[{WS}]+|[{WS}]+\Z")
PUNCT = regex.compile(rf"[^\p{{L}}\p{{N}}_{WS}]")
TOKEN = regex.compile(rf"(?i)(?:qu|[cdjlmnst])['’]|[\p{{L}}\p{{N}}_]+|[^\p{{L}}\p{{N}}_{WS}]")


def remove_html(t):
    return html.unescape(MARKUP.sub("", t))


def vocab_tokens(t):
    return TOKEN.findall(EDGES.sub("", remove_html(t)).lower())


def encode_tokens(t):
    return TOKEN.findall(EDGES.sub("", PUNCT.sub("", remove_html(t.lower()))))


def blank(v):
    return "" if v is None or (isinstance(v, float) and math.isnan(v)) or v == "NA" else v


def python_catalog(root):
    lst = pd.read_parquet(os.path.join(root, "listings.parquet"))
    lab = pd.read_parquet(os.path.join(root, "listing_labels.parquet"))
    lst = lst.assign(has_desc=lst.description.notna()).sort_values(
        ["row_key", "delivered_at", "designation", "has_desc", "description", "productid", "imageid"],
        na_position="first")
    kept = lst.groupby("row_key").head(1).set_index("row_key")
    keys = sorted(set(lst.row_key) | set(lab.row_key))
    texts = {k: (blank(kept.designation[k]) + " " + blank(kept.description[k])) if k in kept.index else " "
             for k in keys}
    order = sorted(keys, key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
    n = len(order)
    a = math.floor(0.8 * n)
    b = math.floor(0.5 * (n - a))
    split = {k: ("train" if i < a else "val" if i < a + b else "test") for i, k in enumerate(order)}
    return texts, split


def python_vocabulary(texts, split):
    freq, first = {}, {}
    for k in sorted((k for k in texts if split[k] == "train"), reverse=True):
        for pos, tok in enumerate(vocab_tokens(texts[k])):
            freq[tok] = freq.get(tok, 0) + 1
            first.setdefault(tok, (-k, pos))
    ranked = sorted(freq, key=lambda t: (-freq[t], first[t]))
    vocab = {t: (freq[t], i) for i, t in enumerate(ranked)}
    if "<unk>" not in vocab:
        vocab["<unk>"] = (0, len(ranked))
    return vocab


@pytest.fixture(scope="module")
def expected(odd):
    texts, split = python_catalog(odd)
    return texts, split, python_vocabulary(texts, split)


def _plain(texts):
    return all("İ" not in t and "Σ" not in t for t in texts.values())


def test_vocabulary_matches_python(spark, odd, expected):
    texts, split, vocab = expected
    assert _plain(texts)
    got = {r.token: (r.freq, r.token_id) for r in text.vocabulary_build(spark, odd).collect()}
    assert got == vocab


def test_text_dataset_matches_python(spark, odd, expected):
    texts, split, vocab = expected
    got = {r.id: (r.split, list(r.token_ids)) for r in text.text_dataset_build(spark, odd).collect()}
    want = {k: (split[k], [vocab[t][1] for t in encode_tokens(texts[k]) if t in vocab]) for k in texts}
    assert got == want


def test_word_tokenize_matches_python(spark, odd, expected):
    texts, _, _ = expected
    got = {r.id: list(r.tokens) for r in text.word_tokenize(spark, odd).collect()}
    listed = set(pd.read_parquet(os.path.join(odd, "listings.parquet")).row_key)
    assert got == {k: vocab_tokens(texts[k]) for k in texts if k in listed}


def test_clean_text_matches_python(spark, odd, expected):
    texts, _, _ = expected
    got = {r.id: r.clean for r in text.clean_text(spark, odd).collect()}
    listed = set(pd.read_parquet(os.path.join(odd, "listings.parquet")).row_key)
    want = {k: EDGES.sub("", PUNCT.sub("", remove_html(texts[k].lower()))) for k in texts if k in listed}
    assert got == want


def test_batches_are_exact_and_padded(spark, odd, expected):
    _, split, _ = expected
    rows = text.text_batch_export(spark, odd).collect()
    for s in ("train", "val", "test"):
        ids = sorted((k for k in split if split[k] == s), reverse=True)
        mine = sorted((r for r in rows if r.split == s), key=lambda r: -r.id)
        assert [r.id for r in mine] == ids
        assert [(r.batch_id, r.pos) for r in mine] == [(i // 32, i % 32) for i in range(len(ids))]
        for b in {r.batch_id for r in mine}:
            batch = [r for r in mine if r.batch_id == b]
            longest = max(r.length for r in batch)
            assert all(len(r.padded_ids) == longest and all(x == 0 for x in r.padded_ids[r.length:]) for r in batch)


def test_stored_vocabulary_is_built_anew_for_other_steps_seeds_and_data(spark, tmp_path):
    table, store, built = str(tmp_path / "texts"), str(tmp_path / "store"), []
    spark.createDataFrame([("one",)], "text string").write.parquet(table)

    def rows(steps=("to_lower",), seed=1):
        def build():
            built.append(1)
            return spark.createDataFrame([("one", len(built), 0)], "token string, freq long, token_id long")

        found, hit = vocab.cached_vocabulary(spark, store, "text", steps, seed, [spark.read.parquet(table)], build)
        return found.first().freq, hit

    assert rows() == (1, False) and rows() == (1, True)
    assert rows(steps=("to_lower", "remove_html")) == (2, False) and rows(seed=2) == (3, False)
    spark.createDataFrame([("two",)], "text string").write.mode("append").parquet(table)
    assert rows() == (4, False) and rows() == (4, True)


def test_training_texts_are_shuffled_once(spark, odd):
    train = text.train_texts(spark, odd)
    whole = text.split_catalog(spark, odd).where("split = 'train'").select("id", "text")
    assert train.exceptAll(whole).isEmpty() and whole.exceptAll(train).isEmpty()
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "-1")
        plan = text.train_texts(spark, odd)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set(setting, usual)
    shuffled = [part for part in plan.split("\n\n") if "Exchange\n" in part]
    assert shuffled and not any("text#" in part for part in shuffled)
