"""Properties of the catalog, split, vocabulary, photo, approximate and model jobs."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from vitrine.operators import catalog as cat
from vitrine.operators import splits as sp
from vitrine.plans import catalog, runs, text
from vitrine.session import run_dir
from vitrine.sources import tables


def test_loading_twice_equals_loading_once(spark, odd):
    target = run_dir(spark, "catalog")
    listings, labels = tables.listings(spark, odd), tables.listing_labels(spark, odd)
    first = catalog.load_catalog(spark, listings, labels, target)
    again = catalog.load_catalog(spark, listings, labels, target)
    assert first["appended"] > 0 and again["appended"] == 0 and again["new_codes"] == 0
    assert sorted(catalog.read_catalog(spark, target).collect()) == sorted(catalog.catalog_ingest(spark, odd).collect())


def test_split_ignores_partitioning_and_repeats(spark, odd):
    keys = cat.catalog_keys(tables.listings(spark, odd), tables.listing_labels(spark, odd))
    a = sorted(sp.ratio_split(keys).collect())
    b = sorted(sp.ratio_split(keys.union(keys).repartition(7)).collect())
    assert a == b
    n = len(a)
    sizes = {s: sum(1 for r in a if r.split == s) for s in ("train", "val", "test")}
    assert sizes["train"] == math.floor(0.8 * n) and sizes["val"] == math.floor(0.5 * (n - sizes["train"]))
    assert sorted(r.position for r in a) == list(range(n))


def test_balanced_sets_have_exact_class_counts(spark, small):
    rows = text.balanced_feature_sets(spark, small, n_train=10, n_val=5).collect()
    for label in {r.label for r in rows}:
        mine = [r for r in rows if r.label == label]
        train = [r for r in mine if r.split == "train"]
        val = [r for r in mine if r.split == "val"]
        total = len(train) + len([r for r in mine if r.split == "test"])
        assert len(train) == min(10, total) and len(val) == min(5, max(total - 10, 0))
        assert all(r.short == (total < 15) for r in mine)
        assert {r.id for r in val} <= {r.id for r in mine if r.split == "test"}
    with pytest.raises(Exception):
        text.balanced_feature_sets(spark, small, n_train=10_000, n_val=5, strict=True).collect()


def test_vocab_cache_hits_on_the_same_inputs(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    first = sorted(text.vocab_cache(spark, odd, store=store).collect())
    again = sorted(text.vocab_cache(spark, odd, store=store).collect())
    assert first == again and first[0].cache_key == "text/_rht_rws_tlo"
    assert len(os.listdir(os.path.join(store, "text", "_rht_rws_tlo"))) == 1


def test_vocab_json_round_trip(spark, odd):
    vocab = {r.token: r.token_id for r in text.vocabulary_build(spark, odd).collect()}
    back = {r.token: r.token_id for r in text.vocab_json_roundtrip(spark, odd).collect()}
    assert back == vocab


def test_approximate_text_statistics_meet_their_bounds(spark, small):
    catalog_rows = text.split_catalog(spark, small)
    from vitrine.operators import vocab as vc
    from vitrine.functions.text import VOCAB_STEPS
    toks = vc.tokenize(catalog_rows, VOCAB_STEPS).select("id", "split", "tokens").toPandas()
    exact_distinct = {s: len({t for ts in g.tokens for t in ts}) for s, g in toks.groupby("split")}
    for r in text.approx_distinct_tokens(spark, small).collect():
        assert abs(r.distinct_tokens - exact_distinct[r.split]) <= 0.05 * exact_distinct[r.split]
    for r in text.approx_text_length_quantiles(spark, small).collect():
        lengths = toks[toks.split == r.split].tokens.map(len)
        n = len(lengths)
        assert r.rows == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert (lengths < v).sum() <= (q + 0.01) * n and (lengths <= v).sum() >= (q - 0.01) * n
    train = toks[toks.split == "train"]
    counts = pd.Series([t for ts in train.tokens for t in ts]).value_counts()
    total = counts.sum()
    f = counts.iloc[499] if len(counts) >= 500 else 0
    top = {r.token: r.freq for r in text.approx_top_tokens(spark, small).collect()}
    assert len(top) <= 500
    assert all(counts[t] >= f - 0.001 * total and abs(top[t] - counts[t]) <= 0.001 * total for t in top)
    assert all(t in top for t, c in counts.items() if c > f + 0.001 * total)


def test_softmax_is_finite_and_normalized(spark, odd):
    for r in runs.softmax_argmax(spark, odd).collect():
        assert abs(sum(r.probs) - 1) < 1e-9 and all(math.isfinite(p) for p in r.probs)
        assert r.confidence == max(r.probs) and r.probs[r.prediction] == max(r.probs)


def test_encoding_options_and_disjoint_sets(spark):
    from vitrine.operators import vocab as vc

    # made-up texts for the test
    texts = spark.createDataFrame([(1, "a b c"), (2, "c b d"), (3, "x")], "id long, text string")
    vocab = vc.build_vocabulary(texts.where("id < 3"), [])
    ids = {r.token: r.token_id for r in vocab.collect()}
    assert ids == {"c": 0, "b": 1, "d": 2, "a": 3, "<unk>": 4}
    drop = {r.id: list(r.token_ids) for r in vc.encode(texts, vocab, []).collect()}
    unk = {r.id: list(r.token_ids) for r in vc.encode(texts, vocab, [], oov="unk").collect()}
    assert drop[3] == [] and unk[3] == [4] and drop[1] == [3, 1, 0]
    rows = spark.createDataFrame([(i, "t", str(i % 2)) for i in range(40)], "id long, target string, label string")
    sets = sp.class_samples(rows, "label", n_train=5, n_val=3, disjoint=True).collect()
    val = {r.id for r in sets if r.split == "val"}
    test_ids = {r.id for r in sets if r.split == "test"}
    assert val and not (val & test_ids)


def test_token_counts_aggregate_by_hash_and_find_the_first_place(spark):
    from vitrine.operators import vocab as vc

    # made-up tokens for the test, with the largest and smallest keys
    rows = spark.createDataFrame([(2**63 - 1, ["x", "y", "x"]), (-2**63, ["y", "z"]), (5, ["z", "z", "y"])], "id long, tokens array<string>")
    counts = vc.token_counts(rows)
    assert sorted(map(tuple, counts.collect())) == [("x", 2, 2**63 - 1, 0), ("y", 3, 2**63 - 1, 1), ("z", 3, 5, 0)]
    assert "SortAggregate" not in counts._jdf.queryExecution().executedPlan().toString()


def test_rare_tokens_looked_up_by_shuffle_get_the_same_ids(spark):
    from vitrine.operators import vocab as vc

    # made-up texts for the test: a frequent token, rare ones, unknown ones, an empty and a null text
    texts = spark.createDataFrame([(i, "a " * 5 + f"b{i % 7} new{i}", i % 3 or None) for i in range(40)]
                                  + [(98, "", 1), (99, None, None)], "id long, text string, label int")
    vocab = vc.build_vocabulary(texts.where("id < 20").select("id", "text"), [])
    for oov in ("drop", "unk"):
        whole, split = (sorted(map(tuple, vc.encode(texts, vocab, [], oov=oov, frequent=n).collect()), key=lambda r: r[0])
                        for n in (1_000_000, 3))
        assert whole == split and len(whole) == 42
        assert whole[-1] == (99, None, [], 0) and whole[-2] == (98, 1, [], 0)
        assert whole[30][3] == 7 and len(whole[30][2]) == (6 if oov == "drop" else 7)


def test_metric_log_rerun_logs_nothing_twice(spark, odd, tmp_path):
    log = str(tmp_path / "run_metrics")
    first = sorted(runs.run_metrics_log(spark, odd, log_dir=log).collect())
    again = sorted(runs.run_metrics_log(spark, odd, log_dir=log).collect())
    assert first == again and len({(r.run_id, r.key) for r in first}) == len(first)


def test_lookup_returns_catalog_text_and_label_of_requested_listings(spark, odd):
    listed = tables.listings(spark, odd).select("row_key").distinct()
    # requested keys: every listed key divisible by 5, plus a key that no listing has
    wanted = listed.where("row_key % 5 = 0").selectExpr("row_key AS id").union(spark.range(-3, -2))
    got = sorted(tuple(r) for r in catalog.listing_lookup(spark, odd, wanted).collect())
    full = catalog.catalog_ingest(spark, odd).join(listed.withColumnRenamed("row_key", "id"), "id", "left_semi")
    want = sorted(tuple(r) for r in full.where("id % 5 = 0").select("id", "text", "label").collect())
    assert got == want
