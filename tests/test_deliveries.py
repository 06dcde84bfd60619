"""What later deliveries do: skipped keys, new tokens, encoding by a saved vocabulary, codes for new listings."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vitrine.operators import vocab as vc
from vitrine.operators.normalize import clean_texts
from vitrine.plans import catalog, text
from vitrine.session import run_dir
from vitrine.sources import tables

APRIL = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def test_each_load_stores_the_keys_it_skipped(spark):
    # made-up deliveries for the test
    rows = [(key, "title", None, 1, 1, dt.datetime(2026, 1, day)) for key, day in ((1, 5), (1, 12), (1, 12), (2, 5), (3, 19), (3, 26))]
    listings = spark.createDataFrame(rows, tables.LISTINGS)
    labels = spark.createDataFrame([(2, 40, dt.datetime(2026, 1, 5))], tables.LISTING_LABELS)
    target = run_dir(spark, "catalog")
    first = catalog.load_catalog(spark, listings.where("row_key < 3"), labels, target)
    second = catalog.load_catalog(spark, listings, labels, target)
    stored = [sorted(map(tuple, spark.read.parquet(load["skipped_keys"]).collect())) for load in (first, second)]
    assert stored == [[(1, 2)], [(1, 3), (2, 1), (3, 1)]]
    assert (first["skipped_rows"], second["skipped_rows"], second["appended"]) == (2, 5, 1)


def test_plain_functions_work_between_built_in_steps(spark):
    # made-up texts for the test
    texts = spark.createDataFrame([(0, "<p> Été à l'&oelig;uvre</p> "), (1, ""), (2, None)], "id int, text string")
    got = dict(map(tuple, clean_texts(texts, ("remove_html", text.fold_accents, "remove_white_space", "to_lower")).collect()))
    assert got == {0: "ete a l'œuvre", 1: "", 2: None}
    with pytest.raises(Exception, match="ZeroDivisionError"):
        clean_texts(texts, [lambda t: str(1 / len(t))]).collect()


def test_texts_cleaned_by_own_steps_are_the_catalogs(spark, odd):
    got = dict(map(tuple, text.clean_text_own_steps(spark, odd).collect()))
    built_in = text.clean_text(spark, odd, ("remove_html",)).collect()
    assert got == {r.id: text.fold_accents(r.clean).strip().lower() for r in built_in}


def test_vocabulary_growth_adds_up(spark, odd):
    weeks = text.vocabulary_growth(spark, odd).collect()
    totals = text.oov_rate(spark, odd).agg(F.sum("tokens"), F.sum(F.col("tokens") - F.col("known"))).first()
    tokens = text.clean_text(spark, odd).select(F.explode(text.word_tokens(F.col("clean")))).distinct().count()
    assert (sum(w.tokens for w in weeks), sum(w.unknown for w in weeks)) == tuple(totals)
    assert sum(w.new_tokens for w in weeks) == tokens
    assert len({w.delivery_week for w in weeks}) == len(weeks) and all(w.delivery_week.weekday() == 0 for w in weeks)


def test_any_layout_of_a_saved_vocabulary_encodes_alike(spark, odd, tmp_path):
    words = text.clean_text(spark, odd).select("id", text.word_tokens(F.col("clean")).alias("tokens"))
    tokens = {r.id: r.tokens for r in words.collect()}
    # a made-up vocabulary for the test: every other token of the texts
    vocab = {t: i for i, t in enumerate(sorted({t for ts in tokens.values() for t in ts})[::2])} | {"<unk>": 10**6}
    results = []
    for name, layout in {"lines": {"indent": 4, "ensure_ascii": False}, "escaped": {}}.items():
        path = tmp_path / f"{name}.json"
        path.write_text(json.dumps(vocab, **layout), encoding="utf-8")
        results.append({r.id: (r.token_ids, r.unknown) for r in text.encode_deliveries(spark, odd, str(path), APRIL).collect()})
    assert results[0] and results[0] == results[1]
    for key, (ids, unknown) in results[0].items():
        assert ids == [vocab[t] for t in tokens[key] if t in vocab] and unknown == len(tokens[key]) - len(ids)


def test_a_missing_or_broken_vocabulary_file_fails(spark, tmp_path):
    for name, content in {"none": None, "empty": "", "cut": '{"a": 0, "b"', "list": "[1, 2]"}.items():
        path = tmp_path / name
        if content is not None:
            path.write_text(content)
        with pytest.raises(Exception):
            vc.read_vocab_json(spark, str(path)).collect()
