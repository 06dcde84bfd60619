"""Strict checks fail on their own, stored files are plain, and empty input gives empty results."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from vitrine.operators import vocab
from vitrine.operators.ranking import ranked_desc
from vitrine.session import run_dir
from vitrine.sources import csv


def test_vocabulary_file_is_plain_json(spark, tmp_path):
    rows = [("<unk>", 0), ("été", 1), ('a"b', 2), ("c\nd", 3)]
    path = f"{run_dir(spark, 'vocab-test')}/vocab.json"
    vocab.write_vocab_json(spark.createDataFrame(rows, "token string, token_id long"), path)
    with open(path, encoding="utf-8") as file:
        assert list(json.load(file).items()) == rows
    other = tmp_path / "indented.json"
    for indent in (None, 4):
        other.write_text(json.dumps(dict(rows), indent=indent), encoding="utf-8")
        assert sorted(vocab.read_vocab_json(spark, str(other)).collect(), key=lambda r: r.token_id) == rows
    assert sorted(vocab.read_vocab_json(spark, path).collect(), key=lambda r: r.token_id) == rows


def test_empty_inputs(spark, tmp_path):
    assert ranked_desc(spark.range(0), "id").count() == 0
    (tmp_path / "a.csv").write_text(",designation\n1,x\n")
    (tmp_path / "b.csv").write_text("")
    with pytest.raises(ValueError, match="empty"):
        csv.read_listings_csv(spark, str(tmp_path))
