"""Literal cases for the text cleaners, the tokenizer and the entity decoder."""

from __future__ import annotations

import html
import random

import pytest
from pyspark.sql import functions as F

from vitrine.functions import text as tx
from vitrine.functions.entities import decode_entities
from vitrine.operators.vocab import cache_key, step_short_name


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.out for r in df.select("i", fn(F.col("s")).alias("out")).orderBy("i").collect()]


@pytest.mark.parametrize("fn,value,expected", [
    (tx.to_lower, " Lampe  À LED <B>Été</B>", " lampe  à led <b>été</b>"),
    (tx.remove_punctuation, "l'été : 12,5 m² - ref_7$", "lété  125 m²  ref_7"),
    (tx.remove_punctuation, "<p>Prix</p>", "pPrixp"),
    (tx.remove_html, " Lampe <div> <p><b>NOTE :</b> à poser", " Lampe  NOTE : à poser"),
    (tx.remove_html, "un<br>deux<!-- x --><script>t='</p>'</script>", "undeux"),
    (tx.remove_html, "3 < 5 &amp; &lt;b&gt; &amp;lt;", "3 < 5 & <b> &lt;"),
    (tx.remove_html, "<style>p{margin:0}</style><p>Prix&nbsp;:&agrave; 5&#8364;</p>", "Prix :à 5€"),
    (tx.remove_html, "<ul><li>un<li>deux", "undeux"),
    (tx.remove_white_space, "  Lampe  de  bureau ", "Lampe  de  bureau"),
    (tx.remove_white_space, "\t Lampe\n", "Lampe"),
    (tx.remove_white_space, " Lampe ", "Lampe"),
    (tx.letters_only, "Télé 4K", "T l   K"),
])
def test_cleaners(spark, fn, value, expected):
    assert _apply(spark, fn, [value]) == [expected]


def test_cleaners_pass_null_and_empty(spark):
    for fn in (tx.to_lower, tx.remove_punctuation, tx.remove_html, tx.remove_white_space):
        assert _apply(spark, fn, [None, ""]) == [None, ""]


def test_tokenizer_splits_elisions_and_punctuation(spark):
    out = _apply(spark, tx.word_tokens, ["L'été, qu’il  dit", "", "l'été, qu’il"])
    assert out == [["L'", "été", ",", "qu’", "il", "dit"], [], ["l'", "été", ",", "qu’", "il"]]


def test_encoding_steps_are_idempotent(spark):
    values = ["<p>L'Été &amp; 12,5 m²</p>  ", "\tA&#233;b  ", "", "<b>x</b> y"]
    once = _apply(spark, lambda c: tx.clean_pipeline(c, tx.ENCODE_STEPS), values)
    twice = _apply(spark, lambda c: tx.clean_pipeline(c, tx.ENCODE_STEPS), once)
    assert once == twice


def test_empty_step_list_changes_nothing(spark):
    values = ["  Lampe <b>X</b> ", ""]
    assert _apply(spark, lambda c: tx.clean_pipeline(c, []), values) == values


def test_entity_decoding_matches_the_standard_library(spark):
    rnd = random.Random(7)
    alphabet = list("&#;xX0123456789aAbltgpmqunsoe <>é")
    names = sorted(html.entities.html5)
    values = ["&amp;lt;", "&#0;", "&#128;", "&#xD800;", "&#1114112;", "&ampx", "&notit;", "&#x1F600;", "a & b", "&"]
    values += ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 12))) for _ in range(400)]
    values += ["t&" + rnd.choice(names) + rnd.choice(["", "x", ";", " y"]) for _ in range(400)]
    assert _apply(spark, decode_entities, values) == [html.unescape(v) for v in values]


@pytest.mark.parametrize("steps,expected", [
    (["remove_punctuation"], "_rpu"),
    (["to_lower", "remove_punctuation", "remove_html", "remove_white_space"], "_tlo_rpu_rht_rws"),
])
def test_step_short_names(steps, expected):
    assert "".join(step_short_name(s) for s in steps) == expected


def test_cache_key():
    assert cache_key("text", ["remove_html", "remove_white_space", "to_lower"]) == "text/_rht_rws_tlo"
    assert cache_key("text", []) == "text"
