"""Word normalization, with dictionaries broadcast and shuffled, against a plain Python version."""

from __future__ import annotations

import html
import re

from vitrine.operators.normalize import normalize_columns

STOPS = ["le", "la", "de", "et"]
LEMMAS = {"lampes": "lampe", "bureaux": "bureau", "rouges": "rouge"}


def plain(text, limit=100):
    if text is None:
        text = ""
    text = re.sub(r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[/!?]?[a-z][^>]*>", "", text)
    words = [w.lower() for w in re.findall("[A-Za-z]+", html.unescape(text))]
    words = [LEMMAS.get(w, w) for w in words if w not in STOPS]
    return " ".join(words[:limit])


# made-up listings for the test
ROWS = [
    (1, "Lampes de BUREAUX", "<p>Les lampes &amp; la  lumi&egrave;re</p>"),
    (2, None, ""),
    (3, "Télé 4K rouges", None),
    (4, "le la de et", "<script>var x='lampes';</script>ok"),
    (5, " ".join(["mot"] * 150), "a " * 3),
]


def test_broadcast_and_shuffled_dictionaries_match_plain_python(spark):
    df = spark.createDataFrame(ROWS, "id long, designation string, description string")
    stops = spark.createDataFrame([(w,) for w in STOPS], "word string")
    lemmas = spark.createDataFrame(list(LEMMAS.items()), "form string, lemma string")
    expected = {i: (plain(d), plain(e)) for i, d, e in ROWS}
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    try:
        for limit in (usual, "-1"):
            spark.conf.set(setting, limit)
            out = normalize_columns(df, ["designation", "description"], stops, lemmas)
            got = {r.id: (r.designation_norm, r.description_norm) for r in out.collect()}
            assert got == expected
    finally:
        spark.conf.set(setting, usual)


def test_unicode_letters_keep_accents(spark):
    # a made-up listing title for the test
    df = spark.createDataFrame([(1, "Télé Été", "")], "id long, designation string, description string")
    stops = spark.createDataFrame([("de",)], "word string")
    lemmas = spark.createDataFrame([("télé", "tv")], "form string, lemma string")
    out = normalize_columns(df, ["designation"], stops, lemmas, letters="unicode").first()
    assert out.designation_norm == "tv été"


def test_repeated_and_null_dictionary_words(spark):
    # made-up listings and dictionaries for the test
    df = spark.createDataFrame([(1, "le b a c d", None), (None, "a", "b"), (2, "le", "d le a")], "id long, designation string, description string")
    stops = spark.createDataFrame([("le",), ("le",), (None,)], "word string")
    lemmas = spark.createDataFrame([("a", "z"), ("a", "y"), ("b", None), (None, "x")], "form string, lemma string")
    for words, expected in ((3, {1: ("b y z", ""), None: ("", ""), 2: ("", "d y z")}), (2, {1: ("b y", ""), None: ("", ""), 2: ("", "d y")})):
        out = normalize_columns(df, ["designation", "description"], stops, lemmas, max_words=words)
        assert {r.id: (r.designation_norm, r.description_norm) for r in out.collect()} == expected
    none = normalize_columns(df, ["designation"], stops.limit(0), lemmas.limit(0)).where("id = 1").first()
    assert none.designation_norm == "le b a c d"


def test_words_are_dropped_before_each_gets_a_row(spark):
    df = spark.createDataFrame(ROWS, "id long, designation string, description string")
    stops = spark.createDataFrame([(w,) for w in STOPS], "word string")
    lemmas = spark.createDataFrame(list(LEMMAS.items()), "form string, lemma string")
    plan = normalize_columns(df, ["designation"], stops, lemmas)._jdf.queryExecution().analyzed().toString()
    explode = next(line for line in plan.splitlines() if "Generate explode" in line)
    assert "slice(filter(" in explode
