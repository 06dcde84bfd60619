"""Learned operators: language, quality and toxicity, on made-up texts."""

import pytest
from pyspark.sql import functions as F

from vitrine.llm import language, quality, toxicity
from vitrine.llm.labelled import held_out


def test_language_of_unseen_texts(spark, docs, odd_rows, words):
    rows = [(i, words(60, i, "aeioulrst"), "xx") for i in range(40)] + [(i, words(60, i, "bdgkmnzö"), "yy") for i in range(40, 80)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], docs([]).schema)
    profiles = language.learn_profiles(table.where("doc_id % 2 = 0"))
    found = {r.doc_id: r.lang_pred for r in language.identify(table, profiles).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    odd = {r.doc_id: r for r in language.identify(docs(odd_rows), profiles).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (1, 2, 3)) and odd[8].score == 0
    kept = language.keep_identified(docs([(1, words(60, 99, "aeioulrst")), (2, "12 34"), (3, None)]), profiles)
    assert [r.doc_id for r in kept.collect()] == [1]
    assert language.identify(docs(odd_rows), language.learn_profiles(table.limit(0))).where("lang_pred = 'und'").count() == len(odd_rows)


def test_languages_with_many_letters_in_one_batch(spark, docs, words):
    # made-up texts of 1,500 Chinese characters and of 600 Korean syllables, which come after them
    chinese, korean = ("".join(map(chr, range(at, at + n))) for at, n in ((0x4E00, 1500), (0xAC00, 600)))
    rows = [(i, words(400, i, chinese if i % 2 else korean), "zh" if i % 2 else "ko", None, None) for i in range(60)]
    table = spark.createDataFrame(rows, docs([]).schema)
    profiles = language.learn_profiles(table.coalesce(1))
    assert profiles.languages == ["ko", "zh"] and [(profiles.ranks[:, j] < profiles.size).sum() for j in (0, 1)] == [profiles.size] * 2
    assert all(r.lang_pred == ("zh" if r.doc_id % 2 else "ko") for r in language.identify(table, profiles).collect())
    assert language.keep_identified(table, profiles).count() == len(rows)


def test_texts_stay_if_no_language_is_known(docs, words):
    table = docs([(1, words(60, 1)), (2, "12 34"), (3, None), (4, "é")], lang=None)
    assert sorted(r.doc_id for r in language.keep_identified(table, language.learn_profiles(table)).collect()) == [1, 4]


def test_quality_learns_from_labels(spark, docs, odd_rows, words):
    rows = [(i, words(80, i) if i % 2 else "same " * 80) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    scored = quality.score_quality(docs([*rows, *((1000 + i, t) for i, t in odd_rows)]), labels).withColumn("held", held_out(F.col("doc_id")))
    found = scored.collect()
    assert all(r.predicted == r.doc_id % 2 for r in found if r.held and r.doc_id < 1000) and any(r.held for r in found)
    assert len(found) == 211 and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in quality.score_quality(docs(rows[:3]), labels.limit(0)).collect()} == {0.5}


def test_toxicity_learns_words_and_scores_odd_rows(spark, docs, odd_rows, words):
    # "zorgle" and "blimfish" are made-up insults
    rows = [(i, f"{words(30, i)}. You are a {'zorgle' if i % 4 else 'blimfish'}. {words(20, -i)}" if i % 2 else words(50, i)) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs([*rows, *((1000 + i, t) for i, t in odd_rows)]), labels).collect()
    assert all(r.predicted == r.doc_id % 2 for r in found if r.doc_id < 1000) and len(found) == 211
    assert all(r.predicted == 0 for r in found if r.doc_id in (1001, 1002, 1003))
    assert {r.score for r in toxicity.score_toxicity(docs(rows[:3]), labels.limit(0)).collect()} == {0.0}


@pytest.mark.parametrize(("milder", "stronger"), [
    ("not a zorgle", "a zorgle"), ("he said a zorgle", "he is a zorgle"), ("such a zorgle", "you zorgle"), ("they hurt", "we will hurt you"),
])
def test_grammar_weighs_the_clause(milder, stronger):
    grammar = toxicity.Grammar({"zorgl*": 2.0})
    assert grammar.clause(milder.split()) < grammar.clause(stronger.split())


def test_clauses_are_read_from_their_start(words):
    grammar = toxicity.Grammar({"zorgl*": 2.0})
    clause = f"he said {words(70, 3)} a zorgle"
    assert grammar.clauses(f"you. {clause} and so on. a zorgle!") == [grammar.clause(f"{clause} and so on".split()), 2.0]
    assert grammar.clauses(clause)[0] < grammar.clause(["zorgle"])
