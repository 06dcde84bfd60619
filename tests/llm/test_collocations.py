import random
import re
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import collocations

SCHEMA = "text string, lang string, phrase string"


def brute_force(rows, longest, least, most):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(w)
            counts.update((lang, *w[i : i + size]) for size in range(1, longest + 1) for i in range(len(w) - size + 1))
    frequent = {key: n for key, n in counts.items() if n >= least and len(key) > 2}
    within = {(key[0], *key[a:b]) for key, n in frequent.items() for a in range(1, len(key)) for b in range(a + 2, len(key) + 1)
              if b - a < len(key) - 1 and n >= frequent[(key[0], *key[a:b])]}
    out = {}
    for key, a in frequent.items():
        if key not in within:
            lang, *w = key
            cuts = [(1000 * a * totals[lang] // (counts[(lang, *w[:k])] * counts[(lang, *w[k:])]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), counts[(lang, *w[:k])], counts[(lang, *w[k:])]))
    return sorted(
        (lang, place + 1, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in out.items() for place, (score, a, phrase, left, right) in enumerate(sorted(found)[:most])
    )


def invented(seed, count):
    rng = random.Random(seed)
    words = ["a", "B", "cc", "é", "été", "x-1", "don't", "ǅ"] + [f"w{i}" for i in range(30)]
    for _ in range(count):
        line = []
        for _ in range(rng.randint(1, 40)):
            line += rng.choice([["New", "york", "city"], ["of", "the", "a", "B", "cc"], [rng.choice(words)], [rng.choice(words)]])
        yield "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in line), rng.choice(["en", "en", "fr", None])


@pytest.mark.parametrize(("longest", "least", "most"), [(5, 12, 50), (2, 5, 2000), (3, 8, 10)])
def test_phrases_match_brute_force(spark, monkeypatch, longest, least, most):
    monkeypatch.setattr(collocations, "GATHERED", 500)
    rows = [*invented(longest, 300), (None, "en"), ("", None), (" \n.", "de")]
    table = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA).repartition(5)
    found = collocations.collocations(table, longest, least, most)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, longest, least, most)


def test_no_rows_and_products_beyond_64_bits(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    large = 3 * 10**13
    counts = [("en", 0, None, 10 * large), ("en", 1, "a", large), ("en", 1, "b", large + 1), ("en", 2, "a b", large - 1)]
    row = collocations.score_phrases(spark.createDataFrame(counts, "lang string, size int, phrase string, n long")).first()
    assert row.score == 1000 * (large - 1) * 10 * large // (large * (large + 1))


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.repeat(np.arange(40), 100), rng.integers(1000, 10**9, 15_000)])
    rng.shuffle(keys)
    summary = collocations.Summary(200, 100)
    for part in np.array_split(keys, 50):
        summary.add(part, np.ones(len(part), np.int64))
    assert set(range(40)) <= set(summary.survivors().tolist())
    assert 0 < summary.lost < 100 and len(summary.keys) <= 200
