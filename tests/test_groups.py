"""Splits that keep linked listings together, and the words that set type codes apart, against plain versions."""

import hashlib
from collections import Counter, defaultdict

import pytest

from vitrine.functions.text import ENCODE_STEPS
from vitrine.operators.graph import connected_components
from vitrine.operators.splits import grouped_split
from vitrine.plans import splits, text
from vitrine.plans.catalog import catalog_ingest
from vitrine.sources import tables


def split_of(groups):
    """The split of each group, from a mapping of keys to groups."""
    sizes, before, out = Counter(groups.values()), 0, {}
    for group in sorted(sizes, key=lambda g: (hashlib.md5(f"group:42:{g}".encode()).hexdigest(), g)):
        if 100 * sizes[group] > len(groups):
            out[group] = "train"
            continue
        out[group] = "test" if 10 * before < len(groups) else "val" if 5 * before < len(groups) else "train"
        before += sizes[group]
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_linked_listings_share_a_split(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    tokens = {r.id: tuple(r.tokens) for r in text.word_tokenize(spark, root, steps=ENCODE_STEPS).collect()}
    kept = {r.id: r for r in catalog_ingest(spark, root).collect()}
    group = {key: key for key in kept}

    def top(key):
        while group[key] != key:
            key = group[key]
        return key

    seen = {}
    for key in sorted(kept):
        for trait in (("product", kept[key].productid), ("photo", kept[key].imageid), ("text", tokens.get(key) or None)):
            if trait[1] is not None:
                a, b = sorted((top(key), top(seen.setdefault(trait, key))))
                group[b] = a
    groups = {key: top(key) for key in group}
    split = split_of(groups)
    found = {tuple(r) for r in splits.leak_free_split(spark, root).collect()}
    assert found == {(key, g, split[g]) for key, g in groups.items()}


def test_chains_of_any_length_and_large_groups(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 7)], "a long, b long")
    groups = {r.node: r.component for r in connected_components(links).collect()}
    assert groups == {i: 100 for i in range(100, 161)}
    keys = {i: groups.get(i, i - i % 3) for i in range(1, 1200)}
    found = grouped_split(spark.createDataFrame(list(keys.items()), "id long, group_id long")).collect()
    split = split_of(keys)
    assert {tuple(r) for r in found} == {(key, g, split[g]) for key, g in keys.items()}
    assert split[100] == "train" and {"test", "val"} < set(split.values())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_keywords_match_plain_counts(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    codes = {r.row_key: str(r.prdtypecode) for r in tables.listing_labels(spark, root).collect() if r.prdtypecode is not None}
    stop = {r.word.lower() for r in tables.stop_words(spark, root).collect()}
    per, sizes, everywhere = defaultdict(Counter), Counter(), Counter()
    for row in text.word_tokenize(spark, root).collect():
        if row.id in codes:
            words = {t for t in row.tokens if t[-1] not in "'’" and any(c.isalpha() for c in t)} - stop
            sizes[codes[row.id]] += 1
            per[codes[row.id]].update(words)
            everywhere.update(words)
    expected = {}
    for code, words in per.items():
        rest = sum(sizes.values()) - sizes[code]
        scores = {w: round(n / sizes[code] - ((everywhere[w] - n) / rest if rest else 0), 9) for w, n in words.items()}
        best = sorted((w for w in scores if scores[w] > 0), key=lambda w: (-scores[w], w.encode()))[:20]
        expected |= {(code, i + 1): (w, words[w], pytest.approx(scores[w], abs=2e-9)) for i, w in enumerate(best)}
    assert {(r.prdtypecode, r["rank"]): (r.word, r.with_word, r.score) for r in text.code_keywords(spark, root).collect()} == expected
