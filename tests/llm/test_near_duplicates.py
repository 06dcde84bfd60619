import itertools
import random

import numpy as np
import pytest

from vitrine.llm import near_duplicates
from vitrine.operators.graph import connected_components


def exact_components(rows, length, percent):
    """Brute force over all pairs of texts."""
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[a : a + length]) for a in range(max(1, len(w) - length + 1))} if w else set()
    part = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and part[a] != part[b]:
            low, high = sorted((part[a], part[b]))
            part = {i: low if p == high else p for i, p in part.items()}
    return part


@pytest.mark.parametrize("length", [2, 5])
def test_edited_copies_match_brute_force(docs, words, length):
    rng, rows = random.Random(3), []
    for family in range(6):
        base = words(120, family).split()
        for copy in range(30):
            text = [w if rng.random() > copy / 200 else f"new{rng.randint(0, 5)}" for w in base]
            rows.append((family * 100 + copy, " ".join(text)))
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs(rows), length).collect()}
    assert found == exact_components(rows, length, 80)


def test_links_among_texts_that_are_only_alike(docs, words):
    # all share a passage; some pairs and a family are linked beyond it, but not to the rest
    shared, rows = words(100, 1), []
    for i in range(60):
        own = words(90, 100 + i // 2 if i < 20 else 100 + i).split()
        own[i % 5] = f"new{i}"
        rows.append((i, f"{shared} {' '.join(own)}"))
    rows += [(100 + i, f"{shared} {words(60, 7)} {words(6, 500 + i)}") for i in range(40)]
    table, exact = docs(rows), exact_components(rows, 2, 80)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table, 2).collect()} == exact
    assert len(set(exact.values())) == 51
    # even if all texts are one group of candidates
    spark, kind = table.sparkSession, "doc_id long, pivot long"
    compared = near_duplicates.compare_with_pivots(spark.createDataFrame([(i, 30) for i, _ in rows], kind), table, 2, 80)
    found = dict(connected_components(near_duplicates.link_outsiders(compared, 80)).collect())
    assert {i: found.get(i, i) for i, _ in rows} == exact


def test_odd_rows(docs, odd_rows):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs([*odd_rows, (None, "word")]), 2).collect()}
    assert found[1] == (0, 1) and found[2] == (0, 2) and found[3] == (0, 3)
    assert found[4] == (1, 4) and found[5] == (1, 4) and found[7][1] == 6 and found[10] == (1, 10) and found[None][1] is None


def test_one_of_each_group_stays_with_its_columns(docs, words):
    table = docs([(1, words(50, 1)), (2, words(50, 1)), (3, words(50, 2)), (4, None)])
    kept = near_duplicates.without_near_duplicates(table)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert near_duplicates.near_duplicates(table.limit(0)).count() == 0


def test_texts_that_share_an_id_are_told_apart(docs, words):
    one, other = words(50, 1), words(50, 2)
    kept = near_duplicates.without_near_duplicates(docs([(3, one), (5, other), (5, one), (None, one), (6, None)]))
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == sorted([(3, one), (5, other), (0, one), (6, "")])


def test_sketches_fill_and_estimate():
    items = np.random.default_rng(1).integers(0, 2**63, 1500, dtype=np.uint64)
    bins = near_duplicates.sketch([items[:1000], items[250:1250], items[:1], items[:0]])
    assert (bins[:3] != 2**64 - 1).all()
    assert abs((bins[0] == bins[1]).mean() - 0.6) < 0.12


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert {found[i] for i in range(41)} == {0} and {found[i] for i in range(100, 160)} == {100}
