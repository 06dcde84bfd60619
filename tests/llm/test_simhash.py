import itertools
import random

import pyarrow as pa
import pytest
import xxhash

from vitrine.llm import simhash


def exact_fingerprint(text, length):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    runs = [" ".join(w[a : a + length]) for a in range(max(1, len(w) - length + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def signed(value):
    return value - 2**64 if value >= 2**63 else value


def test_fingerprints_match_a_plain_count(words, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 100)
    texts = [None, "", " \n", "One", "ONE two", "É É é a", words(450, 1), words(3, 2), "a " * 40]
    found = simhash.fingerprints(pa.array(texts, pa.string()), 3)
    assert [int(x) for x in found] == [exact_fingerprint(t, 3) for t in texts]


def test_components_match_brute_force(spark):
    rng = random.Random(8)
    values = [0, 2**64 - 1, 2**63]
    for _ in range(20):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.append(value)
            for _ in range(rng.choice([1, 2, 2, 3])):
                value ^= 1 << rng.randrange(64)
    part = {v: v for v in values}
    for a, b in itertools.combinations(part, 2):
        if (a ^ b).bit_count() <= 2 and part[a] != part[b]:
            old, new = part[a], part[b]
            part = {v: new if p == old else p for v, p in part.items()}
    edges = simhash.links(spark.createDataFrame([(signed(v),) for v in part], "fingerprint long"))
    found = {r.node: r.component for r in simhash.connected_components(edges).collect()}
    for a, b in itertools.combinations(part, 2):
        assert (part[a] == part[b]) == (found.get(signed(a), a) == found.get(signed(b), b))


@pytest.mark.parametrize("length", [3, 5])
def test_documents_match_brute_force(docs, odd_rows, words, length):
    rows = [r for r in odd_rows if r[0] != 6 and r[0] != 7]
    for family in range(5):
        base = words(300, family).split()
        rows += [(100 * family + 100 + i, " ".join([*base[:i], *base[i + 1 :]])) for i in range(15)]
    exact = [(i, exact_fingerprint(t, length)) for i, t in rows]
    part = {i: i for i, _ in exact}
    for (i, a), (j, b) in itertools.combinations(exact, 2):
        if (a ^ b).bit_count() <= 2 and part[i] != part[j]:
            low, high = sorted((part[i], part[j]))
            part = {k: low if p == high else p for k, p in part.items()}
    found = simhash.similar_fingerprints(docs([*rows, (None, "word")]), length)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    got = sorted(((r.doc_id, r.fingerprint, r.component_id) for r in found.collect() if r.doc_id is not None))
    assert got == sorted((i, signed(f), part[i]) for i, f in exact)
    assert [r.component_id for r in found.where("doc_id IS NULL").collect()] == [None]


def test_no_rows(docs):
    assert simhash.similar_fingerprints(docs([(1, "a")]).limit(0)).count() == 0
