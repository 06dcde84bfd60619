"""Queries over whole tables against plain Python versions."""

import hashlib
import os
import re

import pytest

from vitrine.llm import mixing, secrets, warc
from vitrine.sources.tables import read_table

FOLDER = "sf0.001"
KINDS = {
    "assign": (r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], FOLDER)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_archived_pages(spark, root):
    first, expected = {}, {}
    for page in read_table(spark, root, "pages").orderBy("page_id").collect():
        body = page.html or ""
        size = len(body.encode())
        origin = first.setdefault(body, page.page_id) if size >= 100 else page.page_id
        copy = origin != page.page_id
        expected[page.page_id] = (size, sha256(body), "revisit" if copy else "response", origin if copy else None)
    found = warc.archived_pages(spark, root)
    assert found.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert {r[0]: tuple(r[1:5]) for r in found.collect()} == expected


def test_document_secrets(spark, root):
    expected = {}
    for doc in read_table(spark, root, "documents").collect():
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, least)) in enumerate(KINDS.items()) for m in re.finditer(pattern, doc.text or "") if len(m[1]) >= least]
        counts = [sum(i == kind for _, i, _ in spans) for kind in range(3)]
        expected[doc.doc_id] = (*counts, sha256(",".join(name for *_, name in sorted(spans))))
    found = secrets.document_secrets(spark, root).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_mixed_documents(spark, root):
    docs = {d.doc_id: (d.source, len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))) for d in read_table(spark, root, "documents").collect()}
    sizes = {}
    for source, size in docs.values():
        sizes[source] = sizes.get(source, 0) + size
    # weights 5, 2, 1 by name; a source above three times its size leaves the excess to the others
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, free = {}, set(sizes)
    while free:
        share = (sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * share > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] if full else weights[s] * share for s in full or free}
        free -= full or free
    found, taken = mixing.mixed_documents(spark, root).collect(), dict.fromkeys(sizes, 0)
    assert len(found) == len(docs)
    for row in found:
        source, size = docs[row.doc_id]
        assert (row["size"], row.source_size) == (size, sizes[source]) and row.target == pytest.approx(targets[source]) and row.taken <= 3 * size
        taken[source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
