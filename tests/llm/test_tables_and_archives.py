"""Mixing, fingerprints, secrets, archives and decontamination on small made-up tables."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from vitrine.llm import contamination, fingerprints, mixing, secrets, warc
from vitrine.session import shared_dir


def test_mix_meets_targets(spark, docs, odd_rows, words):
    sources = {"a": 10, "b": 200, "c": 50, None: 30}
    rows = [(100 * k + i, words(20, i), "en", name, None) for k, (name, n) in enumerate(sources.items()) for i in range(n)]
    found = mixing.mix(spark.createDataFrame(rows, docs([]).schema), mixing.word_count(mixing.F.col("text"))).collect()
    taken = {name: sum(r.taken for r in found if r.source == name) for name in sources}
    # a is full at three times its 200 words; the other 5200 go by weights 2, 1 and 5, and the last is full at 1800
    assert taken == {"a": 600, "b": 2267, "c": 1133, None: 1800}
    assert all(r.taken <= 3 * r["size"] for r in found)
    odd = mixing.mix(docs(odd_rows), mixing.word_count(mixing.F.col("text"))).collect()
    assert len(odd) == len(odd_rows) and sum(r.taken for r in odd) == sum(r["size"] for r in odd)
    assert mixing.mix(docs([]), mixing.word_count(mixing.F.col("text"))).count() == 0


def test_mix_gives_out_the_texts_it_counts(spark, docs, odd_rows, words):
    sources = {"a": 10, "b": 200, "c": 50, None: 30}
    rows = [(100 * k + i, f" {words(20, i)}\n", "en", name, None) for k, (name, n) in enumerate(sources.items()) for i in range(n)]
    # equal rows, and rows that only share their id or have none, are documents of their own
    rows += [(7000, words(9, 1), "en", "same", None)] * 40 + [(7001, words(9, i), "en", "id", None) for i in range(40)] + [(None, words(9, i), "en", "none", None) for i in range(40)]
    rows += [(8000 + i, text, "en", "odd", None) for i, text in odd_rows[:5]]
    table = spark.createDataFrame(rows, docs([]).schema)
    counted, given = Counter(), Counter()
    for r in mixing.mix(table, mixing.word_count(mixing.F.col("text"))).collect():
        counted[r.source, r.doc_id] += r.taken
    mixed = mixing.mix_texts(table)
    assert mixed.columns == [*table.columns, "epoch"]
    texts, cut = {(r[3], r[0], r[1]) for r in rows}, Counter()
    for r in mixed.collect():
        given[r.source, r.doc_id] += len(r.text.split())
        if (r.source, r.doc_id, r.text) not in texts:
            cut[r.source] += 1
            assert any(t.startswith(r.text) for s, i, t in texts if t and (s, i) == (r.source, r.doc_id))
    assert given == +counted and cut and max(cut.values()) == 1
    assert mixing.mix_texts(docs([])).count() == 0
    named = mixing.mix_texts(docs([(1, "a b")]).withColumn("Epoch", F.lit("own")))
    assert named.columns[-2:] == ["Epoch", "epoch_"] and {r.Epoch for r in named.collect()} == {"own"}


def test_fingerprints_of_edited_copies(docs, odd_rows, words):
    rows = [(i, words(300, i)) for i in range(30)] + [(100 + i, t) for i, t in odd_rows]
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs(rows)).collect()}
    assert len(found) == 40 and all(0.3 < found[i].near_edited < 0.7 and found[i].near_next < 0.1 for i in range(1, 30))
    edited = rows[7][1][: len(rows[7][1]) - len(rows[7][1]) // 3] + rows[6][1][: len(rows[7][1]) // 3]
    assert found[7].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[107].near_next == 1 and found[101].fingerprint == "" and found[104].fingerprint == found[105].fingerprint
    assert fingerprints.compare_with_edits(docs([])).count() == 0


# made-up credentials
KEY, HEX, BARE = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2, "aB3" + "dEfGhIjKlM" * 3 + "nOpQrSt"


def test_strong_secrets_and_linked_parts(spark, docs):
    rows = [
        (1, f'é token = "{HEX}" and password: abc'), (2, f"{KEY} then {BARE}"), (3, f"alone {BARE} and https://example.org/path"),
        (4, f"{KEY}{' far' * 200} {BARE}"), (5, None), (6, ""), (7, f"{KEY} {BARE} https://example.org/path"),
    ]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs([*rows, rows[0]])).collect()}
    assert found[1] == [("assign", 2, 11 + len(HEX)), ("hex", 11, 11 + len(HEX))]
    assert [k for k, *_ in found[2]] == ["access", "key"] and [k for k, *_ in found[4]] == ["access"]
    assert [k for k, *_ in found[7]] == ["access", "key", "endpoint"] and set(found) == {1, 2, 4, 7}
    assert sorted(r.doc_id for r in secrets.without_secrets(docs(rows)).collect()) == [3, 5, 6]
    assert secrets.find_secrets(docs([])).count() == 0


def test_secrets_of_rows_without_an_id(docs):
    table = docs([(None, f"{KEY} then {BARE}"), (None, "nothing here"), (None, HEX), (1, "nothing here"), (None, None)])
    found = sorted((r.n_access, r.n_hex, r.spans) for r in secrets.report_secrets(table).collect() if r.doc_id is None)
    assert found == [(0, 0, ""), (0, 0, ""), (0, 1, "hex:0:32"), (1, 0, "access:0:20,key:26:66")]
    assert sorted(str(r.text) for r in secrets.without_secrets(table).collect()) == ["None", "nothing here", "nothing here"]


def test_archives_round_trip(spark, tmp_path):
    body = "<p>é</p>" * 50
    rows = [(1, "http://a/ b", body), (2, None, body), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (6, "http://f", "x\r\n\r\ny" * 99)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"{shared_dir(spark)}/{tmp_path.name}".replace("file:/", "file:///", 1)
    manifest = warc.write_archives(pages, folder, shard_bytes=900, file_bytes=200)
    found = {int(r.page): r for r in warc.read_archives(manifest, folder).collect()}
    assert all(found[i].payload_bytes == len((html or "").encode()) for i, _, html in rows)
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {2: "1"} and found[2].payload is None
    assert bytes(found[6].payload) == rows[5][2].encode() and manifest.count() > 1
    again = warc.write_archives(pages, folder + "-again", shard_bytes=900, file_bytes=200)
    assert sorted(again.collect()) == sorted(manifest.collect())
    assert warc.read_archives(warc.write_archives(pages.limit(0), folder + "-none"), folder).count() == 0


def test_shards_hold_equal_bytes_and_roll_over(spark, tmp_path):
    # letters at random hardly compress; one id lies far off and some rows have none
    ids = [*range(150), 10**15, *[None] * 50]
    body = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(12_000)), lambda i: F.sha2(F.concat_ws("-", "n", i).cast("binary"), 256)), "")
    pages = spark.createDataFrame(list(enumerate(ids)), "n int, page_id long").repartition(8).select("page_id", F.lit(None).cast("string").alias("url"), body.alias("html"))
    folder = f"{shared_dir(spark)}/{tmp_path.name}".replace("file:/", "file:///", 1)
    files = warc.write_archives(pages, folder).collect()
    shards = Counter(f.file.split("-")[1] for f in files)
    records = {shard: sum(f.records for f in files if f.file.split("-")[1] == shard) for shard in shards}
    # 768,500 bytes a page and 64 MB a shard
    assert sorted(records.values()) == [26, 87, 88] and min(shards.values()) > 1
    assert sum(f.records for f in files) == len(ids) and max(f.bytes for f in files) < 10 << 20


def test_archives_of_pages_crawled_again(spark, tmp_path):
    a, b, c = (letter * 200 for letter in "abc")
    rows = [(1, None, a), (2, None, b), (3, None, a), (3, None, b), (3, None, c), (3, None, c), (4, None, c)]
    folder = f"{shared_dir(spark)}/{tmp_path.name}".replace("file:/", "file:///", 1)
    manifest = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = [(r.page, r.payload_digest, r.refers_to, r.payload and bytes(r.payload).decode()) for r in warc.read_archives(manifest, folder).collect()]
    digest = {text: hashlib.sha256(text.encode()).hexdigest() for text in (a, b, c)}
    kept = [("1", a), ("2", b), ("3", c), ("3", c)]
    revisits = [("3", a, "1"), ("3", b, "2"), ("4", c, "3")]
    assert Counter(found) == Counter([(page, digest[t], None, t) for page, t in kept] + [(page, digest[t], first, None) for page, t, first in revisits])


def test_benchmark_items_are_found_whole(spark, docs, odd_rows, words):
    items = [(i, f"{words(25, 500 + i)}. {words(12, 700 + i)}.") for i in range(20)] + [(50, None), (51, "")]
    rows = [(i, words(400, i)) for i in range(20)]
    rows += [(100, f"{words(90, 1)} {items[3][1]} {words(90, 2)}"), (101, items[4][1].upper()), (102, items[5][1].split(".")[0])]
    table, tests = docs([*rows, *((1000 + i, t) for i, t in odd_rows)]), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.find_contamination(table, tests).collect()} == {(100, 3), (101, 4)}
    assert contamination.without_contamination(table, tests).columns == table.columns
    assert contamination.find_contamination(table, tests.limit(0)).count() == 0
    kept = contamination.without_contamination(docs([(None, items[4][1]), (None, rows[0][1]), (None, None), (1, items[5][1]), (1, rows[1][1])]), tests)
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == sorted([("None", rows[0][1]), ("None", ""), ("1", rows[1][1])])
