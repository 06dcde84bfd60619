"""Deterministic WARC archives of web pages, written in shards and read back.

Pages are dealt to shards by ranges of page_id, holding equal bytes, and sorted within them, so the same pages give the same
files. Each shard is written by a task of its own and rolls over to a new file when the compressed size is reached. Files are written under a temporary
name and renamed when complete; the manifest, written last, names the files that count. A task that runs again
writes the same files again.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.ranking import bucketize, dense_positions, hash_bucket, quantile_bucketizer
from vitrine.session import materialize, shared_dir
from vitrine.sources.tables import read_table

#: Bytes that a record has besides its payload, about.
HEADER = 500
#: Most shards of an archive; beyond that they grow, and a shard has more files.
SHARDS = 1 << 16
MANIFEST = "file string, records long, bytes long, first_page string, last_page string"


def first_copies(payloads: DataFrame, least: int = 100) -> DataFrame:
    """(page_id, digest, refers_to) of the payloads of at least `least` bytes that a page with a smaller id has too.

    A page may have several payloads, so a copy is named by both its page and its digest.
    """
    long = payloads.where(F.col("size") >= least)
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return long.join(firsts.select("digest", "refers_to"), "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")


def with_shards(pages: DataFrame, payloads: DataFrame, shard_bytes: int) -> DataFrame:
    """Add `shard`, from 0: the one in which a payload's first byte falls, in order of page_id, null last, and digest.

    `payloads` has one row for each payload of a page: its size and how many records have it. The running sum of
    bytes is exact, so the same pages give the same shards. Only these narrow rows are put in order; the pages look up
    where the shards of their range of ids begin, in a table with a row for each range and at most `SHARDS` beginnings more.
    """
    sized = payloads.withColumn("bytes", F.col("records") * (F.col("size") + HEADER))
    width = max(shard_bytes, -(-(sized.agg(F.sum("bytes")).first()[0] or 0) // SHARDS))
    splits = quantile_bucketizer(sized, "page_id")
    in_range = lambda rows: bucketize(rows, "page_id", splits, "range").withColumn("range", F.coalesce("range", F.lit(2**31 - 1)))
    # rows without an id are one range, so their digests divide it
    within = F.when(F.col("page_id").isNull(), hash_bucket(F.col("digest"), 3)).otherwise(0)
    key = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "digest")
    placed = dense_positions(in_range(sized), [F.col("page_id").asc_nulls_last(), F.col("digest")], [F.col("range"), within], name="start", weight="bytes")
    begins = placed.groupBy("range", F.floor(F.col("start") / width).cast("int").alias("shard")).agg(F.min(key).alias("key"))
    table = materialize(pages.sparkSession, begins.groupBy("range").agg(F.collect_list(F.struct("key", "shard")).alias("begins")), "shards")
    begun = F.filter("begins", lambda begin: begin["key"] <= key)
    return in_range(pages).join(F.broadcast(table), "range").withColumn("shard", F.array_max(F.transform(begun, lambda begin: begin["shard"]))).drop("range", "begins")


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = 64 << 20, file_bytes: int = 8 << 20, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) below `folder`, a new folder on shared storage; return the manifest.

    Of equal payloads of at least 100 bytes, the one with the smallest page_id is a response and the others revisit
    it; that response is the record of the page named by `refers_to` with the same digest. Null html is an empty payload, a null url becomes `urn:page:<page_id>`. Repeated rows give records of their own.
    """
    spark = pages.sparkSession
    payload = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    sizes = payload.groupBy("page_id", "digest").agg(F.max(F.octet_length("payload")).alias("size"), F.count(F.lit(1)).alias("records"))
    payloads = materialize(spark, sizes, "payloads")
    copies = materialize(spark, first_copies(payloads), "revisits")
    placed = with_shards(payload.join(copies, ["page_id", "digest"], "left"), payloads, shard_bytes)
    total = payloads.agg(F.sum(F.col("records") * (F.col("size") + HEADER))).first()[0] or 0
    ordered = placed.select("shard", "page_id", "url", "refers_to", "digest", "payload").repartitionById(min(SHARDS, total // shard_bytes + 1), "shard")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, out = [], None
        for batch in batches:
            for row in zip(*(batch.column(n) for n in ("shard", "page_id", "url", "refers_to", "digest", "payload")), strict=True):
                shard, page, url, refers, digest, body = (x.as_py() for x in row)
                if out and (out.shard != shard or out.size >= file_bytes):
                    done.append(out.close())
                    out = _File(folder, shard, out.roll + 1 if out.shard == shard else 0)
                out = out or _File(folder, shard, 0)
                out.add(page, _record(page, url, refers, digest, body, captured))
        if out:
            done.append(out.close())
        yield pa.RecordBatch.from_pylist(done, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("first_page", pa.string()), ("last_page", pa.string())]))

    return materialize(spark, ordered.sortWithinPartitions("shard", "page_id", "url", "digest").mapInArrow(write, MANIFEST), "manifest")


class _File:
    """One archive file, renamed to its own name when complete."""

    def __init__(self, folder: str, shard: int, roll: int):
        self.store, root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(root, recursive=True)
        self.shard, self.roll, self.size, self.pages, self.records = shard, roll, 0, [None, None], 0
        self.name = f"pages-{shard:06d}-{roll:04d}.warc.gz"
        self.path, self.draft = f"{root}/{self.name}", f"{root}/.{self.name}.{uuid.uuid4().hex}"
        self.stream = self.store.open_output_stream(self.draft, compression=None)

    def add(self, page: object, record: bytes) -> None:
        packed = gzip.compress(record, 5, mtime=0)
        self.stream.write(packed)
        self.size, self.records = self.size + len(packed), self.records + 1
        self.pages = [str(page) if self.records == 1 else self.pages[0], str(page)]

    def close(self) -> dict:
        self.stream.close()
        self.store.move(self.draft, self.path)
        return {"file": self.name, "records": self.records, "bytes": self.size, "first_page": self.pages[0], "last_page": self.pages[1]}


def _record(page: object, url: str | None, refers: object, digest: str, body: bytes, captured: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which tells the payload's length, and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(body)
    block = http if refers is not None else http + body
    header = {
        "WARC-Type": "response" if refers is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": captured,
        "WARC-Target-URI": "".join((url or f"urn:page:{page}").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers is not None:
        header |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the manifest's files: page, url, type, payload (null for revisits), payload_bytes, payload_digest, refers_to.

    Pages are named as text. A record whose block doesn't match its digest fails the job.
    """
    names = ["page", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    schema = pa.schema([(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in names])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in _records(stream):
                        rows.append(row)
                        size += len(row["payload"] or b"")
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = manifest.select("file").repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return files.mapInArrow(read, "page string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string")


def _records(stream: gzip.GzipFile) -> Iterator[dict]:
    while stream.readline().startswith(b"WARC/"):
        header = _header(stream)
        length = int(header["content-length"])
        block = stream.read(length)
        stream.read(4)
        if f"sha256:{hashlib.sha256(block).hexdigest()}" != header["warc-block-digest"]:
            raise ValueError(f"damaged record {header['warc-record-id']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.lower().rpartition(b"content-length:")[2])
        revisit = header["warc-type"] == "revisit"
        yield {
            "page": _page(header["warc-record-id"]), "url": header["warc-target-uri"], "record_type": header["warc-type"], "payload": None if revisit else payload,
            "payload_bytes": size, "payload_digest": header["warc-payload-digest"].removeprefix("sha256:"), "refers_to": _page(header["warc-refers-to"]) if revisit else None,
        }


def _header(stream: gzip.GzipFile) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}


def _page(name: str) -> str:
    return name.removeprefix("<urn:page:").removesuffix(">")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives on the shared storage and report the records read back from them."""
    pages = read_table(spark, root, "pages")
    folder = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    folder = folder if "://" in folder or folder.startswith("/") else folder.replace("file:", "file://", 1)
    records = read_archives(write_archives(pages, folder), folder)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
