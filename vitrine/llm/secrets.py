"""Secret scan that links the parts of one credential.

Three patterns are strong enough alone: a value assigned to a telling name, an access key, and a long hexadecimal run.
Weaker parts (account names, bare key-like strings, service addresses) are common in clean text. They are reported
only where their complements stand in the same scope: candidates meet the parts around them in an interval join
over cells of the text. Cells hold the first and last place of each role, so no pair of parts is ever listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.lookups import drop_known
from vitrine.session import materialize
from vitrine.sources.tables import read_table

ASSIGNED = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind: (pattern, group whose length counts, fewest characters), in reporting order.
STRONG = {
    "assign": (ASSIGNED, 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
WEAK = {
    "account": (r"""\b(?:(?i:client|account|user|tenant))_?(?:(?i:id|name))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 1, 4),
    "key": (r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z/+]*[0-9])(?=[A-Z0-9/+]*[a-z])(?=[a-z0-9/+]*[A-Z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    "endpoint": (r"""https?://[^\s"'<>|]+""", 0, 12),
}
PATTERNS = STRONG | WEAK
KINDS = list(PATTERNS)
#: What part each kind plays in a credential, and which parts a weak kind must find around it.
ROLES = {"assign": "secret", "hex": "secret", "key": "secret", "access": "identifier", "account": "identifier", "endpoint": "endpoint"}
NEEDS = {"account": ["secret"], "key": ["identifier"], "endpoint": ["identifier", "secret"]}
#: Parts belong together if their starts are at most so many characters apart.
SCOPE = 400


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind in order: characters since the previous match, characters of the match, whether it is long enough.

    Null where there is none. Splitting at the matches gives the text between them, which is how places are found.
    """
    pattern, group, least = PATTERNS[kind]
    # runs shorter than the limit can't make a long one, so the plain runs need not be listed
    pattern = {"hex": r"[0-9a-f]{24,}", "access": r"AKIA[A-Z0-9]{16,}"}.get(kind, pattern)
    found = [F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all")]
    if group:
        found.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    part = F.transform(
        F.arrays_zip(*found),
        lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"), F.length(x["all"]).alias("size"), (F.length(x["value" if group else "all"]) >= least).alias("long")),
    )
    return F.when(text.rlike(pattern), part).otherwise(F.array().cast("array<struct<kind:string,i:int,gap:int,size:int,long:boolean>>"))


def find_parts(docs: DataFrame) -> DataFrame:
    """(doc_id, kind, start, end) of every match that is long enough, strong and weak; places count characters, end exclusive.

    Rows with the same doc_id count as one document with the parts of all of them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.concat(*[matches(text, kind) for kind in KINDS]).alias("parts")).where(F.size("parts") > 0)
    each = rows.select("doc_id", F.xxhash64("parts").alias("row"), F.inline("parts")).where("size IS NOT NULL").distinct()
    ends = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("doc_id", "row", "kind").orderBy("i"))
    return each.withColumn("end", ends).where("long").select("doc_id", "kind", (F.col("end") - F.col("size")).alias("start"), "end").distinct()


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The rows of `parts` that are reported: strong ones, and weak ones whose complements start within `scope` characters."""
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    needs = F.create_map(*[x for kind, roles in NEEDS.items() for x in (F.lit(kind), F.array(*map(F.lit, roles)))])
    cell = F.floor(F.col("start") / scope)
    cells = parts.groupBy("doc_id", cell.alias("cell"), role[F.col("kind")].alias("role")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    weak = parts.where(F.col("kind").isin(*WEAK))
    around = weak.withColumn("own", cell).withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    near = (F.col("cell") == F.col("own")) | ((F.col("first") <= F.col("start") + scope) & (F.col("last") >= F.col("start") - scope))
    roles = around.join(cells, ["doc_id", "cell"]).where(near).groupBy("doc_id", "kind", "start", "end").agg(F.collect_set("role").alias("roles"))
    linked = roles.where(F.size(F.array_except(needs[F.col("kind")], "roles")) == 0).select("doc_id", "kind", "start", "end")
    return parts.where(F.col("kind").isin(*STRONG)).unionByName(linked)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of the documents with secrets; spans are (start, order, kind, end), sorted. Texts without an id are documents of their own."""
    return _secrets(docs).select("document.doc_id", "spans")


def _document() -> Column:
    """What makes rows one document: their id, or their text if they have none."""
    return F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("digest"))


def _secrets(docs: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    # linking reads the few parts several times, and the texts only once
    parts = materialize(docs.sparkSession, find_parts(docs.select(_document().alias("doc_id"), "text")), "secret-parts")
    spans = F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "kind", "end")))
    return link_parts(parts).groupBy(F.col("doc_id").alias("document")).agg(spans.alias("spans"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """The rows of `docs` in whose text no secret is reported, with all their columns."""
    found = materialize(docs.sparkSession, _secrets(docs).select(F.col("document").alias("__found")), "secret-documents")
    return drop_known(docs, found, F.xxhash64(_document()), F.xxhash64("__found"), _document() == F.col("__found"))


def _spelled(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report_secrets(docs: DataFrame) -> DataFrame:
    """For every row of `docs`, the secrets of its document: counts of the strong kinds, a digest of their places, and all places."""
    none = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint>>")
    rows = docs.select(_document().alias("document")).join(_secrets(docs), "document", "left").withColumn("spans", F.coalesce("spans", none))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in STRONG]
    strong = _spelled(F.filter("spans", lambda s: s["order"] <= len(STRONG)))
    return rows.select("document.doc_id", *counts, F.sha2(strong.cast("binary"), 256).alias("base_sha256"), _spelled(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Report the secrets of every document."""
    return report_secrets(read_table(spark, root, "documents"))
