"""Catalog assembly: one row per listing key, its text, its type code and the code-to-label mapping.

A listing key can arrive in several deliveries. The row kept for a key is its earliest delivered row;
ties take the smallest title, then description (nulls first), then product and image ids. All of this
is one ``groupBy`` with map-side partial aggregation (``min`` of an ordered struct), so a key with very
many copies costs no more than the number of partitions holding it, and no key's rows are ever
collected in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ranking import dense_positions

LISTING_FIELDS = ("designation", "description", "productid", "imageid")


def _kept_order() -> Column:
    return F.struct(
        F.col("delivered_at").alias("delivered_at"),
        F.col("designation").alias("designation"),
        F.col("description").isNotNull().alias("has_description"),
        F.col("description").alias("description"),
        F.col("productid").alias("productid"),
        F.col("imageid").alias("imageid"),
    )


def kept_listings(listings: DataFrame) -> DataFrame:
    """One row per ``row_key``: the kept listing row, plus ``copies`` (rows delivered for the key)."""
    agg = listings.groupBy("row_key").agg(
        F.min(_kept_order()).alias("kept"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select(
        "row_key",
        *[F.col(f"kept.{c}").alias(c) for c in LISTING_FIELDS],
        F.col("kept.delivered_at").alias("delivered_at"),
        "copies",
    )


def with_kept(listings: DataFrame) -> DataFrame:
    """Every listing row next to its key's kept row (columns prefixed ``kept_``)."""
    kept = kept_listings(listings).select(
        "row_key", *[F.col(c).alias(f"kept_{c}") for c in (*LISTING_FIELDS, "delivered_at")], "copies"
    )
    return listings.join(kept, "row_key")


def same_listing(prefix_a: str = "", prefix_b: str = "kept_") -> Column:
    """True when title, description, product id and image id are equal (null equals null)."""
    cond = F.lit(True)
    for c in LISTING_FIELDS:
        cond = cond & F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
    return cond


def blank_as_empty(col: Column) -> Column:
    """Null or the text ``NA`` become the empty string."""
    return F.when(col.isNull() | (col == F.lit("NA")), F.lit("")).otherwise(col)


def catalog_text(designation: Column, description: Column) -> Column:
    """Title, one space, description; a missing part is empty but keeps its separator."""
    return F.concat(blank_as_empty(designation), F.lit(" "), blank_as_empty(description))


def image_name(imageid: Column, productid: Column) -> Column:
    """``image_<imageid>_product_<productid>`` (null when either id is null)."""
    return F.concat(F.lit("image_"), imageid.cast("string"), F.lit("_product_"), productid.cast("string"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def monday_of(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, ((F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("int"))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df`` (a broadcast of one row)."""
    return df.withColumn("__one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("__one", F.lit(1))), "__one"
    ).drop("__one")


def key_codes(labels: DataFrame) -> DataFrame:
    """One row per label key: ``row_key`` and its non-null type code as decimal text (else null)."""
    return labels.groupBy("row_key").agg(F.max(F.col("prdtypecode")).cast("string").alias("prdtypecode"))


def distinct_codes(labels: DataFrame, code_col: str = "prdtypecode") -> DataFrame:
    """Distinct non-null codes as decimal text, in column ``prdtypecode``."""
    return labels.where(F.col(code_col).isNotNull()).select(
        F.col(code_col).cast("string").alias("prdtypecode")
    ).distinct()


def number_codes(codes: DataFrame, start: Column | int = 0) -> DataFrame:
    """``prdtypecode, label``: codes numbered from ``start`` in ascending string order.

    Ranked without a single-partition window: codes are bucketed by their first two characters (at most
    a few hundred buckets of decimal text, so the bucket offsets are broadcast), ranked per bucket and
    shifted by the running bucket sizes.
    """
    ranked = dense_positions(
        codes,
        order=[F.col("prdtypecode")],
        buckets=[F.substring("prdtypecode", 1, 2)],
        name="__pos",
        broadcast_offsets=True,
    )
    base = start if isinstance(start, Column) else F.lit(start)
    return ranked.select("prdtypecode", (F.col("__pos") + base).cast("int").alias("label"))


def label_mapping(labels: DataFrame) -> DataFrame:
    """Number the distinct non-null codes from 0 in string order (``"1140"`` before ``"40"``)."""
    return number_codes(distinct_codes(labels))


def extend_mapping(existing: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep existing labels and number codes not yet mapped after them, in string order.

    Returns the whole mapping (old rows unchanged, new rows with ``label`` above the old maximum).
    """
    fresh = distinct_codes(labels).join(existing.select("prdtypecode"), "prdtypecode", "left_anti")
    top = existing.agg(F.coalesce(F.max("label") + 1, F.lit(0)).alias("__start"))
    numbered = with_scalars(number_codes(fresh), top).select(
        "prdtypecode", (F.col("label") + F.col("__start")).cast("int").alias("label")
    )
    return existing.select("prdtypecode", F.col("label").cast("int")).unionByName(numbered)


def attach_label(df: DataFrame, mapping: DataFrame, code_col: str = "prdtypecode") -> DataFrame:
    """Add the integer ``label`` of each row's code, null when the code is missing or unmapped.

    A plain left join: the optimizer broadcasts the mapping when its measured size is small, and
    shuffles both sides otherwise.
    """
    m = mapping.select(F.col("prdtypecode").alias("__code"), F.col("label").cast("int").alias("label"))
    return df.join(m, df[code_col] == m["__code"], "left").drop("__code")


def products(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """The typed products table: one row per key found in listings or labels (full alignment on key).

    Columns: id, designation, description, text, productid, imageid, prdtypecode, image_name, all text
    except ``id``; a key with no listing has empty text fields and null ids. Both sides are grouped by
    key first, so the full join reuses that partitioning.
    """
    kept = kept_listings(listings)
    codes = key_codes(labels)
    aligned = kept.join(codes, "row_key", "full_outer")
    return aligned.select(
        F.col("row_key").alias("id"),
        blank_as_empty(F.col("designation")).alias("designation"),
        blank_as_empty(F.col("description")).alias("description"),
        catalog_text(F.col("designation"), F.col("description")).alias("text"),
        F.col("productid").cast("string").alias("productid"),
        F.col("imageid").cast("string").alias("imageid"),
        F.col("prdtypecode"),
        image_name(F.col("imageid"), F.col("productid")).alias("image_name"),
    )


def catalog_keys(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct keys of listings and labels together, as ``id``."""
    return (
        listings.select(F.col("row_key").alias("id"))
        .union(labels.select(F.col("row_key").alias("id")))
        .distinct()
    )


def listing_text(listings: DataFrame) -> DataFrame:
    """One row per listing key: ``id`` and its catalog ``text`` from the kept row."""
    kept = kept_listings(listings)
    return kept.select(
        F.col("row_key").alias("id"), catalog_text(F.col("designation"), F.col("description")).alias("text")
    )


def catalog_texts(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, text, prdtypecode`` for every catalog key; a key without a listing has text ``" "``."""
    return products(listings, labels).select("id", "text", "prdtypecode")


def skipped_rows(listings: DataFrame) -> DataFrame:
    """Listing rows a load skips because their key is already present.

    One row per listing row other than the kept one (three equal rows give two). Among the rows equal
    to the kept row, the one with the smallest row id (its scan partition and place in it) is the kept
    one; the smallest id per key is a partially aggregated ``min``, so even a key holding a large share
    of all rows is never gathered into one task.
    """
    rows = with_kept(listings.withColumn("__rid", F.monotonically_increasing_id()))
    is_kept_copy = same_listing() & F.col("delivered_at").eqNullSafe(F.col("kept_delivered_at"))
    first = rows.where(is_kept_copy).groupBy("row_key").agg(F.min("__rid").alias("__first"))
    out = rows.join(first, "row_key", "left").where(F.col("__first").isNull() | (F.col("__rid") != F.col("__first")))
    return out.select("row_key", "delivered_at", "kept_delivered_at", (~same_listing()).alias("changed"))


def skipped_keys(listings: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """``row_key, skipped``: how many listing rows of a key a load skips, for keys with any.

    A key new to the catalog keeps one row; one among the ids ``existing`` keeps none. Only keys are read and shuffled.
    """
    rows = listings.groupBy("row_key").agg(F.count(F.lit(1)).alias("rows"))
    taken = F.lit(1)
    if existing is not None:
        rows = rows.join(existing.select(F.col("id").alias("row_key"), F.lit(0).alias("free")), "row_key", "left")
        taken = F.coalesce("free", F.lit(1))
    return rows.select("row_key", (F.col("rows") - taken).alias("skipped")).where("skipped > 0")


def versions(listings: DataFrame) -> DataFrame:
    """Every version of each listing with the period in which it was current.

    A row whose content equals that of the row before it starts no version. Equal rows are merged before the shuffle by
    key, so a row sent very often costs no more than one sent once.
    """
    by_time = Window.partitionBy("row_key").orderBy(
        "delivered_at", "designation", F.col("description").asc_nulls_first(), "productid", "imageid")
    content = F.struct(*LISTING_FIELDS)
    starts = listings.distinct().withColumn("before", F.lag(content).over(by_time)).where(~F.col("before").eqNullSafe(content))
    return starts.select(
        F.col("row_key").alias("id"), F.row_number().over(by_time).alias("version"), *LISTING_FIELDS,
        F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(by_time).alias("valid_to"))


def delivery_audit(listings: DataFrame) -> DataFrame:
    """Per delivery week: rows, new keys, exact repeats and changed repeats of listing rows."""
    rows = with_kept(listings).select(
        monday_of(utc_date(F.col("delivered_at"))).alias("delivery_week"),
        same_listing().alias("same"),
    )
    weekly = rows.groupBy("delivery_week").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("same")).alias("same_rows")
    )
    kept = kept_listings(listings).groupBy(
        monday_of(utc_date(F.col("delivered_at"))).alias("delivery_week")
    ).agg(F.count(F.lit(1)).alias("new_keys"))
    out = weekly.join(kept, "delivery_week", "left").fillna(0, ["new_keys"])
    return out.select(
        "delivery_week",
        F.col("rows").cast("long").alias("rows"),
        F.col("new_keys").cast("long").alias("new_keys"),
        (F.col("same_rows") - F.col("new_keys")).cast("long").alias("exact_repeats"),
        (F.col("rows") - F.col("same_rows")).cast("long").alias("changed_repeats"),
    )


def label_coverage(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: listing keys, labelled and unlabelled ones, orphan label keys, all-null codes, codes."""
    lkeys = listings.select("row_key").distinct().withColumn("in_listings", F.lit(True))
    lab = labels.groupBy("row_key").agg(
        F.count(F.col("prdtypecode")).alias("non_null"), F.max("prdtypecode").alias("code")
    )
    j = lkeys.join(lab, "row_key", "full_outer")
    summary = j.agg(
        F.count_if(F.col("in_listings").isNotNull()).alias("listing_keys"),
        F.count_if(F.col("in_listings").isNotNull() & (F.col("non_null") > 0)).alias("labeled"),
        F.count_if(F.col("in_listings").isNull() & F.col("non_null").isNotNull()).alias("orphan_label_keys"),
        F.count_if(F.col("non_null") == 0).alias("null_code_keys"),
    )
    codes = distinct_codes(labels).agg(F.count(F.lit(1)).alias("codes"))
    return with_scalars(summary, codes).select(
        F.col("listing_keys").cast("long"),
        F.col("labeled").cast("long"),
        (F.col("listing_keys") - F.col("labeled")).cast("long").alias("unlabeled"),
        F.col("orphan_label_keys").cast("long"),
        F.col("null_code_keys").cast("long"),
        F.col("codes").cast("long"),
    )
