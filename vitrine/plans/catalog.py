"""Catalog jobs: loading listing and label deliveries into the products table and its code mapping,
and the reports a data team reads about those deliveries.

Every job is a function ``(spark, root)`` over the folder ``root`` that holds the input tables.
Jobs that store a table write it into a fresh run folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they read back, so the result is what was stored.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import catalog as cat
from vitrine.session import run_dir
from vitrine.sources import tables
from vitrine.sources.files import append_absent, exists, publish_parquet

PRODUCT_COLUMNS = ("id", "designation", "description", "text", "productid", "imageid", "prdtypecode", "image_name")


def load_catalog(spark: SparkSession, listings: DataFrame, labels: DataFrame, target: str,
                 load: int | None = None) -> dict:
    """Load deliveries into the catalog at ``target`` (``products`` and ``label_mapping`` tables).

    Existing product rows always win; only keys not yet present are appended. The mapping keeps the
    labels it has and numbers new codes after them; each mapping version is published all or
    nothing, and readers take the newest. A rerun over the same deliveries adds nothing. The keys of
    which listing rows were skipped are stored in a folder of this load below ``skipped_keys``. Returns that
    folder's path and counts of appended products, skipped listing rows and new codes.
    """
    products_path = os.path.join(target, "products")
    mapping_root = os.path.join(target, "label_mapping")

    current = latest_mapping_path(spark, mapping_root)
    if current is None:
        mapping = cat.label_mapping(labels)
        version = 0
    else:
        existing = spark.read.parquet(current)
        mapping = cat.extend_mapping(existing, labels)
        version = int(os.path.basename(current).split("=")[1]) + 1
    new_path = os.path.join(mapping_root, f"version={version:06d}")
    publish_parquet(spark, mapping, new_path, unique=["prdtypecode"])
    new_codes = spark.read.parquet(new_path).count() - (0 if current is None else spark.read.parquet(current).count())

    rows = cat.products(listings, labels)
    if load is not None:
        rows = rows.withColumn("loaded_in", F.lit(load).cast("int"))
    existing = spark.read.schema(rows.schema).parquet(products_path) if exists(spark, products_path) else None
    skipped_path = os.path.join(target, "skipped_keys", uuid.uuid4().hex)
    publish_parquet(spark, cat.skipped_keys(listings, existing), skipped_path)
    skipped = spark.read.parquet(skipped_path).agg(F.coalesce(F.sum("skipped"), F.lit(0))).first()[0]
    appended = append_absent(spark, rows, products_path, ["id"])
    return {"appended": appended, "skipped_rows": skipped, "skipped_keys": skipped_path, "new_codes": new_codes}


def latest_mapping_path(spark: SparkSession, mapping_root: str) -> str | None:
    from vitrine.sources.files import child_dirs

    versions = [d for d in child_dirs(spark, mapping_root) if d.startswith("version=")]
    return os.path.join(mapping_root, versions[-1]) if versions else None


def read_catalog(spark: SparkSession, target: str) -> DataFrame:
    """The stored products with the ``label`` of their code from the newest mapping."""
    products = spark.read.parquet(os.path.join(target, "products"))
    mapping = spark.read.parquet(latest_mapping_path(spark, os.path.join(target, "label_mapping")))
    return cat.attach_label(products, mapping)


def catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load all deliveries into a new catalog and return the products with their labels."""
    target = run_dir(spark, "catalog")
    load_catalog(spark, tables.listings(spark, root), tables.listing_labels(spark, root), target)
    return read_catalog(spark, target).select(*PRODUCT_COLUMNS, "label")


INCREMENTAL_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def catalog_incremental_load(spark: SparkSession, root: str, cutoff: dt.datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Build the catalog from deliveries before ``cutoff``, then apply every delivery.

    Keys of the first load keep their first-load row; later keys are appended and later codes are
    numbered after the existing ones. ``loaded_in`` says which load wrote each row.
    """
    target = run_dir(spark, "catalog")
    listings = tables.listings(spark, root)
    labels = tables.listing_labels(spark, root)
    before = F.col("delivered_at") < F.lit(cutoff)
    load_catalog(spark, listings.where(before), labels.where(before), target, load=1)
    load_catalog(spark, listings, labels, target, load=2)
    return read_catalog(spark, target).select(*PRODUCT_COLUMNS, "label", "loaded_in")


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Number the distinct type codes from 0 in string order; write and return the mapping table."""
    path = os.path.join(run_dir(spark, "label_mapping"), "version=000000")
    publish_parquet(spark, cat.label_mapping(tables.listing_labels(spark, root)), path, unique=["prdtypecode"])
    return spark.read.parquet(path).select("prdtypecode", F.col("label").cast("int"))


def skipped_ids_report(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows a load skips because their key is already present, and whether they changed."""
    return cat.skipped_rows(tables.listings(spark, root))


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered version of each listing and when it was current, to rebuild the catalog of any date."""
    return cat.versions(tables.listings(spark, root))


def duplicate_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per weekly delivery: rows, new keys, exact repeats and changed repeats."""
    return cat.delivery_audit(tables.listings(spark, root))


def label_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Listings with and without labels, labels without listings, null codes and distinct codes."""
    return cat.label_coverage(tables.listings(spark, root), tables.listing_labels(spark, root))


def listing_lookup(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """Catalog text and label of the requested keys (a one-column ``id`` frame); unknown keys drop."""
    listings = tables.listings(spark, root)
    labels = tables.listing_labels(spark, root)
    wanted = keys.select(F.col("id").alias("row_key")).distinct()
    texts = cat.listing_text(listings.join(wanted, "row_key", "left_semi"))
    codes = cat.key_codes(labels.join(wanted, "row_key", "left_semi")).withColumnRenamed("row_key", "id")
    rows = texts.join(codes, "id", "left")
    return cat.attach_label(rows, cat.label_mapping(labels)).select("id", "text", "label")


def newest_ids(spark: SparkSession, root: str, k: int | None = 1000) -> DataFrame:
    """Distinct listing keys, highest first, with ``rank`` from 1; only the first ``k`` when given."""
    from vitrine.operators.ranking import ranked_desc

    keys = tables.listings(spark, root).select("row_key").distinct()
    return ranked_desc(keys, "row_key", k=k, name="rank").select("row_key", F.col("rank").cast("int"))


# SQL (DuckDB) stating what the catalog jobs return, over the input tables registered as views; the
# tests compare the jobs with it.

KEPT_LISTINGS_SQL = """
    kept AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY delivered_at, designation,
                   description NULLS FIRST, productid, imageid) AS rn
            FROM listings) WHERE rn = 1),
    codes AS (SELECT row_key, CAST(max(prdtypecode) AS VARCHAR) AS prdtypecode FROM listing_labels GROUP BY row_key),
    mapping AS (
        SELECT prdtypecode, CAST(row_number() OVER (ORDER BY prdtypecode) - 1 AS INTEGER) AS label
        FROM (SELECT DISTINCT CAST(prdtypecode AS VARCHAR) AS prdtypecode FROM listing_labels
              WHERE prdtypecode IS NOT NULL))
"""

CATALOG_INGEST_SQL = f"""
WITH {KEPT_LISTINGS_SQL},
    aligned AS (
        SELECT coalesce(k.row_key, c.row_key) AS id, k.designation AS d, k.description AS e,
               k.productid, k.imageid, c.prdtypecode
        FROM kept k FULL OUTER JOIN codes c ON k.row_key = c.row_key)
SELECT id,
       CASE WHEN d IS NULL OR d = 'NA' THEN '' ELSE d END AS designation,
       CASE WHEN e IS NULL OR e = 'NA' THEN '' ELSE e END AS description,
       (CASE WHEN d IS NULL OR d = 'NA' THEN '' ELSE d END) || ' ' ||
       (CASE WHEN e IS NULL OR e = 'NA' THEN '' ELSE e END) AS text,
       CAST(productid AS VARCHAR) AS productid, CAST(imageid AS VARCHAR) AS imageid,
       a.prdtypecode,
       'image_' || CAST(imageid AS VARCHAR) || '_product_' || CAST(productid AS VARCHAR) AS image_name,
       m.label
FROM aligned a LEFT JOIN mapping m ON a.prdtypecode = m.prdtypecode
"""

LABEL_ENCODE_SQL = """
SELECT prdtypecode, CAST(row_number() OVER (ORDER BY prdtypecode) - 1 AS INTEGER) AS label
FROM (SELECT DISTINCT CAST(prdtypecode AS VARCHAR) AS prdtypecode FROM listing_labels WHERE prdtypecode IS NOT NULL)
"""

CATALOG_INCREMENTAL_LOAD_SQL = """
WITH l1 AS (SELECT * FROM listings WHERE delivered_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
     b1 AS (SELECT * FROM listing_labels WHERE delivered_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
     kept1 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY delivered_at,
               designation, description NULLS FIRST, productid, imageid) AS rn FROM l1) WHERE rn = 1),
     kept2 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY delivered_at,
               designation, description NULLS FIRST, productid, imageid) AS rn FROM listings) WHERE rn = 1),
     codes1 AS (SELECT row_key, CAST(max(prdtypecode) AS VARCHAR) AS prdtypecode FROM b1 GROUP BY row_key),
     codes2 AS (SELECT row_key, CAST(max(prdtypecode) AS VARCHAR) AS prdtypecode FROM listing_labels GROUP BY row_key),
     p1 AS (SELECT coalesce(k.row_key, c.row_key) AS id, k.designation AS d, k.description AS e, k.productid,
                   k.imageid, c.prdtypecode, 1 AS loaded_in
            FROM kept1 k FULL OUTER JOIN codes1 c ON k.row_key = c.row_key),
     p2 AS (SELECT coalesce(k.row_key, c.row_key) AS id, k.designation AS d, k.description AS e, k.productid,
                   k.imageid, c.prdtypecode, 2 AS loaded_in
            FROM kept2 k FULL OUTER JOIN codes2 c ON k.row_key = c.row_key),
     final AS (SELECT * FROM p1 UNION ALL SELECT * FROM p2 WHERE id NOT IN (SELECT id FROM p1)),
     m1 AS (SELECT prdtypecode, row_number() OVER (ORDER BY prdtypecode) - 1 AS label
            FROM (SELECT DISTINCT CAST(prdtypecode AS VARCHAR) AS prdtypecode FROM b1 WHERE prdtypecode IS NOT NULL)),
     m2 AS (SELECT prdtypecode, (SELECT count(*) FROM m1) + row_number() OVER (ORDER BY prdtypecode) - 1 AS label
            FROM (SELECT DISTINCT CAST(prdtypecode AS VARCHAR) AS prdtypecode FROM listing_labels
                  WHERE prdtypecode IS NOT NULL AND CAST(prdtypecode AS VARCHAR) NOT IN (SELECT prdtypecode FROM m1))),
     mapping AS (SELECT * FROM m1 UNION ALL SELECT * FROM m2)
SELECT id,
       CASE WHEN d IS NULL OR d = 'NA' THEN '' ELSE d END AS designation,
       CASE WHEN e IS NULL OR e = 'NA' THEN '' ELSE e END AS description,
       (CASE WHEN d IS NULL OR d = 'NA' THEN '' ELSE d END) || ' ' ||
       (CASE WHEN e IS NULL OR e = 'NA' THEN '' ELSE e END) AS text,
       CAST(productid AS VARCHAR) AS productid, CAST(imageid AS VARCHAR) AS imageid, f.prdtypecode,
       'image_' || CAST(imageid AS VARCHAR) || '_product_' || CAST(productid AS VARCHAR) AS image_name,
       CAST(m.label AS INTEGER) AS label, CAST(loaded_in AS INTEGER) AS loaded_in
FROM final f LEFT JOIN mapping m ON f.prdtypecode = m.prdtypecode
"""

SKIPPED_IDS_REPORT_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY delivered_at, designation,
           description NULLS FIRST, productid, imageid) AS rn FROM listings),
     kept AS (SELECT * FROM ranked WHERE rn = 1)
SELECT r.row_key, r.delivered_at, k.delivered_at AS kept_delivered_at,
       NOT (r.designation IS NOT DISTINCT FROM k.designation AND r.description IS NOT DISTINCT FROM k.description
            AND r.productid IS NOT DISTINCT FROM k.productid AND r.imageid IS NOT DISTINCT FROM k.imageid) AS changed
FROM ranked r JOIN kept k ON r.row_key = k.row_key WHERE r.rn > 1
"""

LISTING_HISTORY_SQL = """
WITH ordered AS (
    SELECT *, row_number() OVER w AS i, lag(designation) OVER w AS d, lag(description) OVER w AS e,
           lag(productid) OVER w AS p, lag(imageid) OVER w AS m
    FROM listings
    WINDOW w AS (PARTITION BY row_key ORDER BY delivered_at, designation, description NULLS FIRST, productid, imageid)),
     starts AS (
    SELECT * FROM ordered WHERE i = 1 OR designation IS DISTINCT FROM d OR description IS DISTINCT FROM e
           OR productid IS DISTINCT FROM p OR imageid IS DISTINCT FROM m)
SELECT row_key AS id, CAST(row_number() OVER v AS INTEGER) AS version, designation, description, productid, imageid,
       delivered_at AS valid_from, lead(delivered_at) OVER v AS valid_to
FROM starts WINDOW v AS (PARTITION BY row_key ORDER BY i)
"""

DUPLICATE_DELIVERY_AUDIT_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY delivered_at, designation,
           description NULLS FIRST, productid, imageid) AS rn FROM listings),
     kept AS (SELECT * FROM ranked WHERE rn = 1),
     rows AS (
        SELECT CAST(date_trunc('week', CAST(timezone('UTC', r.delivered_at) AS DATE)) AS DATE) AS delivery_week,
               r.rn = 1 AS is_new,
               (r.designation IS NOT DISTINCT FROM k.designation AND r.description IS NOT DISTINCT FROM k.description
                AND r.productid IS NOT DISTINCT FROM k.productid AND r.imageid IS NOT DISTINCT FROM k.imageid) AS same
        FROM ranked r JOIN kept k ON r.row_key = k.row_key)
SELECT delivery_week, count(*) AS rows, count(*) FILTER (WHERE is_new) AS new_keys,
       count(*) FILTER (WHERE NOT is_new AND same) AS exact_repeats,
       count(*) FILTER (WHERE NOT is_new AND NOT same) AS changed_repeats
FROM rows GROUP BY delivery_week
"""

LABEL_COVERAGE_REPORT_SQL = """
WITH lk AS (SELECT DISTINCT row_key FROM listings),
     lab AS (SELECT row_key, count(prdtypecode) AS non_null FROM listing_labels GROUP BY row_key)
SELECT (SELECT count(*) FROM lk) AS listing_keys,
       (SELECT count(*) FROM lk JOIN lab USING (row_key) WHERE non_null > 0) AS labeled,
       (SELECT count(*) FROM lk) - (SELECT count(*) FROM lk JOIN lab USING (row_key) WHERE non_null > 0) AS unlabeled,
       (SELECT count(*) FROM lab WHERE row_key NOT IN (SELECT row_key FROM lk)) AS orphan_label_keys,
       (SELECT count(*) FROM lab WHERE non_null = 0) AS null_code_keys,
       (SELECT count(DISTINCT prdtypecode) FROM listing_labels) AS codes
"""

NEWEST_IDS_SQL = """
SELECT row_key, CAST(row_number() OVER (ORDER BY row_key DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT row_key FROM listings) ORDER BY row_key DESC LIMIT 1000
"""

PRODUCTS_TEXT_SQL = f"""
WITH {KEPT_LISTINGS_SQL}
SELECT coalesce(k.row_key, c.row_key) AS id,
       (CASE WHEN k.designation IS NULL OR k.designation = 'NA' THEN '' ELSE k.designation END) || ' ' ||
       (CASE WHEN k.description IS NULL OR k.description = 'NA' THEN '' ELSE k.description END) AS text,
       c.prdtypecode
FROM kept k FULL OUTER JOIN codes c ON k.row_key = c.row_key
"""

LISTING_PRODUCTS_SQL = f"""
WITH {KEPT_LISTINGS_SQL}
SELECT k.row_key AS id,
       CASE WHEN designation IS NULL OR designation = 'NA' THEN '' ELSE designation END AS designation,
       CASE WHEN description IS NULL OR description = 'NA' THEN '' ELSE description END AS description,
       (CASE WHEN designation IS NULL OR designation = 'NA' THEN '' ELSE designation END) || ' ' ||
       (CASE WHEN description IS NULL OR description = 'NA' THEN '' ELSE description END) AS text,
       CAST(productid AS VARCHAR) AS productid, CAST(imageid AS VARCHAR) AS imageid, c.prdtypecode,
       'image_' || CAST(imageid AS VARCHAR) || '_product_' || CAST(productid AS VARCHAR) AS image_name
FROM kept k LEFT JOIN codes c ON k.row_key = c.row_key
"""
