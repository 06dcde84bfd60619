"""The raw listing file as headed CSV: writing it and reading it back with a declared schema.

The first header field is empty (the file's unnamed key column). Fields are quoted when needed, quotes
are doubled, line breaks stay inside quotes, and nothing is trimmed, so every value survives a round
trip: null is an unquoted empty field, the empty string is ``""``, and ``NA`` stays text. A quoted
field may span lines, so each file is read whole by one task; parallelism comes from many files.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# What the reader reports for an unquoted empty field before Spark turns it into null. Only an
# unquoted empty field produces it, so a quoted empty field stays the empty string.
NULL_MARK = "\u0000\u0001null\u0001\u0000"

LISTING_CSV = T.StructType([
    T.StructField("row_key", T.LongType()),
    T.StructField("designation", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("productid", T.LongType()),
    T.StructField("imageid", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
])

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_listings_csv(listings: DataFrame, path: str) -> None:
    """Write listings as headed CSV files (first header field empty) under ``path``."""
    out = listings.select(F.col("row_key").alias(""), "designation", "description", "productid", "imageid",
                          "delivered_at")
    out.write.options(**_OPTIONS, nullValue="", emptyValue='""').mode("errorifexists").csv(path)


def _check_files(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(path)
    status = fs.getFileStatus(hpath)
    files = [s for s in fs.listStatus(hpath) if s.isFile() and not s.getPath().getName().startswith(("_", "."))] \
        if status.isDirectory() else [status]
    if not files or any(f.getLen() == 0 for f in files):
        raise ValueError(f"empty CSV input: {path}")


def read_listings_csv(spark: SparkSession, path: str, schema: T.StructType = LISTING_CSV) -> DataFrame:
    """Read headed listing CSV with a declared schema and multi-line records; a missing or empty
    input is an error."""
    _check_files(spark, path)
    return (spark.read.schema(schema).options(**_OPTIONS, multiLine="true", mode="FAILFAST",
                                              nullValue=NULL_MARK, emptyValue="")
            .csv(path))


def _layouts(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """The CSV files under ``paths`` by their header line, which must not hold a line break.

    Spark finds the first lines; the driver gets the names of the files, which it needs for reading them anyway.
    """
    lines = spark.read.text(list(paths)).where("_metadata.file_block_start = 0")
    placed = lines.select("value", "_metadata.file_path", F.monotonically_increasing_id().alias("place"))
    first = placed.groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.collect():
        files.setdefault(row.header, []).append(unquote(row.file_path))
    return files


def read_csv_deliveries(spark: SparkSession, paths: Sequence[str], schema: T.StructType = LISTING_CSV) -> DataFrame:
    """Every record of headed CSV files whose columns may come in any order: the columns of ``schema``, ``error`` and ``record``.

    ``error`` is null for good records, ``fields`` for a record with more or fewer fields than its header and ``value`` for
    one with a value that isn't of its column's type. Bad records keep their first column if it can be read, and their text
    in ``record``; their other columns are null. Columns that ``schema`` lacks are left out. A missing or empty file and a
    header without one of the columns are errors.
    """
    for path in paths:
        _check_files(spark, path)
    key, parts = schema.names[0], []
    options = {**_OPTIONS, "nullValue": NULL_MARK, "emptyValue": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "record"}
    for header, files in _layouts(spark, paths).items():
        names = [name or key for name in next(csv.reader([header]), [])]
        if missing := set(schema.names) - set(names):
            raise ValueError(f"no column {sorted(missing)} in {files[0]}")
        # columns go by place, so that no name of another column can clash
        place = {name: f"c{names.index(name)}" for name in schema.names}
        types = {place[field.name]: field.dataType for field in schema}
        columns = [f"c{i}" for i in range(len(names))]
        typed = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in columns] + [T.StructField("record", T.StringType())])
        read = spark.read.schema(typed).options(**options, multiLine="true").csv(files)
        as_text = F.from_csv("record", ", ".join(f"{c} string" for c in [*columns, "record"]), {k: v for k, v in options.items() if k != "header"})
        error = F.when(F.col("record").isNotNull(), F.when(F.col("text.record").isNotNull(), "fields").otherwise("value"))
        good = {name: F.when(F.col("record").isNull(), F.col(place[name])) for name in schema.names}
        good[key] = F.coalesce(good[key], F.col(f"text.{place[key]}").try_cast(schema[key].dataType))
        parts.append(read.withColumn("text", as_text).select(*[c.alias(name) for name, c in good.items()], error.alias("error"), "record"))
    return reduce(DataFrame.unionByName, parts)
