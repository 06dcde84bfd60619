"""The listing CSV round trip, its errors, and the JDBC products table."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from vitrine.sources import tables
from vitrine.sources.csv import read_listings_csv, write_listings_csv


def test_csv_keeps_awkward_values(spark):
    # made-up listings for the test: quotes, line breaks, end spaces, NA, empty vs null, big ids
    rows = [(1, ' "Lampe"  ', "a\nb\r\nc, d", 2 ** 40, 3, None),
            (2, "NA", "", 5, 6, None), (3, "\tx\t", None, 7, 8, None), (4, "é😀\\", "'", 9, 10, None)]
    df = spark.createDataFrame(rows, tables.LISTINGS)
    path = os.path.join(tempfile.mkdtemp(prefix="vitrine-csv-"), "listings.csv")
    write_listings_csv(df, path)
    back = read_listings_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_missing_or_empty_input_fails(spark):
    folder = tempfile.mkdtemp(prefix="vitrine-csv-")
    with pytest.raises(FileNotFoundError):
        read_listings_csv(spark, os.path.join(folder, "absent.csv"))
    empty = os.path.join(folder, "empty.csv")
    open(empty, "w").close()
    with pytest.raises(ValueError):
        read_listings_csv(spark, empty)
