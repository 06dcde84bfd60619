"""CSV deliveries with changing columns and malformed records. All records are made up for the test."""

import datetime as dt

import pytest

from vitrine.sources.csv import read_csv_deliveries

DAY = "2026-01-05T00:00:00.000000Z"
WHEN = dt.datetime(2026, 1, 5)


def test_records_are_read_by_name_and_bad_ones_keep_their_text(spark, tmp_path):
    first, second = tmp_path / "with space", tmp_path / "b"
    first.mkdir()
    second.mkdir()
    (first / "a.csv").write_text(f',designation,description,productid,imageid,delivered_at\n1,"a ""q""\nb","",5,6,{DAY}\n2,NA,,5000000000,6,{DAY}\n3,"x, y\nz",d,5,6\n')
    (second / "b.csv").write_text(f'delivered_at,color,imageid,productid,description,designation,row_key\n{DAY},red,6,5,d,  t ,4\n{DAY},red,6,n/a,"d\n""e""",t,5\n{DAY},red,6,5,d,t,k\n{DAY},red,6,5,d,t,7,x\n')
    rows = read_csv_deliveries(spark, [str(first), str(second)]).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        (1, 'a "q"\nb', "", 5, 6, WHEN, None, None), (2, "NA", None, 5_000_000_000, 6, WHEN, None, None),
        (3, None, None, None, None, None, "fields", '3,"x, y\nz",d,5,6'), (4, "  t ", "d", 5, 6, WHEN, None, None),
        (5, None, None, None, None, None, "value", f'{DAY},red,6,n/a,"d\n""e""",t,5'),
        (None, None, None, None, None, None, "value", f"{DAY},red,6,5,d,t,k"), (7, None, None, None, None, None, "fields", f"{DAY},red,6,5,d,t,7,x"),
    ], key=str)


def test_missing_files_and_columns_fail(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_deliveries(spark, [str(tmp_path / "none")])
    (tmp_path / "a.csv").write_text(",designation,productid,imageid,delivered_at\n")
    with pytest.raises(ValueError, match="description"):
        read_csv_deliveries(spark, [str(tmp_path)])
    (tmp_path / "b.csv").write_text("")
    with pytest.raises(ValueError, match="empty"):
        read_csv_deliveries(spark, [str(tmp_path)])
