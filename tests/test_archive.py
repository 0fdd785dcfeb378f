"""The archive of readings: which line wins, what is set aside, and how it is stored."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from tests.helpers import assert_same_rows, duck
from thermolog.plans import archive

A = "XQW00000001"
LANDED = "line_id long, file_name string, line string, loaded_at timestamp_ntz"


def landed(spark, folder, name, rows):
    """Rows made up for the test: id, line and day of January 2025 when it was loaded."""
    spark.createDataFrame([(i, "f.csv", line, dt.datetime(2025, 1, day)) for i, line, day in rows], LANDED).write.parquet(
        f"{folder}/{name}.parquet")


def test_the_last_loaded_reading_wins(spark, scratch):
    landed(spark, scratch, "year_file_lines", [
        (1, f"{A},20000101,TMAX,100,,,S,", 3), (2, f"{A},20000101,TMAX,110,,X,S,", 4),
        (9, f"{A},20000102,TMAX,7,,,S,", 5), (3, f"﻿{A},20010103,PRCP, 1.5e1 ", 1),
        (4, f"{A},20010229,TMAX,1", 1), (5, "", 1), (6, f"{A},20010101,tmax,1", 1)])
    landed(spark, scratch, "station_file_lines", [
        (1, f"{A},20000101,TMAX,90,,,S,\r", 2), (2, f"{A},20000102,TMAX,8,,,S,", 5), (3, f"{A},20000102,TMAX,9,,,S,\r", 5),
        (4, "ID,DATE,ELEMENT,DATA_VALUE", 1), (5, f"{A},20010103,PRCP,n/a", 9)])
    out = f"{scratch}/archive"
    got = {tuple(r) for r in archive.build_reading_archive(spark, scratch, out).collect()}
    assert got == {(A, dt.date(2000, 1, 1), "TMAX", 110.0, "X"), (A, dt.date(2000, 1, 2), "TMAX", 9.0, ""),
                   (A, dt.date(2001, 1, 3), "PRCP", 15.0, "")}
    assert {tuple(r) for r in archive.unusable_lines(spark, out).collect()} == {
        ("year_file_lines", 4), ("year_file_lines", 5), ("year_file_lines", 6),
        ("station_file_lines", 4), ("station_file_lines", 5)}
    one = archive.read_archive(spark, out, 2001)
    assert one.count() == 1
    assert "PartitionFilters: [isnotnull(year" in one._jdf.queryExecution().toString()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_archive_matches_reference_sql(spark, data_root, size):
    sql = Path(archive.__file__).with_suffix(".sql").read_text()
    assert_same_rows(archive.build_reading_archive(spark, str(data_root / size)), duck(data_root / size), sql)
