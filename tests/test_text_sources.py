"""Text scans and the file-based yearly jobs on built files.

The file contents are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from thermolog.plans import quality, yearly
from thermolog.sources import sinks, text


@pytest.fixture()
def raw(scratch):
    os.makedirs(f"{scratch}/by_year")
    os.makedirs(f"{scratch}/by_station")
    with open(f"{scratch}/by_year/1950.csv", "w", encoding="utf-8") as fh:
        fh.write("﻿A,19500101,TMAX,100,,,7,\n\nA,19500102,TMAX,200\n")
    with open(f"{scratch}/by_year/1951.csv", "w", encoding="utf-8") as fh:
        fh.write("A,19510101,TMAX,50,,,7,\n")
    with open(f"{scratch}/by_station/A.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME\r\n"
                 "A,19500101,TMAX,100,,,7,\r\nA,19500102,TMAX,200\r\n")
    return scratch


def test_scans_drop_terminators_and_a_leading_byte_order_mark(spark, raw):
    years = text.scan_by_year(spark, f"{raw}/by_year/*.csv")
    assert "Exchange" not in years._jdf.queryExecution().toString()
    got = sorted((r["file_name"], r["line"]) for r in years.collect())
    assert got == [("1950.csv", ""), ("1950.csv", "A,19500101,TMAX,100,,,7,"),
                   ("1950.csv", "A,19500102,TMAX,200"), ("1951.csv", "A,19510101,TMAX,50,,,7,")]
    stations = text.scan_by_station(spark, f"{raw}/by_station/*.csv")
    assert "Coalesce" not in stations._jdf.queryExecution().toString()
    lines = [r["line"] for r in stations.collect()]
    assert all(not line.endswith("\r") for line in lines) and len(lines) == 3


def test_a_folder_of_many_files_is_listed_once(spark, scratch):
    for i in range(50):
        with open(f"{scratch}/S{i}.csv", "w") as fh:
            fh.write(f"line {i}\n")
    for other in ("notes.txt", "_S.csv", ".S.csv"):
        with open(f"{scratch}/{other}", "w") as fh:
            fh.write("not a station\n")
    got = text.scan_by_station(spark, f"{scratch}/S*.csv")
    assert "(1 paths)" in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(got.collect()) == sorted((f"S{i}.csv", f"line {i}") for i in range(50))
    # A folder that matches is read too, and one that does not is left alone.
    for name in ("T.csv", "day=1"):
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/S50.csv", "w") as fh:
            fh.write(f"{name}\n")
    assert sorted(r.line for r in text.scan_by_station(spark, f"{scratch}/*.csv").collect()) == sorted(
        ["T.csv", *[f"line {i}" for i in range(50)]])
    with pytest.raises(AnalysisException):
        text.scan_by_station(spark, f"{scratch}/*.dat")


def test_yearly_jobs_store_sorted_series(spark, raw):
    got = yearly.yearly_tmax_from_year_files(spark, f"{raw}/by_year/*.csv", f"{raw}/y")
    assert [tuple(r) for r in got.collect()] == [(1950, 15.0), (1951, 5.0)]
    got = yearly.yearly_tmax_from_station_files(spark, f"{raw}/by_station/*.csv", f"{raw}/s")
    assert [tuple(r) for r in got.collect()] == [(1950, 10.0)]


def test_no_kept_line_fails_and_keeps_previous_output(spark, raw):
    out = f"{raw}/y"
    yearly.yearly_tmax_from_year_files(spark, f"{raw}/by_year/*.csv", out)
    before = sorted(os.listdir(out))
    os.makedirs(f"{raw}/empty")
    with open(f"{raw}/empty/1900.csv", "w") as fh:
        fh.write("A,19000101,TMIN,10,,,7,\n")
    with pytest.raises(sinks.EmptyResultError):
        yearly.yearly_tmax_from_year_files(spark, f"{raw}/empty/*.csv", out)
    assert sorted(os.listdir(out)) == before
    assert sinks.read_written_series(spark, out).count() == 2


def test_quarantine_with_nothing_dropped_is_empty(spark, scratch):
    folder = f"{scratch}/tables"
    # Made-up landed lines that all pass both rules.
    rows = [(1, "a.csv", "A,19500101,TMAX,100,,,7,", None)]
    for t in ("year_file_lines", "station_file_lines"):
        spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line STRING, "
                                    "loaded_at TIMESTAMP_NTZ").write.parquet(
            f"{folder}/{t}.parquet")
    got = quality.quarantine_rejected(spark, folder, f"{scratch}/q")
    assert got.count() == 0 and got.columns == ["source", "line_id", "reason"]
