"""Filling gaps of monthly runs and withdrawing a published run, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from thermolog.operators.reconcile import ReconciliationError
from thermolog.plans import recovery
from thermolog.sources import sinks

LISTING = "entry_id long, folder string, file_name string, line_no int, line string, written_at timestamp_ntz"
LANDED = "line_id long, file_name string, line string, loaded_at timestamp_ntz"


def listed(spark, folder, files):
    """``files`` maps a path to its lines; None stands for an empty file."""
    rows = []
    for path, lines in files.items():
        at, name = path.rsplit("/", 1)
        rows += [(len(rows) + i, f"{at}/", name, i + 1 if line else None, line, None) for i, line in enumerate(lines or [None])]
    spark.createDataFrame(rows, LISTING).write.parquet(f"{folder}/series_files.parquet")


def test_backfill_uses_only_lines_that_had_arrived(spark, scratch):
    years, stations = "tmax_from_year_files/part-0.csv", "tmax_from_station_files/part-0.csv"
    listed(spark, scratch, {
        f"runs/2025-01-01/{years}": ["year,avg_temp", "2000,5.0"], f"runs/2025-01-01/{stations}": ["year,avg_temp"],
        f"runs/2025-02-01/{years}": None, f"runs/2025-02-01/{stations}": ["year,avg_temp", "2000,1.0"],
        "runs/2025-03-01/other.txt": ["x"], "elsewhere/part-0.csv": ["year,avg_temp"]})
    lines = [("A,20000101,TMAX,100,,,", dt.datetime(2024, 12, 31, 23)), ("A,20000102,TMAX,200,,,", dt.datetime(2025, 1, 1)),
             ("A,20000103,TMAX,600", dt.datetime(2025, 2, 15)), ("A,20010101,TMAX,-50,,,", dt.datetime(2025, 2, 1)),
             ("A,20000101,TMAX,999,,X,", dt.datetime(2024, 1, 1))]
    for name in ("year_file_lines", "station_file_lines"):
        spark.createDataFrame([(i, "f.csv", *line) for i, line in enumerate(lines)], LANDED).write.parquet(
            f"{scratch}/{name}.parquet")
    out = f"{scratch}/out"
    got = {tuple(r) for r in recovery.backfill_missing_series(spark, scratch, out).collect()}
    march = "runs/2025-03-01/tmax_from_"
    assert got == {
        ("runs/2025-01-01/tmax_from_station_files/", 2000, 10.0), ("runs/2025-02-01/tmax_from_year_files/", 2000, 15.0),
        (f"{march}year_files/", 2000, 30.0), (f"{march}year_files/", 2001, -5.0),
        (f"{march}station_files/", 2000, 15.0), (f"{march}station_files/", 2001, -5.0)}
    assert not os.path.exists(f"{out}/runs/2025-01-01/tmax_from_year_files")
    assert [tuple(r) for r in sinks.read_written_series(spark, f"{out}/{march}year_files/").collect()] == [(2000, 30.0), (2001, -5.0)]


@pytest.fixture()
def archive(spark, scratch):
    def files(run, years, stations):
        return {f"runs/{run}/tmax_from_{side}_files/part-0.csv": ["year,avg_temp", *lines]
                for side, lines in (("year", years), ("station", stations))}
    listed(spark, scratch, {
        **files("2025-01-01", ["2000,1.0", "2001,2.0"], ["2000,1.04", "2000,1.0", "1999,NaN"]),
        **files("2025-02-01", ["2000,1.0"], ["2000,1.2"]), **files("2025-03-01", ["2000,1.0"], ["2000,1.0"])})
    return scratch


def test_rollback_serves_the_last_good_run(spark, archive):
    target = sinks.CatalogTarget("rollback_test", f"{archive}/serving")
    got = {tuple(r) for r in recovery.roll_back_published_run(spark, archive, "runs/2025-03-01/", target).collect()}
    assert got == {("from_stations", "runs/2025-01-01/", 3), ("from_years", "runs/2025-01-01/", 2)}
    assert sorted(r.year for r in sinks.read_table_back(spark, target, "from_stations").collect()) == [1999, 2000, 2000]
    with pytest.raises(ReconciliationError):
        recovery.roll_back_published_run(spark, archive, "runs/2025-01-01/", target)
    assert spark.table("rollback_test.from_years").count() == 2


def test_a_failed_load_leaves_both_tables(spark, scratch):
    target = sinks.CatalogTarget("failed_test", f"{scratch}/serving")
    old = spark.createDataFrame([(2000, 1.0)], "year int, avg_temp double")
    sinks.replace_tables({"from_years": old, "from_stations": old}, target)
    broken = old.selectExpr("year", "cast(raise_error('lost') as double) as avg_temp")
    with pytest.raises(Exception, match="lost"):
        sinks.replace_tables({"from_years": old.union(old), "from_stations": broken}, target)
    assert [spark.table(f"failed_test.{t}").count() for t in ("from_years", "from_stations")] == [1, 1]
