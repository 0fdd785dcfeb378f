"""Jobs over real series folders and raw text files."""

from __future__ import annotations

import os

import pytest

from thermolog.__main__ import main
from thermolog.operators.reconcile import ReconciliationError
from thermolog.plans import refresh, stored
from thermolog.sources import sinks


def _write(spark, path, rows):
    sinks.write_series(spark.createDataFrame(rows, "year INT, avg_temp DOUBLE"), path)


@pytest.fixture()
def folders(spark, scratch):
    s, y = f"{scratch}/stations", f"{scratch}/years"
    _write(spark, s, [(1950, 10.0), (1975, 5.0), (1990, 10.0), (2000, 6.0), (2010, -999.9)])
    _write(spark, y, [(1950, 10.0), (1975, 15.0), (1990, 10.0), (2000, 6.0), (2010, -999.9),
                      (2020, 25.0)])
    return s, y


def test_reconcile_folders_publishes_then_fails(spark, scratch, folders):
    target = sinks.CatalogTarget("serving_folders", f"{scratch}/serving")
    with pytest.raises(ReconciliationError):
        stored.reconcile_folders(spark, *folders, target=target)
    # Published before the verdict, whole and unjoined.
    assert spark.table("serving_folders.from_years").count() == 6
    row = stored.reconcile_folders(spark, *folders, target=target,
                                   raise_on_fail=False).first()
    assert (row["total"], row["matched"], row["passed"]) == (5, 4, False)
    assert "80.00" in row["message"]


def test_spot_check_folders_skips_missing_and_writes_nothing_without_sources(
        spark, scratch, folders):
    out = f"{scratch}/check/final.csv"
    rows = stored.spot_check_folders(spark, [folders[1], f"{scratch}/none", folders[0]], out)
    got = [(r["year"], r["origin"]) for r in rows.collect()]
    assert len(got) == 9
    only_years = stored.spot_check_folders(spark, [folders[1], f"{scratch}/none"],
                                           f"{scratch}/check/one.csv")
    assert sorted(r["year"] for r in only_years.collect()) == [1950, 1975, 1990, 2000, 2020]
    assert stored.spot_check_folders(spark, [f"{scratch}/none"], f"{scratch}/x.csv") is None
    assert not os.path.exists(f"{scratch}/x.csv")
    assert stored.chart_series_folder(spark, f"{scratch}/none").count() == 0
    years = [r["year"] for r in stored.chart_series_folder(spark, folders[1]).collect()]
    assert years == sorted(years) and len(years) == 6


def test_refresh_from_text_files(spark, scratch):
    os.makedirs(f"{scratch}/by_year")
    os.makedirs(f"{scratch}/by_station")
    # Made-up raw files: a header, a short by-year line and a CR LF file.
    with open(f"{scratch}/by_year/1950.csv", "w") as fh:
        fh.write("A,19500101,TMAX,100,,,7,\nA,19500102,TMAX,200\nB,19500101,TMAX,-30,,,7,\n")
    with open(f"{scratch}/by_station/A.csv", "w", newline="") as fh:
        fh.write("ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME\r\n"
                 "A,19500101,TMAX,100,,,7,\r\nA,19500102,TMAX,200,,,7,\r\n")
    with open(f"{scratch}/by_station/B.csv", "w") as fh:
        fh.write("B,19500101,TMAX,-30,,,7,\n")
    target = sinks.CatalogTarget("serving_refresh", f"{scratch}/serving")
    row = refresh.refresh_from_files(spark, f"{scratch}/by_year/*.csv",
                                     f"{scratch}/by_station/*.csv", f"{scratch}/out",
                                     target).first()
    assert (row["total"], row["matched"], row["passed"]) == (1, 1, True)
    assert os.path.exists(f"{scratch}/out/final_check/final_check.csv")
    assert main(["spot-check-folders", f"{scratch}/cli.csv",
                 f"{scratch}/out/tmax_from_year_files/"]) == 0


def test_spot_check_folders_skips_an_unreadable_folder(spark, scratch, folders):
    bad = f"{scratch}/bad"
    os.makedirs(bad)
    with open(f"{bad}/part-00000-a.csv", "w") as fh:
        fh.write("avg_temp,year\n10.5,1950\n")
    rows = stored.spot_check_folders(spark, [bad, folders[1]], f"{scratch}/c.csv")
    assert {r["origin"] for r in rows.collect()} == {folders[1]}


def test_run_history_over_a_folder_tree(spark, scratch):
    root = f"{scratch}/archive"
    _write(spark, f"{root}/runs/2030-01-01/tmax_from_station_files",
           [(2000, 10.0), (2001, 11.0)])
    _write(spark, f"{root}/runs/2030-01-01/tmax_from_year_files",
           [(2000, 10.01), (2001, 12.0), (2002, 3.0)])
    _write(spark, f"{root}/runs/2030-02-01/tmax_from_year_files", [(2000, 10.0)])
    # A run whose only part file holds nothing but its header.
    os.makedirs(f"{root}/runs/2030-03-01/tmax_from_year_files")
    with open(f"{root}/runs/2030-03-01/tmax_from_year_files/part-00000-a.csv", "w") as fh:
        fh.write("year,avg_temp\n")
    got = {r["run"]: tuple(r)[1:] for r in stored.run_history_folders(spark, root).collect()}
    assert got == {"runs/2030-01-01/": (2, 1, 50.0, False),
                   "runs/2030-02-01/": (0, 0, None, False),
                   "runs/2030-03-01/": (0, 0, None, False)}
    assert main(["run-history-folders", root, "--out", f"{scratch}/history"]) == 0
    assert spark.read.parquet(f"{scratch}/history").count() == 3
    assert stored.run_history_folders(spark, f"{scratch}/empty").count() == 0


def test_reconcile_folders_command_exits_1_on_a_failed_verdict(spark, folders):
    # 4 of the 5 common years agree: 80 %, below 90 %.
    assert main(["reconcile-folders", *folders]) == 1
    assert main(["run-history-folders", folders[0]]) == 0
