"""Per-run reconciliation and folder checks on a built listing of result
folders.  The listing rows are made up for the test."""

from __future__ import annotations

import pytest

from thermolog.operators.reconcile import ReconciliationError
from thermolog.plans import stored
from thermolog.sources.series_store import MissingSeriesError

S, Y = stored.STATION_DIR, stored.YEAR_DIR


def _files(run, side, rows, name="part-00000-x.csv"):
    out = [(run + side, name, 1, "year,avg_temp")]
    out += [(run + side, name, i + 2, f"{y},{v}") for i, (y, v) in enumerate(rows)]
    out.append((run + side, "_SUCCESS", None, None))
    return out


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    rows = []
    rows += _files("runs/2030-01-01/", S, [(2000, 10.0), (2001, 11.0), (2001, 11.0)])
    rows += _files("runs/2030-01-01/", Y, [(2000, 10.02), (2001, 12.0), (2002, 1.0)])
    rows += _files("runs/2030-02-01/", Y, [(2000, 10.0)])
    rows += [("runs/2030-02-01/" + S, "_SUCCESS", None, None)]
    rows += _files("runs/2030-03-01/", S, [(1990, 1.0)])
    rows += _files("runs/2030-03-01/", Y, [(1991, 1.0)])
    d = tmp_path_factory.mktemp("listing")
    spark.createDataFrame(
        [(i, *r, None) for i, r in enumerate(rows)],
        "entry_id BIGINT, folder STRING, file_name STRING, line_no INT, line STRING, "
        "written_at TIMESTAMP").write.parquet(str(d / "series_files.parquet"))
    return str(d)


def test_run_history_covers_missing_folders_and_empty_pairs(spark, tables_dir):
    got = {r["run"]: tuple(r)[1:] for r in stored.run_history(spark, tables_dir).collect()}
    # 2001 is repeated on the stations side, so it pairs twice.
    assert got["runs/2030-01-01/"] == (3, 1, pytest.approx(100 / 3), False)
    assert got["runs/2030-02-01/"] == (0, 0, None, False)
    assert got["runs/2030-03-01/"] == (0, 0, None, False)


def test_checks_fail_on_missing_folder_or_no_common_year(spark, tables_dir):
    with pytest.raises(MissingSeriesError):
        stored.reconcile_series(spark, tables_dir, "runs/2030-02-01/" + S,
                                "runs/2030-02-01/" + Y)
    with pytest.raises(ReconciliationError):
        stored.overlap(spark, tables_dir, "runs/2030-03-01/" + S, "runs/2030-03-01/" + Y)
    assert stored.chart_series(spark, tables_dir, "runs/2030-02-01/" + S).count() == 0
    status = {r["folder"]: (r["found"], r["n_rows"]) for r in stored.load_sources(
        spark, tables_dir, ["runs/2030-02-01/" + S, "runs/2030-01-01/" + S]).collect()}
    assert status == {"runs/2030-02-01/" + S: (False, None), "runs/2030-01-01/" + S: (True, 3)}


def test_spot_check_skips_missing_folders_and_bad_headers(spark, tables_dir, scratch):
    # A by-station folder whose part file starts with a data line: unreadable.
    bad_dir = f"{scratch}/bad"
    rows = [("runs/2030-04-01/" + S, "part-00000-b.csv", 1, "1950,1.0")]
    spark.createDataFrame([(i, *r, None) for i, r in enumerate(rows)],
                          "entry_id BIGINT, folder STRING, file_name STRING, line_no INT, "
                          "line STRING, written_at TIMESTAMP").unionByName(
        spark.read.parquet(f"{tables_dir}/series_files.parquet")).write.parquet(
        f"{bad_dir}/series_files.parquet")
    out = f"{scratch}/report.csv"
    got = stored.spot_check_report(
        spark, bad_dir, folders=["runs/2030-04-01/" + S, "runs/2030-02-01/" + S,
                                 "runs/2030-01-01/" + Y], years=(2000, 2002), out=out)
    assert sorted((r["year"], r["origin"]) for r in got.collect()) == [
        (2000, "runs/2030-01-01/" + Y), (2002, "runs/2030-01-01/" + Y)]
