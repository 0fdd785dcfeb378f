"""Running yearly means: resume without loss or double counting, late lines
included, and the same result as the batch job.

The landed lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from thermolog.operators import observations as obs
from thermolog.operators import series as sr
from thermolog.schemas import LINES
from thermolog.streaming import yearly as streams


def _lines(spark, rows, start_id):
    t0 = dt.datetime(2020, 1, 1)
    data = [(start_id + i, "f.csv", line, t0 + dt.timedelta(days=d))
            for i, (line, d) in enumerate(rows)]
    return spark.createDataFrame(data, LINES)


FIRST = [("A,19500101,TMAX,100,,,7,", 1), ("A,19500102,TMAX,200,,,7,", 2),
         ("A,19750101,TMAX,300", 3), ("A,19750102,TMAX,50,,,7,", 3)]
# Late lines for years already seen, plus a new year and junk.
SECOND = [("A,19500103,TMAX,-30,,,7,", 400), ("A,20000101,TMAX,90,,,7,", 401),
          ("ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME", 402),
          ("A,20000101,TMAX,90,,,7,", 403)]


def _batch(spark, rows, rule):
    df = _lines(spark, rows, 0)
    return {r["year"]: (r["n_readings"], round(r["avg_temp"], 9))
            for r in sr.yearly_mean(obs.clean_readings(df.select("line"), rule)).collect()}


def _snapshot(spark, out):
    return {r["year"]: (r["n_readings"], round(r["avg_temp"], 9))
            for r in streams.latest_snapshot(spark, out).collect()}


@pytest.mark.parametrize("rule", [obs.LENIENT, obs.STRICT])
def test_resume_equals_batch(spark, scratch, rule):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _lines(spark, FIRST, 0).coalesce(1).write.mode("append").parquet(landing)
    streams.start_yearly_tmax(spark, landing, out, ckpt, rule).awaitTermination()
    assert _snapshot(spark, out) == _batch(spark, FIRST, rule)
    _lines(spark, SECOND, 100).coalesce(1).write.mode("append").parquet(landing)
    streams.start_yearly_tmax(spark, landing, out, ckpt, rule).awaitTermination()
    expected = _batch(spark, FIRST + SECOND, rule)
    assert _snapshot(spark, out) == expected
    # A restart with nothing new counts nothing twice.
    streams.start_yearly_tmax(spark, landing, out, ckpt, rule).awaitTermination()
    assert _snapshot(spark, out) == expected


def test_layout_comparison_stream(spark, scratch):
    y_land, s_land = f"{scratch}/y", f"{scratch}/s"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _lines(spark, FIRST, 0).coalesce(1).write.parquet(y_land)
    _lines(spark, FIRST[:2], 0).coalesce(1).write.parquet(s_land)
    streams.start_layout_comparison(spark, y_land, s_land, out, ckpt).awaitTermination()
    got = {r["year"]: r for r in streams.latest_snapshot(spark, out).collect()}
    assert set(got) == {1950}
    assert got[1950]["is_match"] is True
    _lines(spark, [("A,19750102,TMAX,50,,,7,", 5)], 50).coalesce(1).write.mode(
        "append").parquet(s_land)
    streams.start_layout_comparison(spark, y_land, s_land, out, ckpt).awaitTermination()
    got = {r["year"]: r for r in streams.latest_snapshot(spark, out).collect()}
    assert set(got) == {1950, 1975}
    assert got[1975]["avg_temp_from_years"] == pytest.approx(17.5)
    assert got[1975]["avg_temp_from_stations"] == pytest.approx(5.0)
    assert got[1975]["is_match"] is False


def test_snapshot_retention_keeps_only_this_runs_newest(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for i, (line, d) in enumerate(FIRST):
        _lines(spark, [(line, d)], 10 * i).coalesce(1).write.mode("append").parquet(landing)
    streams.start_yearly_tmax(spark, landing, out, ckpt, obs.LENIENT,
                              keep_snapshots=2, max_files_per_trigger=1).awaitTermination()
    kept = sorted(n for n in os.listdir(out) if n.startswith("batch="))
    assert len(kept) == 2
    assert _snapshot(spark, out) == _batch(spark, FIRST, obs.LENIENT)


def test_rejection_summary_stream_counts_each_dropped_line_once(spark, scratch):
    y_land, s_land = f"{scratch}/y", f"{scratch}/s"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _lines(spark, FIRST, 0).coalesce(1).write.parquet(y_land)
    _lines(spark, FIRST, 0).coalesce(1).write.parquet(s_land)
    streams.start_rejection_summary(spark, y_land, s_land, out, ckpt).awaitTermination()
    _lines(spark, SECOND, 100).coalesce(1).write.mode("append").parquet(y_land)
    streams.start_rejection_summary(spark, y_land, s_land, out, ckpt).awaitTermination()
    got = {(r["source"], r["reason"]): r["n_lines"]
           for r in streams.latest_snapshot(spark, out).collect()}
    # By-station: the four-field line fails the strict rule; by-year: the header.
    assert got == {("station_file_lines", "quality"): 1, ("year_file_lines", "year"): 1}


def test_reading_before_the_first_batch_is_a_clear_error(spark, scratch):
    with pytest.raises(streams.NoSnapshotYet):
        streams.latest_snapshot(spark, f"{scratch}/nothing")
