"""Climate queries on small tables made up for the tests, with values worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from thermolog.plans import climate

A, B = "XQW00000001", "XQW00000002"


def line(station, date, value, element="TMAX", flags=",,S,"):
    return f"{station},{date},{element},{value},{flags}"


@pytest.fixture()
def tables_of(spark, scratch):
    def write(years=(), stations=()):
        for name, lines in (("year_file_lines", years), ("station_file_lines", stations)):
            rows = [(i, "f.csv", text, dt.datetime(2025, 1, 1)) for i, text in enumerate(lines)]
            spark.createDataFrame(rows, "line_id long, file_name string, line string, loaded_at timestamp").write.parquet(
                f"{scratch}/{name}.parquet")
        return scratch
    return write


def test_anomaly_compares_each_station_with_itself(spark, tables_of):
    folder = tables_of(stations=[
        line(A, "19610101", 100), line(A, "19900115", 200), line(A, "20000101", 180), line(A, "20000201", 999),
        line(B, "19700101", -50), line(B, "20000103", -50), line(B, "20001301", 0), line(B, "20000104", 0, flags=",X,S,")])
    got = {r.year: tuple(r)[1:] for r in climate.yearly_tmax_anomaly(spark, folder).collect()}
    assert got == {1961: (1, 1, -5.0), 1970: (1, 1, 0.0), 1990: (1, 1, 5.0), 2000: (2, 2, 1.5)}


def test_trend_ignores_which_months_a_year_covers(spark, tables_of):
    # July is 20 degrees warmer than January, and each year 0.1 warmer than the last.
    folder = tables_of(stations=[
        *(line(A, f"{y}0101", y - 2000) for y in range(2000, 2004)),
        *(line(A, f"{y}0701", 200 + y - 2000) for y in range(2000, 2004)), line(B, "20000101", 1)])
    [r] = climate.station_tmax_trends(spark, folder).collect()
    assert tuple(r)[:4] == (A, 4, 2000, 2003)
    assert r.trend == pytest.approx(1.0, abs=1e-9)


def test_heat_waves_cross_months_and_end_with_a_gap(spark, tables_of):
    folder = tables_of(stations=[
        line(A, "20000630", 300), line(A, "20000701", 350), line(A, "20000701", 290), line(A, "20000702", 310),
        line(A, "20000704", 400), line(A, "20000705", 400), line(B, "20000703", 400), line(A, "2000-07-03", 400)])
    assert [tuple(r) for r in climate.heat_waves(spark, folder).collect()] == [
        (A, dt.date(2000, 6, 30), dt.date(2000, 7, 2), 3, 35.0)]


def test_implausible_readings(spark, tables_of):
    folder = tables_of(
        years=[line(A, "20000101", 601), line(A, "20000102", 600), line(A, "20000103", -901),
               line(A, "20000103", -900, "TMIN"), line(A, "20000103", -950, "TMIN")],
        stations=[line(A, "20000102", 50), line(A, "20000102", 51, "TMIN", ",X,S,"), line(A, "20000104", 10),
                  line(A, "20000104", 11, "TMIN"), line(A, "20000104", 10)])
    assert {tuple(r) for r in climate.implausible_readings(spark, folder).collect()} == {
        ("year_file_lines", 0, "range"), ("year_file_lines", 2, "range"), ("year_file_lines", 2, "below_minimum"),
        ("station_file_lines", 2, "below_minimum"), ("station_file_lines", 4, "below_minimum")}


def test_layout_disagreement_pairs_repeats_once(spark, tables_of):
    folder = tables_of(
        years=["﻿" + line(A, "20000101", 100), line(A, "20000101", "100.0"), line(A, "20000102", 40),
               f"{B},20010101,TMAX,70"],
        stations=[line(A, "20000101", 100) + "\r", line(A, "20000105", 20), f"{B},20010101,TMAX,70"])
    got = {r.year: tuple(r)[1:] for r in climate.layout_disagreement_by_year(spark, folder).collect()}
    assert got == {2000: (1, 2, 1, 10.0, 8.0, 6.0), 2001: (0, 1, 0, None, 7.0, None)}
