"""Reading stored series from a landed listing and from real CSV folders."""

from __future__ import annotations

import math
import os

import pytest

from thermolog.sources import series_store as st
from thermolog.sources import sinks

LISTING = [
    # A normal folder: marker, check file with junk text, one part file.
    ("r/a/", "_SUCCESS", None, None),
    ("r/a/", ".part-00000-x.csv.crc", 1, "crc#junk"),
    ("r/a/", "part-00000-x.csv", 1, "year,avg_temp"),
    ("r/a/", "part-00000-x.csv", 2, "1950,10.5"),
    ("r/a/", "part-00000-x.csv", 3, "1951,NaN"),
    # A series split over two part files.
    ("r/b/", "part-00000-y.csv", 1, "year,avg_temp"),
    ("r/b/", "part-00000-y.csv", 2, "1950,10.0"),
    ("r/b/", "part-00001-y.csv", 1, "year,avg_temp"),
    ("r/b/", "part-00001-y.csv", 2, "1951,11.0"),
    # Only a marker: missing.
    ("r/c/", "_SUCCESS", None, None),
    # A header-only file: found, no rows.
    ("r/d/", "part-00000-z.csv", 1, "year,avg_temp"),
    # A wrong header.
    ("r/e/", "part-00000-w.csv", 1, "avg_temp,year"),
    ("r/e/", "part-00000-w.csv", 2, "10.0,1950"),
    # A folder whose name only starts like another.
    ("r/a/x/", "part-00000-v.csv", 1, "year,avg_temp"),
    ("r/a/x/", "part-00000-v.csv", 2, "1999,1.0"),
]


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame(
        LISTING, "folder STRING, file_name STRING, line_no INT, line STRING")


def test_series_reads_all_part_files_and_keeps_nan(listing):
    a = sorted(tuple(r) for r in st.read_listing_series(listing, "r/a/").collect())
    assert a[0] == (1950, 10.5) and a[1][0] == 1951 and math.isnan(a[1][1])
    b = sorted(tuple(r) for r in st.read_listing_series(listing, "r/b/").collect())
    assert b == [(1950, 10.0), (1951, 11.0)]


def test_missing_folder_and_bad_header_fail(listing):
    with pytest.raises(st.MissingSeriesError):
        st.read_listing_series(listing, "r/c/")
    with pytest.raises(st.BadHeaderError):
        st.read_listing_series(listing, "r/e/")
    assert st.read_listing_series(listing, "r/d/").count() == 0


def test_load_sources_policies(spark, listing):
    folders = ["r/a/", "r/c/", "r/d/", "r/b/"]
    got = [tuple(r) for r in st.load_sources(spark, listing, folders).collect()]
    assert got == [("r/a/", True, 2), ("r/c/", False, None), ("r/d/", True, 0),
                   ("r/b/", True, 2)]
    with pytest.raises(st.MissingSeriesError):
        st.load_sources(spark, listing, folders, on_missing=st.RAISE)


def test_real_folder_round_trip(spark, scratch):
    series = spark.createDataFrame([(1951, 2.0), (1950, float("nan")), (1952, -1.5)],
                                   "year INT, avg_temp DOUBLE")
    out = f"{scratch}/series"
    sinks.write_series(series, out)
    got = sorted(tuple(r) for r in st.read_series_folder(spark, out).collect())
    assert got[0][0] == 1950 and math.isnan(got[0][1])
    assert got[1:] == [(1951, 2.0), (1952, -1.5)]
    assert st.read_series_folder(spark, f"{scratch}/nothing", on_missing=st.SKIP) is None
    with pytest.raises(st.MissingSeriesError):
        st.read_series_folder(spark, f"{scratch}/nothing")


def test_real_folder_with_swapped_header_is_an_error(spark, scratch):
    folder = f"{scratch}/swapped"
    os.makedirs(folder)
    with open(f"{folder}/part-00000-a.csv", "w") as fh:
        fh.write("avg_temp,year\n10.5,1950\n")
    with pytest.raises(Exception, match="(?i)header|schema|year"):
        st.read_series_folder(spark, folder).collect()
