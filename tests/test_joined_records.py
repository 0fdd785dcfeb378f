"""Records that ran together into one line, on made-up lines and against reference SQL."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from tests.helpers import assert_same_rows, duck
from thermolog.operators import observations as obs
from thermolog.plans import joined_records, stations

A, B = "XQW00000001,20000101,TMAX,100,,,S,", "XQW00000002,20010101,TMAX,300,,,S,0700"


def test_joined_lines_give_way_to_their_records(spark):
    # Made-up lines: text before the first start, a final carriage return, two plain lines.
    texts = ["junk," + A + B + "\r", A, "ID,DATE,ELEMENT,DATA_VALUE", A + "XQW00000003,2000"]
    lines = spark.createDataFrame([(i, t, dt.date(2025, 1, 1)) for i, t in enumerate(texts)], "line_id long, line string, day date")
    records = joined_records.split_records(lines)
    assert [(r.line_id, r.record_no, r.line) for r in records.orderBy("record_no").collect()] == [(0, 1, A), (0, 2, B)]
    repaired = joined_records.replace_joined(lines, records)
    years = sorted(r.year for r in obs.clean_readings(repaired).collect())
    assert repaired.count() == 5 and years == [2000, 2000, 2000, 2001]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_records_and_normals_match_reference_sql(spark, data_root, size):
    folder, plans = str(data_root / size), Path(stations.__file__).parent
    con = duck(data_root / size)
    assert_same_rows(joined_records.recover_joined_records(spark, folder), con, (plans / "joined_records.sql").read_text())
    assert_same_rows(stations.climate_normals(spark, folder), con, (plans / "normals.sql").read_text())
