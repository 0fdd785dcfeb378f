"""Parsing and quality rules on hand-built lines, edge cases included.

Every line here is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from thermolog.operators import observations as obs
from thermolog.operators import series as sr

# (line, lenient result in degrees or None for dropped, strict result)
CASES = [
    ("ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME", None, None),
    ("", None, None),
    ("A,19500101,TMAX,100,,,7,", 10.0, 10.0),
    ("A,19500102,TMAX,200,,,7,0700", 20.0, 20.0),
    ("B,19500101,TMAX,-30,,,7,", -3.0, -3.0),
    ("A,19500103,TMIN,50,,,7,", None, None),
    ("A,19500104,TMAX,,,,7,", None, None),
    ("A,19500105,TMAX,999,,I,7,", None, None),
    ("A,19500106,TMAX,n/a,,,7,", None, None),
    ("A,xxxx0101,TMAX,100,,,7,", None, None),
    ("A,19750101,TMAX,300", 30.0, None),
    ("A,19750102,TMAX,100,H", 10.0, None),
    ("A,19750103,TMAX,50,,", 5.0, 5.0),
    ("A,19750104,TMAX,400,, ,7,", None, None),
    ("A,19750105,tmax,400,,,7,", None, None),
    ('A,19750106,"TMAX",400,,,7,', None, None),
    ("A,19750107,TMAX", None, None),
    ("A,19750108,PRCP,400,TMAX,,7,", None, None),
    ("A,19901399,TMAX,125,H,,7,", 12.5, 12.5),
    ("A,1990-06-01,TMAX, 75 ,,,7,", 7.5, 7.5),
    ("A,20000101,TMAX,0,,,7,", 0.0, 0.0),
    ("A,20000102,TMAX,90,,,7,", 9.0, 9.0),
    ("A,20000102,TMAX,90,,,7,", 9.0, 9.0),
    ("A,20100101,TMAX,-9999,,,7,", -999.9, -999.9),
    ("A,20200101,TMAX,250", 25.0, None),
    # Forms beyond the basic table: CR line end, tab padding, fractions,
    # exponents and number syntaxes that are not plain decimals.
    ("A,20300101,TMAX,150,,,7,0700\r", 15.0, 15.0),
    ("A,20300102,TMAX,160\t,,,7,", 16.0, 16.0),
    ("A,20300103,TMAX,215.0,,,7,", 21.5, 21.5),
    ("A,20300104,TMAX,1e2,,,7,", 10.0, 10.0),
    ("A,20300105,TMAX,12d,,,7,", None, None),
    ("A,20300106,TMAX,NaN,,,7,", None, None),
    ("A,20300107,TMAX,0x1p3,,,7,", None, None),
    ("A,20300108,TMAX,1O0,,,7,", None, None),
    ("A,20300109,TMAX,1_0,,,7,", None, None),
    ("A,20300110,TMAX,+40,,,7,", 4.0, 4.0),
    ("A,20300111,TMAX,40,,\r", 4.0, 4.0),
    ("A,20300112,TMAX,40\r", 4.0, None),
    ("﻿A,20300113,TMAX,40,,,7,", 4.0, 4.0),
    ("A, 2030113,TMAX,40,,,7,", 4.0, 4.0),
    ("A,+203,TMAX,40,,,7,", 4.0, 4.0),
    ("junk,,,," + "x" * 25000, None, None),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, line) for i, (line, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "line_id BIGINT, line STRING")


@pytest.mark.parametrize("rule, pos", [(obs.LENIENT, 1), (obs.STRICT, 2)])
def test_clean_readings_follow_each_rule(lines, rule, pos):
    got = {r["line_id"]: r["temp_celsius"]
           for r in obs.clean_readings(lines, rule).collect()}
    expected = {i: c[pos] for i, c in enumerate(CASES) if c[pos] is not None}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_year_of_ignores_the_rest_of_the_date(lines):
    got = {r["line_id"]: r["year"] for r in obs.judged(lines, obs.LENIENT).collect()}
    assert got[18] == 1990  # 19901399
    assert got[19] == 1990  # 1990-06-01
    assert got[9] is None  # xxxx0101
    assert got[0] is None  # header
    assert got[38] == 203  # " 203": the first four characters, trimmed
    assert got[39] == 203  # "+203"


def test_rejection_reason_is_the_first_failing_check(lines):
    got = {r["line_id"]: r["reason"] for r in obs.judged(lines, obs.STRICT).collect()}
    assert got[0] == obs.REASON_YEAR
    assert got[1] == obs.REASON_YEAR
    assert got[5] == obs.REASON_ELEMENT
    assert got[6] == obs.REASON_EMPTY_VALUE
    assert got[7] == obs.REASON_QUALITY
    assert got[8] == obs.REASON_VALUE
    assert got[10] == obs.REASON_QUALITY  # four fields fail the strict rule only
    assert got[13] == obs.REASON_QUALITY  # a space is a flag
    assert got[16] == obs.REASON_EMPTY_VALUE  # three fields: no value field
    assert got[2] is None


def test_parse_observations_keeps_exact_text(spark):
    df = spark.createDataFrame([(1, ""), (2, "A,B"), (3, "S,D,E, v ,m,q,s,t")],
                               "line_id BIGINT, line STRING")
    got = {r["line_id"]: r for r in obs.parse_observations(df).collect()}
    assert (got[1]["station_id"], got[1]["date_str"], got[1]["q_flag"]) == ("", None, None)
    assert (got[2]["date_str"], got[2]["element"]) == ("B", None)
    assert got[3]["data_value"] == " v "
    assert got[3]["q_flag"] == "q"


def test_split_keeps_empty_and_trailing_fields(spark):
    df = spark.createDataFrame([(1, ""), (2, "a,,b,"), (3, 'x,"y,z"')],
                               "line_id BIGINT, line STRING")
    got = {r["line_id"]: r["fields"] for r in obs.split_lines(df).collect()}
    assert got == {1: [""], 2: ["a", "", "b", ""], 3: ["x", '"y', 'z"']}


def test_yearly_mean_is_pooled_over_readings(lines):
    lenient = {r["year"]: r for r in sr.yearly_mean(obs.clean_readings(lines)).collect()}
    assert lenient[1950]["avg_temp"] == pytest.approx(9.0)  # not 6.0, a mean of station means
    assert lenient[1950]["n_readings"] == 3
    assert lenient[1975]["avg_temp"] == pytest.approx(15.0)
    assert lenient[2000]["n_readings"] == 3  # the repeated line counts twice
    assert lenient[2010]["avg_temp"] == pytest.approx(-999.9)
    strict = {r["year"]: r["avg_temp"]
              for r in sr.yearly_mean(obs.clean_readings(lines, obs.STRICT)).collect()}
    assert strict[1975] == pytest.approx(5.0)
    assert 2020 not in strict


def test_yearly_mean_does_not_depend_on_partitioning(lines):
    one = sr.yearly_mean(obs.clean_readings(lines.coalesce(1))).orderBy("year").collect()
    many = sr.yearly_mean(obs.clean_readings(lines.repartition(7))).orderBy("year").collect()
    assert one == many


def test_rules_agree_when_every_line_has_a_flag_field(lines):
    full = lines.where(F.size(F.split("line", ",", -1)) >= 6)
    a = obs.clean_readings(full, obs.LENIENT).orderBy("line_id").collect()
    b = obs.clean_readings(full, obs.STRICT).orderBy("line_id").collect()
    assert a == b


def test_drop_malformed_ignores_element_and_flags(lines):
    got = {r["line_id"] for r in obs.drop_malformed(lines).collect()}
    assert 5 in got and 7 in got  # TMIN, failed flag: still well formed
    assert 0 not in got and 1 not in got and 8 not in got


def test_element_filter_is_exact(spark):
    df = spark.createDataFrame(
        [(1, "A,1,TMAX,1"), (2, "A,1,tmax,1"), (3, 'A,1,"TMAX",1'), (4, "A,1, TMAX,1"),
         (5, "A,1,PRCP,1,TMAX"), (6, "A,1")], "line_id BIGINT, line STRING")
    got = [r["line_id"] for r in obs.filter_element(obs.parse_observations(df)).collect()]
    assert got == [1]


def test_by_element_means_keep_element_text(spark):
    df = spark.createDataFrame(
        [(1, "A,20000101,TMAX,10,,,7,"), (2, "A,20000101,tmax,30,,,7,"),
         (3, "A,20000101,TMAX,20,,,7,"), (4, "A,20000101,PRCP,5")],
        "line_id BIGINT, line STRING")
    readings = obs.clean_readings(df, obs.LENIENT, element=None)
    got = {(r["year"], r["element"]): r["avg_temp"]
           for r in sr.yearly_mean(readings, keys=("year", "element")).collect()}
    assert got == {(2000, "TMAX"): pytest.approx(1.5), (2000, "tmax"): pytest.approx(3.0),
                   (2000, "PRCP"): pytest.approx(0.5)}
