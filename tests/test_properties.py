"""Properties: number parsing equals its regular-expression statement; a
series agrees fully with itself; file layout does not change the result."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from thermolog.functions import fields as fx
from thermolog.operators import observations as obs
from thermolog.operators import reconcile as rc
from thermolog.operators import series as sr

_WS = " \t\n\r\f\v"
DECIMAL = re.compile(rf"[{_WS}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[{_WS}]*")
INTEGER = re.compile(rf"[{_WS}]*([+-]?[0-9]+)[{_WS}]*")
ALPHABET = "0123456789+-.eE \tdxNaIf_,"


def expected_decimal(s: str):
    m = DECIMAL.fullmatch(s)
    return float(m.group(1)) if m else None


def expected_integer(s: str):
    m = INTEGER.fullmatch(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


texts = hs.lists(hs.text(alphabet=ALPHABET, max_size=10), min_size=300, max_size=300)
quick = settings(max_examples=4, deadline=None,
                 suppress_health_check=[HealthCheck.function_scoped_fixture,
                                        HealthCheck.too_slow])


@quick
@given(texts)
def test_parse_decimal_equals_its_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    got = {r["i"]: r["d"] for r in df.select("i", fx.parse_decimal("v").alias("d")).collect()}
    for i, v in enumerate(values):
        e = expected_decimal(v)
        if e is None:
            assert got[i] is None, v
        else:
            assert got[i] is not None and (got[i] == e or math.isclose(got[i], e)), v


@quick
@given(texts)
def test_parse_integer_equals_its_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    got = {r["i"]: r["n"] for r in df.select("i", fx.parse_integer("v").alias("n")).collect()}
    for i, v in enumerate(values):
        assert got[i] == expected_integer(v), v


def test_a_finite_series_agrees_fully_with_itself(spark, data_root):
    lines = spark.read.parquet(str(data_root / "sf0.01" / "year_file_lines.parquet"))
    series = sr.to_series(sr.yearly_mean(obs.clean_readings(lines.select("line"))))
    series = series.where(~F.isnan("avg_temp"))
    row = rc.verdict(rc.agreement(rc.flag_tolerance(rc.join_series(series, series)))).first()
    assert row["total"] > 0 and row["matched"] == row["total"] and row["passed"]


def test_file_layout_does_not_change_the_result(spark, data_root):
    lines = spark.read.parquet(str(data_root / "sf0.01" / "year_file_lines.parquet"))

    def mean(df):
        return sorted(tuple(r) for r in sr.yearly_mean(
            obs.clean_readings(df.select("line"))).collect())

    by_file = lines.repartition("file_name")
    shuffled = lines.orderBy(F.rand(7)).repartition(5)
    assert mean(lines) == mean(by_file) == mean(shuffled)
