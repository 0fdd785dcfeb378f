"""Station records: planted breaks, known extreme-value distributions, seasonal limits."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import numpy as np
import pytest

from tests.helpers import assert_same_rows, duck
from thermolog.plans import stations

TEMPS = "station string, day date, temp double"


def split_plainly(values):
    """The same search, written from its definition."""
    n = len(values)
    if n < 2 or max(values) - min(values) <= 1e-9:
        return []
    v = np.var(values)
    scores = [k * (n - k) * (np.mean(values[k:]) - np.mean(values[:k])) ** 2 / (n * v) for k in range(1, n)]
    k = int(np.argmax(scores)) + 1
    if scores[k - 1] <= 12:
        return []
    return [*split_plainly(values[:k]), (k, np.mean(values[k:]) - np.mean(values[:k])),
            *((k + at, shift) for at, shift in split_plainly(values[k:]))]


@pytest.mark.parametrize("seed", range(6))
def test_break_search_equals_its_definition(seed):
    r = np.random.default_rng(seed)
    values = np.concatenate([r.normal(level, 0.5, r.integers(1, 80)) for level in r.normal(0, 1.5, 5)])
    got = stations.breaks_of(values)
    expected = split_plainly(values)
    assert [at for at, _ in got] == [at for at, _ in expected]
    assert np.allclose([s for _, s in got], [s for _, s in expected])
    assert stations.breaks_of(np.full(50, 3.1)) == stations.breaks_of(np.array([])) == []


def test_a_moved_station_is_found_and_dated(spark):
    # Made-up readings: all stations share the weather, and one is moved to a warmer place in March 1985.
    r, rows = random.Random(1), []
    for year in range(1970, 2000):
        for month in range(1, 13):
            weather = r.gauss(0, 2) + 10 * math.sin(month)
            for i in range(12):
                moved = 2.0 if i == 3 and (year, month) >= (1985, 3) else 0.0
                rows += [(f"S{i}", dt.date(year, month, day), weather + i + moved + r.gauss(0, 0.3)) for day in (5, 20)]
    [found] = [b for b in stations.find_breaks(spark.createDataFrame(rows, TEMPS)).collect() if b.station == "S3"]
    assert found.month == dt.date(1985, 3, 1) and found["shift"] == pytest.approx(2 * 11 / 12, abs=0.1)


@pytest.mark.parametrize("shape", [-0.3, -0.1, 1e-6, 0.2, 0.5])
def test_return_levels_recover_a_known_distribution(spark, shape):
    # The quantiles of a distribution stand for its yearly maxima.
    def quantile(p):
        return 30 + 2 * (1 - (-math.log(p)) ** shape) / shape

    n = 4000
    rows = [("A", quantile((i + 0.5) / n)) for i in range(n)] + [("B", 30.0)] * 40 + [("C", 1.0)] * 29
    rows += [("D", 20.0)] * 39 + [("D", 25.0)]
    got = {r.station: r for r in stations.return_levels(spark.createDataFrame(rows, "station string, temp double")).collect()}
    assert got["A"].return_level == pytest.approx(quantile(0.98), abs=0.05) and got["A"].n_years == n
    assert got["B"].return_level is None and got["D"].return_level is None and "C" not in got


def test_limits_reach_over_the_new_year_and_leap_days(spark):
    rows = [("A", dt.date(1970, 12, 30), 9.0), ("A", dt.date(1971, 1, 1), 5.0), ("A", dt.date(1972, 2, 29), 7.0),
            ("A", dt.date(2001, 1, 1), 9.0), ("A", dt.date(2002, 1, 3), 5.5), ("A", dt.date(2003, 2, 28), 7.5), ("A", dt.date(2003, 7, 1), 40.0)]
    days = spark.createDataFrame(rows, TEMPS)
    limits = stations.seasonal_limits(days)
    got = {r.year: (r.n_days, r.hot_days) for r in stations.count_hot_days(days, limits).collect()}
    assert got == {1970: (1, 0), 1971: (1, 0), 1972: (1, 0), 2001: (1, 0), 2002: (1, 1), 2003: (1, 1)}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_hot_days_match_reference_sql(spark, data_root, size):
    sql = (Path(stations.__file__).parent / "hot_days.sql").read_text()
    assert_same_rows(stations.seasonal_hot_days(spark, str(data_root / size)), duck(data_root / size), sql)
    assert stations.station_breaks(spark, str(data_root / size)).columns == ["station", "month", "shift"]
    assert stations.tmax_return_levels(spark, str(data_root / size)).where("isnan(return_level)").isEmpty()
