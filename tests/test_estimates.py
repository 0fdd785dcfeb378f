"""Estimated daily maxima: equal to a fit without the day, better than monthly means, no gaps."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from thermolog.plans import estimates

TEMPS = "station string, day date, temp double"


def terms(day):
    angle = day.timetuple().tm_yday * 2 * math.pi / 365.25
    return np.array([1, math.cos(angle), math.sin(angle), math.cos(2 * angle), math.sin(2 * angle),
                     max(-3, min(3, (day.year - 1980) / 50))])


def fitted(rows, penalty, towards):
    x, y = np.array([terms(d) for _, d, _ in rows]).reshape(-1, 6), np.array([t for *_, t in rows])
    return towards + np.linalg.solve(x.T @ x + np.diag(penalty), x.T @ (y - x @ towards))


def estimated(spark, rows):
    highs = spark.createDataFrame(rows, TEMPS)
    curves = estimates.fit_curves(estimates.station_sums(highs))
    return {(r.station, r.date): (r.temp, r.estimate) for r in estimates.estimate_days(highs, curves).collect()}


def test_each_estimate_equals_a_fit_without_that_day(spark):
    # Made-up readings; station C has a single one, and D one of an impossible year.
    r = random.Random(4)
    days = {(s, dt.date(1990, 1, 1) + dt.timedelta(r.randrange(900))) for s in "AAAB" for _ in range(25)}
    rows = [(s, d, r.gauss(15, 6)) for s, d in sorted(days)]
    rows += [("C", dt.date(2001, 5, 5), 30.0), ("D", dt.date(1700, 1, 1), 3.0), ("D", dt.date(1700, 1, 4), 4.0)]
    got = estimated(spark, rows)
    for row in rows:
        station, day, temp = row
        common = fitted([o for o in rows if o[0] != station], estimates.COMMON_PENALTY, np.zeros(6))
        curve = fitted([o for o in rows if o[0] == station and o != row], estimates.PENALTY, common)
        assert got[station, day][0] == temp and got[station, day][1] == pytest.approx(curve @ terms(day), abs=1e-6)


def test_missing_days_are_filled_from_first_to_last(spark):
    got = estimated(spark, [("A", dt.date(2000, 2, 27), 5.0), ("A", dt.date(2000, 3, 2), 7.0), ("B", dt.date(2010, 1, 1), 1.0)])
    assert sorted(got) == [("A", dt.date(2000, 2, 27) + dt.timedelta(i)) for i in range(5)] + [("B", dt.date(2010, 1, 1))]
    assert [got[key][0] for key in sorted(got)] == [5.0, None, None, None, 7.0, 1.0]
    assert all(math.isfinite(estimate) for _, estimate in got.values())
    assert estimated(spark, [("A", dt.date(2000, 1, 1), 9.0)]) == {("A", dt.date(2000, 1, 1)): (9.0, pytest.approx(0))}
    assert estimated(spark, []) == {}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_estimates_beat_the_mean_of_the_other_days_of_the_month(spark, data_root, size):
    got = estimates.estimate_daily_tmax(spark, str(data_root / size)).toPandas()
    assert not got.duplicated(["station", "date"]).any() and np.isfinite(got.estimate).all()
    month = got.groupby(["station", got.date.map(lambda d: d.month)]).temp
    others = month.transform("size") - 1
    plain = ((month.transform("sum") - got.temp) / others.where(others > 0) - got.temp).abs()
    assert (got.estimate - got.temp).abs()[others > 0].mean() < 0.97 * plain.mean()
