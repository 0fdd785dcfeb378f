"""Tolerance flag, agreement, verdict and message on hand-built series."""

from __future__ import annotations

import math

import pytest

from thermolog.functions import text as tx
from thermolog.operators import reconcile as rc

NAN = float("nan")


def _series(spark, rows):
    return spark.createDataFrame(rows, "year INT, avg_temp DOUBLE")


def test_tolerance_is_inclusive_binary_and_nan_safe(spark):
    pairs = [(1, 10.0, 10.0, True), (2, 10.0, 10.04, True), (3, 0.05, 0.0, True),
             (4, 20.05, 20.0, False), (5, 10.0, 10.06, False), (6, NAN, 10.0, False),
             (7, None, 10.0, False), (8, 10.0, NAN, False)]
    df = spark.createDataFrame([p[:3] for p in pairs],
                               "year INT, avg_temp_from_stations DOUBLE, "
                               "avg_temp_from_years DOUBLE")
    got = {r["year"]: r["is_match"] for r in rc.flag_tolerance(df).collect()}
    assert got == {p[0]: p[3] for p in pairs}


def test_join_is_inner_and_repeats_pair_with_each_row(spark):
    s = _series(spark, [(2000, 1.0), (2001, 2.0), (2001, 2.5), (2002, 3.0)])
    y = _series(spark, [(2000, 1.0), (2001, 2.0), (2003, 4.0)])
    got = sorted(tuple(r) for r in rc.join_series(s, y).collect())
    assert got == [(2000, 1.0, 1.0), (2001, 2.0, 2.0), (2001, 2.5, 2.0)]
    sided = sorted(tuple(r) for r in rc.one_sided_years(s, y).collect())
    assert sided == [(2002, "stations", 3.0), (2003, "years", 4.0)]


@pytest.mark.parametrize("n_match, passed", [(9, True), (8, False)])
def test_verdict_threshold(spark, n_match, passed):
    s = _series(spark, [(y, 10.0) for y in range(10)])
    y = _series(spark, [(y, 10.0 if y < n_match else 11.0) for y in range(10)])
    summary = rc.verdict(rc.agreement(rc.flag_tolerance(rc.join_series(s, y))))
    row = summary.first()
    assert (row["total"], row["matched"]) == (10, n_match)
    assert row["match_pct"] == pytest.approx(10.0 * n_match)
    assert row["passed"] is passed
    if passed:
        assert rc.require_pass(row) is row
    else:
        with pytest.raises(rc.ReconciliationError):
            rc.require_pass(row)


def test_one_common_year_passes_and_no_common_year_fails(spark):
    s = _series(spark, [(2000, 1.0)] + [(1900 + i, 0.0) for i in range(9)])
    y = _series(spark, [(2000, 1.0)])
    row = rc.require_overlap(rc.verdict(rc.agreement(rc.flag_tolerance(rc.join_series(s, y)))))
    assert row["match_pct"] == 100.0
    none = rc.agreement(rc.flag_tolerance(rc.join_series(s, _series(spark, [(1, 1.0)]))))
    r = none.first()
    assert (r["total"], r["matched"], r["match_pct"]) == (0, 0, None)
    with pytest.raises(rc.ReconciliationError):
        rc.require_overlap(none)


def test_pct_text_rounds_half_to_even(spark):
    df = spark.createDataFrame([(90.625,), (100.0,), (92.3076923,), (0.005,)], "p DOUBLE")
    got = [r[0] for r in df.select(tx.pct_text("p")).collect()]
    assert got == ["90.62", "100.00", "92.31", f"{0.005:.2f}"]


def test_message_states_pct_total_and_threshold(spark):
    s = _series(spark, [(y, 10.0) for y in range(16)])
    y = _series(spark, [(y, 10.0 if y < 13 else 12.0) for y in range(16)])
    out = rc.with_message(rc.verdict(rc.agreement(rc.flag_tolerance(rc.join_series(s, y)))))
    row = out.first()
    assert not row["passed"]
    assert "81.25" in row["message"] and "16" in row["message"] and "90" in row["message"]


def test_mismatched_keeps_nan_pairs(spark):
    s = _series(spark, [(1, NAN), (2, 1.0), (3, 1.0)])
    y = _series(spark, [(1, 1.0), (2, 1.2), (3, 1.0)])
    got = {r["year"]: r["abs_diff"] for r in rc.mismatched(rc.flag_tolerance(
        rc.join_series(s, y))).collect()}
    assert set(got) == {1, 2}
    assert math.isnan(got[1]) and got[2] == pytest.approx(0.2)
