"""Reconciliation of two yearly series: pair, flag, count, judge.

All functions accept optional extra ``keys`` (for example ``run``) so that many
pairs of series are reconciled in one plan: one join and one grouped
aggregate, instead of a driver-side loop with a job per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from thermolog.functions import fields as fx
from thermolog.functions import text as tx

DEFAULT_TOLERANCE = 0.05
DEFAULT_THRESHOLD = 90.0


class ReconciliationError(RuntimeError):
    """The inputs cannot be reconciled, or the agreement is below the threshold."""


def join_series(stations: DataFrame, years: DataFrame, on: Sequence[str] = ("year",),
                suffixes: tuple[str, str] = ("_from_stations", "_from_years")) -> DataFrame:
    """Inner equi-join of two series on ``on``; the value columns get suffixes.

    Years on one side only vanish; a repeated year pairs with every row of the
    other side.  Both sides are yearly series (one row per year and key), so
    AQE turns the join into a broadcast join from the measured sizes.
    """
    on = list(on)
    left = stations.select(*on, F.col("avg_temp").alias("avg_temp" + suffixes[0]))
    right = years.select(*on, F.col("avg_temp").alias("avg_temp" + suffixes[1]))
    return left.join(right, on, "inner")


def with_abs_diff(joined: DataFrame) -> DataFrame:
    """Add ``abs_diff``, the unrounded absolute difference of the pair."""
    return joined.withColumn(
        "abs_diff", fx.abs_diff("avg_temp_from_stations", "avg_temp_from_years"))


def flag_tolerance(joined: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Add ``is_match``: ``|stations - years| <= tolerance``; NULL or NaN is false."""
    return joined.withColumn(
        "is_match",
        fx.within_tolerance("avg_temp_from_stations", "avg_temp_from_years", tolerance))


def agreement(flagged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``total`` pairs, ``matched`` pairs and ``match_pct`` (NULL when total is 0)."""
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if("is_match").alias("matched")]
    grouped = flagged.groupBy(*keys).agg(*aggs) if keys else flagged.agg(*aggs)
    return grouped.withColumn("match_pct", fx.percentage("matched", "total"))


def verdict(summary: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``passed``: the unrounded percentage is at least the threshold."""
    return summary.withColumn(
        "passed", F.coalesce(F.col("match_pct") >= F.lit(float(threshold)), F.lit(False)))


def with_message(verdicts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``message``: pass or fail, the percentage to two decimals, the
    number of pairs and the threshold."""
    return verdicts.withColumn(
        "message", tx.verdict_message("match_pct", "total", "passed", threshold))


def mismatched(flagged: DataFrame) -> DataFrame:
    """Pairs that fail the tolerance test, with their difference."""
    return with_abs_diff(flagged.where(~F.col("is_match"))).drop("is_match")


def one_sided_years(stations: DataFrame, years: DataFrame,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Rows of each series whose year does not occur in the other series."""
    on = [*keys, "year"]
    s = stations.join(years.select(*on).distinct(), on, "left_anti")
    y = years.join(stations.select(*on).distinct(), on, "left_anti")
    return (
        s.select(*on, F.lit("stations").alias("side"), "avg_temp")
        .unionByName(y.select(*on, F.lit("years").alias("side"), "avg_temp"))
    )


def summary_row(summary: DataFrame) -> Row:
    """Collect the one-row summary (a global aggregate, so exactly one row)."""
    return summary.first()


def require_overlap(summary: DataFrame) -> Row:
    """Fail when the series share no year; returns the collected summary row."""
    row = summary_row(summary)
    if row is None or not row["total"]:
        raise ReconciliationError("the two series share no year; nothing to reconcile")
    return row


def require_pass(verdict_row: Row, threshold: float = DEFAULT_THRESHOLD) -> Row:
    """Raise when the verdict failed; returns the row otherwise."""
    if not verdict_row["passed"]:
        pct = verdict_row["match_pct"]
        pct_s = "n/a" if pct is None else f"{pct:.2f}"
        raise ReconciliationError(
            f"agreement {pct_s}% over {verdict_row['total']} common years "
            f"is below the required {threshold:.2f}%")
    return verdict_row
