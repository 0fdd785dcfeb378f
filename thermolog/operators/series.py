"""Yearly series: the grouped mean and the report-shaping steps over it.

A yearly series is ``(year INT, avg_temp DOUBLE)``.  Its size is bounded by the
number of distinct years, not by the data volume, which is why the steps after
the mean can afford single-partition sorts and writes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_YEARS = (1950, 1975, 1990, 2000, 2020)


def yearly_mean(readings: DataFrame, divisor: float = 10.0,
                keys: Sequence[str] = ("year",)) -> DataFrame:
    """Pooled mean per year: every reading weighs the same, repeats count.

    It is a mean over readings, not a mean of station means.  The sum runs
    over the values in tenths and is divided once at the end: whole-number
    sums are exact in any order, so the result does not depend on how the
    input was partitioned.  Spark aggregates partially before the shuffle, so
    only one small row per year and partition crosses the network, however
    skewed the stations are.
    """
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_readings"),
        (F.avg("value") / F.lit(divisor)).alias("avg_temp"),
    )


def to_series(means: DataFrame) -> DataFrame:
    """The stored shape: ``year`` and ``avg_temp``."""
    return means.select(F.col("year").cast("int"), F.col("avg_temp").cast("double"))


def sort_series(series: DataFrame) -> DataFrame:
    """Ascending year."""
    return series.orderBy("year")


def filter_years(series: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Rows whose year is listed; a listed year with no data gives no row."""
    return series.where(F.col("year").isin(*[int(y) for y in years]))


def tag_origin(series: DataFrame, origin: str) -> DataFrame:
    """Add ``origin``, the source path exactly as given."""
    return series.withColumn("origin", F.lit(origin))


def to_report(tagged: DataFrame) -> DataFrame:
    """Report form: ``year, origin, result``."""
    return tagged.select("year", "origin", F.col("avg_temp").alias("result"))


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates are kept."""
    return functools.reduce(DataFrame.unionByName, frames)


def sort_report(report: DataFrame) -> DataFrame:
    """Ascending by year, then origin as a plain string."""
    return report.orderBy("year", "origin")
