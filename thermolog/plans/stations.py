"""Questions about each station's own record: breaks, extremes and seasonal heat.

All start from the kept maximum temperatures of the by-station feed.  They are reduced to
one row per station and month, year or day before anything is sorted or compared, so even
a busy station's group is bounded by the calendar.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolog import session
from thermolog.functions import fields as fx
from thermolog.operators import observations as obs
from thermolog.plans.climate import readings
from thermolog.sources import tables

#: Least test value of a break; pure chance seldom exceeds it in a long record.
LEAST_BREAK = 12.0
#: Differences below this are rounding.
SAME = 1e-9
BASE_YEARS = (1961, 1990)
NORMAL_YEARS = (1991, 2020)
#: Columns of the climate normals and the element that each one averages.
NORMALS = {"tmax": "TMAX", "tmin": "TMIN", "prcp": "PRCP"}


def dated_temps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``station``, ``day`` and ``temp`` in °C of every kept line with a real date."""
    kept = readings(spark, tables_dir, tables.STATION_FILE_LINES, obs.STRICT)
    return kept.select(F.col("station_id").alias("station"), fx.real_date("date_str").alias("day"), "temp").where(
        "day is not null")


def daily_highs(temps: DataFrame) -> DataFrame:
    """The highest ``temp`` of each station and day."""
    return temps.groupBy("station", "day").agg(F.max("temp").alias("temp"))


# --- breaks ---------------------------------------------------------------------

def monthly_values(temps: DataFrame) -> DataFrame:
    """``station``, ``month`` and ``value``: how far a month departs from what all stations show.

    A reading is first compared with its station's mean for that calendar month, so
    neither seasons nor warm places count as departures.
    """
    months = temps.groupBy("station", F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum("temp").alias("total"))
    season = Window.partitionBy("station", F.month("month"))
    usual = F.sum("total").over(season) / F.sum("n").over(season)
    own = months.select("station", "month", (F.col("total") / F.col("n") - usual).alias("anomaly"))
    # Averaged apart, so that a month shared by all stations is never one group of rows.
    common = own.groupBy("month").agg(F.avg("anomaly").alias("common"))
    return own.join(common, "month").select("station", "month", (F.col("anomaly") - F.col("common")).alias("value"))


def breaks_of(values: np.ndarray, least: float = LEAST_BREAK) -> list[tuple[int, float]]:
    """Place and size of each jump in a series, found by splitting it again and again.

    A split is as good as the squared difference of the two means is large against the
    variance of the whole; the best one counts if it reaches ``least``.
    """
    found, open_parts = [], [(0, len(values))]
    while open_parts:
        start, end = open_parts.pop()
        part = values[start:end] - values[start:end].mean() if end > start else values[:0]
        n = len(part)
        if n < 2 or np.ptp(part) <= SAME:
            continue
        k = np.arange(1, n)
        before = np.cumsum(part)[:-1]
        shift = (part.sum() - before) / (n - k) - before / k
        score = k * (n - k) * shift ** 2 / (n * part.var())
        best = int(np.argmax(score >= score.max() * (1 - SAME)))  # the first of equals
        if score[best] > least:
            cut = start + best + 1
            found.append((cut, float(shift[best])))
            open_parts += [(start, cut), (cut, end)]
    return sorted(found)


def find_breaks(temps: DataFrame) -> DataFrame:
    """``station``, ``month`` and ``shift`` in °C of each jump against all other stations."""
    def search(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("month")
        found = breaks_of(station["value"].to_numpy())
        return pd.DataFrame({"station": station["station"].iloc[0], "month": station["month"].iloc[[at for at, _ in found]].array,
                             "shift": [shift for _, shift in found]})

    return monthly_values(temps).groupBy("station").applyInPandas(search, "station string, month date, shift double")


def station_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a station's readings jump, as after a move or a change of instrument."""
    return find_breaks(dated_temps(spark, tables_dir))


# --- extremes -------------------------------------------------------------------

def level_factor(skewness: float, years: float) -> float | None:
    """How many L-scales above the mean the level of a return period lies.

    The generalised extreme-value distribution with this L-skewness has a shape that
    solves one equation, found here by halving.  None exists at a skewness of 1 or -1.
    """
    if not abs(skewness) < 1 - SAME:
        return None

    def skewness_at(shape: float) -> float:
        return 2 * math.expm1(-shape * math.log(3)) / math.expm1(-shape * math.log(2)) - 3

    low, high = -1.0, 200.0
    for _ in range(80):
        middle = (low + high) / 2 or 1e-12
        low, high = (middle, high) if skewness_at(middle) > skewness else (low, middle)
    shape = (low + high) / 2 or 1e-12
    if shape <= -1 + SAME:
        return None
    rate = math.log(-math.log1p(-1 / years))
    return math.expm1(shape * rate - math.lgamma(1 + shape)) / math.expm1(-shape * math.log(2))


def return_levels(maxima: DataFrame, years: float = 50, fewest: int = 30) -> DataFrame:
    """``station``, ``n_years`` and ``return_level`` from each station's yearly maxima ``temp``.

    The distribution has the first three L-moments of the maxima, which single extremes
    sway less than ordinary moments.  Stations with fewer than ``fewest`` maxima are left
    out; the level is NULL where no distribution fits, as for equal maxima.
    """
    station = Window.partitionBy("station")
    rank = F.row_number().over(station.orderBy("temp")) - 1
    n = F.count("*").over(station)
    # Counted from the station's lowest maximum, which keeps the sums exact.
    weighed = maxima.select("station", n.alias("n"), rank.alias("i"), F.min("temp").over(station).alias("lowest"), "temp").where(
        F.col("n") >= max(fewest, 3)).withColumn("x", F.col("temp") - F.col("lowest"))
    i, n, x = F.col("i"), F.col("n"), F.col("x")
    b = weighed.groupBy("station").agg(
        F.first("n").alias("n_years"), F.first("lowest").alias("lowest"), F.avg("x").alias("b0"),
        F.avg(x * i / (n - 1)).alias("b1"), F.avg(x * i * (i - 1) / ((n - 1) * (n - 2))).alias("b2"))
    scale = 2 * F.col("b1") - F.col("b0")
    skewness = F.when(scale > SAME, (6 * F.col("b2") - 6 * F.col("b1") + F.col("b0")) / scale)

    @F.pandas_udf("double")
    def factor(skewness: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(s) else level_factor(s, years) for s in skewness], dtype="float64")

    level = F.col("lowest") + F.col("b0") + scale * factor(skewness)
    return b.select("station", "n_years", F.when(~F.isnan(level), level).alias("return_level"))


def tmax_return_levels(spark: SparkSession, tables_dir: str, years: float = 50, fewest: int = 30) -> DataFrame:
    """The maximum temperature that each station exceeds only once in ``years`` years."""
    maxima = dated_temps(spark, tables_dir).groupBy("station", F.year("day").alias("year")).agg(F.max("temp").alias("temp"))
    return return_levels(maxima, years, fewest)


# --- heat for the time of year ----------------------------------------------------

def calendar_day(day: Column | str) -> Column:
    """Day of the year from 1 to 365; 29 February counts as 28 February."""
    year, number = F.year(day), F.dayofyear(day)
    leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    return F.when(leap & (number >= 60), number - 1).otherwise(number)


def seasonal_limits(highs: DataFrame, percent: int = 90, around: int = 2) -> DataFrame:
    """``station``, ``calendar_day`` and ``limit``: the temperature that ``percent`` % of the base years' days stay within.

    Days up to ``around`` before and after count as well.  A limit rests on a few days of
    each base year, so its list of temperatures stays short.
    """
    near = F.explode(F.array(*[F.pmod(calendar_day("day") - 1 + i, F.lit(365)) + 1 for i in range(-around, around + 1)]))
    temps = F.sort_array(F.collect_list("temp"))
    return highs.where(F.year("day").between(*BASE_YEARS)).select("station", near.alias("calendar_day"), "temp").groupBy(
        "station", "calendar_day").agg(temps.alias("temps")).select("station", "calendar_day", F.element_at(
            "temps", F.ceil(F.size("temps") * F.lit(percent) / 100).cast("int")).alias("limit"))


def count_hot_days(highs: DataFrame, limits: DataFrame) -> DataFrame:
    """Per station and year: days with a limit, and those above it."""
    return highs.withColumn("calendar_day", calendar_day("day")).join(limits, ["station", "calendar_day"]).groupBy(
        "station", F.year("day").alias("year")).agg(
        F.count("*").alias("n_days"), F.count_if(F.col("temp") > F.col("limit")).alias("hot_days"))


def seasonal_hot_days(spark: SparkSession, tables_dir: str, limits_path: str | None = None) -> DataFrame:
    """Days that were hot for the time of year, per station and year.

    The limits are written to ``limits_path``.  Later years can be counted against them
    with :func:`count_hot_days`, without reading the base years again.
    """
    highs = daily_highs(dated_temps(spark, tables_dir))
    path = limits_path or session.scratch_path(spark, "seasonal-limits")
    seasonal_limits(highs).write.parquet(path)
    return count_hot_days(highs, spark.read.parquet(path))


# --- normals ----------------------------------------------------------------------

def climate_normals(spark: SparkSession, tables_dir: str, years: tuple[int, int] = NORMAL_YEARS) -> DataFrame:
    """Mean highs and lows in °C and daily precipitation in mm, per station and calendar month.

    ``n_years`` counts the years with any reading of that month.  An element without
    readings gives NULL.  Readings are first summed per month of each year, so that a
    busy station sends few rows.
    """
    kept = readings(spark, tables_dir, tables.STATION_FILE_LINES, obs.STRICT, tuple(NORMALS.values())).select(
        F.col("station_id").alias("station"), fx.real_date("date_str").alias("day"), "element", F.col("temp").alias("value"))
    sums = [part for name, element in NORMALS.items() for part in (
        F.count_if(F.col("element") == element).alias(f"{name}_n"),
        F.sum(F.when(F.col("element") == element, F.col("value"))).alias(f"{name}_sum"))]
    months = kept.where(F.year("day").between(*years)).groupBy(
        "station", F.month("day").alias("month"), F.year("day").alias("year")).agg(*sums)
    return months.groupBy("station", "month").agg(F.count("*").alias("n_years"), *[
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name) for name in NORMALS])
