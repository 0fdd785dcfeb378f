"""Estimates of daily maximum temperatures, for days without a reading and to check the others.

Each station gets a seasonal curve and a trend.  What its own readings leave open comes
from the curve of all other stations.  The fit needs only sums of products, so a station
is one small row however many readings it has.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolog import session
from thermolog.plans.stations import daily_highs, dated_temps

#: How strongly each term is held to the other stations' value: level, yearly wave (2),
#: half-yearly wave (2), trend.  Readings scatter about the curve by some 5 °C; each penalty
#: is that variance over how far stations usually differ in the term.
PENALTY = (0.2, 0.5, 0.5, 15.0, 15.0, 50.0)
#: The same for the common curve, whose terms are held to 0 and whose level is almost free.
COMMON_PENALTY = (0.001, *PENALTY[1:])
SIZE = len(PENALTY)
#: The trend is counted in half centuries from this year, up to MOST_SPANS either way.
MIDDLE_YEAR, SPAN, MOST_SPANS = 1980, 50, 3


def curve_terms(day: Column | str) -> list[Column]:
    """The terms of a station's curve on a date."""
    angle = F.dayofyear(day) * (2 * math.pi / 365.25)
    spans = (F.year(day) - MIDDLE_YEAR) / SPAN
    return [F.lit(1.0), F.cos(angle), F.sin(angle), F.cos(2 * angle), F.sin(2 * angle),
            F.greatest(F.least(spans, F.lit(MOST_SPANS)), F.lit(-MOST_SPANS))]


def station_sums(highs: DataFrame) -> DataFrame:
    """Per station, the ``squares`` (terms times terms, row by row) and ``products`` (terms times ``temp``)."""
    names = [f"x{i}" for i in range(SIZE)]
    terms = highs.select("station", "temp", *[t.alias(n) for t, n in zip(curve_terms("day"), names)])
    pairs = {(i, j): F.sum(F.col(names[i]) * F.col(names[j])) for i in range(SIZE) for j in range(i, SIZE)}
    sums = terms.groupBy("station").agg(*[s.alias(f"s{i}{j}") for (i, j), s in pairs.items()],
                                       *[F.sum(F.col(n) * F.col("temp")).alias(f"y{n}") for n in names])
    return sums.select(
        "station", F.array(*[f"s{min(i, j)}{max(i, j)}" for i in range(SIZE) for j in range(SIZE)]).alias("squares"),
        F.array(*[f"y{n}" for n in names]).alias("products"))


def fit_curves(sums: DataFrame) -> DataFrame:
    """``station``, its ``curve`` and the ``spread`` that tells how much each reading sways it."""
    totals = sums.select(F.posexplode(F.concat("squares", "products"))).groupBy("pos").agg(F.sum("col").alias("total"))
    # One number for each term and pair of terms, whatever the number of stations.
    total = np.zeros(SIZE * SIZE + SIZE)
    for row in totals.collect():
        total[row["pos"]] = row["total"]

    @F.pandas_udf("curve array<double>, spread array<double>")
    def solve(squares: pd.Series, products: pd.Series) -> pd.DataFrame:
        own = np.stack(squares.to_list()).reshape(-1, SIZE, SIZE)
        own_y = np.stack(products.to_list())[..., None]
        others = total[:SIZE * SIZE].reshape(SIZE, SIZE) - own
        common = np.linalg.solve(others + np.diag(COMMON_PENALTY), total[SIZE * SIZE:, None] - own_y)
        spread = np.linalg.inv(own + np.diag(PENALTY))
        curve = common + spread @ (own_y - own @ common)
        return pd.DataFrame({"curve": list(curve[..., 0]), "spread": list(spread.reshape(-1, SIZE * SIZE))})

    return sums.select("station", solve("squares", "products").alias("fit")).select("station", "fit.*")


def with_missing_days(highs: DataFrame) -> DataFrame:
    """``highs`` and a row with a NULL ``temp`` for each day between two readings of a station."""
    before = F.lag("day").over(Window.partitionBy("station").orderBy("day"))
    since = F.coalesce(F.date_add(before, 1), "day")
    return highs.withColumn("since", since).select(
        "station", F.explode(F.sequence("since", "day")).alias("date"), "day", "temp").select(
        "station", "date", F.when(F.col("date") == F.col("day"), F.col("temp")).alias("temp"))


def estimate_days(highs: DataFrame, curves: DataFrame) -> DataFrame:
    """``station``, ``date``, ``temp`` and ``estimate`` for each day from a station's first reading to its last.

    The estimate is what the curve would give without the reading of that day, so it is as
    good for days that have none.  ``highs`` hold one reading per station and day.
    """
    x = [F.col(f"x{i}") for i in range(SIZE)]
    days = with_missing_days(highs).join(curves, "station")
    days = days.select("*", *[t.alias(f"x{i}") for i, t in enumerate(curve_terms("date"))])
    on_curve = sum(x[i] * F.get("curve", F.lit(i)) for i in range(SIZE))
    # How far the curve follows a reading of this day: 0 not at all, 1 all the way.
    pull = sum(x[i] * x[j] * F.get("spread", F.lit(i * SIZE + j)) for i in range(SIZE) for j in range(SIZE))
    without = F.col("temp") - (F.col("temp") - F.col("on_curve")) / (1 - F.col("pull"))
    return days.select("station", "date", "temp", on_curve.alias("on_curve"), pull.alias("pull")).select(
        "station", "date", "temp", F.coalesce(without, "on_curve").alias("estimate"))


def estimate_daily_tmax(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each station's daily maxima beside an estimate made without them.

    All days between a station's first and last reading are written under ``out``, those
    without a reading with a NULL ``temp``.  The days with a reading are returned.
    """
    out = out or session.scratch_path(spark, "daily-estimates")
    highs_path, sums_path = (session.scratch_path(spark, name) for name in ("daily-highs", "station-sums"))
    daily_highs(dated_temps(spark, tables_dir)).write.parquet(highs_path)
    highs = spark.read.parquet(highs_path)
    station_sums(highs).write.parquet(sums_path)
    estimate_days(highs, fit_curves(spark.read.parquet(sums_path))).write.parquet(out)
    return spark.read.parquet(out).where("temp is not null")
