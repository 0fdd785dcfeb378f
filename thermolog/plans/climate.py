"""Climate questions over the kept readings: trends, anomalies, heat waves, and why the
feeds disagree.

Readings are summed per station, month and year (or counted per station, day and
value) before anything else, so a busy station sends partial rows and not its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolog.operators import observations as obs
from thermolog.sources import tables

NORMAL_YEARS = (1961, 1990)
#: Coldest and hottest air temperature that a station can report, in °C.
PLAUSIBLE = (-90.0, 60.0)
FEEDS = ((tables.YEAR_FILE_LINES, obs.LENIENT), (tables.STATION_FILE_LINES, obs.STRICT))


def readings(spark: SparkSession, tables_dir: str, name: str, rule: str,
             elements: tuple[str, ...] = ("TMAX",)) -> DataFrame:
    """Kept lines of a feed: ``line_id``, station, date text, year, element and ``temp`` in °C."""
    line = F.regexp_replace("line", "^﻿", "")
    holds = F.lit(False)
    for element in elements:
        holds = holds | F.col("line").contains(f",{element},")
    lines = tables.read_table(spark, tables_dir, name).where(holds).select("line_id", line.alias("line"))
    return obs.judged(lines, rule, None).where(
        F.col("reason").isNull() & F.col("element").isin(*elements)).select(
        "line_id", "station_id", "date_str", "year", "element", (F.col("value") / 10.0).alias("temp"))


def station_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and sum of the by-station feed's readings per station, calendar month and year."""
    kept = readings(spark, tables_dir, tables.STATION_FILE_LINES, obs.STRICT)
    return kept.where(F.col("date_str").rlike("^[0-9]{4}(0[1-9]|1[0-2])")).groupBy(
        F.col("station_id").alias("station"), F.substring("date_str", 5, 2).alias("month"), "year").agg(
        F.count("*").alias("n"), F.sum("temp").alias("total"))


def _departures(months: DataFrame, in_normal: Column) -> DataFrame:
    """Add ``departure``: a month's sum of differences from the station's mean for that month.

    The mean is over the years where ``in_normal`` holds; without any it is NULL.
    """
    month = Window.partitionBy("station", "month")
    normal = F.sum(F.when(in_normal, F.col("total"))).over(month) / F.sum(F.when(in_normal, F.col("n"))).over(month)
    return months.withColumn("departure", F.col("total") - F.col("n") * normal)


def yearly_tmax_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure of each year's readings from their station's 1961–1990 normal.

    Every station is compared with itself, so stations that open or close do not pass
    for a change of climate.  Readings of a month without a normal are left out.
    """
    months = _departures(station_months(spark, tables_dir), F.col("year").between(*NORMAL_YEARS))
    per_station = months.where("departure is not null").groupBy("year", "station").agg(
        F.sum("n").alias("n"), F.sum("departure").alias("departure"))
    return per_station.groupBy("year").agg(
        F.count("*").alias("n_stations"), F.sum("n").alias("n_readings"),
        (F.sum("departure") / F.sum("n")).alias("anomaly"))


def station_tmax_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of each station's daily maximum, in °C per decade.

    A year counts by its mean departure from the station's monthly means, so a year
    that lacks its winter does not look warm.  Stations of a single year are left out.
    """
    years = _departures(station_months(spark, tables_dir), F.lit(True)).groupBy("station", "year").agg(
        (F.sum("departure") / F.sum("n")).alias("value"))
    # Years are counted from 1950 to keep the sums of squares exact.
    return years.groupBy("station").agg(
        F.count("*").alias("n_years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        (10 * F.regr_slope("value", F.col("year") - 1950)).alias("trend")).where("n_years > 1")


def heat_waves(spark: SparkSession, tables_dir: str, threshold: float = 30.0, shortest: int = 3) -> DataFrame:
    """Unbroken runs of at least ``shortest`` days that reach ``threshold`` °C, per station."""
    day = F.when(F.col("date_str").rlike("^[0-9]{8}$"),
                 F.to_date(F.try_to_timestamp("date_str", F.lit("yyyyMMdd"))))
    hot = readings(spark, tables_dir, tables.STATION_FILE_LINES, obs.STRICT).select(
        F.col("station_id").alias("station"), day.alias("day"), "temp").where("day is not null").groupBy(
        "station", "day").agg(F.max("temp").alias("temp")).where(F.col("temp") >= threshold)
    # Consecutive days minus their rank give the same date.
    rank = F.row_number().over(Window.partitionBy("station").orderBy("day"))
    return hot.withColumn("run", F.date_sub("day", rank)).groupBy("station", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("n_days"),
        F.max("temp").alias("peak_temp")).where(F.col("n_days") >= shortest).drop("run")


def implausible_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept maximum temperatures that cannot be right, with the check each one fails.

    ``range``: outside what air can reach.  ``below_minimum``: lower than a minimum
    that the same feed holds for that station and day.
    """
    found = []
    for name, rule in FEEDS:
        kept = readings(spark, tables_dir, name, rule, ("TMAX", "TMIN"))
        lowest = kept.where("element = 'TMIN'").groupBy("station_id", "date_str").agg(F.max("temp").alias("minimum"))
        checks = F.array_compact(F.array(
            F.when(~F.col("temp").between(*PLAUSIBLE), F.lit("range")),
            F.when(F.col("temp") < F.col("minimum"), F.lit("below_minimum"))))
        found.append(kept.where("element = 'TMAX'").join(lowest, ["station_id", "date_str"], "left").select(
            F.lit(name).alias("source"), "line_id", F.explode(checks).alias("failed_check")))
    return found[0].unionByName(found[1])


def layout_disagreement_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the readings that only one feed holds and how far they move its mean.

    Readings pair off when station, date text and temperature are equal, as often as
    both feeds hold them.  Equal readings are counted first and never listed in pairs.
    """
    (years, _), (stations, _) = FEEDS
    both = [readings(spark, tables_dir, name, rule).select(
        "station_id", "date_str", "year", "temp", F.lit(name).alias("source")) for name, rule in FEEDS]
    counted = both[0].unionByName(both[1]).groupBy("station_id", "date_str", "year", "temp").agg(
        F.count_if(F.col("source") == years).alias("y"), F.count_if(F.col("source") == stations).alias("s"),
    ).withColumn("both", F.least("y", "s"))

    def mean(n: str) -> Column:
        return F.try_divide(F.sum(F.col(n) * F.col("temp")), F.sum(n))

    return counted.groupBy("year").agg(
        F.sum("both").alias("n_shared"), F.sum(F.col("y") - F.col("both")).alias("n_only_years"),
        F.sum(F.col("s") - F.col("both")).alias("n_only_stations"), mean("both").alias("avg_shared"),
        mean("y").alias("avg_temp_from_years"), mean("s").alias("avg_temp_from_stations"))
