"""Audits of the kept readings: conflicting repeats, station coverage and
late arrivals.  Each feed is judged by its own rule (by-year lenient,
by-station strict), as the yearly jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolog.operators import observations as obs
from thermolog.sources import tables

def kept_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept TMAX readings of both feeds with ``source``, station, date and
    landing time."""
    frames = []
    for name, rule in ((tables.YEAR_FILE_LINES, obs.LENIENT),
                       (tables.STATION_FILE_LINES, obs.STRICT)):
        lines = tables.read_table(spark, tables_dir, name).select("line", "loaded_at")
        kept = obs.judged(lines.where(F.col("line").contains(",TMAX,")), rule).where(
            F.col("reason").isNull())
        frames.append(kept.select(F.lit(name).alias("source"), "station_id", "date_str",
                                  "year", "value", "loaded_at"))
    return frames[0].unionByName(frames[1])


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days whose kept TMAX readings disagree, per feed.

    One row per (source, station, date text) with more than one distinct
    value: the number of readings and the lowest and highest temperature.
    Min and max combine map-side, so a station-day repeated millions of
    times still sends one partial row per task.
    """
    return (
        kept_readings(spark, tables_dir)
        .groupBy("source", "station_id", "date_str")
        .agg(F.count(F.lit(1)).alias("n_readings"),
             (F.min("value") / 10.0).alias("min_temp"),
             (F.max("value") / 10.0).alias("max_temp"))
        .where(F.col("max_temp") > F.col("min_temp"))
    )


def station_coverage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the stations with at least one kept TMAX reading in each feed.

    Exact distinct counts in two aggregates: (year, station) pairs first,
    deduplicated map-side, then one count per year.
    """
    pairs = kept_readings(spark, tables_dir).groupBy("year", "station_id").agg(
        F.max(F.col("source") == tables.YEAR_FILE_LINES).alias("in_years"),
        F.max(F.col("source") == tables.STATION_FILE_LINES).alias("in_stations"))
    return pairs.groupBy("year").agg(
        F.count_if("in_years").alias("n_stations_from_years"),
        F.count_if("in_stations").alias("n_stations_from_stations"))


def late_lines_by_year(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """Per feed and reading year: kept lines, lines with a valid ``YYYYMMDD``
    date, lines that landed more than ``late_days`` calendar days after their
    reading date, and the longest delay in days.

    Days are counted between calendar dates, so the session time zone plays
    no part.
    """
    k = kept_readings(spark, tables_dir)
    day = F.to_date(F.try_to_timestamp(F.substring("date_str", 1, 8), F.lit("yyyyMMdd")))
    delay = F.datediff(F.to_date("loaded_at"), day)
    return (
        k.withColumn("delay_days", delay)
        .groupBy("source", "year")
        .agg(F.count(F.lit(1)).alias("n_lines"),
             F.count("delay_days").alias("n_dated"),
             F.count_if(F.col("delay_days") > late_days).alias("n_late"),
             F.max("delay_days").alias("max_delay_days"))
    )


def station_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and year: kept TMAX readings, contributing stations, and the
    station with the most readings with its share of the year.

    Readings are counted per (feed, year, station) first, combined map-side,
    so a dominant station costs one partial row per task; the ranking then
    runs over one row per station and year.  Ties go to the smallest station
    id.
    """
    per_station = kept_readings(spark, tables_dir).groupBy("source", "year", "station_id").agg(
        F.count(F.lit(1)).alias("n"))
    by_year = Window.partitionBy("source", "year")
    ranked = per_station.select(
        "source", "year", "station_id", "n",
        F.sum("n").over(by_year).alias("n_readings"),
        F.count(F.lit(1)).over(by_year).alias("n_stations"),
        F.row_number().over(by_year.orderBy(F.col("n").desc(), F.col("station_id")))
        .alias("rank"),
    )
    return ranked.where(F.col("rank") == 1).select(
        "source", "year", "n_readings", "n_stations",
        F.col("station_id").alias("top_station"), F.col("n").alias("top_readings"),
        (F.col("n") / F.col("n_readings")).alias("top_share"))
