"""Yearly-mean jobs over the raw feeds.

Shape of every plan: scan -> substring pre-filter -> split once -> field
checks -> partial aggregate -> exchange on year -> final aggregate.  The
exchange carries one row per year and map task, whatever the input size or
skew, and no line enters Python.  Jobs that compare layouts or rules tag the
readings and aggregate them together, so both sides share one scan per table
and one exchange instead of two aggregates and a join.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog import session
from thermolog.functions import fields as fx
from thermolog.operators import observations as obs
from thermolog.operators import reconcile as rc
from thermolog.operators import series as sr
from thermolog.sources import sinks, tables, text

YEARS = "years"
STATIONS = "stations"


def lenient_series(lines: DataFrame) -> DataFrame:
    """``year, n_readings, avg_temp`` of TMAX lines under the lenient rule."""
    return sr.yearly_mean(obs.clean_readings(lines.select("line"), obs.LENIENT))


def strict_series(lines: DataFrame) -> DataFrame:
    """``year, n_readings, avg_temp`` of TMAX lines under the strict rule."""
    return sr.yearly_mean(obs.clean_readings(lines.select("line"), obs.STRICT))


def yearly_mean_of_year_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled mean TMAX per year of the by-year feed, with the reading count."""
    return lenient_series(tables.year_lines(spark, tables_dir))


def series_of_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The by-station yearly series under the strict rule, as ``year, avg_temp``."""
    return sr.to_series(strict_series(tables.station_lines(spark, tables_dir)))


def single_station_series(spark: SparkSession, tables_dir: str,
                          file_name: str = "XQW00072519.csv") -> DataFrame:
    """Yearly mean TMAX of one station's file under the strict rule.

    The file-name equality is pushed into the Parquet scan.
    """
    lines = tables.station_lines(spark, tables_dir).where(F.col("file_name") == file_name)
    return sr.to_series(strict_series(lines))


def yearly_mean_by_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per year and element of the by-year feed, lenient rule.

    The element is any text in field 3, exact; every element is averaged in
    the same single aggregate.
    """
    lines = tables.year_lines(spark, tables_dir).select("line")
    readings = obs.clean_readings(lines, obs.LENIENT, element=None)
    return (sr.yearly_mean(readings, keys=("year", "element"))
            .withColumnRenamed("avg_temp", "avg_value"))


def _tagged_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept readings of both layouts, each under its own rule, tagged by side."""
    y = obs.clean_readings(tables.year_lines(spark, tables_dir).select("line"), obs.LENIENT)
    s = obs.clean_readings(tables.station_lines(spark, tables_dir).select("line"), obs.STRICT)
    return (y.select(F.lit(YEARS).alias("side"), "year", "value")
            .unionByName(s.select(F.lit(STATIONS).alias("side"), "year", "value")))


def _side_means(tagged: DataFrame, divisor: float = 10.0) -> DataFrame:
    is_y = F.col("side") == YEARS
    is_s = F.col("side") == STATIONS
    return tagged.groupBy("year").agg(
        F.count_if(is_y).alias("n_from_years"),
        F.count_if(is_s).alias("n_from_stations"),
        (F.avg(F.when(is_y, F.col("value"))) / divisor).alias("avg_temp_from_years"),
        (F.avg(F.when(is_s, F.col("value"))) / divisor).alias("avg_temp_from_stations"),
    )


def yearly_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept readings per year from each layout (0 where a layout has none)."""
    return _side_means(_tagged_readings(spark, tables_dir)).select(
        "year", "n_from_years", "n_from_stations")


def rule_effect_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By-station mean per year under both rules, from one pass over the lines.

    A line kept by the strict rule is a line kept by the lenient rule whose
    quality flag is present (6 or more fields), so both means come from the
    lenient readings with a conditional aggregate.
    """
    lines = tables.station_lines(spark, tables_dir).select("line")
    kept = obs.judged(lines.where(F.col("line").contains(",TMAX,")), obs.LENIENT).where(
        F.col("reason").isNull())
    strict = F.col("n_fields") >= fx.Q_FLAG
    return kept.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_lenient"),
        (F.avg("value") / 10.0).alias("avg_lenient"),
        F.count_if(strict).alias("n_strict"),
        (F.avg(F.when(strict, F.col("value"))) / 10.0).alias("avg_strict"),
    )


def raw_layout_comparison(spark: SparkSession, tables_dir: str,
                          tolerance: float = rc.DEFAULT_TOLERANCE) -> DataFrame:
    """Per common year: the mean of each layout and whether they agree."""
    means = _side_means(_tagged_readings(spark, tables_dir)).where(
        (F.col("n_from_years") > 0) & (F.col("n_from_stations") > 0))
    return rc.flag_tolerance(
        means.select("year", "avg_temp_from_stations", "avg_temp_from_years"), tolerance)


def raw_layout_verdict(spark: SparkSession, tables_dir: str,
                       tolerance: float = rc.DEFAULT_TOLERANCE,
                       threshold: float = rc.DEFAULT_THRESHOLD) -> DataFrame:
    """Share of common years whose layout means agree; fails with no common year."""
    summary = session.checkpointed(
        rc.agreement(raw_layout_comparison(spark, tables_dir, tolerance)))
    rc.require_overlap(summary)
    return rc.verdict(summary, threshold).select("total", "matched", "match_pct", "passed")


# --- stored results ----------------------------------------------------------

def store_series(series: DataFrame, out: str) -> DataFrame:
    """Write a yearly series as one CSV file, failing (output kept) when empty.

    The series is checkpointed first, so the emptiness check and the write
    reuse it instead of re-reading the raw feed.
    """
    small = session.checkpointed(sr.to_series(series))
    sinks.write_series(small, out)
    return small


def yearly_tmax_from_year_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Read every by-year file as text, store the lenient yearly series at
    ``out`` and return the stored rows in year order."""
    lines = text.scan_by_year(spark, path)
    store_series(lenient_series(lines), out)
    return sinks.read_written_series(spark, out).orderBy("year")


def yearly_tmax_from_station_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Read every by-station file as text, store the strict yearly series at
    ``out`` and return the stored rows in year order."""
    lines = text.scan_by_station(spark, path)
    store_series(strict_series(lines), out)
    return sinks.read_written_series(spark, out).orderBy("year")


def stored_year_series(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the by-year series from the landed by-year lines and read it back."""
    out = out or session.scratch_path(spark, "tmax_from_year_files")
    store_series(lenient_series(tables.year_lines(spark, tables_dir)), out)
    return sinks.read_written_series(spark, out)
