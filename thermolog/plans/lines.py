"""Line-level jobs over the landed raw feeds.

Each job is a narrow map over the lines (no shuffle): it reads only the
``line_id`` and ``line`` columns of the landed table and keeps one output row
per input line, or per kept line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.functions import fields as fx
from thermolog.operators import observations as obs
from thermolog.sources import tables


def _year_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.year_lines(spark, tables_dir).select("line_id", "line")


def _station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.station_lines(spark, tables_dir).select("line_id", "line")


def parsed_year_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every by-year line as its positional fields, exact text."""
    return obs.parse_observations(_year_lines(spark, tables_dir))


def split_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every by-station line as its list of fields."""
    return obs.split_lines(_station_lines(spark, tables_dir))


def year_of_year_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every by-year line with the year of its date field (NULL when unreadable)."""
    f = F.col("_fields")
    return obs.with_fields(_year_lines(spark, tables_dir), max_fields=obs.RULE_FIELDS).select(
        "line_id", fx.year_of(fx.field(f, fx.DATE)).alias("year"))


def celsius_of_year_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every by-year line with its value in degrees (NULL when not a number)."""
    f = F.col("_fields")
    return obs.with_fields(_year_lines(spark, tables_dir), max_fields=obs.RULE_FIELDS).select(
        "line_id", fx.to_celsius(fx.field(f, fx.VALUE)).alias("temp_celsius"))


def tmax_year_lines(spark: SparkSession, tables_dir: str, element: str = "TMAX") -> DataFrame:
    """By-year lines whose element field is exactly ``element``."""
    return obs.filter_element(parsed_year_lines(spark, tables_dir), element).select("line_id")


def present_year_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By-year lines with a non-empty value field, and that field as text."""
    return obs.filter_present(parsed_year_lines(spark, tables_dir)).select(
        "line_id", "data_value")


def lenient_quality_year_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By-year lines whose quality flag is empty or absent."""
    return obs.filter_quality(parsed_year_lines(spark, tables_dir), obs.LENIENT).select("line_id")


def strict_quality_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By-station lines whose quality flag is present and empty."""
    parsed = obs.parse_observations(_station_lines(spark, tables_dir))
    return obs.filter_quality(parsed, obs.STRICT).select("line_id")


def well_formed_year_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By-year lines whose year and value both parse."""
    return obs.drop_malformed(_year_lines(spark, tables_dir))


def clean_year_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept TMAX readings of the by-year feed under the lenient rule."""
    return obs.clean_readings(_year_lines(spark, tables_dir), obs.LENIENT).select(
        "line_id", "year", "temp_celsius")


def clean_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept TMAX readings of the by-station feed under the strict rule."""
    return obs.clean_readings(_station_lines(spark, tables_dir), obs.STRICT).select(
        "line_id", "year", "temp_celsius")
