"""Landed tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

YEAR_FILE_LINES = "year_file_lines"
STATION_FILE_LINES = "station_file_lines"
SERIES_FILES = "series_files"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.  Column pruning and filter
    pushdown reach the Parquet scan because the read stays declarative."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def year_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, YEAR_FILE_LINES)


def station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATION_FILE_LINES)


def series_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SERIES_FILES)
