"""Raw feeds read as text lines.

Spark's text source splits large files across tasks and packs small ones
together, so neither layout needs hand tuning at scale: a by-year file of
many gigabytes becomes many 128 MB splits, and thousands of small by-station
files are packed into few tasks.  The line reader drops the terminator (LF,
CR LF or CR) and a UTF-8 byte-order mark opening a file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _holds_only_files(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Whether ``folder`` has no folders in it, and files that match ``pattern``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(fs.globStatus(path(f"{folder}/{pattern}")) or []) > 0 and (
        fs.getContentSummary(path(folder)).getDirectoryCount() == 1)


def matching_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every file matching ``path``, as ``value``.

    Spark looks up each file that a pattern matches on its own, which takes long for
    a folder with a file for each station.  Such a folder is listed once instead, and
    the pattern picks among its files.
    """
    folder, _, pattern = path.rpartition("/")
    if folder and re.search(r"[*?\[{]", pattern) and not re.search(r"[*?\[{\\]", folder) and (
            _holds_only_files(spark, folder, pattern)):
        return spark.read.option("pathGlobFilter", pattern).text(folder)
    return spark.read.text(path)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line)`` for every line of every file matching ``path``."""
    return matching_files(spark, path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def scan_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Read the by-year files; ``spark.sql.files.minPartitionNum`` asks for more splits."""
    return scan_lines(spark, path)


def scan_by_station(spark: SparkSession, path: str) -> DataFrame:
    """Read the by-station files; Spark packs small ones into common splits."""
    return scan_lines(spark, path)
