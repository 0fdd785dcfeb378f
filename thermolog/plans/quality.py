"""Data-quality views of the raw feeds: why lines are dropped, and where
the two quality rules disagree.

The by-year feed is judged by the lenient rule and the by-station feed by
the strict rule, as the yearly jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog import session
from thermolog.functions import fields as fx
from thermolog.operators import observations as obs
from thermolog.sources import tables

# The quarantine as read back; ``source`` is the partition column.
QUARANTINE_SCHEMA = "line_id BIGINT, reason STRING, source STRING"


def judged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of both feeds with ``source`` and ``reason`` (NULL when kept)."""
    y = obs.rejection_reason(tables.year_lines(spark, tables_dir).select("line_id", "line"),
                             obs.LENIENT)
    s = obs.rejection_reason(tables.station_lines(spark, tables_dir).select("line_id", "line"),
                             obs.STRICT)
    return (
        y.select(F.lit(tables.YEAR_FILE_LINES).alias("source"), "line_id", "reason", "n_fields")
        .unionByName(s.select(F.lit(tables.STATION_FILE_LINES).alias("source"),
                              "line_id", "reason", "n_fields"))
    )


def rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped lines with the first check they fail."""
    return judged_lines(spark, tables_dir).where(F.col("reason").isNotNull()).select(
        "source", "line_id", "reason")


def quarantine_rejected(spark: SparkSession, tables_dir: str,
                        out: str | None = None) -> DataFrame:
    """Write every dropped line (source, line_id, reason) to a quarantine
    folder, partitioned by source, and return what was written.

    The write is a narrow map of the feeds: no shuffle, and since each task
    reads one feed, one file per task.  Most non-TMAX lines land here, so the
    quarantine grows with the feed; partitioning by reason as well would
    multiply the files per task.
    """
    out = out or session.scratch_path(spark, "quarantine")
    (rejected(spark, tables_dir)
     .write.mode("errorifexists").partitionBy("source").parquet(out))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out).select(
        "source", "line_id", "reason")


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped lines counted by source and reason (partial counts before the
    exchange; the result has at most ten rows)."""
    return rejected(spark, tables_dir).groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"))


def rule_difference_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of both feeds kept by the lenient rule and dropped by the strict
    one: lines of 4 or 5 fields that pass every other check."""
    frames = []
    for name in (tables.YEAR_FILE_LINES, tables.STATION_FILE_LINES):
        lines = tables.read_table(spark, tables_dir, name).select("line_id", "line")
        kept = obs.judged(lines.where(F.col("line").contains(",TMAX,")), obs.LENIENT)
        frames.append(
            kept.where(F.col("reason").isNull() & (F.col("n_fields") < fx.Q_FLAG))
            .select(F.lit(name).alias("source"), "line_id",
                    F.col("n_fields").cast("int").alias("n_fields")))
    return frames[0].unionByName(frames[1])
