"""Readings lost where missing line feeds ran many records together into one line.

The yearly jobs read such a line as one record and lose the others.  The records are
written as lines of their own, which then stand in for the joined lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog import session
from thermolog.functions import fields as fx
from thermolog.operators import observations as obs
from thermolog.plans.climate import FEEDS
from thermolog.sources import tables

#: A record starts with a station of 11 characters and a date of 8 digits.
START = "[A-Z0-9]{11},[0-9]{8},"
#: Characters of two starts; most lines of a single record are ruled out by their length.
TWO_STARTS = 42


def is_joined(line: Column | str) -> Column:
    """Whether a line holds the start of more than one record."""
    c = fx.col_of(line)
    return F.coalesce((F.length(c) >= TWO_STARTS) & c.rlike(f"(?s){START}.*{START}"), F.lit(False))


def split_records(lines: DataFrame) -> DataFrame:
    """Each record of the joined lines as its own ``line``, with ``record_no`` from 1.

    Other columns are repeated.  Text before the first start belongs to no record.
    """
    parts = F.split(fx.strip_final_cr("line"), f"(?={START})", -1)
    records = F.filter(parts, lambda part: part.rlike(f"^{START}"))
    rest = [c for c in lines.columns if c != "line"]
    return lines.where(is_joined("line")).select(*rest, F.posexplode(records).alias("at", "line")).select(
        *rest, (F.col("at") + 1).alias("record_no"), "line")


def replace_joined(lines: DataFrame, records: DataFrame) -> DataFrame:
    """A feed whose joined lines give way to their ``records``, which keep the line's id.

    ``records`` are those of this feed, as :func:`split_records` makes them.  Needs no join.
    """
    return lines.where(~is_joined("line")).unionByName(records.select(*lines.columns))


def recover_joined_records(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the records of all joined lines under ``out``, by feed, and return them.

    ``usable`` tells whether the yearly means count the record once it is a line of its own.
    """
    out = out or session.scratch_path(spark, "joined-records")
    for name, rule in FEEDS:
        records = split_records(tables.read_table(spark, tables_dir, name)).withColumn("record", F.col("line"))
        obs.rejection_reason(records, rule).withColumn("usable", F.col("reason").isNull()).withColumnRenamed(
            "record", "line").drop("reason", "n_fields").write.parquet(f"{out}/source={name}")
    return spark.read.parquet(out).select("source", "line_id", "record_no", F.col("line").alias("record"), "usable")
