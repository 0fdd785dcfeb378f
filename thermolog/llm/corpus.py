"""Pieces that the corpus operators share: columns, names, hashes and spreads."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.session import scratch_path, shared_dir
from thermolog.sources.tables import read_table

#: One word: a run of anything but a space, a tab or the line-break controls.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """The column as text, NULL counting as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def bucket_of(column: str, modulus: int) -> Column:
    """``crc32`` of a column's text form modulo ``modulus``; NULL gives 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % modulus, F.lit(0))


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage into the cluster's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Takes far less disk than a checkpoint when there are many rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a materialised table for broadcast if it has at most ``max_rows`` rows.

    A larger one is returned as it is, so that Spark shuffles the join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number of their own in ``_row``, as ids can be missing or repeated.

    They are written once, so that the numbers stay the same whenever they are read.  A
    column of that name waits under another one until :func:`keep_rows` gives it back.
    """
    return stored(docs.withColumnRenamed("_row", "_given_row").withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The ``numbered`` rows whose number is in ``kept``, without it."""
    return rows.join(kept.select("_row"), "_row", "left_semi").drop("_row").withColumnRenamed("_given_row", "_row")
