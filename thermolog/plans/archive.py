"""One typed archive of all readings, stored by year, from both raw layouts.

The two feeds repeat and correct each other.  The archive keeps one reading for each
station, day and element, the one loaded last, so that later jobs need neither parse
lines nor settle conflicts.  Lines that hold no usable reading are set aside with their
ids, which leads back to their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog import session
from thermolog.functions import fields as fx
from thermolog.operators import observations as obs
from thermolog.sources import tables

#: Feeds from least to most trusted, for readings that were loaded at the same time.
FEEDS = (tables.YEAR_FILE_LINES, tables.STATION_FILE_LINES)
READINGS, UNUSABLE = "readings", "unusable"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``reading``: station, date, element, value and quality flag.

    It is NULL unless the station has 11 and the element 4 characters, A to Z or 0 to 9,
    the date is a real one written ``YYYYMMDD`` and the value a decimal number.  Values
    keep the feed's unit, and readings that failed quality control count as well.
    """
    f = F.col("_fields")
    parsed = F.struct(
        fx.field(f, fx.STATION).alias("station"), fx.real_date(fx.field(f, fx.DATE)).alias("date"),
        fx.field(f, fx.ELEMENT).alias("element"), fx.parse_decimal(fx.field(f, fx.VALUE)).alias("value"),
        F.coalesce(fx.field(f, fx.Q_FLAG), F.lit("")).alias("q_flag"))
    usable = (fx.is_code("reading.station", 11) & fx.is_code("reading.element", 4)
              & F.col("reading.date").isNotNull() & F.col("reading.value").isNotNull())
    rest = [c for c in lines.columns if c != "line"]
    split = obs.with_fields(lines.withColumn("line", fx.strip_bom("line")), max_fields=obs.RULE_FIELDS)
    # The generator keeps the parsed fields from being computed again for every use.
    return split.select(*rest, F.explode(F.array(parsed)).alias("reading")).withColumn(
        "reading", F.when(usable, F.col("reading")))


def last_loaded(typed: DataFrame) -> DataFrame:
    """One reading per station, date and element: the last loaded, then the feed listed last, then the highest id."""
    order = F.struct("loaded_at", "trust", "line_id")
    return typed.where("reading is not null").groupBy("reading.station", "reading.date", "reading.element").agg(
        F.max_by(F.struct("reading.value", "reading.q_flag"), order).alias("last")).select(
        "station", "date", "element", "last.value", "last.q_flag")


def write_archive(feeds: dict[str, DataFrame], out: str) -> None:
    """Write ``out/readings`` by year and ``out/unusable`` by feed.

    ``feeds`` holds landed lines by name, from least to most trusted.  Each folder of a
    year gets few files, however many tasks write, and a large year is shared among tasks.
    """
    stacked = None
    for trust, (name, lines) in enumerate(feeds.items()):
        part = typed_lines(lines.select("line_id", "line", "loaded_at")).withColumns(
            {"source": F.lit(name), "trust": F.lit(trust)})
        stacked = part if stacked is None else stacked.unionByName(part)
    readings = last_loaded(stacked).withColumn("year", F.year("date"))
    readings.hint("rebalance", "year").write.partitionBy("year").parquet(f"{out}/{READINGS}")
    stacked.where("reading is null").select("source", "line_id").write.partitionBy("source").parquet(
        f"{out}/{UNUSABLE}")


def read_archive(spark: SparkSession, out: str, year: int | None = None) -> DataFrame:
    """The readings of an archive, or of one year, whose folder alone is then read."""
    readings = spark.read.schema("station string, date date, element string, value double, q_flag string, year int").parquet(
        f"{out}/{READINGS}")
    return (readings if year is None else readings.where(F.col("year") == year)).drop("year")


def unusable_lines(spark: SparkSession, out: str) -> DataFrame:
    """``source`` and ``line_id`` of the lines that were set aside."""
    return spark.read.schema("line_id long, source string").parquet(f"{out}/{UNUSABLE}").select("source", "line_id")


def build_reading_archive(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Archive the landed lines of both layouts under ``out`` and return its readings."""
    out = out or session.scratch_path(spark, "archive")
    write_archive({name: tables.read_table(spark, tables_dir, name) for name in FEEDS}, out)
    return read_archive(spark, out)
