"""Yearly means kept current as raw lines land.

Lines land as Parquet files ``(line_id, file_name, line, loaded_at)`` in a
landing folder, in arrival order.  A file stream reads them (oldest first),
applies the same built-in parsing as the batch jobs, and keeps per-year
running counts and sums in Spark's state store.

* No watermark: a late line, however late, updates its year.  The state is
  one row per year (a few hundred keys at most), so it does not grow with the
  data volume.
* Exactly once: the file source logs which files each micro-batch took, and
  the checkpoint holds the state and the commit log, so a restarted query
  resumes without losing or double-counting lines.
* The sink keeps one snapshot of the whole (small) result per micro-batch
  under ``batch=<id>``; rewriting the same batch after a failure replaces only
  that batch's folder.  Readers take the newest batch; ``keep_snapshots``
  bounds how many folders a long-running query leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermolog.functions import fields as fx
from thermolog.operators import observations as obs
from thermolog.schemas import LINES

YEARS = "years"
STATIONS = "stations"


def landed_lines(spark: SparkSession, landing: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the lines landed under ``landing``."""
    reader = spark.readStream.schema(LINES).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def running_totals(lines: DataFrame, rule: str) -> DataFrame:
    """Per year: kept readings and the sum of their values in tenths."""
    kept = obs.clean_readings(lines.select("line"), rule)
    return kept.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("value").alias("sum_value"))


def _snapshot_writer(out: str, finish, keep_snapshots: int | None = None):
    """foreachBatch function writing each micro-batch's result to
    ``out/batch=<id>``.

    With ``keep_snapshots``, snapshot folders written earlier by this same
    writer are removed once that many newer ones exist; folders from earlier
    runs are left alone.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/batch={batch_id}"
        finish(batch).repartition(1).write.mode("overwrite").parquet(path)
        if path not in written:
            written.append(path)
        while keep_snapshots and len(written) > keep_snapshots:
            old = written.pop(0)
            spark = batch.sparkSession
            jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
    return write


def _yearly_finish(batch: DataFrame) -> DataFrame:
    return batch.select(
        F.col("year").cast("int"), F.col("n_readings").cast("bigint"),
        (F.col("sum_value") / F.col("n_readings") / 10.0).alias("avg_temp"))


def start_yearly_tmax(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      rule: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True,
                      keep_snapshots: int | None = None) -> StreamingQuery:
    """Start the running yearly mean of one landed feed under ``rule``.

    ``available_now`` processes what has landed and stops; otherwise the
    query runs until stopped, one micro-batch as files arrive.  The number
    of state partitions is fixed by ``spark.sql.shuffle.partitions`` at the
    first start; with one state row per year a small value (8 to 32) is
    enough.  ``keep_snapshots`` bounds the snapshot folders this run leaves.
    """
    totals = running_totals(landed_lines(spark, landing, max_files_per_trigger), rule)
    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(out, _yearly_finish, keep_snapshots)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _sides_finish(tolerance: float):
    def finish(batch: DataFrame) -> DataFrame:
        both = batch.where((F.col("n_years") > 0) & (F.col("n_stations") > 0))
        s = F.col("sum_stations") / F.col("n_stations") / 10.0
        y = F.col("sum_years") / F.col("n_years") / 10.0
        return both.select(
            F.col("year").cast("int"), s.alias("avg_temp_from_stations"),
            y.alias("avg_temp_from_years"),
            fx.within_tolerance(s, y, tolerance).alias("is_match"))
    return finish


def start_layout_comparison(spark: SparkSession, year_landing: str, station_landing: str,
                            out: str, checkpoint: str, tolerance: float = 0.05,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True,
                            keep_snapshots: int | None = None) -> StreamingQuery:
    """Keep the per-year comparison of both layouts current.

    Both feeds are parsed under their own rule, tagged, unioned and aggregated
    by year in one stateful operator, so either side's new lines update the
    year's row; no stream-stream join is needed.
    """
    y = obs.clean_readings(
        landed_lines(spark, year_landing, max_files_per_trigger).select("line"), obs.LENIENT)
    s = obs.clean_readings(
        landed_lines(spark, station_landing, max_files_per_trigger).select("line"), obs.STRICT)
    tagged = (y.select(F.lit(YEARS).alias("side"), "year", "value")
              .unionByName(s.select(F.lit(STATIONS).alias("side"), "year", "value")))
    is_y, is_s = F.col("side") == YEARS, F.col("side") == STATIONS
    totals = tagged.groupBy("year").agg(
        F.count_if(is_y).alias("n_years"),
        F.sum(F.when(is_y, F.col("value"))).alias("sum_years"),
        F.count_if(is_s).alias("n_stations"),
        F.sum(F.when(is_s, F.col("value"))).alias("sum_stations"),
    )
    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(out, _sides_finish(tolerance),
                                             keep_snapshots)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class NoSnapshotYet(FileNotFoundError):
    """The query has not completed a micro-batch under this folder yet."""


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete result written by a running query."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path) or not any(
            s.getPath().getName().startswith("batch=") for s in fs.listStatus(path)):
        raise NoSnapshotYet(f"no result snapshot under {out} yet")
    snaps = spark.read.parquet(out)
    latest = snaps.agg(F.max("batch")).first()[0]
    return snaps.where(F.col("batch") == F.lit(latest)).drop("batch")


def _identity(batch: DataFrame) -> DataFrame:
    return batch


def start_rejection_summary(spark: SparkSession, year_landing: str, station_landing: str,
                            out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True,
                            keep_snapshots: int | None = None) -> StreamingQuery:
    """Keep the count of dropped lines per feed and reason current.

    The by-year feed is judged by the lenient rule and the by-station feed by
    the strict rule; the state is one row per feed and reason (at most ten).
    """
    frames = []
    for name, landing, rule in (("year_file_lines", year_landing, obs.LENIENT),
                                ("station_file_lines", station_landing, obs.STRICT)):
        lines = landed_lines(spark, landing, max_files_per_trigger).select("line")
        frames.append(obs.rejection_reason(lines, rule)
                      .where(F.col("reason").isNotNull())
                      .select(F.lit(name).alias("source"), "reason"))
    counts = frames[0].unionByName(frames[1]).groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(out, _identity, keep_snapshots)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
