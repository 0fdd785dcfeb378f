"""Repairing the monthly runs: series that were never stored, and runs to withdraw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermolog import session
from thermolog.operators import observations as obs
from thermolog.operators import reconcile as rc
from thermolog.plans import stored
from thermolog.sources import series_store as st
from thermolog.sources import sinks, tables

#: The folder of a run that each feed fills, and the rule its lines must pass.
SIDES = {
    stored.YEAR_DIR: (tables.YEAR_FILE_LINES, obs.LENIENT),
    stored.STATION_DIR: (tables.STATION_FILE_LINES, obs.STRICT),
}
#: A published run found to be wrong.
WITHDRAWN_RUN = "runs/2025-11-01/"


def missing_folders(listing: DataFrame) -> DataFrame:
    """``run``, ``side`` and ``run_date`` of each series folder of a run that holds no data line."""
    run = stored.run_prefix("folder")
    runs = listing.select(run.alias("run")).where("run != ''").distinct()
    wanted = runs.select("run", F.explode(F.array(*map(F.lit, SIDES))).alias("side"))
    held = st.part_lines(listing).where(F.col("line").isNotNull() & (F.col("line") != st.HEADER)).select("folder").distinct()
    return wanted.withColumn("folder", F.concat("run", "side")).join(held, "folder", "left_anti").select(
        "run", "side", F.substring("run", 6, 10).try_cast("date").alias("run_date")).where("run_date is not null")


def _utc(lines: DataFrame) -> Column:
    """``loaded_at`` as UTC clock time, whichever time stamp type the table has."""
    at = F.col("loaded_at")
    if isinstance(lines.schema["loaded_at"].dataType, T.TimestampType):
        return F.convert_timezone(None, F.lit("UTC"), at.cast("timestamp_ntz"))
    return at


def series_as_of(lines: DataFrame, rule: str, dates: list) -> DataFrame:
    """``run_date``, ``year``, ``avg_temp``: the yearly series as each date would have given it.

    A line counts for every date after the day it was loaded.  The lines are read once:
    they are summed per year and interval between two dates, and a date's series adds up
    the intervals before it.  There is one row per year and interval, so the last step is small.
    """
    dates = sorted(dates)
    known_by = F.get(F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: d.cast("timestamp_ntz") > F.col("loaded_at")), 0)
    kept = obs.clean_readings(lines.select("line", _utc(lines).alias("loaded_at")), rule)
    sums = kept.withColumn("known_by", known_by).where("known_by is not null").groupBy("year", "known_by").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"))
    later = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: d >= F.col("known_by"))
    return sums.withColumn("run_date", F.explode(later)).groupBy("run_date", "year").agg(
        (F.sum("total") / F.sum("n") / 10.0).alias("avg_temp"))


def backfill_missing_series(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Series that monthly runs failed to store, from the lines that had arrived by each run's date.

    Each is written to ``out/<folder>/`` as one CSV file with a header; folders that hold
    a series are not touched.  A gap without any kept line gives no rows and no file.
    Returns ``folder``, ``year`` and ``avg_temp``.
    """
    out = out or session.scratch_path(spark, "backfill")
    # At most two rows for each monthly run.
    gaps = missing_folders(tables.series_listing(spark, tables_dir)).collect()
    filled = spark.createDataFrame([], "folder string, year int, avg_temp double")
    for side, (name, rule) in SIDES.items():
        runs = {r.run_date: r.run for r in gaps if r.side == side}
        if runs:
            folder = F.concat(F.lit("runs/"), F.col("run_date").cast("string"), F.lit(f"/{side}"))
            filled = filled.unionByName(series_as_of(tables.read_table(spark, tables_dir, name), rule, list(runs)).select(
                folder.alias("folder"), "year", "avg_temp"))
    filled = session.checkpointed(filled)
    for (folder,) in filled.select("folder").distinct().collect():
        sinks.write_series(filled.where(F.col("folder") == folder), f"{out}/{folder}")
    return filled


def roll_back_published_run(spark: SparkSession, tables_dir: str, withdrawn: str = WITHDRAWN_RUN,
                            target=None) -> DataFrame:
    """Serve the latest run before ``withdrawn`` whose two series agree.

    Both serving tables change only after the new rows of both are complete.  Without an
    earlier run that passes, the call fails and both stay as they are.  Returns
    ``table_name``, ``run`` and ``n_rows``.
    """
    good = stored.run_history(spark, tables_dir).where(F.col("passed") & (F.col("run") < withdrawn))
    run = good.agg(F.max("run")).first()[0]
    if run is None:
        raise rc.ReconciliationError(f"no run before {withdrawn} passes; the serving tables stay as they are")
    listing = tables.series_listing(spark, tables_dir)
    series = {table: session.checkpointed(st.listing_series(listing, run + side)) for table, side in (
        (stored.SERVING_STATIONS, stored.STATION_DIR), (stored.SERVING_YEARS, stored.YEAR_DIR))}
    sinks.replace_tables(series, target or stored.default_target(spark))
    return spark.createDataFrame([(table, run, rows.count()) for table, rows in series.items()],
                                 "table_name string, run string, n_rows long")
