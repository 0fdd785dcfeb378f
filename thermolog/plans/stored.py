"""Jobs over stored yearly series: reconcile, report, chart and publish.

Most jobs read a landed listing of result folders
``(folder, file_name, line_no, line)``, which lets every run of an archive be
checked in one plan; the ``*_folders`` jobs read the CSV folders themselves.
A folder's series is the data lines of its ``part-*.csv`` files; a folder
without such a file is *missing*.
Stored series are small (one row per year), so these plans are dominated by
the listing scan; joins between two series are broadcast by AQE from their
measured size.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from thermolog import session
from thermolog.functions import fields as fx
from thermolog.functions import text as tx
from thermolog.operators import reconcile as rc
from thermolog.operators import series as sr
from thermolog.sources import series_store as st
from thermolog.schemas import SERIES as SERIES_SCHEMA
from thermolog.sources import sinks, tables

log = logging.getLogger(__name__)

# The two result folders of a run, and the run used by default.
STATION_DIR = "tmax_from_station_files/"
YEAR_DIR = "tmax_from_year_files/"
DEFAULT_RUN = "runs/2026-01-01/"
STATIONS_FOLDER = DEFAULT_RUN + STATION_DIR
YEARS_FOLDER = DEFAULT_RUN + YEAR_DIR
# The spot check reads the by-year result first, then the by-station one.
REPORT_FOLDERS = (YEARS_FOLDER, STATIONS_FOLDER)
# A run archived without its by-station folder, read to show that a missing
# source adds nothing to a union.
UNION_FOLDERS = (YEARS_FOLDER, STATIONS_FOLDER, "runs/2025-05-01/" + STATION_DIR)
SERVING_STATIONS = "from_stations"
SERVING_YEARS = "from_years"


def monthly_runs(first: str = "2025-02", last: str = "2026-01") -> list[str]:
    """Run prefixes ``runs/YYYY-MM-01/`` for every month from first to last."""
    y, m = (int(p) for p in first.split("-"))
    ly, lm = (int(p) for p in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"runs/{y:04d}-{m:02d}-01/")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.series_listing(spark, tables_dir).select(
        "folder", "file_name", "line_no", "line")


def _series(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    return st.listing_series(_listing(spark, tables_dir), folder)


def _pair(spark, tables_dir, stations_folder, years_folder) -> DataFrame:
    return rc.join_series(_series(spark, tables_dir, stations_folder),
                          _series(spark, tables_dir, years_folder))


# --- one series ---------------------------------------------------------------

def read_series(spark: SparkSession, tables_dir: str, folder: str = YEARS_FOLDER) -> DataFrame:
    """All data rows of one folder; fails when it is missing or a part file's
    header is not ``year,avg_temp``."""
    return st.read_listing_series(_listing(spark, tables_dir), folder)


def sorted_series(spark: SparkSession, tables_dir: str,
                  folder: str = STATIONS_FOLDER) -> DataFrame:
    """One folder's series in ascending year."""
    return sr.sort_series(_series(spark, tables_dir, folder))


def chart_series(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Data behind a line chart: the series in year order, unsmoothed.

    A missing folder is reported and gives no rows, without failing.
    """
    listing = _listing(spark, tables_dir)
    if not st.folder_exists(listing, folder):
        log.warning("series folder %s is missing; no chart data", folder)
        return spark.createDataFrame([], "year INT, avg_temp DOUBLE")
    return sr.sort_series(st.listing_series(listing, folder))


def chart_series_year_files(spark: SparkSession, tables_dir: str,
                            folder: str = YEARS_FOLDER) -> DataFrame:
    return chart_series(spark, tables_dir, folder)


def chart_series_station_files(spark: SparkSession, tables_dir: str,
                               folder: str = STATIONS_FOLDER) -> DataFrame:
    return chart_series(spark, tables_dir, folder)


def years_of_series(spark: SparkSession, tables_dir: str, folder: str = YEARS_FOLDER,
                    years: Sequence[int] = sr.DEFAULT_YEARS) -> DataFrame:
    """Rows of one series for the listed years."""
    return sr.filter_years(_series(spark, tables_dir, folder), years)


def tagged_series(spark: SparkSession, tables_dir: str,
                  folder: str = STATIONS_FOLDER) -> DataFrame:
    """Rows of one series with ``origin``, the folder path as given."""
    return sr.tag_origin(_series(spark, tables_dir, folder), folder)


def report_rows(spark: SparkSession, tables_dir: str,
                folder: str = YEARS_FOLDER) -> DataFrame:
    """Rows of one series as ``year, origin, result``."""
    return sr.to_report(sr.tag_origin(_series(spark, tables_dir, folder), folder))


# --- several series -----------------------------------------------------------

def stacked_series(spark: SparkSession, listing: DataFrame,
                   folders: Sequence[str]) -> DataFrame:
    """``year, origin, result`` of every listed folder in one scan.

    The list (with repeats) is joined to the parsed listing, so a folder listed
    twice contributes twice and a missing one adds nothing.
    """
    listed = spark.createDataFrame([(i, f) for i, f in enumerate(folders)],
                                   "pos INT, folder STRING")
    rows = st.all_series(listing.where(F.col("folder").isin(*set(folders))))
    return listed.join(rows, "folder").select(
        "year", F.col("folder").alias("origin"), F.col("avg_temp").alias("result"))


def union_sources(spark: SparkSession, tables_dir: str,
                  folders: Sequence[str] = UNION_FOLDERS) -> DataFrame:
    """All rows of several series stacked, repeats kept."""
    return stacked_series(spark, _listing(spark, tables_dir), folders)


def sorted_report(spark: SparkSession, tables_dir: str,
                  folders: Sequence[str] = REPORT_FOLDERS,
                  years: Sequence[int] = sr.DEFAULT_YEARS) -> DataFrame:
    """Spot-check rows ordered by year, then origin."""
    rows = stacked_series(spark, _listing(spark, tables_dir), folders)
    return sr.sort_report(sr.filter_years(rows, years))


def spot_check_report(spark: SparkSession, tables_dir: str,
                      folders: Sequence[str] = REPORT_FOLDERS,
                      years: Sequence[int] = sr.DEFAULT_YEARS,
                      out: str | None = None) -> DataFrame:
    """Chosen years of every readable series, written as one CSV at ``out``.

    Missing folders, and folders with a part file whose header is wrong, are
    skipped.  Nothing is written when no folder is
    readable; only the header when no listed year occurs.  Returns the rows
    read back from the file (none when nothing was written).
    """
    listing = _listing(spark, tables_dir)
    status = st.folder_status(spark, listing, folders).orderBy("pos").collect()
    readable = []
    for r in status:
        if not r["found"]:
            log.warning("series folder %s is missing; skipped", r["folder"])
        elif r["n_bad_headers"]:
            log.warning("series folder %s has part files without the header; skipped",
                        r["folder"])
        else:
            readable.append(r["folder"])
    if not readable:
        log.warning("no readable series folder; no report written")
        return spark.createDataFrame([], "year INT, origin STRING, result DOUBLE")
    out = out or session.scratch_path(spark, "spot_check") + "/final_check.csv"
    report = sr.filter_years(stacked_series(spark, listing, readable), years)
    sinks.write_report(report, out)
    return sinks.read_report_file(spark, out)


def written_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the default spot-check rows at an exact file name and read them back."""
    out = out or session.scratch_path(spark, "report") + "/final_check.csv"
    rows = sr.filter_years(
        stacked_series(spark, _listing(spark, tables_dir), REPORT_FOLDERS))
    sinks.write_report(rows, out)
    return sinks.read_report_file(spark, out)


def load_sources(spark: SparkSession, tables_dir: str,
                 folders: Sequence[str] | None = None,
                 on_missing: str = st.SKIP) -> DataFrame:
    """Readable folders and their row counts, under a skip-or-raise policy.

    By default both result folders of every monthly run are checked.
    """
    if folders is None:
        folders = [r + d for r in monthly_runs() for d in (YEAR_DIR, STATION_DIR)]
    return st.load_sources(spark, _listing(spark, tables_dir), folders, on_missing)


# --- reconciliation of two series --------------------------------------------

def joined_series(spark: SparkSession, tables_dir: str,
                  stations_folder: str = STATIONS_FOLDER,
                  years_folder: str = YEARS_FOLDER) -> DataFrame:
    """Year pairs of the two series (inner join)."""
    return _pair(spark, tables_dir, stations_folder, years_folder)


def series_abs_diff(spark: SparkSession, tables_dir: str,
                    stations_folder: str = STATIONS_FOLDER,
                    years_folder: str = YEARS_FOLDER) -> DataFrame:
    """``year, abs_diff`` for every year pair."""
    return rc.with_abs_diff(_pair(spark, tables_dir, stations_folder, years_folder)).select(
        "year", "abs_diff")


def flagged_series(spark: SparkSession, tables_dir: str,
                   stations_folder: str = STATIONS_FOLDER,
                   years_folder: str = YEARS_FOLDER,
                   tolerance: float = rc.DEFAULT_TOLERANCE) -> DataFrame:
    """Year pairs with ``is_match``."""
    return rc.flag_tolerance(_pair(spark, tables_dir, stations_folder, years_folder), tolerance)


def series_agreement(spark: SparkSession, tables_dir: str,
                     stations_folder: str = STATIONS_FOLDER,
                     years_folder: str = YEARS_FOLDER,
                     tolerance: float = rc.DEFAULT_TOLERANCE) -> DataFrame:
    """``total, matched, match_pct`` over the year pairs."""
    return rc.agreement(flagged_series(spark, tables_dir, stations_folder, years_folder,
                                       tolerance))


def mismatched_years(spark: SparkSession, tables_dir: str,
                     stations_folder: str = STATIONS_FOLDER,
                     years_folder: str = YEARS_FOLDER,
                     tolerance: float = rc.DEFAULT_TOLERANCE) -> DataFrame:
    """Year pairs outside the tolerance, with their difference."""
    return rc.mismatched(flagged_series(spark, tables_dir, stations_folder, years_folder,
                                        tolerance))


def one_sided_years(spark: SparkSession, tables_dir: str,
                    stations_folder: str = STATIONS_FOLDER,
                    years_folder: str = YEARS_FOLDER) -> DataFrame:
    """Rows whose year is missing from the other series."""
    return rc.one_sided_years(_series(spark, tables_dir, stations_folder),
                              _series(spark, tables_dir, years_folder))


def overlap(spark: SparkSession, tables_dir: str,
            stations_folder: str = STATIONS_FOLDER,
            years_folder: str = YEARS_FOLDER) -> DataFrame:
    """``n_pairs``; fails when a folder is missing or the series share no year."""
    listing = _listing(spark, tables_dir)
    st.require_folders(listing, [stations_folder, years_folder])
    pairs = rc.join_series(st.listing_series(listing, stations_folder),
                           st.listing_series(listing, years_folder))
    n = pairs.count()
    if n == 0:
        raise rc.ReconciliationError("the two series share no year; nothing to reconcile")
    return spark.createDataFrame([(n,)], "n_pairs BIGINT")


def _summary(spark, tables_dir, stations_folder, years_folder, tolerance, threshold,
             require_folders: bool):
    listing = _listing(spark, tables_dir)
    if require_folders:
        st.require_folders(listing, [stations_folder, years_folder])
    pairs = rc.join_series(st.listing_series(listing, stations_folder),
                           st.listing_series(listing, years_folder))
    summary = rc.verdict(rc.agreement(rc.flag_tolerance(pairs, tolerance)), threshold)
    return summary.first(), summary.schema


def _row_frame(spark, row, schema, columns):
    return spark.createDataFrame([row], schema).select(*columns)


def series_verdict(spark: SparkSession, tables_dir: str,
                   stations_folder: str = STATIONS_FOLDER,
                   years_folder: str = YEARS_FOLDER,
                   threshold: float = rc.DEFAULT_THRESHOLD,
                   tolerance: float = rc.DEFAULT_TOLERANCE,
                   raise_on_fail: bool = True) -> DataFrame:
    """``match_pct, passed``; raises when the verdict fails (``raise_on_fail``)."""
    row, schema = _summary(spark, tables_dir, stations_folder, years_folder,
                           tolerance, threshold, require_folders=False)
    if raise_on_fail:
        rc.require_pass(row, threshold)
    return _row_frame(spark, row, schema, ["match_pct", "passed"])


def series_verdict_message(spark: SparkSession, tables_dir: str,
                           stations_folder: str = STATIONS_FOLDER,
                           years_folder: str = YEARS_FOLDER,
                           threshold: float = rc.DEFAULT_THRESHOLD,
                           tolerance: float = rc.DEFAULT_TOLERANCE) -> DataFrame:
    """``passed, pct_text, message``: a one-line summary of the agreement."""
    listing = _listing(spark, tables_dir)
    pairs = rc.join_series(st.listing_series(listing, stations_folder),
                           st.listing_series(listing, years_folder))
    summary = rc.verdict(rc.agreement(rc.flag_tolerance(pairs, tolerance)), threshold)
    return rc.with_message(summary, threshold).select(
        "passed", tx.pct_text("match_pct").alias("pct_text"), "message")


def reconcile_series(spark: SparkSession, tables_dir: str,
                     stations_folder: str = STATIONS_FOLDER,
                     years_folder: str = YEARS_FOLDER,
                     threshold: float = rc.DEFAULT_THRESHOLD,
                     tolerance: float = rc.DEFAULT_TOLERANCE,
                     raise_on_fail: bool = True) -> DataFrame:
    """Share of common years that agree, and the verdict.

    Fails when a folder is missing or no year is common; signals a failed
    verdict by raising (``raise_on_fail``) after computing it.
    """
    row, schema = _summary(spark, tables_dir, stations_folder, years_folder,
                           tolerance, threshold, require_folders=True)
    if not row["total"]:
        raise rc.ReconciliationError("the two series share no year; nothing to reconcile")
    if raise_on_fail:
        rc.require_pass(row, threshold)
    return _row_frame(spark, row, schema, ["total", "matched", "match_pct", "passed"])


# --- every run at once --------------------------------------------------------

def run_prefix(folder) -> F.Column:
    return F.regexp_extract(fx.col_of(folder), r"^(runs/[0-9]{4}-[0-9]{2}-[0-9]{2}/)", 1)


def _history(sided: DataFrame, runs: DataFrame, tolerance: float,
             threshold: float) -> DataFrame:
    """Per-run reconciliation of ``sided`` rows ``(run, side, year, avg_temp)``
    over every run in ``runs``: one join on (run, year), one aggregate."""
    stations = sided.where(F.col("side") == "stations")
    years = sided.where(F.col("side") == "years")
    flagged = rc.flag_tolerance(rc.join_series(stations, years, on=("run", "year")), tolerance)
    per_run = rc.agreement(flagged, keys=("run",))
    joined = runs.join(per_run, "run", "left").select(
        "run",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        "match_pct",
    )
    return rc.verdict(joined, threshold)


def _side_of(folder, run) -> F.Column:
    return (F.when(folder == F.concat(run, F.lit(STATION_DIR)), F.lit("stations"))
            .when(folder == F.concat(run, F.lit(YEAR_DIR)), F.lit("years")))


def run_history(spark: SparkSession, tables_dir: str,
                tolerance: float = rc.DEFAULT_TOLERANCE,
                threshold: float = rc.DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs, matches, percentage and verdict for every run, in one plan.

    Every series row is tagged with its run and side; the two sides are
    joined on (run, year) and aggregated per run.  A run with a missing
    folder or no pair has total 0, matched 0, match_pct NULL, passed false.
    """
    listing = _listing(spark, tables_dir)
    runs = (listing.select(run_prefix("folder").alias("run")).where(F.col("run") != "")
            .distinct())
    rows = st.all_series(listing).withColumn("run", run_prefix("folder"))
    sided = rows.withColumn("side", _side_of(F.col("folder"), F.col("run")))
    return _history(sided.where(F.col("side").isNotNull()), runs, tolerance, threshold)


def run_history_folders(spark: SparkSession, root: str,
                        tolerance: float = rc.DEFAULT_TOLERANCE,
                        threshold: float = rc.DEFAULT_THRESHOLD) -> DataFrame:
    """:func:`run_history` over a tree of real run folders,
    ``<root>/runs/<YYYY-MM-DD>/tmax_from_{station,year}_files/part-*.csv``.

    All part files are read in one CSV scan; each row's run and side come from
    the path of its file.  A run appears when at least one of its folders
    holds a part file, even one with only a header.
    """
    pattern = f"{root.rstrip('/')}/runs/*/tmax_from_*_files/part-*.csv"
    try:
        df = (spark.read.schema(SERIES_SCHEMA)
              .options(header=True, enforceSchema=False, mode="FAILFAST").csv(pattern))
    except AnalysisException:
        log.warning("no stored series under %s", root)
        return spark.createDataFrame(
            [], "run STRING, total BIGINT, matched BIGINT, match_pct DOUBLE, passed BOOLEAN")

    def placed(path: F.Column) -> list[F.Column]:
        """Run and side that the path of a part file names."""
        folder = F.regexp_extract(path, r"^(.*/)[^/]*$", 1)
        parent = F.regexp_extract(path, r"^(.*/)[^/]+/[^/]*$", 1)
        return [run_prefix(F.regexp_extract(path, r"/(runs/[^/]+/[^/]+/)[^/]*$", 1)).alias("run"),
                _side_of(folder, parent).alias("side")]

    known = (F.col("run") != "") & F.col("side").isNotNull()
    sided = df.select(*placed(F.col("_metadata.file_path")), "year", "avg_temp").where(known)
    # Files are listed without their content, as those with only a header give no rows.
    files = spark.read.format("binaryFile").load(pattern).select(*placed(F.col("path")))
    return _history(sided, files.where(known).select("run").distinct(), tolerance, threshold)


def series_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each stored year changed across runs, per side (stations, years).

    One row per side and year: the runs holding it, the lowest and highest
    stored mean, their spread (NaN when a NaN was stored), and the first and
    last run holding it.  One grouped aggregate over the parsed listing.
    """
    rows = st.all_series(_listing(spark, tables_dir)).withColumn("run", run_prefix("folder"))
    return (
        rows.withColumn("side", _side_of(F.col("folder"), F.col("run")))
        .where(F.col("side").isNotNull())
        .groupBy("side", "year")
        .agg(F.count_distinct("run").alias("n_runs"),
             F.min("avg_temp").alias("min_avg"), F.max("avg_temp").alias("max_avg"),
             F.min("run").alias("first_run"), F.max("run").alias("last_run"))
        .select("side", "year", "n_runs", "min_avg", "max_avg",
                (F.col("max_avg") - F.col("min_avg")).alias("spread"),
                "first_run", "last_run")
    )


def run_percentages(spark: SparkSession, tables_dir: str,
                    tolerance: float = rc.DEFAULT_TOLERANCE) -> DataFrame:
    """``run, match_pct`` for every run."""
    return run_history(spark, tables_dir, tolerance).select("run", "match_pct")


# --- publishing ----------------------------------------------------------------

def default_target(spark: SparkSession) -> sinks.CatalogTarget:
    """Serving tables in a catalog namespace under the shared folder."""
    return sinks.CatalogTarget("thermolog_serving", f"{session.shared_dir(spark)}/thermolog/serving")


def load_counts(spark: SparkSession, tables_dir: str,
                stations_folder: str = STATIONS_FOLDER,
                years_folder: str = YEARS_FOLDER) -> DataFrame:
    """Rows each serving table receives: the whole, unjoined series."""
    return sinks.load_counts({
        SERVING_STATIONS: _series(spark, tables_dir, stations_folder),
        SERVING_YEARS: _series(spark, tables_dir, years_folder),
    })


def write_serving_table(spark: SparkSession, tables_dir: str,
                        folder: str = STATIONS_FOLDER, target=None,
                        table: str = SERVING_STATIONS) -> DataFrame:
    """Replace one serving table with a series and read the table back."""
    target = target or default_target(spark)
    st.require_folders(_listing(spark, tables_dir), [folder])
    sinks.write_table(_series(spark, tables_dir, folder), target, table)
    return sinks.read_table_back(spark, target, table).select("year", "avg_temp")


def publish_series(spark: SparkSession, tables_dir: str,
                   stations_folder: str = STATIONS_FOLDER,
                   years_folder: str = YEARS_FOLDER, target=None) -> DataFrame:
    """Load both whole series into ``from_stations`` and ``from_years``.

    Returns ``table_name, n_rows`` (NULL for a failed load); database errors
    are reported, not raised.
    """
    target = target or default_target(spark)
    st.require_folders(_listing(spark, tables_dir), [stations_folder, years_folder])
    return sinks.publish({
        SERVING_STATIONS: _series(spark, tables_dir, stations_folder),
        SERVING_YEARS: _series(spark, tables_dir, years_folder),
    }, target)


def publish_and_judge(stations: DataFrame, years: DataFrame, target,
                      threshold: float = rc.DEFAULT_THRESHOLD,
                      tolerance: float = rc.DEFAULT_TOLERANCE,
                      raise_on_fail: bool = True) -> DataFrame:
    """Reconcile two series, publish both even when they disagree, then judge.

    Order: fail when no year is common (nothing published); publish both
    whole series (a database error is logged and leaves the verdict
    unchanged); then fail when the verdict failed (``raise_on_fail``).  The
    series are checkpointed, so the agreement and both loads read them once.
    """
    spark = stations.sparkSession
    stations = session.checkpointed(stations)
    years = session.checkpointed(years)
    summary = rc.agreement(rc.flag_tolerance(rc.join_series(stations, years), tolerance))
    rc.require_overlap(summary)
    sinks.publish({SERVING_STATIONS: stations, SERVING_YEARS: years}, target)
    result = rc.with_message(rc.verdict(summary, threshold), threshold)
    row = result.first()
    log.info(row["message"])
    if raise_on_fail:
        rc.require_pass(row, threshold)
    return _row_frame(spark, row, result.schema,
                      ["total", "matched", "match_pct", "passed", "message"])


def reconcile_and_publish(spark: SparkSession, tables_dir: str,
                          stations_folder: str = STATIONS_FOLDER,
                          years_folder: str = YEARS_FOLDER, target=None,
                          threshold: float = rc.DEFAULT_THRESHOLD,
                          tolerance: float = rc.DEFAULT_TOLERANCE,
                          raise_on_fail: bool = True) -> DataFrame:
    """Entry point over the landed listing: fail before publishing when a
    folder is missing, then :func:`publish_and_judge`."""
    listing = _listing(spark, tables_dir)
    st.require_folders(listing, [stations_folder, years_folder])
    return publish_and_judge(st.listing_series(listing, stations_folder),
                             st.listing_series(listing, years_folder),
                             target or default_target(spark), threshold, tolerance,
                             raise_on_fail)


# --- stored series as real folders ----------------------------------------------

def reconcile_folders(spark: SparkSession, stations_path: str, years_path: str,
                      target=None, threshold: float = rc.DEFAULT_THRESHOLD,
                      tolerance: float = rc.DEFAULT_TOLERANCE,
                      raise_on_fail: bool = True) -> DataFrame:
    """:func:`publish_and_judge` over two series folders of CSV part files
    (local, HDFS or object store); a missing folder fails first."""
    return publish_and_judge(st.read_series_folder(spark, stations_path),
                             st.read_series_folder(spark, years_path),
                             target or default_target(spark), threshold, tolerance,
                             raise_on_fail)


def spot_check_folders(spark: SparkSession, paths: Sequence[str], out: str,
                       years: Sequence[int] = sr.DEFAULT_YEARS) -> DataFrame | None:
    """Chosen years of every readable series folder, as one CSV at ``out``.

    A folder that is missing or cannot be read (for example a part file with
    a wrong header) is skipped.  Spark reads lazily, so each series, a few
    hundred rows, is checkpointed inside the guard to surface read errors
    there.  With no readable folder nothing is written and None is returned.
    """
    frames = []
    for p in paths:
        try:
            df = st.read_series_folder(spark, p, on_missing=st.SKIP)
            if df is None:
                continue
            df = session.checkpointed(df)
        except Exception as e:  # an unreadable source is skipped, as a missing one
            log.warning("series folder %s cannot be read; skipped (%s)", p, e)
            continue
        frames.append(sr.to_report(sr.tag_origin(df, p)))
    if not frames:
        log.warning("no readable series folder; no report written")
        return None
    sinks.write_report(sr.filter_years(sr.union_sources(frames), years), out)
    return sinks.read_report_file(spark, out)


def chart_series_folder(spark: SparkSession, path: str) -> DataFrame:
    """Chart data of a series folder; a missing folder gives no rows."""
    df = st.read_series_folder(spark, path, on_missing=st.SKIP)
    if df is None:
        return spark.createDataFrame([], "year INT, avg_temp DOUBLE")
    return sr.sort_series(df)
