"""Reading stored yearly series.

A series is stored as a folder of headered CSV part files (``part-*.csv`` with
the header ``year,avg_temp``), next to ``_SUCCESS`` markers and ``.crc`` check
files.  Two readers are offered:

* :func:`read_series_folder` reads a real folder (local, HDFS or object store)
  with Spark's CSV source.
* The ``listing`` functions read a *landed listing*: a table of every stored
  line, ``(folder, file_name, line_no, line)``, as produced when result folders
  are ingested into the warehouse.  Every folder of every run can then be
  read, checked and reconciled in one plan.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from thermolog.schemas import SERIES

log = logging.getLogger(__name__)

HEADER = "year,avg_temp"
RAISE = "raise"
SKIP = "skip"


class MissingSeriesError(FileNotFoundError):
    """A series folder holds no ``part-*.csv`` file."""


class BadHeaderError(ValueError):
    """A part file does not start with ``year,avg_temp``."""


def is_part_csv(file_name: Column | str = "file_name") -> Column:
    """The glob ``part-*.csv``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.startswith("part-") & c.endswith(".csv") & (F.length(c) >= 9)


def part_lines(listing: DataFrame) -> DataFrame:
    """Lines of ``part-*.csv`` files only (``_SUCCESS`` and ``.crc`` files dropped)."""
    return listing.where(is_part_csv("file_name"))


def parse_series_lines(lines: DataFrame) -> DataFrame:
    """Data lines as ``year`` (integer before the comma) and ``avg_temp``
    (double after it, ``NaN`` kept); the header and empty files give no row."""
    parts = F.split(F.col("line"), ",", 2)
    return (
        lines.where(F.col("line").isNotNull() & (F.col("line") != F.lit(HEADER)))
        .withColumn("year", F.trim(F.get(parts, 0)).try_cast("int"))
        .withColumn("avg_temp", F.trim(F.get(parts, 1)).try_cast("double"))
    )


def all_series(listing: DataFrame) -> DataFrame:
    """``(folder, year, avg_temp)`` for every stored series at once."""
    return parse_series_lines(part_lines(listing)).select("folder", "year", "avg_temp")


def listing_series(listing: DataFrame, folder: str) -> DataFrame:
    """``(year, avg_temp)`` of one folder, matched exactly (partition pruning
    and Parquet filter pushdown apply to the equality)."""
    one = listing.where(F.col("folder") == F.lit(folder))
    return parse_series_lines(part_lines(one)).select("year", "avg_temp")


def folder_exists(listing: DataFrame, folder: str) -> bool:
    """True when the folder holds at least one ``part-*.csv`` file."""
    hit = part_lines(listing.where(F.col("folder") == F.lit(folder))).limit(1)
    return hit.count() > 0


def require_folder(listing: DataFrame, folder: str) -> None:
    require_folders(listing, [folder])


def require_folders(listing: DataFrame, folders: Sequence[str]) -> None:
    """Fail when any listed folder holds no ``part-*.csv`` file (one query for all)."""
    found = {r["folder"] for r in part_lines(listing.where(F.col("folder").isin(*set(folders))))
             .select("folder").distinct().collect()}
    missing = [f for f in folders if f not in found]
    if missing:
        raise MissingSeriesError(f"no part-*.csv file in series folders {missing}")


def read_listing_series(listing: DataFrame, folder: str) -> DataFrame:
    """One folder's series, failing when it is missing or a header is wrong.

    Both checks come from one small query: the part files of the folder,
    each with the count of first lines other than the header (a folder holds
    a handful of part files).
    """
    one = part_lines(listing.where(F.col("folder") == F.lit(folder)))
    files = (one.groupBy("file_name")
             .agg(F.count_if((F.col("line_no") == 1) & (F.col("line") != F.lit(HEADER)))
                  .alias("n_bad"))
             .collect())
    if not files:
        raise MissingSeriesError(f"no part-*.csv file in series folder {folder!r}")
    bad = sorted(r["file_name"] for r in files if r["n_bad"])
    if bad:
        raise BadHeaderError(
            f"part files without header {HEADER!r} in {folder!r}: {', '.join(bad[:5])}")
    return listing_series(listing, folder)


def folder_status(spark: SparkSession, listing: DataFrame,
                  folders: Sequence[str]) -> DataFrame:
    """One row per listed folder: ``folder``, ``found``, ``n_rows`` (data
    lines over its part files, NULL when missing) and ``n_bad_headers`` (part
    files whose first line is not the header), in one aggregate."""
    listed = spark.createDataFrame(
        [(i, f) for i, f in enumerate(folders)], "pos INT, folder STRING")
    first_bad = (F.col("line_no") == 1) & (F.col("line") != F.lit(HEADER))
    counts = (
        part_lines(listing.where(F.col("folder").isin(*set(folders))))
        .groupBy("folder")
        .agg(F.count_if(F.col("line").isNotNull() & (F.col("line") != F.lit(HEADER)))
             .alias("n_rows"),
             F.count_if(first_bad).alias("n_bad_headers"))
    )
    return (
        listed.join(counts, "folder", "left")
        .select("pos", "folder", F.col("n_rows").isNotNull().alias("found"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.coalesce("n_bad_headers", F.lit(0)).alias("n_bad_headers"))
    )


def load_sources(spark: SparkSession, listing: DataFrame, folders: Sequence[str],
                 on_missing: str = SKIP) -> DataFrame:
    """Which folders are readable and how many rows each holds.

    ``on_missing="raise"`` fails when any listed folder is missing;
    ``"skip"`` logs the missing folders and goes on.  The status is tiny (one
    row per listed folder) and is collected once to apply the policy.
    """
    if on_missing not in (RAISE, SKIP):
        raise ValueError(f"on_missing must be {RAISE!r} or {SKIP!r}")
    status = folder_status(spark, listing, folders).orderBy("pos").drop("pos", "n_bad_headers")
    rows = status.collect()
    missing = [r["folder"] for r in rows if not r["found"]]
    if missing:
        if on_missing == RAISE:
            raise MissingSeriesError(f"missing series folders: {missing}")
        for m in missing:
            log.warning("series folder %s is missing; skipped", m)
    return spark.createDataFrame(rows, status.schema)


def read_series_folder(spark: SparkSession, path: str,
                       on_missing: str = RAISE) -> DataFrame | None:
    """Read a real series folder of headered CSV part files.

    Every ``part-*.csv`` file is read, not only the first.  The header is bound
    by name (``enforceSchema=False``), so a file with swapped or wrong columns
    is an error instead of being misread by position.  Returns None for a
    missing folder under ``on_missing="skip"``.
    """
    try:
        df = (
            spark.read.schema(SERIES)
            .options(header=True, enforceSchema=False, pathGlobFilter="part-*.csv",
                     mode="FAILFAST")
            .csv(path)
        )
        if not df.inputFiles():
            raise MissingSeriesError(f"no part-*.csv file in series folder {path!r}")
    except (AnalysisException, MissingSeriesError) as e:
        if on_missing == SKIP:
            log.warning("series folder %s is missing; skipped (%s)", path, e)
            return None
        if isinstance(e, MissingSeriesError):
            raise
        raise MissingSeriesError(str(e)) from e
    return df
