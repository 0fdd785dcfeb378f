"""The full run: both raw layouts to stored series, reconciliation, serving
tables and the spot-check report, ending in the verdict."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from thermolog import session
from thermolog.operators import reconcile as rc
from thermolog.operators import series as sr
from thermolog.plans import stored, yearly
from thermolog.sources import series_store as st
from thermolog.sources import sinks, tables, text

log = logging.getLogger(__name__)


def refresh_outputs(year_lines: DataFrame, station_lines: DataFrame, out_dir: str,
                    target, years: Sequence[int] = sr.DEFAULT_YEARS,
                    tolerance: float = rc.DEFAULT_TOLERANCE,
                    threshold: float = rc.DEFAULT_THRESHOLD,
                    raise_on_fail: bool = False) -> DataFrame:
    """Recompute everything from the raw lines of both layouts.

    ``year_lines`` and ``station_lines`` need a ``line`` column: landed tables
    or text files read with :mod:`thermolog.sources.text`.

    1. Series Y (by-year lines, lenient) and S (by-station lines, strict), each
       one aggregate over its feed, checkpointed and stored as one CSV file.
    2. Reconcile Y and S; fail before publishing when no year is common.
    3. Replace the serving tables ``from_years`` and ``from_stations``.
    4. Write the spot-check report for the chosen years from the stored files.
    5. Return ``total, matched, match_pct, passed``.  A failed verdict is
       logged as an error; with ``raise_on_fail`` it also fails the call
       (the command line does so), after everything has been published.
    """
    spark = year_lines.sparkSession
    out_dir = out_dir.rstrip("/")
    years_out = f"{out_dir}/{stored.YEAR_DIR}"
    stations_out = f"{out_dir}/{stored.STATION_DIR}"

    y = yearly.store_series(yearly.lenient_series(year_lines), years_out)
    s = yearly.store_series(yearly.strict_series(station_lines), stations_out)

    summary = rc.verdict(
        rc.agreement(rc.flag_tolerance(rc.join_series(s, y), tolerance)), threshold)
    row = rc.require_overlap(summary)

    sinks.publish({stored.SERVING_YEARS: y, stored.SERVING_STATIONS: s}, target)

    frames = [sr.to_report(sr.tag_origin(st.read_series_folder(spark, p), p))
              for p in (years_out, stations_out)]
    report = sr.filter_years(sr.union_sources(frames), years)
    sinks.write_report(report, f"{out_dir}/final_check/final_check.csv")

    if not row["passed"]:
        log.error("verdict failed: %s of %s common years agree", row["matched"], row["total"])
        if raise_on_fail:
            rc.require_pass(row, threshold)
    return spark.createDataFrame([row], summary.schema).select(
        "total", "matched", "match_pct", "passed")


def refresh_all_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        target=None, years: Sequence[int] = sr.DEFAULT_YEARS,
                        tolerance: float = rc.DEFAULT_TOLERANCE,
                        threshold: float = rc.DEFAULT_THRESHOLD,
                        raise_on_fail: bool = False) -> DataFrame:
    """:func:`refresh_outputs` over the landed tables of ``tables_dir``."""
    return refresh_outputs(
        tables.year_lines(spark, tables_dir), tables.station_lines(spark, tables_dir),
        out_dir or session.scratch_path(spark, "refresh"),
        target or stored.default_target(spark), years, tolerance, threshold, raise_on_fail)


def refresh_from_files(spark: SparkSession, year_glob: str, station_glob: str, out_dir: str,
                       target=None, raise_on_fail: bool = False) -> DataFrame:
    """:func:`refresh_outputs` over the raw text files of both layouts."""
    return refresh_outputs(text.scan_by_year(spark, year_glob),
                           text.scan_by_station(spark, station_glob),
                           out_dir, target or stored.default_target(spark),
                           raise_on_fail=raise_on_fail)
