"""Command line: ``python -m thermolog <job> ...``, or on a cluster
``spark-submit --py-files thermolog.zip thermolog/__main__.py <job> ...``.

Every job runs on the session that is configured for it.  A job whose
verdict fails exits with status 1 after its outputs are written, so a
scheduler sees the failure.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from thermolog.operators.reconcile import ReconciliationError
from thermolog.plans import quality, refresh, stored, yearly
from thermolog.sources import sinks
from thermolog.streaming import yearly as streams


def _add_target(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", default=None)
    parser.add_argument("--jdbc-properties", metavar="FILE",
                        help="file of key=value lines, such as user and password")


def read_properties(path: str) -> dict[str, str]:
    """The ``key=value`` lines of a file; blank lines and those starting with # are skipped."""
    with open(path, encoding="utf-8") as f:
        lines = [line.strip() for line in f]
    return {k.strip(): v.strip() for k, _, v in (
        line.partition("=") for line in lines if line and not line.startswith("#"))}


def _target(args):
    if not args.jdbc_url:
        return None
    return sinks.JdbcTarget(args.jdbc_url, read_properties(args.jdbc_properties) if args.jdbc_properties else {})


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="thermolog", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    y = sub.add_parser("yearly-from-year-files", help="yearly mean TMAX of the by-year files")
    y.add_argument("input", help="glob of the by-year text files")
    y.add_argument("out", help="output folder (replaced)")

    s = sub.add_parser("yearly-from-station-files",
                       help="yearly mean TMAX of the by-station files")
    s.add_argument("input", help="glob of the by-station text files")
    s.add_argument("out", help="output folder (replaced)")

    for name, helptext in (("reconcile", "reconcile two stored series and publish them"),
                           ("refresh", "recompute, store, reconcile, publish, spot-check"),
                           ("quarantine", "write every dropped raw line with its reason")):
        c = sub.add_parser(name, help=helptext)
        c.add_argument("tables", help="folder of the landed tables")
        if name == "reconcile":
            c.add_argument("--stations-folder", default=stored.STATIONS_FOLDER)
            c.add_argument("--years-folder", default=stored.YEARS_FOLDER)
        if name in ("refresh", "quarantine"):
            c.add_argument("--out", default=None, help="output folder")
        if name in ("reconcile", "refresh"):
            _add_target(c)

    r = sub.add_parser("reconcile-folders",
                       help="reconcile and publish two series folders of CSV part files")
    r.add_argument("stations_path")
    r.add_argument("years_path")
    _add_target(r)

    sc = sub.add_parser("spot-check-folders",
                        help="chosen years of several series folders, as one CSV file")
    sc.add_argument("out", help="exact path of the report file")
    sc.add_argument("paths", nargs="+", help="series folders (missing ones are skipped)")
    sc.add_argument("--years", default="1950,1975,1990,2000,2020")

    rh = sub.add_parser("run-history-folders",
                        help="reconcile every run under <root>/runs/<date>/ at once")
    rh.add_argument("root")
    rh.add_argument("--out", default=None, help="new folder for the result as Parquet")

    rf = sub.add_parser("refresh-files", help="the full run from the raw text files")
    rf.add_argument("year_files", help="glob of the by-year text files")
    rf.add_argument("station_files", help="glob of the by-station text files")
    rf.add_argument("out", help="output folder")
    _add_target(rf)

    sm = sub.add_parser("stream-yearly",
                        help="keep the yearly mean TMAX of a landing folder current")
    sm.add_argument("landing", help="folder where raw lines land as Parquet files")
    sm.add_argument("out", help="folder of result snapshots (one per micro-batch)")
    sm.add_argument("checkpoint", help="checkpoint folder of the streaming query")
    sm.add_argument("--rule", choices=("lenient", "strict"), default="lenient")
    sm.add_argument("--max-files-per-trigger", type=int, default=None)
    sm.add_argument("--once", action="store_true",
                    help="process what has landed, then stop")
    sm.add_argument("--keep-snapshots", type=int, default=10,
                    help="snapshot folders of this run to keep (default 10)")

    args = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"thermolog {args.job}").getOrCreate()
    try:
        if args.job == "yearly-from-year-files":
            yearly.yearly_tmax_from_year_files(spark, args.input, args.out).show(500)
        elif args.job == "yearly-from-station-files":
            yearly.yearly_tmax_from_station_files(spark, args.input, args.out).show(500)
        elif args.job == "reconcile":
            stored.reconcile_and_publish(spark, args.tables, args.stations_folder,
                                         args.years_folder, _target(args)).show(
                truncate=False)
        elif args.job == "refresh":
            refresh.refresh_all_outputs(spark, args.tables, args.out, _target(args),
                                        raise_on_fail=True).show()
        elif args.job == "reconcile-folders":
            stored.reconcile_folders(spark, args.stations_path, args.years_path,
                                     _target(args)).show(truncate=False)
        elif args.job == "spot-check-folders":
            years = [int(y) for y in args.years.split(",")]
            report = stored.spot_check_folders(spark, args.paths, args.out, years)
            if report is not None:
                report.show(500, truncate=False)
        elif args.job == "run-history-folders":
            history = stored.run_history_folders(spark, args.root)
            if args.out:
                history.write.parquet(args.out)
                history = spark.read.parquet(args.out)
            for row in history.orderBy("run").toLocalIterator():
                print(*row, sep="\t")
        elif args.job == "refresh-files":
            refresh.refresh_from_files(spark, args.year_files, args.station_files, args.out,
                                       _target(args), raise_on_fail=True).show()
        elif args.job == "stream-yearly":
            query = streams.start_yearly_tmax(
                spark, args.landing, args.out, args.checkpoint, args.rule,
                args.max_files_per_trigger, available_now=args.once,
                keep_snapshots=args.keep_snapshots)
            query.awaitTermination()
        elif args.job == "quarantine":
            quality.quarantine_rejected(spark, args.tables, args.out).groupBy(
                "source", "reason").count().show()
    except ReconciliationError as e:
        logging.error("%s", e)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
