"""The command line: job output and exit status."""

from __future__ import annotations

import datetime as dt

from thermolog.__main__ import main, read_properties
from thermolog.schemas import LINES


def test_refresh_fails_the_run_on_a_failed_verdict(spark, data_root, scratch):
    # The raw layouts of these tables agree in too few years, so the verdict fails.
    assert main(["refresh", str(data_root / "sf0.01"), "--out", f"{scratch}/refresh"]) == 1


def test_quarantine_and_yearly_jobs_succeed(spark, data_root, scratch):
    assert main(["quarantine", str(data_root / "sf0.001"), "--out", f"{scratch}/q"]) == 0
    assert main(["reconcile", str(data_root / "sf0.001")]) == 0


def test_stream_once_from_the_command_line(spark, scratch):
    # Made-up landed lines.
    rows = [(1, "f.csv", "A,19500101,TMAX,100,,,7,", dt.datetime(2020, 1, 1)),
            (2, "f.csv", "A,19500102,TMAX,300", dt.datetime(2020, 1, 2))]
    spark.createDataFrame(rows, LINES).write.parquet(f"{scratch}/landing")
    assert main(["stream-yearly", f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt",
                 "--once"]) == 0
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert [(r["year"], r["n_readings"], r["avg_temp"]) for r in got] == [(1950, 2, 20.0)]


def test_database_properties_come_from_a_file(scratch):
    # Made-up credentials.
    with open(f"{scratch}/db.properties", "w") as f:
        f.write("# serving database\nuser = reader\n\npassword=a=b#c\n")
    assert read_properties(f"{scratch}/db.properties") == {"user": "reader", "password": "a=b#c"}
