"""Heat-wave alerts over lines that land late and out of order."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from tests.helpers import assert_same_rows, duck
from thermolog.plans import climate
from thermolog.streaming import heat

LANDED = "line_id long, file_name string, line string, loaded_at timestamp_ntz"


def land(spark, folder, rows, number):
    """Rows made up for the test: station, day of July 2000, tenths of a degree and hour when loaded."""
    spark.createDataFrame([
        (number * 100 + i, "f.csv", f"{s},200007{d:02},TMAX,{t},,,S,", dt.datetime(2025, 1, 1, hour))
        for i, (s, d, t, hour) in enumerate(rows)], LANDED).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_are_raised_corrected_and_joined(spark, scratch):
    def run():
        heat.start_heat_wave_alerts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state").awaitTermination()
        return {(r.station, r.first_day.day): (r.last_day.day, r.n_days, r.peak_temp, r.alerted_at.hour)
                for r in heat.current_alerts(spark, f"{scratch}/out").collect()}

    land(spark, f"{scratch}/in", [("A", 1, 300, 1), ("A", 2, 310, 2), ("A", 3, 305, 3), ("A", 5, 330, 1), ("A", 6, 300, 1), ("B", 5, 400, 1)], 1)
    assert run() == {("A", 1): (3, 3, 31.0, 3)}
    land(spark, f"{scratch}/in", [("A", 7, 300, 4), ("B", 6, 299, 4), ("A", 1, 999, 5)], 2)
    assert run() == {("A", 1): (3, 3, 99.9, 3), ("A", 5): (7, 3, 33.0, 4)}
    land(spark, f"{scratch}/in", [("A", 4, 301, 6)], 3)
    assert run() == {("A", 1): (7, 7, 99.9, 3)}
    changes = spark.read.parquet(f"{scratch}/out").groupBy("change").count().collect()
    assert dict(changes) == {"raised": 2, "corrected": 2, "withdrawn": 1}


def test_landing_order_does_not_matter(spark, scratch, data_root):
    tables = str(data_root / "sf0.01")
    lines = spark.read.parquet(f"{tables}/station_file_lines.parquet")
    for part in range(3):
        lines.where(lines.line_id % 3 == part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    heat.start_heat_wave_alerts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state", max_files_per_trigger=1).awaitTermination()
    got = heat.current_alerts(spark, f"{scratch}/out")
    assert_same_rows(got, duck(tables), Path(heat.__file__).with_name("heat_alerts.sql").read_text())
    batch_rules = climate.heat_waves(spark, tables).select("station", "first_day", "last_day", "n_days", "peak_temp")
    assert got.select(batch_rules.columns).exceptAll(batch_rules).isEmpty() and got.count() == batch_rules.count()
