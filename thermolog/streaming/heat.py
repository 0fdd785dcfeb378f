"""Heat-wave alerts that keep up with the lines as they land.

A heat wave is an unbroken run of days that reach a threshold at a station.  Each station's
hot days are held in Spark's state store, so a line may arrive years late and still extend
a run or join two.  Every micro-batch writes only the alerts that it changed, in a folder of
its own; after a failure the same batch writes the same folder again, so no alert is lost
or doubled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from thermolog.functions import fields as fx
from thermolog.operators import observations as obs
from thermolog.streaming.yearly import landed_lines

#: Days since 1970 when a station was hot, when each was first known, and its highest temperature.
STATE = "days array<int>, known array<long>, temps array<double>"
CHANGES = "station string, first_day int, last_day int, n_days long, peak_temp double, alerted_at long, change string"
RAISED, CORRECTED, WITHDRAWN = "raised", "corrected", "withdrawn"


def hot_readings(lines: DataFrame, threshold: float) -> DataFrame:
    """``station``, ``day``, ``temp`` and ``known`` (microseconds) of kept lines that reach the threshold."""
    kept = obs.judged(lines.where(F.col("line").contains(",TMAX,")).select("line", "loaded_at"), obs.STRICT)
    return kept.where("reason is null").select(
        F.col("station_id").alias("station"), F.unix_date(fx.real_date("date_str")).alias("day"),
        (F.col("value") / 10.0).alias("temp"), F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("known")).where(
        F.col("day").isNotNull() & (F.col("temp") >= threshold))


def waves_of(hot: dict[int, tuple[int, float]], shortest: int) -> dict[int, tuple]:
    """Last day, length, peak and alert time of each heat wave, by its first day.

    The alert time is the earliest at which some ``shortest`` days in a row were known.
    """
    waves, run = {}, []
    for day in [*sorted(hot), None]:
        if run and (day is None or day != run[-1] + 1):
            if len(run) >= shortest:
                known = [hot[d][0] for d in run]
                alerted = min(max(known[i:i + shortest]) for i in range(len(run) - shortest + 1))
                waves[run[0]] = (run[-1], len(run), max(hot[d][1] for d in run), alerted)
            run = []
        run.append(day)
    return waves


def changes_between(old: dict[int, tuple], new: dict[int, tuple]) -> list[tuple]:
    """Rows of CHANGES without the station.  A run that was joined to an earlier one is withdrawn."""
    rows = []
    for first, wave in new.items():
        if old.get(first) != wave:
            known = any(first <= start <= wave[0] for start in old)
            rows.append((first, *wave, CORRECTED if known else RAISED))
    return rows + [(first, first, 0, None, None, WITHDRAWN) for first in old if first not in new]


def alert_changes(hot: DataFrame, shortest: int) -> DataFrame:
    """The alerts that each micro-batch raises, corrects or withdraws."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        days = {day: (known, temp) for day, known, temp in zip(*state.get)} if state.exists else {}
        old = waves_of(days, shortest)
        for batch in batches:
            for day, known, temp in batch.groupby("day").agg({"known": "min", "temp": "max"}).itertuples():
                before = days.get(day, (known, temp))
                days[day] = (min(before[0], known), max(before[1], temp))
        state.update((list(days), [k for k, _ in days.values()], [t for _, t in days.values()]))
        changed = changes_between(old, waves_of(days, shortest))
        if changed:
            yield pd.DataFrame([(key[0], *row) for row in changed], columns=[c.split(" ")[0] for c in CHANGES.split(", ")]).astype(
                {"alerted_at": "Int64", "peak_temp": "float64"})

    return hot.groupBy("station").applyInPandasWithState(update, CHANGES, STATE, "update", GroupStateTimeout.NoTimeout)


def start_heat_wave_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str, threshold: float = 30.0,
                           shortest: int = 3, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Raise an alert when ``shortest`` days in a row reach ``threshold`` °C, and keep it current.

    ``out`` gets one folder of changes for each micro-batch.  Started again with the same
    ``checkpoint``, the query goes on where it stopped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "station", F.date_from_unix_date("first_day").alias("first_day"), F.date_from_unix_date("last_day").alias("last_day"),
            "n_days", "peak_temp", F.timestamp_micros("alerted_at").cast("timestamp_ntz").alias("alerted_at"), "change",
        ).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    hot = hot_readings(landed_lines(spark, landing, max_files_per_trigger), threshold)
    writer = alert_changes(hot, shortest).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The heat waves known so far: the last change to each alert that was not withdrawn."""
    columns = ["last_day", "n_days", "peak_temp", "alerted_at"]
    return spark.read.parquet(out).groupBy("station", "first_day").agg(
        F.max_by(F.struct(*columns), "batch").alias("last")).where("last.n_days > 0").select(
        "station", "first_day", *[f"last.{c}" for c in columns])
