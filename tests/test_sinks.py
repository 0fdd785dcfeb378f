"""Single-file CSV sinks and serving tables: layout, order and replacement."""

from __future__ import annotations

import os

import pytest

from thermolog.sources import sinks


def _csv_files(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".csv"))


def test_write_series_one_sorted_headered_file_replaced_on_rerun(spark, scratch):
    out = f"{scratch}/series"
    first = spark.createDataFrame([(2001, 1.0), (1999, 2.0), (2000, 3.0)],
                                  "year INT, avg_temp DOUBLE").repartition(3)
    sinks.write_series(first, out)
    files = _csv_files(out)
    assert len(files) == 1
    with open(f"{out}/{files[0]}") as fh:
        assert fh.read().splitlines() == ["year,avg_temp", "1999,2.0", "2000,3.0", "2001,1.0"]
    second = spark.createDataFrame([(1800, 5.0)], "year INT, avg_temp DOUBLE")
    sinks.write_series(second, out)
    files = _csv_files(out)
    assert len(files) == 1
    with open(f"{out}/{files[0]}") as fh:
        assert fh.read().splitlines() == ["year,avg_temp", "1800,5.0"]


def test_empty_series_fails_and_keeps_previous_output(spark, scratch):
    out = f"{scratch}/series"
    sinks.write_series(spark.createDataFrame([(1, 1.0)], "year INT, avg_temp DOUBLE"), out)
    before = _csv_files(out)
    with pytest.raises(sinks.EmptyResultError):
        sinks.write_series(spark.createDataFrame([], "year INT, avg_temp DOUBLE"), out)
    assert _csv_files(out) == before


def test_write_report_exact_name_order_and_replacement(spark, scratch):
    path = f"{scratch}/reports/final_check.csv"
    rows = spark.createDataFrame(
        [(2000, "b/", 1.0), (1950, "b/", 2.0), (2000, "a/", 3.0), (2000, "a/", 3.0)],
        "year INT, origin STRING, result DOUBLE").repartition(4)
    sinks.write_report(rows, path)
    with open(path) as fh:
        assert fh.read().splitlines() == [
            "year,origin,result", "1950,b/,2.0", "2000,a/,3.0", "2000,a/,3.0", "2000,b/,1.0"]
    visible = [n for n in os.listdir(f"{scratch}/reports") if not n.startswith(".")]
    assert visible == ["final_check.csv"]
    sinks.write_report(rows.limit(0), path)
    with open(path) as fh:
        assert fh.read().splitlines() == ["year,origin,result"]


def test_catalog_serving_table_is_replaced_with_floats(spark, scratch):
    target = sinks.CatalogTarget("serving_test", f"{scratch}/serving")
    series = spark.createDataFrame([(2000, 0.1), (2000, 0.1), (2001, float("nan"))],
                                   "year INT, avg_temp DOUBLE")
    status = sinks.publish({"from_years": series}, target).collect()
    assert [tuple(r) for r in status] == [("from_years", 3)]
    back = sinks.read_table_back(spark, target, "from_years")
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "float"]
    assert back.count() == 3
    sinks.write_table(series.limit(1), target, "from_years")
    assert sinks.read_table_back(spark, target, "from_years").count() == 1


def test_failed_load_is_reported_not_raised(spark):
    target = sinks.JdbcTarget("jdbc:unknown://nowhere/db", {})
    series = spark.createDataFrame([(2000, 1.0)], "year INT, avg_temp DOUBLE")
    status = sinks.publish({"from_stations": series, "from_years": series}, target).collect()
    assert [tuple(r) for r in status] == [("from_stations", None), ("from_years", None)]


def test_publishing_from_a_missing_folder_keeps_the_live_table(spark, data_root):
    from thermolog.plans import stored
    from thermolog.sources.series_store import MissingSeriesError

    tables = str(data_root / "sf0.001")
    before = stored.write_serving_table(spark, tables).count()
    with pytest.raises(MissingSeriesError):
        stored.publish_series(spark, tables, stations_folder="runs/none/")
    with pytest.raises(MissingSeriesError):
        stored.write_serving_table(spark, tables, folder="runs/none/")
    assert before > 0
    assert spark.table("thermolog_serving.from_stations").count() == before
