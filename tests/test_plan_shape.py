"""Physical-plan checks: no Python in the hot path, one split per line,
partial aggregation, pushed filters and pruned columns."""

from __future__ import annotations

import re

import pytest

from thermolog.operators import observations as obs
from thermolog.plans import audit, quality, stored, yearly
from thermolog.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_readings_split_once_and_stay_in_the_jvm(spark, data_root):
    lines = tables.year_lines(spark, str(data_root / "sf0.01"))
    plan = plan_text(obs.clean_readings(lines.select("line_id", "line"), obs.LENIENT))
    assert not any(n in plan for n in PYTHON_NODES)
    assert len(re.findall(r"\bsplit\(", plan)) == 1
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_yearly_mean_aggregates_partially_before_one_exchange(spark, data_root):
    plan = plan_text(yearly.yearly_mean_of_year_lines(spark, str(data_root / "sf0.01")))
    assert "partial_count" in plan and "partial_avg" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_layout_comparison_needs_one_exchange_and_no_join(spark, data_root):
    plan = plan_text(yearly.raw_layout_comparison(spark, str(data_root / "sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


def test_single_station_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(yearly.single_station_series(spark, str(data_root / "sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(file_name,XQW00072519\.csv\)", plan)


def test_rejection_lines_are_a_narrow_map(spark, data_root):
    plan = plan_text(quality.rejected(spark, str(data_root / "sf0.01")))
    assert "Exchange" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_run_history_is_one_plan_over_the_listing(spark, data_root):
    plan = plan_text(stored.run_history(spark, str(data_root / "sf0.01")))
    assert not any(n in plan for n in PYTHON_NODES)
    assert plan.count("FileScan parquet") <= 3


@pytest.mark.parametrize("plan, exchanges", [
    (audit.conflicting_readings, 1),
    (audit.late_lines_by_year, 1),
    (audit.station_coverage_by_year, 2),
    (audit.station_share_by_year, 2),
    (quality.rejection_summary, 1),
    (yearly.yearly_reading_counts, 1),
    (yearly.rule_effect_by_year, 1),
    (yearly.yearly_mean_by_element, 1),
], ids=lambda p: getattr(p, "__name__", str(p)))
def test_exchange_counts(spark, data_root, plan, exchanges):
    text = plan_text(plan(spark, str(data_root / "sf0.01")))
    assert text.count("Exchange hashpartitioning") == exchanges
    assert "partial_" in text
    assert not any(n in text for n in PYTHON_NODES)
