"""Every plan over the landed tables against its reference SQL in DuckDB.

Runs on the sf0.01 tables and on the small odd copy (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duck
from thermolog.plans import audit, lines, quality, refresh, sql, stored, yearly

PLANS = [
    (lines.parsed_year_lines, sql.PARSED_YEAR_LINES),
    (lines.split_station_lines, sql.SPLIT_STATION_LINES),
    (lines.year_of_year_lines, sql.YEAR_OF_YEAR_LINES),
    (lines.celsius_of_year_lines, sql.CELSIUS_OF_YEAR_LINES),
    (lines.tmax_year_lines, sql.TMAX_YEAR_LINES),
    (lines.present_year_lines, sql.PRESENT_YEAR_LINES),
    (lines.lenient_quality_year_lines, sql.LENIENT_QUALITY_YEAR_LINES),
    (lines.strict_quality_station_lines, sql.STRICT_QUALITY_STATION_LINES),
    (lines.well_formed_year_lines, sql.WELL_FORMED_YEAR_LINES),
    (lines.clean_year_readings, sql.CLEAN_YEAR_READINGS),
    (lines.clean_station_readings, sql.CLEAN_STATION_READINGS),
    (yearly.yearly_mean_of_year_lines, sql.YEARLY_MEAN_OF_YEAR_LINES),
    (yearly.series_of_station_lines, sql.SERIES_OF_STATION_LINES),
    (yearly.single_station_series, sql.SINGLE_STATION_SERIES),
    (yearly.yearly_mean_by_element, sql.YEARLY_MEAN_BY_ELEMENT),
    (yearly.yearly_reading_counts, sql.YEARLY_READING_COUNTS),
    (yearly.rule_effect_by_year, sql.RULE_EFFECT_BY_YEAR),
    (yearly.raw_layout_comparison, sql.RAW_LAYOUT_COMPARISON),
    (yearly.raw_layout_verdict, sql.RAW_LAYOUT_VERDICT),
    (yearly.stored_year_series, sql.YEAR_SERIES),
    (quality.quarantine_rejected, sql.REJECTED_LINES),
    (quality.rejection_summary, sql.REJECTION_SUMMARY),
    (quality.rule_difference_lines, sql.RULE_DIFFERENCE_LINES),
    (stored.read_series, sql.YEARS_FOLDER_SERIES),
    (stored.sorted_series, sql.STATIONS_FOLDER_SERIES),
    (stored.years_of_series, sql.YEARS_OF_SERIES),
    (stored.tagged_series, sql.TAGGED_SERIES),
    (stored.report_rows, sql.REPORT_ROWS),
    (stored.union_sources, sql.UNION_SOURCES),
    (stored.sorted_report, sql.SPOT_CHECK_ROWS),
    (stored.spot_check_report, sql.SPOT_CHECK_ROWS),
    (stored.written_report, sql.SPOT_CHECK_ROWS),
    (stored.chart_series_year_files, sql.YEARS_FOLDER_SERIES),
    (stored.chart_series_station_files, sql.STATIONS_FOLDER_SERIES),
    (stored.load_sources, sql.LOAD_SOURCES),
    (stored.joined_series, sql.JOINED_SERIES),
    (stored.series_abs_diff, sql.SERIES_ABS_DIFF),
    (stored.flagged_series, sql.FLAGGED_SERIES),
    (stored.series_agreement, sql.SERIES_AGREEMENT),
    (stored.mismatched_years, sql.MISMATCHED_YEARS),
    (stored.one_sided_years, sql.ONE_SIDED_YEARS),
    (stored.overlap, sql.OVERLAP),
    (stored.series_verdict, sql.SERIES_VERDICT),
    (stored.series_verdict_message, sql.SERIES_VERDICT_MESSAGE),
    (stored.reconcile_series, sql.RECONCILE_SERIES),
    (stored.run_percentages, sql.RUN_PERCENTAGES),
    (stored.run_history, sql.RUN_HISTORY),
    (stored.load_counts, sql.LOAD_COUNTS),
    (stored.write_serving_table, sql.SERVING_STATIONS_ROWS),
    (stored.publish_series, sql.LOAD_COUNTS),
    (stored.reconcile_and_publish, sql.RECONCILE_AND_PUBLISH),
    (refresh.refresh_all_outputs, sql.RAW_LAYOUT_VERDICT),
    (audit.conflicting_readings, sql.CONFLICTING_READINGS),
    (audit.station_coverage_by_year, sql.STATION_COVERAGE_BY_YEAR),
    (audit.late_lines_by_year, sql.LATE_LINES_BY_YEAR),
    (audit.station_share_by_year, sql.STATION_SHARE_BY_YEAR),
    (stored.series_revisions, sql.SERIES_REVISIONS),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("plan, reference", PLANS, ids=[p.__name__ for p, _ in PLANS])
def test_plan_matches_reference_sql(spark, tables_dir, con, plan, reference):
    assert_same_rows(plan(spark, tables_dir), con, reference)


def test_sorted_plans_return_rows_in_order(spark, tables_dir):
    years = [r["year"] for r in stored.sorted_series(spark, tables_dir).collect()]
    assert years == sorted(years)
    report = [(r["year"], r["origin"]) for r in stored.sorted_report(spark, tables_dir).collect()]
    assert report == sorted(report)
