"""Physical plans: native expressions only, pruned scans, pushed filters and
broadcast lookups."""

from __future__ import annotations

import contextlib
import io

import pytest

from beatlens.plans import day_parts, distances, months, profiles, quality, zips


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REPORTS = [
    months.run_busiest_months,
    day_parts.run_day_part_counts_wide,
    zips.run_descent_in_richest_zips,
    distances.run_assigned_distance_by_year,
    distances.run_nearest_distance_by_year,
    quality.run_amended_field_counts,
    profiles.run_mocode_frequencies,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_in_report_plans(spark, data_root, report):
    text = plan_text(report(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(months.run_busiest_months(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<date_rptd:string>" in text


def test_premises_filter_reaches_the_scan(spark, data_root):
    text = plan_text(day_parts.run_day_part_counts_long(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(premis_cd,101)" in text


def test_station_lookup_is_broadcast(spark, data_root):
    text = plan_text(distances.run_assigned_distance_by_year(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_nearest_search_has_no_join_and_one_shuffle_before_the_summary(spark, data_root):
    text = plan_text(distances.run_nearest_station_per_record(spark, f"{data_root}/sf0.001"))
    assert "Join" not in text.split("\n\n")[0]
    assert text.split("\n\n")[0].count("Exchange") == 1
    assert "HashAggregate" in text and "SortAggregate" not in text
