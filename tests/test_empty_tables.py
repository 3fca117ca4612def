"""Reports on tables without rows."""

from __future__ import annotations

import pytest

from beatlens.plans import distances, profiles, publishing, quality, spatial
from beatlens.sources import tables
from beatlens.streaming import jobs as streams

TABLES = ("incidents", "incident_lines", "stations", "geocodes", "zip_income", "app_runs", "job_runs")


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        tables.read_table(spark, f"{data_root}/sf0.001", name).limit(0).write.parquet(tables.table_path(folder, name))
    return folder


STATION_REPORTS = [
    distances.run_nearest_distance_by_year,
    distances.run_nearest_distance_by_division,
    distances.run_nearest_station_per_record,
    distances.run_assigned_vs_nearest_mismatch,
    distances.run_station_catchment_counts,
    distances.run_station_workload_by_day_part,
    spatial.run_station_relocation_kmeans,
    streams.run_stream_nearest_station,
    profiles.run_area_crime_mix_shift,
]


@pytest.mark.parametrize("report", STATION_REPORTS, ids=lambda f: f.__name__)
def test_no_rows_in_give_no_rows_out(spark, empty_tables, report):
    assert report(spark, empty_tables).collect() == []


def test_eight_reports_are_published_without_rows(spark, empty_tables):
    assert publishing.run_publish_reports(spark, empty_tables).columns


def test_every_column_has_a_profile_without_rows(spark, empty_tables):
    found = quality.run_column_null_profile(spark, empty_tables).collect()
    assert sorted(tuple(r) for r in found) == sorted((c, 0, 0, 0) for c in tables.INCIDENT_NAMES)


@pytest.mark.parametrize("report", [distances.run_nearest_distance_by_year, distances.run_nearest_station_per_record, spatial.run_station_relocation_kmeans], ids=lambda f: f.__name__)
def test_incidents_without_stations(spark, empty_tables, data_root, tmp_path, report):
    for name in TABLES:
        source = empty_tables if name == "stations" else f"{data_root}/sf0.001"
        tables.read_table(spark, source, name).write.parquet(tables.table_path(str(tmp_path), name))
    assert report(spark, str(tmp_path)).collect() == []
