"""Streaming reports: after stops and restarts, the final result equals the
batch report over the whole table, with nothing lost or counted twice."""

from __future__ import annotations

import os
import shutil

from beatlens.plans import jobs, loading, months
from beatlens.plans.distances import assigned_distance_by_year, nearest_station_per_record
from beatlens.plans.zips import geocode_incidents
from beatlens.sources import tables
from beatlens.streaming import reports
from beatlens.streaming.io import table_stream
from tests.compare import normalized


def arrive_in_parts(df, folder: str, parts: int, order: tuple[str, ...] = ()) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files in a staging folder and return
    them in arrival order."""
    staged = os.path.join(folder, "staged")
    out = df.repartitionByRange(parts, *order).sortWithinPartitions(*order) if order else df.repartition(parts)
    out.write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def deliver(files: list[str], source: str, start_time: int) -> None:
    os.makedirs(source, exist_ok=True)
    for i, f in enumerate(files):
        target = os.path.join(source, f"part-{start_time + i:05d}.parquet")
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000 + start_time + i, 1_700_000_000 + start_time + i))


def run_in_two_sessions(spark, scratch_dir, df, report, parts=4, order=()):
    files = arrive_in_parts(df, scratch_dir, parts, order)
    source = os.path.join(scratch_dir, "source")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    half = len(files) // 2
    deliver(files[:half], source, 0)
    report(table_stream(spark, source, max_files_per_trigger=1), out, ck)
    deliver(files[half:], source, half)
    report(table_stream(spark, source, max_files_per_trigger=1), out, ck)
    # A restart with nothing new must not change the result.
    return report(table_stream(spark, source, max_files_per_trigger=1), out, ck)


def same(a, b):
    assert a.columns == b.columns
    assert normalized(a.collect()) == normalized(b.collect())


def test_stream_busiest_months_restarts(spark, data_root, scratch_dir):
    inc = tables.incidents(spark, f"{data_root}/odd")
    got = run_in_two_sessions(spark, scratch_dir, inc, lambda s, o, c: reports.stream_busiest_months(spark, s, o, c))
    same(got, months.busiest_months(inc))


def test_stream_job_seconds_drops_late_repeats(spark, data_root, scratch_dir):
    runs = tables.job_runs(spark, f"{data_root}/odd")
    got = run_in_two_sessions(spark, scratch_dir, runs, lambda s, o, c: reports.stream_job_seconds(spark, s, o, c))
    same(got, jobs.app_job_seconds(runs))


def test_stream_nearest_station_restarts(spark, data_root, scratch_dir):
    d = f"{data_root}/odd"
    inc, st = tables.incidents(spark, d), tables.stations(spark, d)
    got = run_in_two_sessions(spark, scratch_dir, inc, lambda s, o, c: reports.stream_nearest_station(spark, s, st, o, c))
    same(got, nearest_station_per_record(inc, st))


def test_stream_assigned_distance_restarts(spark, data_root, scratch_dir):
    d = f"{data_root}/odd"
    inc, st = tables.incidents(spark, d), tables.stations(spark, d)
    got = run_in_two_sessions(
        spark, scratch_dir, inc, lambda s, o, c: reports.stream_assigned_distance_by_year(spark, s, st, o, c)
    )
    same(got, assigned_distance_by_year(inc, st))


def test_stream_geocode_appends_once(spark, data_root, scratch_dir):
    d = f"{data_root}/odd"
    inc, geo = tables.incidents(spark, d), tables.geocodes(spark, d)
    got = run_in_two_sessions(spark, scratch_dir, inc, lambda s, o, c: reports.stream_geocode_incidents(spark, s, geo, o, c))
    same(got, geocode_incidents(inc, geo))


def test_stream_lines_ingest_exactly_once(spark, data_root, scratch_dir):
    lines = tables.incident_lines(spark, f"{data_root}/odd")
    got = run_in_two_sessions(
        spark,
        scratch_dir,
        lines,
        lambda s, o, c: reports.stream_incident_lines_ingest(spark, s, o, c),
        order=("file_name", "line_no"),
    )
    same(got, loading.parse_incident_lines(lines))
