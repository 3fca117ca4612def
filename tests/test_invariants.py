"""Laws that tie reports together, checked on the dirty table set."""

from __future__ import annotations

from pyspark.sql import functions as F

from beatlens.plans import day_parts, distances, jobs, quality, zips
from beatlens.sources import tables


def test_wide_and_long_day_parts_agree(spark, data_root):
    inc = tables.incidents(spark, f"{data_root}/odd")
    wide = day_parts.day_part_counts_wide(inc).first().asDict()
    long = {r.day_part.lower(): r.n for r in day_parts.day_part_counts_long(inc).collect()}
    assert {k: v for k, v in wide.items() if v} == long
    street = {r.day_part.lower(): r.n for r in day_parts.premises_day_part_matrix(inc).where(F.col("premis_cd") == 101).collect()}
    assert street == long


def test_year_and_division_totals_agree(spark, data_root):
    d = f"{data_root}/odd"
    inc, st = tables.incidents(spark, d), tables.stations(spark, d)
    by_year = sum(r.n for r in distances.assigned_distance_by_year(inc, st).collect())
    by_div = sum(r.n for r in distances.assigned_distance_by_division(inc, st).collect())
    assert by_year == by_div
    near_year = sum(r.n for r in distances.nearest_distance_by_year(inc, st).collect())
    near_div = sum(r.n for r in distances.nearest_distance_by_division(inc, st).collect())
    assert near_year == near_div == distances.nearest_station_per_record(inc, st).count()


def test_nearest_never_farther_than_own_station(spark, data_root):
    d = f"{data_root}/odd"
    inc, st = tables.incidents(spark, d), tables.stations(spark, d)
    nearest = distances.nearest_station_per_record(inc, st).select("dr_no", F.col("distance_m").alias("near"))
    assigned = distances.assigned_distances(inc, st).select("dr_no", F.col("distance_m").alias("own"))
    worse = nearest.join(assigned, "dr_no").where(F.col("near") > F.col("own"))
    assert worse.count() == 0


def test_geocoded_and_ungeocoded_partition_incidents(spark, data_root):
    d = f"{data_root}/odd"
    inc = tables.incidents(spark, d)
    unique_points = tables.geocodes(spark, d).dropDuplicates(["lat", "lon"])
    matched = zips.geocode_incidents(inc, unique_points).count()
    unmatched = zips.ungeocoded_incidents(inc, unique_points).count()
    assert matched + unmatched == inc.count()


def test_counts_are_consistent(spark, data_root):
    inc = tables.incidents(spark, f"{data_root}/odd")
    c = quality.incident_count(inc).first()
    assert c.record_numbers <= c.rows
    profile = quality.column_null_profile(inc).collect()
    assert len(profile) == 28 and {r.rows for r in profile} == {c.rows}
    assert all(r.nulls + (1 if r.distinct_values else 0) <= r.rows for r in profile)
    dup = quality.duplicate_record_numbers(inc)
    assert dup.where((F.col("versions") > F.col("rows")) | (F.col("rows") < 2)).count() == 0


def test_covered_time_never_exceeds_summed_time(spark, data_root):
    runs = tables.job_runs(spark, f"{data_root}/odd")
    wall = jobs.job_wall_clock_seconds(runs)
    assert wall.where(F.col("covered_seconds") > F.col("summed_seconds") + 1e-9).count() == 0
    summed = {r.app_id: r.summed_seconds for r in wall.collect()}
    plain = {r.app_id: r.job_seconds for r in jobs.app_job_seconds(runs).collect()}
    assert summed.keys() == plain.keys()
    assert all(abs(summed[k] - plain[k]) < 1e-9 for k in summed)
