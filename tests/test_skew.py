"""Reports stay exact when one key holds a third of all rows."""

from __future__ import annotations

import random
from collections import Counter

from beatlens.plans import distances, jobs, quality, sketches

STATIONS = [(1, "NORTH", 34.20, -118.40), (2, "SOUTH", 34.00, -118.40), (3, "EAST", 34.10, -118.20)]


def skewed_incidents(spark):
    rng = random.Random(4)
    rows = []
    # Incidents made up for the test: record 777 and the point (34.1, -118.3)
    # each carry a third of all rows.
    for i in range(900):
        hot = i % 3 == 0
        dr = 777 if hot else 1000 + i
        lat, lon = (34.1, -118.3) if i % 3 == 1 else (round(rng.uniform(33.9, 34.3), 4), round(rng.uniform(-118.5, -118.1), 4))
        weapon = rng.choice([102, 115, 400, None])
        rows.append((dr, f"{rng.randrange(1, 13):02d}/10/2020 12:00:00 AM", rng.randrange(1, 4), lat, lon, weapon, rng.choice(["IC", "AA"])))
    cols = "dr_no long, date_rptd string, area long, lat double, lon double, weapon_used_cd int, status string"
    return spark.createDataFrame(rows, cols), rows


def test_hot_record_number_in_nearest_and_duplicates(spark):
    inc, rows = skewed_incidents(spark)
    st = spark.createDataFrame(STATIONS, "prec long, division string, y double, x double")
    nearest = {r.dr_no: (r.prec, r.distance_m) for r in distances.nearest_station_per_record(inc, st).collect()}
    firearm = [r for r in rows if r[5] is not None and 100 <= r[5] <= 199]
    assert set(nearest) == {r[0] for r in firearm}
    dup = {r.dr_no: r.rows for r in quality.duplicate_record_numbers(inc.select("dr_no", "date_rptd", "area")).collect()}
    assert dup == {777: 300}


def test_hot_location_in_heavy_hitters(spark):
    inc, rows = skewed_incidents(spark)
    got = {(r.lat, r.lon): r.est_rows for r in sketches.approx_top_locations(inc).collect()}
    counts = Counter((r[3], r[4]) for r in rows)
    assert got[(34.1, -118.3)] == counts[(34.1, -118.3)] == 300
    assert all(v == counts[k] for k, v in got.items())


def test_hot_application_in_job_seconds(spark):
    rows = []
    # Job records made up for the test: one application holds a third of
    # all jobs, with overlapping jobs and a repeated record.
    for j in range(600):
        app = "application_9_0001" if j % 3 == 0 else f"application_1_{j:04d}"
        sub = f"2024-01-01T00:{(j // 60) % 60:02d}:{j % 60:02d}.000GMT"
        comp = f"2024-01-01T01:{(j // 60) % 60:02d}:{j % 60:02d}.250GMT"
        rows.append((app, j, "collect", sub, comp, "SUCCEEDED", 1, 0, [j]))
        if j == 3:
            rows.append((app, j, "collect", sub, comp, "SUCCEEDED", 1, 0, [j]))
    df = spark.createDataFrame(
        rows,
        "app_id string, job_id int, name string, submission_time string, completion_time string, status string, "
        "num_tasks int, num_failed_tasks int, stage_ids array<int>",
    )
    got = {r.app_id: (r.finished_jobs, r.job_seconds) for r in jobs.app_job_seconds(df).collect()}
    assert got["application_9_0001"] == (200, 200 * 3600.25)
    wall = {r.app_id: r.covered_seconds for r in jobs.job_wall_clock_seconds(df).collect()}
    # The hot application's jobs start between 00:00:00 and 00:09:57 and
    # each runs 1 h 0.25 s, so together they cover 00:00:00 to 01:09:57.25.
    assert abs(wall["application_9_0001"] - (3600 + 9 * 60 + 57.25)) < 1e-6
