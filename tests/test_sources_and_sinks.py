"""Round trips through the CSV and Parquet readers and writers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from beatlens.plans import distances, loading, months
from beatlens.sources import tables
from beatlens.sources.csv_files import read_csv_text, read_incident_csv, snake_case, write_csv
from beatlens.sources.tables import INCIDENT_NAMES
from tests.compare import normalized

# Published header of the incident extracts (note the trailing space of AREA).
HEADER = (
    "DR_NO,Date Rptd,DATE OCC,TIME OCC,AREA ,AREA NAME,Rpt Dist No,Part 1-2,Crm Cd,Crm Cd Desc,Mocodes,Vict Age,"
    "Vict Sex,Vict Descent,Premis Cd,Premis Desc,Weapon Used Cd,Weapon Desc,Status,Status Desc,Crm Cd 1,Crm Cd 2,"
    "Crm Cd 3,Crm Cd 4,LOCATION,Cross Street,LAT,LON"
).split(",")


def test_header_names_normalise_to_table_columns():
    assert [snake_case(h) for h in HEADER] == list(INCIDENT_NAMES)


def test_incident_csv_round_trip(spark, data_root, scratch_dir):
    inc = tables.incidents(spark, f"{data_root}/odd")
    early = inc.where(F.substring("date_rptd", 7, 4) < "2016")
    late = inc.where(~(F.substring("date_rptd", 7, 4) < "2016") | F.col("date_rptd").isNull())
    write_csv(early, os.path.join(scratch_dir, "a"), HEADER)
    write_csv(late, os.path.join(scratch_dir, "b"), HEADER)
    back = read_incident_csv(spark, [os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")])
    assert back.columns == list(INCIDENT_NAMES)
    assert normalized(back.collect()) == normalized(inc.collect())
    times = read_csv_text(spark, os.path.join(scratch_dir, "a"), ["time_occ"]).where(F.col("time_occ").startswith("00"))
    assert times.count() > 0


def test_writers_refuse_an_existing_target_by_default(spark, data_root, scratch_dir):
    import pytest
    from pyspark.errors import AnalysisException

    inc = tables.incidents(spark, f"{data_root}/sf0.001")
    out = os.path.join(scratch_dir, "busiest")
    months.export_busiest_months_csv(spark, inc, out).collect()
    with pytest.raises(AnalysisException):
        months.export_busiest_months_csv(spark, inc, out)


def test_single_csv_export_has_one_part_and_header(spark, data_root, scratch_dir):
    inc = tables.incidents(spark, f"{data_root}/sf0.001")
    out = os.path.join(scratch_dir, "busiest")
    for _ in range(2):
        rows = months.export_busiest_months_csv(spark, inc, out, mode="overwrite").collect()
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "Year,Month,crime_total,row_number"
    assert len(lines) == len(rows) + 1
    expected = months.busiest_months(inc).orderBy("year", "row_number").collect()
    assert [tuple(r) for r in rows] == [tuple(str(v) for v in r) for r in expected]


def test_parallel_csv_export_each_part_has_header(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.01"
    out = os.path.join(scratch_dir, "distances")
    back = distances.export_station_distances_csv(spark, tables.incidents(spark, d), tables.stations(spark, d), out)
    n = back.count()
    total = 0
    for f in (f for f in os.listdir(out) if f.startswith("part-")):
        with open(os.path.join(out, f)) as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "dr_no,area,division,distance_m"
        total += len(lines) - 1
    assert total == n


def test_staged_parquet_equals_input_and_is_stable(spark, data_root, scratch_dir):
    inc = tables.incidents(spark, f"{data_root}/odd")
    out = os.path.join(scratch_dir, "staged")
    first = loading.stage_incidents_parquet(spark, inc, out).collect()
    second = loading.stage_incidents_parquet(spark, inc, out, mode="overwrite").collect()
    assert normalized(r[:-1] for r in first) == normalized(inc.collect())
    assert normalized(first) == normalized(second)
    assert "report_year=" in " ".join(os.listdir(out))


def test_load_writes_typed_table_and_quarantine(spark, data_root, scratch_dir):
    d = f"{data_root}/odd"
    out, bad = os.path.join(scratch_dir, "loaded"), os.path.join(scratch_dir, "quarantine")
    loaded = loading.load_incidents(spark, tables.incidents(spark, d), tables.incident_lines(spark, d), out, bad)
    q = spark.read.parquet(bad)
    assert set(q.columns) >= {"file_name", "line_no", "line"}
    lines = tables.incident_lines(spark, d).count()
    records = loaded.where(F.col("source") == "lines").count()
    assert records + q.count() <= lines
    assert loaded.where(F.col("source") == "table").count() == tables.incidents(spark, d).count()


def test_job_json_round_trip(spark, data_root, scratch_dir):
    import json

    from beatlens.plans import jobs
    from beatlens.sources.job_json import read_job_json

    runs = tables.job_runs(spark, f"{data_root}/odd")
    by_app = {}
    for r in runs.collect():
        by_app.setdefault(r.app_id, []).append(
            {
                "jobId": r.job_id,
                "name": r.name,
                "submissionTime": r.submission_time,
                "completionTime": r.completion_time,
                "stageIds": list(r.stage_ids),
                "status": r.status,
                "numTasks": r.num_tasks,
                "numFailedTasks": r.num_failed_tasks,
            }
        )
    folder = os.path.join(scratch_dir, "jobs")
    os.makedirs(folder)
    for app, recs in by_app.items():
        with open(os.path.join(folder, f"{app}.json"), "w") as fh:
            json.dump(recs, fh)
    back = read_job_json(spark, folder)
    cols = ["app_id", "job_id", "name", "submission_time", "completion_time", "status", "num_tasks", "num_failed_tasks"]
    assert normalized(back.select(*cols).collect()) == normalized(runs.select(*cols).collect())
    assert normalized(jobs.app_job_seconds(back).collect()) == normalized(jobs.app_job_seconds(runs).collect())
