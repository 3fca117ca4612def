"""Reports and parsers on rows written by hand, with the expected result of each."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from beatlens.functions.clock import valid_clock
from beatlens.functions.dates import job_time_millis, valid_report_date
from beatlens.operators.grid_clusters import connected_cells
from beatlens.plans import distances, loading, models, months, profiles, zips
from beatlens.sources import tables
from beatlens.sources.csv_text import parse_lines
from beatlens.sources.files import write_csv_parts
from beatlens.streaming.io import table_stream
from beatlens.streaming.reports import stream_incident_lines_ingest


def incidents(spark, *rows: dict):
    """Incident rows with the given fields; all others are NULL."""
    return spark.createDataFrame([tuple(r.get(n) for n in tables.INCIDENT_NAMES) for r in rows], tables.INCIDENT_DDL)


def test_text_with_a_final_newline_is_not_a_date_or_time(spark):
    row = spark.range(1).select(
        valid_report_date(F.lit("01/02/2020 12:00:00 AM\n")), valid_clock(F.lit("0930\n")), job_time_millis(F.lit("2024-01-07T16:10:27.965GMT\n"))
    )
    assert tuple(row.first()) == (False, False, None)


def test_csv_fields_that_look_like_something_else(spark):
    # Lines made up for the test.
    lines = [("f", 1, "h"), ("f", 2, '34.05f,a "b" c,1'), ("f", 3, 'NaN,"",2'), ("f", 4, '-1.5e2, x ,1.5'), ("f", 5, '1,a "b,3')]
    parsed = parse_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"), (("x", "double"), ("t", "string"), ("n", "int")))
    got = sorted(tuple(r)[1:] for r in parsed.records.collect())
    assert got == [(2, None, 'a "b" c', 1), (3, None, None, 2), (4, -150.0, " x ", None)]
    assert [r.line_no for r in parsed.quarantine.collect()] == [5]


def test_csv_parts_keep_outer_spaces(spark, scratch_dir):
    write_csv_parts(spark.createDataFrame([(" NORTH  ",)], "division string"), f"{scratch_dir}/out")
    assert spark.read.option("header", True).csv(f"{scratch_dir}/out").first().division == " NORTH  "


def test_a_long_line_of_cells_is_one_cluster(spark):
    cells = spark.range(1500).select(F.col("id").alias("cx"), (F.col("id") % 2).alias("cy")).union(spark.createDataFrame([(5000, 5000)], "cx bigint, cy bigint"))
    assert sorted(r["count"] for r in connected_cells(cells).groupBy("label").count().collect()) == [1, 1500]


def test_matrix_takes_any_number_of_stations(spark):
    stations = spark.range(10_001).select(F.col("id").alias("prec"), F.lit("D").alias("division"), (-118 - F.col("id") / 1e5).alias("x"), F.lit(34.0).alias("y"))
    shot = incidents(spark, {"dr_no": 1, "weapon_used_cd": 101, "lat": 34.0, "lon": -118.0})
    found = distances.station_distance_matrix(shot, stations).agg(F.count("*"), F.count_distinct("prec"), F.min("distance_m")).first()
    assert tuple(found) == (10_001, 10_001, 0)


def test_a_mistyped_year_does_not_move_the_forecast(spark):
    rows = [{"dr_no": i, "area": 1, "date_rptd": f"{m:02d}/05/{y} 12:00:00 AM"} for y in (2019, 2020) for m in range(1, 13) for i in range(20)]
    months = {(r.year, r.month): r.forecast for r in models.forecast_monthly_counts(incidents(spark, *rows, {"dr_no": 0, "area": 1, "date_rptd": "01/01/2099 12:00:00 AM"})).collect()}
    assert sorted(months) == [(2021, m) for m in range(1, 7)]
    assert all(value == pytest.approx(20) for value in months.values())


def test_empty_incidents(spark, scratch_dir):
    none = incidents(spark)
    assert models.forecast_monthly_counts(none).count() == 0
    assert loading.stage_incidents_parquet(spark, none, f"{scratch_dir}/staged").columns[-1] == "report_year"


def test_area_crime_mix_shift(spark):
    at = lambda area, code, year: {"area": area, "crm_cd": code, "date_rptd": f"01/05/{year} 12:00:00 AM"}
    rows = incidents(spark, at(1, 10, 2010), at(1, 10, 2010), at(1, 20, 2010), at(1, 20, 2010), at(1, 10, 2023), at(2, 10, 2023), at(1, 10, 2015))
    got = {(r.area, r.crm_cd): tuple(r)[2:] for r in profiles.area_crime_mix_shift(rows).collect()}
    assert got == {(1, 10): (2, 1, 0.5, 1.0, 0.5), (1, 20): (2, 0, 0.5, 0.0, -0.5), (2, 10): (0, 1, None, 1.0, None)}


def test_code_lookups(spark, scratch_dir):
    rows = incidents(spark, *[{"crm_cd": 7, "crm_cd_desc": t} for t in ("b", "a", None, "a", "b", "c")], {"status": "IC"})
    got = {tuple(r) for r in profiles.build_code_lookups(rows, f"{scratch_dir}/codes").collect()}
    assert got == {("crime", "7", "a", 6, 3), ("status", "IC", None, 1, 0)}


def test_incidents_per_zip_attach_income_and_keep_the_rest(spark):
    rows = incidents(spark, {"dr_no": 1, "lat": 1.0, "lon": 2.0}, {"dr_no": 2, "lat": 0.0, "lon": 0.0}, {"dr_no": 1, "lat": 1.0, "lon": 2.0})
    codes = spark.createDataFrame([(1.0, 2.0, "90001 ")], "lat double, lon double, zipcode string")
    income = spark.createDataFrame([(90001, "C", "$38,500")], "zip_code bigint, community string, estimated_median_income string")
    got = sorted((r.dr_no, r[-1]) for r in zips.enrich_incidents_with_income(rows, codes, income).collect())
    assert got == [(1, 38500), (1, 38500), (2, None)]


def test_stream_reads_part_files_and_drops_late_headers(spark, scratch_dir):
    header = ",".join(n.upper() for n in tables.INCIDENT_NAMES)
    record = "7" + "," * 27
    # The part that holds the first line arrives last.
    for part in ([("f", 3, header), ("f", 4, record)], [("f", 1, header), ("f", 2, record)]):
        spark.createDataFrame(part, "file_name string, line_no bigint, line string").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/lines.parquet")
    lines = table_stream(spark, f"{scratch_dir}/lines.parquet", max_files_per_trigger=1)
    got = stream_incident_lines_ingest(spark, lines, f"{scratch_dir}/out", f"{scratch_dir}/check")
    assert sorted((r.line_no, r.dr_no) for r in got.collect()) == [(2, 7), (4, 7)]


def test_busiest_months_in_sql(spark):
    # Five months of one year; January and February have equally many reports.
    reports = {1: 2, 2: 2, 3: 4, 4: 1, 5: 1}
    table = incidents(spark, *({"dr_no": m, "date_rptd": f"{m:02d}/03/2020 12:00:00 AM"} for m, n in reports.items() for _ in range(n)), {"dr_no": 9, "date_rptd": "1/3/2020"})
    found = sorted(map(tuple, months.busiest_months_sql(spark, table).collect()))
    assert found == [(2020, 1, 2, 2), (2020, 2, 2, 3), (2020, 3, 4, 1)]
    assert len(months.busiest_months_sql(spark, table, top=4).collect()) == 4


def test_both_ways_to_the_busiest_months_agree(spark):
    table = incidents(spark, *({"dr_no": i, "date_rptd": f"{1 + i % 5:02d}/03/{2019 + i % 2} 12:00:00 AM"} for i in range(33)), {"dr_no": 99})
    assert months.busiest_months_consistency(spark, table).collect() == []
