"""Recovered locations, near repeats, closures, refreshes and published files, with expected rows by hand."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from beatlens.plans import distances, jobs, loading, models, publishing, zips
from beatlens.sources import csv_text, tables
from beatlens.sources.csv_files import CSV_OPTIONS
from tests.test_edge_cases import incidents

DAY = "03/{:02d}/2020 12:00:00 AM"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_closure_moves_records_to_the_next_station(spark):
    stations = spark.createDataFrame(
        [(1, 1, "A", -118.0, 34.0), (2, 2, "B", -118.0, 34.1), (3, 3, "C", -117.0, 34.0)], "fid bigint, prec bigint, division string, x double, y double"
    )
    gun = {"weapon_used_cd": 101, "lon": -118.0}
    table = incidents(spark, gun | {"dr_no": 1, "lat": 34.0}, gun | {"dr_no": 1, "lat": 34.1}, gun | {"dr_no": 2, "lat": 34.1}, gun | {"dr_no": 3, "lat": 0.0})
    between = 11_092
    found = {r.fid: tuple(r)[3:] for r in distances.station_closure_impact(table, stations).collect()}
    assert found[1] == (1, 0.0, 0.0)
    assert found[2][:2] == (1, 0.0) and found[2][2] == pytest.approx(between, abs=2)
    assert found[3] == (0, None, None)
    alone = distances.station_closure_impact(table, stations.where("fid = 1")).first()
    assert alone.records == 2 and alone.mean_distance_m == pytest.approx(between / 2, abs=1) and alone.mean_distance_without_m is None


def test_the_last_record_of_an_extract_replaces_older_rows(spark, scratch_dir):
    # Lines made up for the test.
    line = "{},,,,1,{}" + "," * 22
    lines = [("a", 1, "h"), ("a", 2, line.format(1, "old")), ("b", 1, "h"), ("b", 2, line.format(1, "early")), ("b", 10, line.format(1, "late")), ("b", 3, line.format("", "none")), ("b", 4, "1,2")]
    extract = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    table = incidents(spark, {"dr_no": 1, "area_name": "x"}, {"dr_no": 1, "area_name": "y"}, {"dr_no": 2}, {"dr_no": 2})
    out = loading.refresh_incidents(spark, table, extract, f"{scratch_dir}/out", f"{scratch_dir}/bad")
    assert rows(out.select("dr_no", "area_name")) == [(1, "late"), (2, None), (2, None)]
    assert rows(spark.read.parquet(f"{scratch_dir}/bad").select("file_name", "line_no")) == [("b", 3), ("b", 4)]
    again = loading.refresh_incidents(spark, out, extract, f"{scratch_dir}/again", f"{scratch_dir}/bad", mode="overwrite")
    assert rows(again) == rows(out)


def test_csv_extracts_keep_every_character(spark, scratch_dir):
    texts = ["0030", ' a,"b" ', "one\ntwo", "one\r\ntwo", "", None]
    table = incidents(spark, *({"dr_no": i, "location": t, "date_rptd": DAY.format(2), "date_occ": "3/1/2020", "lat": 0.1 + 0.2} for i, t in enumerate(texts)))
    for part in ("one", "two"):
        table.where(f"dr_no % 2 = {int(part == 'two')}").write.options(**CSV_OPTIONS, quoteAll="true").csv(f"{scratch_dir}/{part}")
    got = loading.load_incident_csv_files(spark, [f"{scratch_dir}/one", f"{scratch_dir}/two"]).orderBy("dr_no").collect()
    assert [r.location for r in got] == [*texts[:4], None, None]
    assert {(str(r.date_rptd), r.date_occ, r.lat) for r in got} == {("2020-03-02", None, 0.1 + 0.2)}


def test_published_files_replace_earlier_ones(spark, data_root, scratch_dir):
    inputs = [tables.read_table(spark, f"{data_root}/sf0.001", t) for t in ("incidents", "geocodes", "zip_income", "stations")]
    publishing.publish_reports(spark, *inputs, f"{scratch_dir}/out")
    none = [inputs[0].limit(0), *inputs[1:]]
    found = rows(publishing.publish_reports(spark, *none, f"{scratch_dir}/out", mode="overwrite"))
    assert {r[0]: tuple(x for x in r[2:] if x) for r in found if r[1] == 0} == publishing.HEADERS
    assert [r for r in found if r[1] > 0] == [("q2", 1, "0", "0", "0", "0")]


def test_report_changes_are_the_differences_of_the_published_files(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/odd"
    before, *others = [tables.read_table(spark, tables_dir, t) for t in ("incidents", "geocodes", "zip_income", "stations")]
    after = loading.run_refresh_incidents(spark, tables_dir)

    def published(incidents, name):
        files = publishing.publish_reports(spark, incidents, *others, f"{scratch_dir}/{name}").where("position > 0")
        return Counter((r[0], *r[2:]) for r in files.collect())

    old, new = published(before, "old"), published(after, "new")
    expected = Counter({(k[0], "before", *k[1:]): n for k, n in (old - new).items()}) + Counter({(k[0], "after", *k[1:]): n for k, n in (new - old).items()})
    assert expected
    assert Counter(map(tuple, publishing.run_report_changes(spark, tables_dir).collect())) == expected


def test_classifier_without_incidents(spark):
    assert models.predict_firearm_use(incidents(spark)).count() == 0
    assert models.predict_firearm_use(incidents(spark, *({"dr_no": i} for i in range(50)))).count() > 0


def test_job_documents_of_any_application_id(spark, scratch_dir):
    # Job records made up for the test.
    document = '[{"name": "b", "jobId": 2, "submissionTime": "2024-01-07T16:10:27.965GMT", "stageIds": [3, 1]},\n{"jobId": 2, "submissionTime": "2024-01-07T16:10:27GMT"}]'
    os.makedirs(f"{scratch_dir}/jobs/app_id=007")
    with open(f"{scratch_dir}/jobs/app_id=007/jobs.json", "w") as f:
        f.write(document)
    found = jobs.load_job_json(spark, f"{scratch_dir}/jobs").select("app_id", "job_id", "name", "submitted_ms", "completed_ms", "stage_ids")
    assert rows(found) == [("007", 2, "b", 1704643827965, None, [3, 1]), ("007", 2, None, None, None, None)]


def test_job_documents_as_rows_of_a_table(spark, scratch_dir):
    # Job records made up for the test, one document cut off.
    documents = [("007", '[{"name": "b", "jobId": 2,\n"stageIds": [3, 1]}, {"jobId": 2}]'), ("8", "[]"), ("9", '{"jobId": 4}'), ("10", '[{"jobId": ')]
    spark.createDataFrame(documents, "app_id string, document string").write.parquet(f"{scratch_dir}/jobs")
    found = jobs.load_job_json(spark, f"{scratch_dir}/jobs", archive=True).select("app_id", "job_id", "name", "stage_ids")
    assert rows(found) == rows(spark.createDataFrame([("007", 2, "b", [3, 1]), ("007", 2, None, None), ("9", 4, None, None), ("10", None, None, None)], found.schema))


def test_distance_and_descent_reports_search_the_incidents_once(spark, scratch_dir):
    # Rows made up for the test: firearm, place, date or descent missing in turn, one row twice.
    day = {2014: "06/01/2014 12:00:00 AM", 2015: "06/01/2015 12:00:00 AM"}
    gun = {"weapon_used_cd": 101, "area": 1, "lat": 34.0, "lon": -118.0, "date_rptd": day[2014], "vict_descent": "W"}
    odd = [{}, {}, {"weapon_used_cd": None}, {"lat": 0.0}, {"date_rptd": None}, {"area": 9}, {"lat": 34.1}]
    victims = [{"weapon_used_cd": None, "date_rptd": day[2015]}, {"date_rptd": day[2015], "vict_descent": None}, {"date_rptd": day[2015], "lat": 34.1}]
    incidents(spark, *(gun | {"dr_no": i // 2} | x for i, x in enumerate(odd + victims))).write.parquet(f"{scratch_dir}/incidents")
    table = spark.read.parquet(f"{scratch_dir}/incidents")
    geocodes = spark.createDataFrame([(34.0, -118.0, "90001"), (34.1, -118.0, "90002")], "lat double, lon double, zipcode string")
    incomes = spark.createDataFrame([(90001, "A", "$5"), (90002, "B", "$7")], "zip_code bigint, community string, estimated_median_income string")
    stations = spark.createDataFrame([(1, 1, "A", -118.0, 34.0), (2, 2, "B", -118.0, 34.1)], "fid bigint, prec bigint, division string, x double, y double")

    reports = publishing.all_reports(table, geocodes, incomes, stations)
    assert {name for name, report in reports.items() if set(report.inputFiles()) & set(table.inputFiles())} == {"q1", "q2"}
    alone = {
        "q3_top": zips.descent_in_richest_zips(table, geocodes, incomes),
        "q3_tail": zips.descent_in_poorest_zips(table, geocodes, incomes),
        "q41a": distances.assigned_distance_by_year(table, stations),
        "q41b": distances.assigned_distance_by_division(table, stations),
        "q42a": distances.nearest_distance_by_year(table, stations),
        "q42b": distances.nearest_distance_by_division(table, stations),
    }
    assert all(report.count() for report in alone.values())
    assert {name: reports[name].collect() for name in alone} == {name: report.collect() for name, report in alone.items()}


def test_lines_split_once_give_the_same_records(spark, scratch_dir):
    # Lines made up for the test.
    lines = [("a", 1, "h,i"), ("a", 2, '1,"x, ""y"""'), ("a", 2, '1,"x, ""y"""'), ("a", 3, "2,"), ("a", 4, ""), ("a", 5, '3,"x'), ("a", 6, "1,2,3"), ("a", 7, None)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{scratch_dir}/lines")
    table = spark.read.parquet(f"{scratch_dir}/lines")
    columns = (("id", "int"), ("name", "string"))
    once, each = (csv_text.parse_marked_lines(csv_text.mark_headers(table), columns, split_once=x) for x in (True, False))
    assert rows(once.records) == rows(each.records) == [("a", 2, 1, 'x, "y"'), ("a", 2, 1, 'x, "y"'), ("a", 3, 2, None)]
    assert rows(once.quarantine) == rows(each.quarantine)
    assert not set(once.records.inputFiles()) & set(table.inputFiles())
