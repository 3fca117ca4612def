"""Publish the yearly, day-part, descent and distance reports as CSV files, and
show beforehand what a later extract of incidents would change in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.codes import is_firearm, is_located
from beatlens.operators.ranking import sort_small
from beatlens.operators.setops import symmetric_except_all
from beatlens.plans.day_parts import day_part_counts_wide
from beatlens.plans.distances import (
    assigned_distance_by_division,
    assigned_distance_by_year,
    assigned_distances,
    nearest_distance_by_division,
    nearest_distance_by_year,
    nearest_station_per_record,
)
from beatlens.plans.loading import run_refresh_incidents
from beatlens.plans.months import BUSIEST_MONTHS_HEADER, busiest_months
from beatlens.plans.zips import REPORT_YEAR, descent_in_poorest_zips, descent_in_richest_zips, is_victim_of
from beatlens.sources import tables
from beatlens.sources.csv_files import CSV_OPTIONS, write_csv

# Published header of each report file.
HEADERS = {
    "q1": BUSIEST_MONTHS_HEADER,
    "q2": ("Morning", "Afternoon", "Evening", "Night"),
    "q3_top": ("Victim Descent", "count"),
    "q3_tail": ("Victim Descent", "count"),
    "q41a": ("Year", "Mean_Distance (km)", "#"),
    "q41b": ("DIVISION", "Mean_Distance (km)", "#"),
    "q42a": ("Year", "Mean Distance From Closest (km)", "#"),
    "q42b": ("DIVISION", "Mean Distance From Closest (km)", "#"),
}
FIELDS = 4
# What the descent and distance reports read of an incident.
PICKED_COLUMNS = ("dr_no", "date_rptd", "area", "vict_descent", "weapon_used_cd", "lat", "lon")


def published_file(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """One published file as text: report, position (0 is the header), field_1 to field_4."""
    width = len(HEADERS[report])
    # A file that is read as one piece numbers its records in order; the upper bits hold the partition.
    back = (
        spark.read.options(**CSV_OPTIONS | {"header": "false", "multiLine": "true"})
        .schema(", ".join(f"field_{i + 1} string" for i in range(width)))
        .csv(folder)
        .withColumn("position", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).cast("int"))
    )
    fields = [F.col(f"field_{i + 1}") if i < width else F.lit(None).cast("string").alias(f"field_{i + 1}") for i in range(FIELDS)]
    return back.select(F.lit(report).alias("report"), "position", *fields)


def all_reports(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame, stations: DataFrame) -> dict[str, DataFrame]:
    """The published reports by the name of their file.

    The descent and distance reports are about a small part of the incidents, which is
    picked out once; distances are computed once for the reports by year and by division.
    """
    armed = is_firearm("weapon_used_cd") & is_located("lat", "lon")
    some = tables.set_aside(incidents.where(armed | is_victim_of(REPORT_YEAR)).select(*PICKED_COLUMNS), "reported_incidents")
    assigned = tables.set_aside(assigned_distances(some, stations).select("year", "division", "distance_m"), "assigned_distances")
    nearest = tables.set_aside(nearest_station_per_record(some, stations).select("year", "division", "distance_m"), "nearest_distances")
    return {
        "q1": sort_small(busiest_months(incidents), "year", "row_number"),
        "q2": day_part_counts_wide(incidents),
        "q3_top": descent_in_richest_zips(some, geocodes, zip_income),
        "q3_tail": descent_in_poorest_zips(some, geocodes, zip_income),
        "q41a": assigned_distance_by_year(some, stations, assigned),
        "q41b": assigned_distance_by_division(some, stations, assigned),
        "q42a": nearest_distance_by_year(some, stations, nearest),
        "q42b": nearest_distance_by_division(some, stations, nearest),
    }


def publish_reports(
    spark: SparkSession,
    incidents: DataFrame,
    geocodes: DataFrame,
    zip_income: DataFrame,
    stations: DataFrame,
    out_dir: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write each report to its own folder of ``out_dir``, as one CSV file with
    its published header, and return all files read back as text.

    ``mode="overwrite"`` replaces earlier output. The reports have a few rows
    per year, division or descent, so one writer task each is cheap.
    """
    reports = all_reports(incidents, geocodes, zip_income, stations)
    for name, report in reports.items():
        write_csv(report, f"{out_dir}/{name}", HEADERS[name], single_file=True, mode=mode)
    return reduce(DataFrame.unionByName, [published_file(spark, f"{out_dir}/{name}", name) for name in reports])


def report_records(reports: dict[str, DataFrame]) -> DataFrame:
    """The records of all reports as text: report, field_1 to field_4.

    Each report is computed here and kept in the shared folder: together, their
    plans would be too large for the optimizer.
    """

    def as_text(name: str, report: DataFrame) -> DataFrame:
        fields = [F.col(c).cast("string") for c in report.columns] + [F.lit(None).cast("string")] * (FIELDS - len(report.columns))
        return report.select(F.lit(name).alias("report"), *(f.alias(f"field_{i + 1}") for i, f in enumerate(fields))).checkpoint()

    return reduce(DataFrame.unionByName, [as_text(name, report) for name, report in reports.items()])


def report_changes(
    incidents: DataFrame, refreshed: DataFrame, geocodes: DataFrame, zip_income: DataFrame, stations: DataFrame
) -> DataFrame:
    """Records of the published reports that differ between two states of the incidents.

    Columns: report, side, field_1 to field_4. ``side`` is 'before' for records
    that only ``incidents`` gives, 'after' for those that only ``refreshed``
    gives; a record that one of them gives more often appears as many times as
    it has more. Order and headers don't count, and nothing is published.
    """
    tables.shared_root(incidents.sparkSession)
    now, then = (report_records(all_reports(i, geocodes, zip_income, stations)) for i in (incidents, refreshed))
    changes = symmetric_except_all(now, then, "before", "after")
    return changes.select("report", "side", *(f"field_{i + 1}" for i in range(FIELDS)))


def run_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the CSV extract ``incident_lines`` would change in the published reports."""
    return report_changes(
        tables.incidents(spark, tables_dir),
        run_refresh_incidents(spark, tables_dir),
        tables.geocodes(spark, tables_dir),
        tables.zip_income(spark, tables_dir),
        tables.stations(spark, tables_dir),
    )


def run_publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_reports(
        spark,
        tables.incidents(spark, tables_dir),
        tables.geocodes(spark, tables_dir),
        tables.zip_income(spark, tables_dir),
        tables.stations(spark, tables_dir),
        tables.fresh_dir(spark, "published_reports"),
        mode="overwrite",
    )
