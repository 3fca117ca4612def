"""Approximate counts over the incidents: distinct locations and record
numbers, and heavy-hitter locations.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``):
each task builds a fixed-size sketch per group and only the sketches are
shuffled, however many distinct values there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.codes import is_located
from beatlens.functions.dates import report_year
from beatlens.sources import tables

# Relative standard deviation of the distinct-count sketches.
LOCATIONS_RSD = 0.01
RECORDS_RSD = 0.007

# A location is a heavy hitter from this share of all located rows on.
HEAVY_HITTER_SHARE = 0.002


def approx_distinct_locations_by_area(incidents: DataFrame, rsd: float = LOCATIONS_RSD) -> DataFrame:
    """Per area with located rows: exact rows and points_estimate, the
    estimated number of distinct (lat, lon) pairs."""
    located = incidents.where(is_located("lat", "lon"))
    return located.groupBy("area").agg(
        F.count("*").alias("rows"), F.approx_count_distinct(F.struct("lat", "lon"), rsd).alias("points_estimate")
    )


def approx_distinct_records_by_year(incidents: DataFrame, rsd: float = RECORDS_RSD) -> DataFrame:
    """Per report year: exact rows and records_estimate, the estimated number of distinct dr_no."""
    dated = incidents.select(report_year("date_rptd").alias("year"), "dr_no").where(F.col("year").isNotNull())
    return dated.groupBy("year").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("dr_no", rsd).alias("records_estimate")
    )


def approx_top_locations(incidents: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Locations holding at least ``share`` of all located rows: lat, lon, est_rows.

    Counts per location are exact (partial counts map-side, so a hot location
    is combined before the shuffle); the total is a scalar subquery, not a join.
    """
    located = incidents.where(is_located("lat", "lon")).select("lat", "lon")
    total = located.agg(F.count("*")).scalar()
    counts = located.groupBy("lat", "lon").agg(F.count("*").alias("est_rows"))
    return counts.where(F.col("est_rows") >= total * F.lit(share))


def repeat_incident_locations(incidents: DataFrame, min_years: int = 2) -> DataFrame:
    """Located points with incidents reported in at least ``min_years``
    distinct calendar years, for prevention work: lat, lon, years,
    incidents, first_year, last_year (rows with a report date only).

    Rows are first reduced to distinct (point, year) counts map-side, so a
    point holding many rows is combined before the shuffle."""
    dated = incidents.where(is_located("lat", "lon")).select("lat", "lon", report_year("date_rptd").alias("year"))
    per_year = dated.where(F.col("year").isNotNull()).groupBy("lat", "lon", "year").agg(F.count("*").alias("n"))
    per_point = per_year.groupBy("lat", "lon").agg(
        F.count("*").alias("years"),
        F.sum("n").alias("incidents"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return per_point.where(F.col("years") >= min_years)


def run_repeat_incident_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_incident_locations(tables.incidents(spark, tables_dir))


def run_approx_distinct_locations_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_locations_by_area(tables.incidents(spark, tables_dir))


def run_approx_distinct_records_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_records_by_year(tables.incidents(spark, tables_dir))


def run_approx_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_locations(tables.incidents(spark, tables_dir))
