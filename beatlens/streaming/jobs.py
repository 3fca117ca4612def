"""Entry functions of the streaming reports over a tables folder.

Each reads its source table as a file stream and keeps output and
checkpoint under a fresh folder of the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatlens.sources import tables
from beatlens.streaming import reports
from beatlens.streaming.io import table_stream


def _dirs(spark: SparkSession, name: str) -> tuple[str, str, int]:
    """Output folder, checkpoint folder and state partitions (one per core
    of the cluster) of a fresh run."""
    root = tables.fresh_dir(spark, name)
    return f"{root}/output", f"{root}/checkpoint", spark.sparkContext.defaultParallelism


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables.table_path(tables_dir, "incidents"))


def run_stream_busiest_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_busiest_months(spark, _incidents(spark, tables_dir), *_dirs(spark, "stream_busiest_months"))


def run_stream_day_part_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_day_part_counts(spark, _incidents(spark, tables_dir), *_dirs(spark, "stream_day_parts"))


def run_stream_assigned_distance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_assigned_distance_by_year(
        spark, _incidents(spark, tables_dir), tables.stations(spark, tables_dir), *_dirs(spark, "stream_assigned_distance")
    )


def run_stream_crime_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_crime_bursts(spark, _incidents(spark, tables_dir), *_dirs(spark, "stream_bursts"))


def run_stream_geocode_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_geocode_incidents(
        spark, _incidents(spark, tables_dir), tables.geocodes(spark, tables_dir), *_dirs(spark, "stream_geocode")
    )


def run_stream_nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_nearest_station(
        spark, _incidents(spark, tables_dir), tables.stations(spark, tables_dir), *_dirs(spark, "stream_nearest")
    )


def run_stream_job_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_job_seconds(spark, table_stream(spark, tables.table_path(tables_dir, "job_runs")), *_dirs(spark, "stream_jobs"))


def run_stream_incident_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_incident_lines_ingest(
        spark, table_stream(spark, tables.table_path(tables_dir, "incident_lines")), *_dirs(spark, "stream_lines")
    )
