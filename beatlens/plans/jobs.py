"""Run-time analytics of the analysis jobs themselves.

Job records arrive per application; repeated records of a job are identical,
so each (app_id, job_id) counts once. A job is finished when both its
submission and completion texts read as ``yyyy-MM-ddTHH:mm:ss.SSSGMT``;
unfinished jobs are skipped by the duration sums. Everything is aggregated
per application first (small), then joined to the application table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.dates import job_time_millis
from beatlens.operators.intervals import covered_length, overlap_levels
from beatlens.operators.ranking import top_k
from beatlens.sources import tables
from beatlens.sources.job_json import read_job_archive, read_job_documents

SLOWEST = 10


def distinct_jobs(job_runs: DataFrame) -> DataFrame:
    """One row per (app_id, job_id) with submitted_ms, completed_ms,
    duration_ms (NULL when unfinished) and the stored fields."""
    jobs = job_runs.dropDuplicates(["app_id", "job_id"])
    sub, comp = job_time_millis("submission_time"), job_time_millis("completion_time")
    return jobs.select(
        "app_id",
        "job_id",
        "status",
        "completion_time",
        "num_failed_tasks",
        sub.alias("submitted_ms"),
        comp.alias("completed_ms"),
        (comp - sub).alias("duration_ms"),
    )


def load_job_json(spark: SparkSession, folder: str, archive: bool = False) -> DataFrame:
    """The job records of all applications' JSON documents in ``folder``, times
    as epoch milliseconds (NULL unless written as the history service does).

    The documents lie in one subfolder per application or, with ``archive``,
    as rows of a Parquet table, which suits many thousands of applications."""
    read = read_job_archive if archive else read_job_documents
    return read(spark, folder).select(
        "app_id",
        "job_id",
        "name",
        "status",
        job_time_millis("submission_time").alias("submitted_ms"),
        job_time_millis("completion_time").alias("completed_ms"),
        "num_tasks",
        "num_failed_tasks",
        "stage_ids",
    )


def app_job_seconds(job_runs: DataFrame) -> DataFrame:
    """Per application: finished_jobs and job_seconds (sum of finished
    durations / 1000, 0 when none; overlaps count in full)."""
    return (
        distinct_jobs(job_runs)
        .groupBy("app_id")
        .agg(
            F.count("duration_ms").alias("finished_jobs"),
            (F.coalesce(F.sum("duration_ms"), F.lit(0)) / 1000.0).alias("job_seconds"),
        )
    )


def _apps_with_seconds(app_runs: DataFrame, job_runs: DataFrame) -> DataFrame:
    return app_job_seconds(job_runs).join(app_runs.select("app_id", "app_name", "executors"), "app_id", "inner")


def executor_duration_stats(app_runs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Per executor count: runs, mean_seconds, std_seconds (population)."""
    return _apps_with_seconds(app_runs, job_runs).groupBy("executors").agg(
        F.count("*").alias("runs"),
        F.avg("job_seconds").alias("mean_seconds"),
        F.stddev_pop("job_seconds").alias("std_seconds"),
    )


def executor_scaling_by_app_name(app_runs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Per (app_name, executors): runs, mean_seconds, std_seconds (population)."""
    return _apps_with_seconds(app_runs, job_runs).groupBy("app_name", "executors").agg(
        F.count("*").alias("runs"),
        F.avg("job_seconds").alias("mean_seconds"),
        F.stddev_pop("job_seconds").alias("std_seconds"),
    )


def job_duration_by_app_name(app_runs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Per app_name: runs, mean_seconds, max_seconds of application job seconds."""
    return _apps_with_seconds(app_runs, job_runs).groupBy("app_name").agg(
        F.count("*").alias("runs"),
        F.avg("job_seconds").alias("mean_seconds"),
        F.max("job_seconds").alias("max_seconds"),
    )


def unfinished_jobs(job_runs: DataFrame) -> DataFrame:
    """Jobs without a readable completion: app_id, job_id, status, completion_time."""
    return distinct_jobs(job_runs).where(F.col("duration_ms").isNull()).select(
        "app_id", "job_id", "status", "completion_time"
    )


def slowest_jobs(job_runs: DataFrame, k: int = SLOWEST) -> DataFrame:
    """The ``k`` longest finished jobs (ties by app_id, job_id): rank, app_id, job_id, duration_ms."""
    finished = distinct_jobs(job_runs).where(F.col("duration_ms").isNotNull())
    best = top_k(finished, [F.col("duration_ms").desc(), F.col("app_id").asc(), F.col("job_id").asc()], k)
    return best.select("rank", "app_id", "job_id", "duration_ms")


def job_wall_clock_seconds(job_runs: DataFrame) -> DataFrame:
    """Per application: summed_seconds (plain sum of finished durations) and
    covered_seconds (length of the union of their intervals)."""
    jobs = distinct_jobs(job_runs)
    summed = jobs.groupBy("app_id").agg((F.coalesce(F.sum("duration_ms"), F.lit(0)) / 1000.0).alias("summed_seconds"))
    finished = jobs.where(F.col("duration_ms").isNotNull())
    covered = covered_length(finished, "app_id", "submitted_ms", "completed_ms")
    return summed.join(covered, "app_id", "left").select(
        "app_id", "summed_seconds", (F.coalesce(F.col("covered"), F.lit(0)) / 1000.0).alias("covered_seconds")
    )


def peak_parallel_jobs(job_runs: DataFrame) -> DataFrame:
    """Per application: peak_jobs, the most finished jobs that ran at once; peak_start_ms, when that was first reached;
    and peak_seconds, the time with that many. A job runs up to, but not including, the moment it completes."""
    times = job_runs.select("app_id", "job_id", job_time_millis("submission_time").alias("begin"), job_time_millis("completion_time").alias("end"))
    jobs = times.groupBy("app_id", "job_id").agg(F.min("begin").alias("begin"), F.min("end").alias("end"))
    levels = overlap_levels(jobs, "app_id", "begin", "end").where("level > 0")
    peaks = levels.groupBy("app_id").agg(F.max(F.struct("level", "first", "total")).alias("peak"))
    return times.select("app_id").distinct().join(peaks, "app_id", "left").select(
        "app_id",
        F.coalesce("peak.level", F.lit(0)).cast("bigint").alias("peak_jobs"),
        F.col("peak.first").alias("peak_start_ms"),
        (F.coalesce("peak.total", F.lit(0)) / 1000.0).alias("peak_seconds"),
    )


def job_failure_rate_by_app_name(app_runs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Per app_name having jobs: jobs, failed, open (RUNNING or UNKNOWN),
    failed_tasks and failed_share."""
    per_app = (
        distinct_jobs(job_runs)
        .groupBy("app_id")
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.count_if(F.col("status").isin("RUNNING", "UNKNOWN")).alias("open"),
            F.sum("num_failed_tasks").alias("failed_tasks"),
        )
    )
    by_name = (
        per_app.join(app_runs.select("app_id", "app_name"), "app_id", "inner")
        .groupBy("app_name")
        .agg(
            F.sum("jobs").alias("jobs"),
            F.sum("failed").alias("failed"),
            F.sum("open").alias("open"),
            F.sum("failed_tasks").alias("failed_tasks"),
        )
    )
    return by_name.withColumn("failed_share", F.col("failed") / F.col("jobs"))


def run_app_job_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_job_seconds(tables.job_runs(spark, tables_dir))


def run_run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executor_duration_stats(tables.app_runs(spark, tables_dir), tables.job_runs(spark, tables_dir))


def run_executor_scaling_by_app_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executor_scaling_by_app_name(tables.app_runs(spark, tables_dir), tables.job_runs(spark, tables_dir))


def run_job_duration_by_app_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_duration_by_app_name(tables.app_runs(spark, tables_dir), tables.job_runs(spark, tables_dir))


def run_unfinished_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unfinished_jobs(tables.job_runs(spark, tables_dir))


def run_slowest_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slowest_jobs(tables.job_runs(spark, tables_dir))


def run_job_wall_clock_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_wall_clock_seconds(tables.job_runs(spark, tables_dir))


def run_peak_parallel_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_parallel_jobs(tables.job_runs(spark, tables_dir))


def run_job_failure_rate_by_app_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_failure_rate_by_app_name(tables.app_runs(spark, tables_dir), tables.job_runs(spark, tables_dir))
