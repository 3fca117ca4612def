"""Job records of Spark applications as JSON, in the shape of the job list a
Spark history server returns for one application.

Each file holds the jobs of one application, as a JSON array or one object
per line, with fields ``jobId``, ``name``, ``submissionTime``,
``completionTime``, ``stageIds``, ``status``, ``numTasks`` and
``numFailedTasks``. The application id is taken from the file name
(``application_<start>_<sequence>``). The result has the columns of the
``job_runs`` table, so every job-run report reads it unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JOB_JSON_SCHEMA = (
    "jobId int, name string, submissionTime string, completionTime string, stageIds array<int>, "
    "status string, numTasks int, numFailedTasks int"
)
APP_ID_PATTERN = r"(application_[0-9]+_[0-9]+)"


def read_job_json(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Job records of JSON files, one application per file: app_id, job_id,
    name, submission_time, completion_time, status, num_tasks,
    num_failed_tasks, stage_ids. No schema inference pass is made."""
    raw = (
        spark.read.schema(JOB_JSON_SCHEMA)
        .option("multiLine", multi_line)
        .json(list(paths) if not isinstance(paths, str) else paths)
    )
    return job_columns(raw, F.regexp_extract(F.input_file_name(), APP_ID_PATTERN, 1).alias("app_id"))


def read_job_documents(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_job_json`` for documents in one subfolder ``app_id=<id>`` per
    application, whatever the form of its id."""
    raw = spark.read.schema(f"{JOB_JSON_SCHEMA}, app_id string").option("multiLine", True).json(folder)
    return job_columns(raw, F.col("app_id"))


def read_job_archive(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_job_json`` for documents kept as a Parquet table of ``app_id`` and ``document`` (its whole text), so that
    a file holds many applications. An unreadable document gives one row without values."""
    documents = spark.read.schema("app_id string, document string").parquet(folder)
    jobs = F.from_json("document", f"array<struct<{JOB_JSON_SCHEMA.replace(' ', ':').replace(',:', ', ')}>>")
    raw = documents.select("app_id", F.explode(F.coalesce(jobs, F.array(F.lit(None)))).alias("job"))
    return job_columns(raw.select("app_id", "job.*"), F.col("app_id"))


def job_columns(raw: DataFrame, app_id: Column) -> DataFrame:
    """Job objects with the column names of the ``job_runs`` table."""
    return raw.select(
        app_id,
        F.col("jobId").alias("job_id"),
        "name",
        F.col("submissionTime").alias("submission_time"),
        F.col("completionTime").alias("completion_time"),
        "status",
        F.col("numTasks").alias("num_tasks"),
        F.col("numFailedTasks").alias("num_failed_tasks"),
        F.col("stageIds").alias("stage_ids"),
    )
