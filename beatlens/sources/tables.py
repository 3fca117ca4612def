"""The input tables and the shared working folder.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder that the caller passes in. Reads are lazy and declarative, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the incident records, in the order of the source CSV, with types.
INCIDENT_COLUMNS = (
    ("dr_no", "bigint"),
    ("date_rptd", "string"),
    ("date_occ", "string"),
    ("time_occ", "string"),
    ("area", "bigint"),
    ("area_name", "string"),
    ("rpt_dist_no", "int"),
    ("part_1_2", "int"),
    ("crm_cd", "int"),
    ("crm_cd_desc", "string"),
    ("mocodes", "string"),
    ("vict_age", "int"),
    ("vict_sex", "string"),
    ("vict_descent", "string"),
    ("premis_cd", "int"),
    ("premis_desc", "string"),
    ("weapon_used_cd", "int"),
    ("weapon_desc", "string"),
    ("status", "string"),
    ("status_desc", "string"),
    ("crm_cd_1", "int"),
    ("crm_cd_2", "int"),
    ("crm_cd_3", "int"),
    ("crm_cd_4", "int"),
    ("location", "string"),
    ("cross_street", "string"),
    ("lat", "double"),
    ("lon", "double"),
)
INCIDENT_NAMES = tuple(n for n, _ in INCIDENT_COLUMNS)
INCIDENT_DDL = ", ".join(f"{n} {t}" for n, t in INCIDENT_COLUMNS)

# Row bound under which a lookup table is shipped whole to every task.
LOOKUP_BROADCAST_ROWS = 2_000_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one input table."""
    return spark.read.parquet(table_path(tables_dir, name))


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents")


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def geocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geocodes")


def zip_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zip_income")


def incident_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_lines")


def app_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_runs")


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_runs")


def broadcast_if_bounded(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast only after counting it.

    Beyond ``max_rows`` the table is returned unchanged and Spark plans a
    shuffled join (with adaptive skew splitting) instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def derived_lookup(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """A lookup computed from other tables (through joins or aggregations),
    made once: it is checkpointed to the shared folder, counted from there
    and broadcast when within ``max_rows``. The join that uses it then reads
    the checkpoint instead of recomputing the lookup."""
    shared_root(df.sparkSession)
    return broadcast_if_bounded(df.checkpoint(eager=True), max_rows)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder, ``spark.checkpoint.dir``.

    When a local session has none, a fresh folder is made and registered as
    the checkpoint folder of the context. On a cluster a local folder would be
    a different one on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return (configured or current).rstrip("/")
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    root = configured or tempfile.mkdtemp(prefix="beatlens-")
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared working folder."""
    return f"{shared_root(spark)}/beatlens/{name}-{uuid.uuid4().hex}"


def set_aside(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` computed once and kept as Parquet in the shared folder, for several results to read."""
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
