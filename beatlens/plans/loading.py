"""Loading the two extracts: the incidents table and the raw CSV lines.

The CSV extract is parsed with native expressions (``beatlens.sources.
csv_text``); malformed lines go to a quarantine folder with their file name,
line number and text. The typed union is staged as Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.codes import is_located
from beatlens.functions.dates import parse_report_date, report_year
from beatlens.operators.linkage import link_records
from beatlens.operators.setops import union_by_position
from beatlens.sources import tables
from beatlens.sources.csv_files import read_incident_csv
from beatlens.sources.csv_text import mark_headers, parse_lines, parse_marked_lines
from beatlens.sources.files import write_parquet
from beatlens.sources.tables import INCIDENT_COLUMNS, INCIDENT_NAMES, broadcast_if_bounded

# Distinct record numbers of the CSV extract up to which they are shipped to
# every task to filter the incidents map-side (8 bytes each).
RECORD_KEYS_BROADCAST_ROWS = 5_000_000

# Columns of the loaded incident table.
LOADED_COLUMNS = (
    "dr_no",
    "date_rptd",
    "date_occ",
    "time_occ",
    "area",
    "crm_cd",
    "vict_age",
    "vict_descent",
    "premis_cd",
    "weapon_used_cd",
    "lat",
    "lon",
)


def parse_incident_lines(lines: DataFrame, quarantine_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Typed records (file_name, line_no and the 28 incident columns) of the
    CSV lines; malformed lines are written to ``quarantine_dir`` as Parquet
    when given."""
    parsed = parse_lines(lines)
    if quarantine_dir is not None:
        write_parquet(parsed.quarantine, quarantine_dir, mode=mode)
    return parsed.records


def typed_incidents(incidents: DataFrame, records: DataFrame) -> DataFrame:
    """Both extracts appended by position, dates parsed strictly, with a
    ``source`` column ('table' or 'lines'). Nothing is de-duplicated."""
    table_part = incidents.select(*INCIDENT_NAMES, F.lit("table").alias("source"))
    lines_part = records.select(*INCIDENT_NAMES, F.lit("lines").alias("source"))
    both = union_by_position(table_part, lines_part)
    return both.select(
        *[
            parse_report_date(c).alias(c) if c in ("date_rptd", "date_occ") else F.col(c)
            for c in LOADED_COLUMNS
        ],
        "source",
    )


# What tells incidents apart when a record number is missing, and the fields that candidates share.
LINK_FIELDS = ("date_rptd", "date_occ", "time_occ", "rpt_dist_no", "crm_cd", "mocodes", "vict_age", "vict_sex", "vict_descent", "premis_cd", "weapon_used_cd", "status", "location", "place")
LINK_BLOCKS = (("date_occ", "rpt_dist_no"), ("date_rptd", "place"))


def link_unnumbered_records(records: DataFrame, incidents: DataFrame) -> DataFrame:
    """Find the incident that each record without a record number belongs to, though fields are missing or differ.

    ``records`` has file_name, line_no and the incident columns without dr_no. Columns: file_name, line_no, dr_no (NULL when
    the record seems to be in no incident) and match_probability.
    """

    def comparable(df: DataFrame, *keys: str) -> DataFrame:
        known = {"place": F.when(is_located("lat", "lon"), F.concat_ws(" ", "lat", "lon")), "vict_age": F.when(F.col("vict_age") > 0, F.col("vict_age"))}
        return df.select(*keys, *(known.get(c, F.col(c)).alias(c) for c in LINK_FIELDS if c in known or c in df.columns))

    return link_records(comparable(records, "file_name", "line_no"), comparable(incidents, "dr_no"), ("file_name", "line_no"), "dr_no", LINK_FIELDS, LINK_BLOCKS)


def load_incidents(
    spark: SparkSession,
    incidents: DataFrame,
    lines: DataFrame,
    out_dir: str,
    quarantine_dir: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Parse the lines (quarantining bad ones), append them to the table,
    write the typed result as Parquet (``mode="overwrite"`` replaces earlier
    output) and return it read back."""
    records = parse_incident_lines(lines, quarantine_dir, mode)
    write_parquet(typed_incidents(incidents, records), out_dir, mode=mode)
    return spark.read.parquet(out_dir)


def stage_incidents_parquet(spark: SparkSession, incidents: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write every incident row unchanged, partitioned by report_year
    (NULL when the date does not parse; ``mode="overwrite"`` replaces earlier
    output), and read the staged folder back. Readers filtering on the year
    then skip whole folders."""
    staged = incidents.withColumn("report_year", report_year("date_rptd"))
    # Range-partition on (year, record number): each writer task holds one
    # stretch of one or two years, so every year folder gets a few large
    # files, and a year holding most rows is still split over many tasks.
    staged = staged.repartitionByRange("report_year", "dr_no")
    write_parquet(staged, out_dir, partition_by=("report_year",), mode=mode)
    back = spark.read.schema(staged.schema).parquet(out_dir)
    return back.select(*incidents.columns, F.col("report_year").cast("int").alias("report_year"))


def feed_records_not_in_incidents(incidents: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of the CSV lines that the table lacks, as a multiset
    difference over all 28 fields (NULL equals NULL)."""
    records = parse_lines(lines).records.select(*INCIDENT_NAMES)
    # Only incident rows whose record number occurs among the lines can cancel
    # a record, so the large table is reduced by a semi join first.
    keys = broadcast_if_bounded(records.select(F.col("dr_no").alias("_k")).distinct(), RECORD_KEYS_BROADCAST_ROWS)
    candidates = incidents.join(keys, incidents["dr_no"].eqNullSafe(keys["_k"]), "left_semi")
    return records.exceptAll(candidates.select(*INCIDENT_NAMES))


def load_incident_csv_files(spark: SparkSession, extracts: Sequence[str]) -> DataFrame:
    """The CSV files of all ``extracts`` (a folder or file each) as one typed
    table. Both dates are read strictly, empty text is NULL, and all other text
    keeps its characters, line breaks included."""
    rows = reduce(union_by_position, [read_incident_csv(spark, path, multi_line=True) for path in extracts])
    text = [name for name, typ in INCIDENT_COLUMNS if typ == "string"]
    dates = {c: parse_report_date(c) for c in ("date_rptd", "date_occ")}
    return rows.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in text if c not in dates} | dates)


def refresh_incidents(
    spark: SparkSession, incidents: DataFrame, lines: DataFrame, out_dir: str, quarantine_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Bring ``incidents`` up to date with a later extract of CSV lines.

    The last record of each record number (by file name, then line) replaces all
    rows with that number, or is added. Malformed lines and records without a
    number go to ``quarantine_dir``. The refreshed table is written to
    ``out_dir`` (``mode="overwrite"`` replaces earlier output; it can't be the
    folder that ``incidents`` is read from) and returned read back.
    """
    marked = mark_headers(lines.select("file_name", "line_no", "line"))
    parsed = parse_marked_lines(marked, keep=("line",), split_once=True)
    numberless = parsed.records.where("dr_no is null").select("file_name", "line_no", "line", F.lit("no record number").alias("reason"))
    write_parquet(parsed.quarantine.unionByName(numberless), quarantine_dir, mode=mode)

    last = F.max_by(F.struct(*INCIDENT_NAMES), F.struct("file_name", "line_no")).alias("last")
    tables.shared_root(spark)
    latest = parsed.records.where("dr_no is not null").groupBy("dr_no").agg(last).select("last.*").checkpoint()
    numbers = broadcast_if_bounded(latest.select("dr_no"), RECORD_KEYS_BROADCAST_ROWS)
    kept = incidents.join(numbers, "dr_no", "left_anti").select(*INCIDENT_NAMES)
    write_parquet(kept.unionByName(latest), out_dir, mode=mode)
    return spark.read.parquet(out_dir)


def run_refresh_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_incidents(
        spark,
        tables.incidents(spark, tables_dir),
        tables.incident_lines(spark, tables_dir),
        tables.fresh_dir(spark, "incidents_refreshed"),
        tables.fresh_dir(spark, "incident_lines_quarantine"),
        mode="overwrite",
    )


def run_parse_incident_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarantine = tables.fresh_dir(spark, "incident_lines_quarantine")
    return parse_incident_lines(tables.incident_lines(spark, tables_dir), quarantine, mode="overwrite")


def run_load_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_incidents(
        spark,
        tables.incidents(spark, tables_dir),
        tables.incident_lines(spark, tables_dir),
        tables.fresh_dir(spark, "incidents_loaded"),
        tables.fresh_dir(spark, "incident_lines_quarantine"),
        mode="overwrite",
    )


def run_stage_incidents_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = tables.fresh_dir(spark, "incidents_by_year")
    return stage_incidents_parquet(spark, tables.incidents(spark, tables_dir), out, mode="overwrite")


def run_feed_records_not_in_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_records_not_in_incidents(tables.incidents(spark, tables_dir), tables.incident_lines(spark, tables_dir))
