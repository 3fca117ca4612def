"""Data-quality checks of the incident table.

Counts, NULL profiles, repeated record numbers and the fields that change
between versions of a record, and date texts that fail the strict format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.dates import parse_report_date, report_year
from beatlens.sources import tables


def incident_count(incidents: DataFrame) -> DataFrame:
    """One row: rows (every row) and record_numbers (distinct dr_no)."""
    return incidents.agg(F.count("*").alias("rows"), F.count_distinct("dr_no").alias("record_numbers"))


def _as_text(df: DataFrame, c: str) -> Column:
    """A column's value as text that is equal exactly when the values are
    equal (negative zero folded into zero)."""
    t = dict(df.dtypes)[c]
    col = F.col(c)
    if t in ("double", "float"):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col if t == "string" else col.cast("string")


def _unpivot(df: DataFrame, cols: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row and column: the kept columns, ``_i`` (the
    column's position in ``cols``) and ``_v`` (its value as text)."""
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), _as_text(df, c).alias("_v")) for i, c in enumerate(cols)]))
    return df.select(*keep, cells.alias("_cell")).select(*keep, "_cell._i", "_cell._v")


def _name_of(cols: list[str], i: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in cols]), i + 1)


def column_null_profile(incidents: DataFrame) -> DataFrame:
    """One row per column: column_name, rows, nulls, distinct_values (exact,
    NULL not counted).

    Each row is unpivoted into (column, value) cells; cells are counted per
    distinct (column, value) with map-side partial counts, then per column.
    """
    cols = incidents.columns
    cells = _unpivot(incidents, cols).groupBy("_i", "_v").agg(F.count("*").alias("_n"))
    per_col = cells.groupBy("_i").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_v").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("nulls"),
        F.count("_v").alias("distinct_values"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    all_cols = incidents.sparkSession.range(len(cols)).select(F.col("id").cast("int").alias("_i"))
    return all_cols.join(per_col, "_i", "left").select(_name_of(cols, F.col("_i")).alias("column_name"), zero("rows"), zero("nulls"), zero("distinct_values"))


def _versions(incidents: DataFrame) -> DataFrame:
    """Distinct rows with their multiplicity (partial aggregate map-side)."""
    return incidents.groupBy(*incidents.columns).agg(F.count("*").alias("_copies"))


def duplicate_record_numbers(incidents: DataFrame) -> DataFrame:
    """dr_no held by two or more rows: rows, versions (distinct rows) and
    first_report_year (smallest parseable report year, or NULL).

    Record numbers are counted first (a shuffle of one column); only rows of
    repeated numbers are then grouped on all columns."""
    repeated = incidents.groupBy("dr_no").agg(F.count("*").alias("_rows")).where(F.col("_rows") >= 2)
    versions = _versions(incidents.join(repeated.select("dr_no"), "dr_no", "left_semi"))
    per_record = versions.groupBy("dr_no").agg(
        F.sum("_copies").alias("rows"),
        F.count("*").alias("versions"),
        F.min(report_year("date_rptd")).alias("first_report_year"),
    )
    return per_record.where(F.col("rows") >= 2)


def amended_field_counts(incidents: DataFrame) -> DataFrame:
    """Per column other than dr_no: for how many repeated dr_no its rows
    disagree (NULL equal to NULL). 27 rows, zeros kept.

    A column differs within a record exactly when the record has two or more
    distinct values there (NULL being one value). Only rows of repeated
    record numbers are unpivoted into (dr_no, column, value) cells, which are
    de-duplicated map-side.
    """
    cols = [c for c in incidents.columns if c != "dr_no"]
    repeated = incidents.groupBy("dr_no").agg(F.count("*").alias("_rows")).where(F.col("_rows") >= 2)
    rows = incidents.join(repeated.select("dr_no"), "dr_no", "left_semi")
    cells = _unpivot(rows, cols, keep=("dr_no",)).groupBy("dr_no", "_i", "_v").agg(F.lit(1).alias("_one"))
    differing = cells.groupBy("dr_no", "_i").agg(F.count("*").alias("_values")).where(F.col("_values") > 1)
    per_col = differing.groupBy("_i").agg(F.count("*").alias("records"))
    all_cols = incidents.sparkSession.range(len(cols)).select(F.col("id").cast("int").alias("_i"))
    return all_cols.join(per_col, "_i", "left").select(
        _name_of(cols, F.col("_i")).alias("column_name"), F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


def report_date_parse_failures(incidents: DataFrame) -> DataFrame:
    """Per (column_name, raw_text) whose date text fails the strict format
    (NULL included): n rows."""
    pairs = incidents.select(
        F.explode(
            F.array(
                F.struct(F.lit("date_rptd").alias("column_name"), F.col("date_rptd").alias("raw_text")),
                F.struct(F.lit("date_occ").alias("column_name"), F.col("date_occ").alias("raw_text")),
            )
        ).alias("p")
    ).select("p.*")
    bad = pairs.where(parse_report_date("raw_text").isNull())
    return bad.groupBy("column_name", "raw_text").agg(F.count("*").alias("n"))


def run_incident_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_count(tables.incidents(spark, tables_dir))


def run_column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_null_profile(tables.incidents(spark, tables_dir))


def run_duplicate_record_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_record_numbers(tables.incidents(spark, tables_dir))


def run_amended_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amended_field_counts(tables.incidents(spark, tables_dir))


def run_report_date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_date_parse_failures(tables.incidents(spark, tables_dir))
