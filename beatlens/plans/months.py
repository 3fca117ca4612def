"""When are incidents reported: busiest months and areas per year.

Every year and month comes from the report date (``date_rptd``), never the
occurrence date. Rows whose report date fails the strict format are left out;
repeated rows and repeated record numbers all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.dates import REPORT_DATE_SHAPE, report_month, report_year
from beatlens.operators.ranking import top_n_per_group
from beatlens.operators.setops import symmetric_except_all
from beatlens.sources import tables
from beatlens.sources.files import write_single_csv

TOP_MONTHS = 3


def monthly_incident_counts(incidents: DataFrame) -> DataFrame:
    """Rows per (year, month) of the report date: year, month, n."""
    dated = incidents.select(report_year("date_rptd").alias("year"), report_month("date_rptd").alias("month"))
    return dated.where(F.col("year").isNotNull()).groupBy("year", "month").agg(F.count("*").alias("n"))


def busiest_months(incidents: DataFrame, top: int = TOP_MONTHS) -> DataFrame:
    """The ``top`` months with most reports in each year, ties to the lower month.

    Columns: year, month, crime_total, row_number. The ranking window runs on
    the monthly counts (at most twelve rows per year), not on incidents.
    """
    counts = monthly_incident_counts(incidents).withColumnRenamed("n", "crime_total")
    ranked = top_n_per_group(counts, "year", [F.col("crime_total").desc(), F.col("month").asc()], top, "row_number")
    return ranked.select("year", "month", "crime_total", "row_number")


# The same report stated in Spark SQL over a view of the raw incidents.
BUSIEST_MONTHS_SPARK_SQL = f"""
WITH dated AS (
  SELECT try_to_date(substr(date_rptd, 1, 10), 'MM/dd/yyyy') AS day
  FROM __VIEW__
  WHERE date_rptd RLIKE r'{REPORT_DATE_SHAPE}'
),
monthly AS (
  SELECT year(day) AS year, month(day) AS month, count(*) AS crime_total
  FROM dated
  WHERE day IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT year, month, crime_total, row_number() OVER (PARTITION BY year ORDER BY crime_total DESC, month) AS row_number
  FROM monthly
)
SELECT year, month, crime_total, row_number
FROM ranked
WHERE row_number <= __TOP__
"""


def busiest_months_sql(spark: SparkSession, incidents: DataFrame, view: str = "incidents", top: int = TOP_MONTHS) -> DataFrame:
    """``busiest_months`` written as SQL text over a temporary view."""
    incidents.createOrReplaceTempView(view)
    return spark.sql(BUSIEST_MONTHS_SPARK_SQL.replace("__VIEW__", view).replace("__TOP__", str(int(top))))


def busiest_months_consistency(spark: SparkSession, incidents: DataFrame) -> DataFrame:
    """Multiset difference of the DataFrame and SQL variants, both ways.

    Columns: side ('only_df' or 'only_sql'), year, month, crime_total,
    row_number. Empty when the variants agree.
    """
    return symmetric_except_all(
        busiest_months(incidents), busiest_months_sql(spark, incidents), "only_df", "only_sql"
    )


def busiest_areas_by_year(incidents: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` areas with most reports per year, ties to the lower area.

    Columns: year, area, n, rank.
    """
    counts = (
        incidents.select(report_year("date_rptd").alias("year"), "area")
        .where(F.col("year").isNotNull())
        .groupBy("year", "area")
        .agg(F.count("*").alias("n"))
    )
    ranked = top_n_per_group(counts, "year", [F.col("n").desc(), F.col("area").asc()], top, "rank")
    return ranked.select("year", "area", "n", "rank")


# Published header of the busiest-months export.
BUSIEST_MONTHS_HEADER = ("Year", "Month", "crime_total", "row_number")


def export_busiest_months_csv(spark: SparkSession, incidents: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``busiest_months`` as exactly one CSV file with the published
    header (``mode="overwrite"`` replaces earlier output) and return the file
    read back as text.

    The report has at most three rows per year, so one writer task is cheap.
    """
    report = busiest_months(incidents).coalesce(1).sortWithinPartitions("year", "row_number")
    renamed = report.select(*[F.col(a).cast("string").alias(b) for a, b in zip(report.columns, BUSIEST_MONTHS_HEADER)])
    write_single_csv(renamed, out_dir, mode)
    back = spark.read.option("header", True).schema(", ".join(f"{c} string" for c in BUSIEST_MONTHS_HEADER)).csv(out_dir)
    return back.orderBy(F.col("Year").cast("int"), F.col("row_number").cast("int"))


def run_busiest_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_months(tables.incidents(spark, tables_dir))


def run_busiest_months_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_months_sql(spark, tables.incidents(spark, tables_dir))


def run_busiest_months_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_months_consistency(spark, tables.incidents(spark, tables_dir))


def run_monthly_incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_incident_counts(tables.incidents(spark, tables_dir))


def run_busiest_areas_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_areas_by_year(tables.incidents(spark, tables_dir))


def run_export_busiest_months_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = tables.fresh_dir(spark, "busiest_months_csv")
    return export_busiest_months_csv(spark, tables.incidents(spark, tables_dir), out, mode="overwrite")
