"""How the number of reports develops: lasting changes of level, and reports still to come."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.functions.dates import report_month, report_year
from beatlens.operators.breaks import level_breaks
from beatlens.sources import tables

# Cost of one more break, as a share of the cost of a series without breaks.
BREAK_PENALTY = 0.1


def month_number(c: str):
    """Months since the year 0 of a date text, NULL when it isn't a date."""
    return report_year(c) * 12 + report_month(c) - 1


def area_count_breaks(incidents: DataFrame, penalty: float = BREAK_PENALTY) -> DataFrame:
    """Months in which an area's monthly number of reports changed lastingly.

    Columns: area, year, month (the first one after the change), mean_before and mean_after (of the months between two
    changes). Months without reports count as 0, from the first to the last month of the whole table.
    """
    texts = incidents.groupBy("area", "date_rptd").agg(F.count("*").alias("n"))
    months = texts.select("area", "n", month_number("date_rptd").alias("at")).where("at is not null")
    months = months.groupBy("area", "at").agg(F.sum("n").alias("n"))
    span = months.agg(F.min("at").alias("first"), F.max("at").alias("last"))

    def search(rows: pa.Table) -> pa.Table:
        first, last = rows["first"][0].as_py(), rows["last"][0].as_py()
        counts = np.zeros(last - first + 1, np.int64)
        counts[rows["at"].to_numpy() - first] = rows["n"].to_numpy()
        found = level_breaks(counts, penalty)
        means = [float(run.mean()) for run in np.split(counts, found)]
        at = [first + b for b in found]
        columns = {"area": pa.array([rows["area"][0].as_py()] * len(at), pa.int64()), "year": pa.array([a // 12 for a in at], pa.int32()), "month": pa.array([a % 12 + 1 for a in at], pa.int32())}
        return pa.table(columns | {"mean_before": pa.array(means[:-1], pa.float64()), "mean_after": pa.array(means[1:], pa.float64())})

    # An area has one row for each month, however many incidents it has.
    spanned = months.crossJoin(F.broadcast(span)).select(F.col("area").cast("bigint"), F.col("at").cast("bigint"), "n", "first", "last")
    return spanned.groupBy("area").applyInArrow(search, "area bigint, year int, month int, mean_before double, mean_after double")


def late_report_estimate(incidents: DataFrame) -> DataFrame:
    """Incidents of each occurrence month that will be known once late reports are in.

    Columns: year, month, reported, expected, reported_share. Past months show by which share the reports of a month grow
    from one month of delay to the next; a recent month is carried forward by the growth that it still has before it.
    """
    texts = incidents.groupBy("date_occ", "date_rptd").agg(F.count("*").alias("n"))
    dated = texts.select(month_number("date_occ").alias("month"), month_number("date_rptd").alias("known"), "n").where("known >= month")
    counts = dated.groupBy("month", "known").agg(F.sum("n").alias("n"))
    aged = counts.crossJoin(F.broadcast(counts.agg(F.max("known").alias("latest"))))
    aged = aged.select("month", "n", (F.col("known") - F.col("month")).alias("delay"), (F.col("latest") - F.col("month")).alias("age"))
    # What is known after a delay d, of months old enough to show the next: rows with delay <= d < age.
    step = lambda d, change, then: F.struct(d.alias("d"), F.lit(change).cast("bigint").alias("change"), F.lit(then).cast("bigint").alias("next"))
    steps = F.array(step(F.col("delay"), F.col("n"), 0), step(F.col("age"), -F.col("n"), 0), step(F.col("delay") - 1, 0, F.col("n")))
    steps = aged.select(F.explode(steps).alias("s")).groupBy("s.d").agg(F.sum("s.change").alias("change"), F.sum("s.next").alias("next"))
    # From here on there is one row for each number of months.
    known = F.sum("change").over(Window.orderBy("d"))
    growth = steps.withColumn("known", known).select("d", F.when((F.col("d") >= 0) & (F.col("known") > 0), 1 + F.col("next") / F.col("known")).otherwise(1.0).alias("growth"))
    months = aged.groupBy("month", F.col("age").alias("d")).agg(F.sum("n").alias("reported"))
    both = growth.select("d", "growth", F.lit(None).cast("int").alias("month"), F.lit(None).cast("bigint").alias("reported")).union(months.select("d", F.lit(1.0), "month", "reported"))
    ahead = F.product("growth").over(Window.orderBy(F.desc("d"), F.col("month").asc_nulls_first()))
    expected = both.withColumn("expected", F.col("reported") * ahead).where("month is not null")
    year = F.floor(F.col("month") / 12).cast("int")
    return expected.select(year.alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month"), "reported", "expected", (F.col("reported") / F.col("expected")).alias("reported_share"))


def run_area_count_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_count_breaks(tables.incidents(spark, tables_dir))


def run_late_report_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_report_estimate(tables.incidents(spark, tables_dir))
