"""Incident totals for every combination of year, area and part of the day."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.clock import day_part
from beatlens.functions.dates import report_year
from beatlens.sources import tables

LEVELS = {"year": "all_years", "area": "all_areas", "day_part": "all_day_parts"}


def incident_totals_cube(incidents: DataFrame) -> DataFrame:
    """Totals by each subset of report year, area and part of the day.

    Columns: year, area, day_part; all_years, all_areas and all_day_parts, true where a row totals over that column; n
    (rows) and records (distinct record numbers). An unreadable year or time is a NULL value of its own.

    Distinct records are counted within each record number first, so that only one shuffle moves more than totals.
    """
    keyed = incidents.select("dr_no", report_year("date_rptd").alias("year"), F.col("area").cast("bigint"), day_part("time_occ").alias("day_part"))
    counts = keyed.groupBy("dr_no", *LEVELS).agg(F.count("*").alias("n"))
    rows = counts.cube(*LEVELS).agg(F.sum("n").alias("n"), *((F.grouping(c) == 1).alias(total) for c, total in LEVELS.items()))

    def way(totals: tuple[bool, ...]):
        """The cells of a record number with the columns in ``totals`` left out."""
        kept = lambda cell: [F.when(F.lit(not over), cell[c]).alias(c) for c, over in zip(LEVELS, totals, strict=True)]
        flags = [F.lit(over).alias(total) for total, over in zip(LEVELS.values(), totals, strict=True)]
        return F.array_distinct(F.transform("cells", lambda cell: F.struct(*kept(cell), *flags)))

    # A record number has one row here for each year, area and part of the day that it was given.
    cells = counts.where("dr_no is not null").groupBy("dr_no").agg(F.collect_set(F.struct(*LEVELS)).alias("cells"))
    ways = [way(totals) for totals in product((False, True), repeat=len(LEVELS))]
    keys = [*LEVELS, *LEVELS.values()]
    records = cells.select(F.explode(F.concat(*ways)).alias("w")).select("w.*").groupBy(*keys).agg(F.count("*").alias("records"))
    zero = F.lit(0).cast("bigint")
    both = rows.select(*keys, "n", zero.alias("records")).union(records.select(*keys, zero, "records"))
    return both.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("records").alias("records"))


def run_incident_totals_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_totals_cube(tables.incidents(spark, tables_dir))
