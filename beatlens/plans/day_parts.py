"""At what time of day do incidents happen.

Occurrence times are ``HHmm`` text; only exactly four digits with a valid
hour and minute count (see ``beatlens.functions.clock``). The day splits into
Morning [05:00, 12:00), Afternoon [12:00, 17:00), Evening [17:00, 21:00) and
Night [21:00, 05:00).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.clock import DAY_PART_NAMES, clock_text, day_part
from beatlens.functions.codes import is_firearm
from beatlens.sources import tables

STREET_PREMISES = 101


def street_incidents(incidents: DataFrame, premises: int = STREET_PREMISES) -> DataFrame:
    return incidents.where(F.col("premis_cd") == premises)


def day_part_counts_wide(incidents: DataFrame, premises: int = STREET_PREMISES) -> DataFrame:
    """One row with the four counts (morning, afternoon, evening, night) of
    incidents at one premises code; an empty part is 0, never NULL."""
    part = day_part("time_occ")
    kept = street_incidents(incidents, premises).select(part.alias("day_part"))
    return kept.agg(*[F.count_if(F.col("day_part") == name).alias(name.lower()) for name in DAY_PART_NAMES])


def day_part_counts_long(incidents: DataFrame, premises: int = STREET_PREMISES) -> DataFrame:
    """One row per non-empty part of the day: day_part, n (keyed sum with a
    map-side partial aggregate)."""
    kept = street_incidents(incidents, premises).select(day_part("time_occ").alias("day_part"))
    return kept.where(F.col("day_part").isNotNull()).groupBy("day_part").agg(F.count("*").alias("n"))


def normalize_occurrence_times(incidents: DataFrame) -> DataFrame:
    """One row per distinct raw time text (NULL included): raw_time,
    clock_time ('HH:mm:00' or NULL when invalid), n."""
    counts = incidents.groupBy(F.col("time_occ").alias("raw_time")).agg(F.count("*").alias("n"))
    return counts.select("raw_time", clock_text("raw_time").alias("clock_time"), "n")


def day_part_by_area(incidents: DataFrame) -> DataFrame:
    """Rows per (area, day_part) over all premises; invalid times left out."""
    return (
        incidents.select("area", day_part("time_occ").alias("day_part"))
        .where(F.col("day_part").isNotNull())
        .groupBy("area", "day_part")
        .agg(F.count("*").alias("n"))
    )


def premises_day_part_matrix(incidents: DataFrame) -> DataFrame:
    """Rows per (premis_cd, day_part); NULL premises is its own group."""
    return (
        incidents.select("premis_cd", day_part("time_occ").alias("day_part"))
        .where(F.col("day_part").isNotNull())
        .groupBy("premis_cd", "day_part")
        .agg(F.count("*").alias("n"))
    )


def firearm_share_by_day_part(incidents: DataFrame) -> DataFrame:
    """Per part of the day: incidents, firearm (weapon code 100-199) and their share."""
    parts = incidents.select(day_part("time_occ").alias("day_part"), is_firearm("weapon_used_cd").alias("gun"))
    agg = parts.where(F.col("day_part").isNotNull()).groupBy("day_part").agg(
        F.count("*").alias("incidents"), F.count_if("gun").alias("firearm")
    )
    return agg.withColumn("share", F.col("firearm") / F.col("incidents"))


def run_day_part_counts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_part_counts_wide(tables.incidents(spark, tables_dir))


def run_day_part_counts_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_part_counts_long(tables.incidents(spark, tables_dir))


def run_normalize_occurrence_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_occurrence_times(tables.incidents(spark, tables_dir))


def run_day_part_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_part_by_area(tables.incidents(spark, tables_dir))


def run_premises_day_part_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return premises_day_part_matrix(tables.incidents(spark, tables_dir))


def run_firearm_share_by_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    return firearm_share_by_day_part(tables.incidents(spark, tables_dir))
