"""Compare Spark's join strategies on the two joins of the incident reports.

The geocode join (incidents to geocodes on both coordinates) and the
station join (firearm incidents to the station of their area) are run under
each strategy hint. For every run the report gives the physical join operator
Spark planned, the number of rows, an order-independent checksum of the
joined rows, the wall-clock seconds of the run and whether rows and checksum
equal those of the first strategy.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.codes import is_firearm
from beatlens.sources import tables

# Join strategy hints Spark accepts for equi-joins, and the physical
# operator names that identify them in a plan.
STRATEGIES = ("broadcast", "shuffle_hash", "merge")
JOIN_OPERATORS = ("BroadcastHashJoin", "ShuffledHashJoin", "SortMergeJoin", "BroadcastNestedLoopJoin", "CartesianProduct")


def _geocode_join(incidents: DataFrame, geocodes: DataFrame, strategy: str) -> DataFrame:
    g = geocodes.select("lat", "lon", "zipcode").hint(strategy)
    return incidents.select("dr_no", "lat", "lon").join(g, ["lat", "lon"], "inner")


def _station_join(incidents: DataFrame, stations: DataFrame, strategy: str) -> DataFrame:
    s = stations.select("prec", "division").hint(strategy)
    firearms = incidents.where(is_firearm("weapon_used_cd")).select("dr_no", "area")
    return firearms.join(s, F.col("area") == F.col("prec"), "inner")


def _physical_join(df: DataFrame) -> str:
    view = f"join_plan_{abs(hash(id(df)))}"
    df.createOrReplaceTempView(view)
    plan = "\n".join(r[0] for r in df.sparkSession.sql(f"EXPLAIN SELECT * FROM {view}").collect())
    df.sparkSession.catalog.dropTempView(view)
    found = [op for op in JOIN_OPERATORS if op in plan]
    return ",".join(found) if found else "unknown"


def _measure(df: DataFrame) -> tuple[int, int, float]:
    checksum = F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)"))
    t0 = time.perf_counter()
    row = df.agg(F.count("*").alias("n"), checksum.alias("h")).first()
    return int(row["n"]), int(row["h"] or 0), time.perf_counter() - t0


def geocode_join_strategies(incidents: DataFrame, geocodes: DataFrame, stations: DataFrame) -> DataFrame:
    """join, strategy, operator, rows, checksum, seconds, same_result."""
    spark = incidents.sparkSession
    out = []
    for name, build, other in (("geocode", _geocode_join, geocodes), ("station", _station_join, stations)):
        first = None
        for strategy in STRATEGIES:
            df = build(incidents, other, strategy)
            rows, checksum, seconds = _measure(df)
            first = first or (rows, checksum)
            out.append((name, strategy, _physical_join(df), rows, str(checksum), seconds, (rows, checksum) == first))
    return spark.createDataFrame(
        out, "join string, strategy string, operator string, rows bigint, checksum string, seconds double, same_result boolean"
    )


def run_geocode_join_strategies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode_join_strategies(
        tables.incidents(spark, tables_dir), tables.geocodes(spark, tables_dir), tables.stations(spark, tables_dir)
    )
