"""Method codes that occur together."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.sources import tables

LEAST_ROWS = 5
LEAST_SHARE = 1 / 2000
# FPGrowth keeps its rows as objects, so each task gets a bounded number of them (about 60 MB).
TASK_ROWS = 250_000


def mocode_rules(incidents: DataFrame, least_rows: int = LEAST_ROWS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Which method code accompanies which others, and how reliably.

    A set of codes gives rules when it occurs in ``least_rows`` rows and in ``least_share`` of all rows with codes, and no
    larger set occurs as often. Columns: if_codes, then_code, n (rows with all of them), confidence (their share of the rows
    with ``if_codes``) and lift (confidence by the share of rows with ``then_code``).
    """
    spark = incidents.sparkSession
    codes = F.filter(F.array_distinct(F.split("mocodes", " +")), lambda c: c != "")
    listed = incidents.where(F.trim("mocodes") != "")
    total = listed.count()
    least = max(least_rows, -(-total // round(1 / least_share)))
    # FPGrowth goes over its rows several times. Kept on disk, they are split and dealt out only once.
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_ROWS))
    spread = listed.select(codes.alias("items")).repartition(tasks).persist(StorageLevel.DISK_ONLY)
    # Half a row less, so that rounding can't move the bound.
    model = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(spread)
    folder = tables.fresh_dir(spark, "code_sets")
    model.freqItemsets.select(F.array_sort("items").alias("codes"), F.col("freq").alias("n")).write.parquet(folder)
    spread.unpersist()
    sets = spark.read.schema("codes array<string>, n bigint").parquet(folder).where(F.col("n") >= least)

    # Each set with one of its codes taken out.
    parts = sets.where("size(codes) > 1").select("codes", "n", F.explode("codes").alias("then_code"))
    parts = parts.withColumn("rest", F.array_remove("codes", F.col("then_code")))
    as_often = parts.join(sets.select(F.col("codes").alias("rest"), "n"), ["rest", "n"]).select(F.col("rest").alias("codes")).distinct()
    rules = parts.join(as_often, "codes", "left_anti")
    rules = rules.join(sets.select(F.col("codes").alias("rest"), F.col("n").alias("n_rest")), "rest")
    single = sets.where("size(codes) = 1").select(F.col("codes")[0].alias("then_code"), F.col("n").alias("n_code"))
    confidence = F.col("n") / F.col("n_rest")
    return rules.join(single, "then_code").select(
        F.array_join("rest", " ").alias("if_codes"), "then_code", "n", confidence.alias("confidence"), (confidence / (F.col("n_code") / F.lit(total))).alias("lift")
    )


def run_mocode_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mocode_rules(tables.incidents(spark, tables_dir))
