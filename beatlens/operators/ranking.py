"""Top-n per group, global top-k and rank columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.sources.tables import fresh_dir


def top_n_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` and number them.

    ``row_number`` with a literal bound lets Spark insert a group limit on both
    sides of the shuffle, so each task forwards at most ``n`` rows per group.
    Meant for aggregated inputs (one row per group and item).
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total order, numbered 1..k.

    Planned as a distributed take-ordered: every task keeps its own best ``k``
    and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def numbered(df: DataFrame, *order: Column, number_col: str = "number") -> DataFrame:
    """All rows numbered from 1 under ``order``, without sorting them in one task.

    The rows are written to the shared folder in ranges of the order; each range is numbered from the count of those before it.
    """
    folder = fresh_dir(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    ranges = df.sparkSession.read.parquet(folder)
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    starts = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", before.alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(starts), "_range").withColumn(number_col, F.col("_start") + within).drop("_range", "_start")


def sort_small(df: DataFrame, *order: Column | str) -> DataFrame:
    """Order a small, bounded result (one row per year, division or code) in
    one partition. A global sort would first sample the data to choose range
    boundaries, an extra pass that only pays off for large results."""
    return df.coalesce(1).sortWithinPartitions(*order)
