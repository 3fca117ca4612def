"""Multiset differences used to compare two results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """Append two extracts by column position, keeping duplicates and the
    first extract's column names (header spelling may differ)."""
    return first.union(second)


def symmetric_except_all(left: DataFrame, right: DataFrame, left_label: str, right_label: str) -> DataFrame:
    """Rows of each side not matched by an equal row of the other.

    A row present m times on one side and k times on the other appears
    max(m - k, 0) times, labelled in a leading ``side`` column. NULL equals
    NULL. Empty output means the two results are equal as multisets.

    Both sides are tagged, appended and counted in one aggregation (partial
    counts map-side), so each input is evaluated once; only surplus copies
    are expanded again.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).union(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = tagged.groupBy(*cols).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    surplus = counts.where(F.col("_l") != F.col("_r")).select(
        F.when(F.col("_l") > F.col("_r"), F.lit(left_label)).otherwise(F.lit(right_label)).alias("side"),
        *cols,
        F.abs(F.col("_l") - F.col("_r")).cast("int").alias("_n"),
    )
    return surplus.select("side", *cols, F.explode(F.array_repeat(F.lit(1), F.col("_n"))).alias("_one")).drop("_one")
