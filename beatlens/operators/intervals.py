"""How many intervals of a key overlap, for how long, and how much time they cover.

Beginnings and ends are summed per moment, so the running sum is the number of
intervals open from that moment to the next. A key with very many intervals is cut
into blocks of time: each block starts from the sum of the blocks before it, and no
task has to hold a whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def overlap_levels(df: DataFrame, key: str, start: str, end: str, bucket: int = HOUR_MS) -> DataFrame:
    """Per ``key`` and number of [start, end) intervals open at once (``level``, 0 in gaps): ``first``, the first moment
    with that many, and ``total``, the time with that many. Empty and reversed intervals don't count."""
    one = F.lit(1).cast("bigint")
    ends = F.explode(F.array(F.struct(F.col(start).alias("at"), one.alias("change")), F.struct(F.col(end).alias("at"), (-one).alias("change"))))
    moments = df.where(F.col(end) > F.col(start)).select(key, ends.alias("e")).groupBy(key, F.col("e.at").alias("at")).agg(F.sum("e.change").alias("change"))
    moments = moments.withColumn("block", F.floor(F.col("at") / bucket))
    in_order = Window.partitionBy(key).orderBy("block")
    blocks = moments.groupBy(key, "block").agg(F.sum("change").alias("change"), F.min("at").alias("begin"))
    blocks = blocks.select(key, "block", (F.sum("change").over(in_order) - F.col("change")).alias("open"), F.lead("begin").over(in_order).alias("next"))
    within = Window.partitionBy(key, "block").orderBy("at")
    levels = moments.join(blocks, [key, "block"]).select(
        key, "at", (F.col("open") + F.sum("change").over(within)).alias("level"), F.coalesce(F.lead("at").over(within), "next").alias("until")
    )
    return levels.where("until is not null").groupBy(key, "level").agg(F.min("at").alias("first"), F.sum(F.col("until") - F.col("at")).alias("total"))


def covered_length(df: DataFrame, key: str, start: str, end: str, bucket: int = HOUR_MS) -> DataFrame:
    """Per ``key``: total length of the union of its [start, end) intervals
    (same unit as the inputs, integers). Empty or reversed intervals add 0;
    keys with no positive interval are absent."""
    return overlap_levels(df, key, start, end, bucket).where("level > 0").groupBy(key).agg(F.sum("total").alias("covered"))
