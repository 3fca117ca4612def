"""Connected components of a graph held as a table of edges.

Alternates two steps until nothing changes: every node hands its smallest
neighbour to its larger neighbours, then to its smaller ones. The number of
rounds grows with the logarithm of the graph's size, not with the length of its
paths, and each round is a pair of aggregations and joins over the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.sources.tables import fresh_dir


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Cut the lineage with a table in the shared folder; also its size and checksum."""
    spark = edges.sparkSession
    folder = fresh_dir(spark, "edges")
    edges.write.parquet(folder)
    stored = spark.read.schema(edges.schema).parquet(folder)
    check = stored.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).collect()[0]
    return stored, tuple(check)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of an edge between two different
    nodes; the component is its smallest node. Edges with a NULL end are ignored."""
    found = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
    current, state = _written(found.distinct())
    while state[0]:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        moved = moved.select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).where("u != v").distinct()
        before = state
        current, state = _written(moved)
        if state == before:
            break
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
