"""Density clusters of points on a regular grid.

Points are snapped to square cells; cells holding at least ``density``
times the mean count of non-empty cells are dense; dense cells touching
(including diagonally) form one cluster. Components are found over
pairs of touching dense cells, never over points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.operators.components import connected_components

NEIGHBOURS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def grid_cells(points: DataFrame, lat: str, lon: str, cell_deg: float) -> DataFrame:
    """Points per cell: cx, cy, n, sum_lat, sum_lon."""
    return points.groupBy(
        F.floor(F.col(lat) / cell_deg).cast("bigint").alias("cx"), F.floor(F.col(lon) / cell_deg).cast("bigint").alias("cy")
    ).agg(F.count("*").alias("n"), F.sum(lat).alias("sum_lat"), F.sum(lon).alias("sum_lon"))


def dense_cells(cells: DataFrame, density: float) -> DataFrame:
    """Cells whose count is at least ``density`` times the mean of non-empty cells."""
    mean = cells.agg(F.avg("n")).scalar()
    return cells.where(F.col("n") >= mean * F.lit(density))


def connected_cells(dense: DataFrame) -> DataFrame:
    """Label each dense cell with the smallest cell id of its component:
    cx, cy, label."""
    nodes = dense.select("cx", "cy", (F.col("cx") * F.lit(1 << 32) + F.col("cy")).alias("cell"))
    # Each cell looks at one of every two opposite neighbours, which covers every touching pair once.
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOURS])
    beside = nodes.select(F.col("cell").alias("other"), "cx", "cy", F.explode(offsets).alias("_o")).select(
        "other", (F.col("cx") + F.col("_o.dx")).alias("cx"), (F.col("cy") + F.col("_o.dy")).alias("cy")
    )
    components = connected_components(beside.join(nodes, ["cx", "cy"]), "cell", "other")
    labelled = nodes.join(components, nodes["cell"] == components["node"], "left")
    return labelled.select("cx", "cy", F.coalesce("component", "cell").alias("label"))
