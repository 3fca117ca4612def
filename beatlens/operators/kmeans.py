"""Lloyd's k-means from given starting centres, on weighted points.

Points are pre-aggregated to distinct coordinates with a weight, so every
round scans only distinct locations. Each round is one distributed job:
points are assigned to the nearest centre with array functions over the
centres (a literal array of k entries, k checked), the new centres are
weighted means from a hash aggregate, and only k rows reach the driver.
The weighted points are checkpointed once so rounds do not re-read the
source and survive lost executors. Centre sets too large for one literal
array use ``weighted_kmeans_distributed``: centres stay a DataFrame and
points find their centre by an exact grid search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.sources.tables import shared_root

MAX_CENTRES = 10_000


def _centres_array(centres: Sequence[tuple[float, float]]) -> Column:
    # One SQL expression for the whole literal, parsed once per round.
    items = ", ".join(f"named_struct('a', CAST({float(a)!r} AS DOUBLE), 'b', CAST({float(b)!r} AS DOUBLE))" for a, b in centres)
    return F.expr(f"CAST(array({items}) AS array<struct<a: double, b: double>>)")


def nearest_centre(a: Column, b: Column, centres: Sequence[tuple[float, float]]) -> Column:
    """0-based index of the centre with the smallest squared difference;
    ties go to the lower index."""
    d2 = F.transform(_centres_array(centres), lambda c: F.pow(a - c["a"], 2) + F.pow(b - c["b"], 2))
    return (F.array_position(d2, F.array_min(d2)) - 1).cast("int")


def nearest_centre_grid(points: DataFrame, centres: DataFrame, start_cell: float) -> DataFrame:
    """Exact nearest centre (squared plane distance, ties to the lower index)
    for many centres, without pairing every point with every centre.

    ``points``: _a, _b; ``centres``: idx, ca, cb. Centres are bucketed into
    square cells; a point probes the 3 x 3 block around its own cell. Any
    centre outside the block is at least one cell edge away, so a point whose
    best squared distance within the block is below the squared edge is
    settled; the rest retry with cells twice as large, until one cell holds
    every centre. Returns _a, _b, _c (the chosen index) per distinct point.
    """
    pending = points.select("_a", "_b").distinct().checkpoint(eager=True)
    span = centres.agg(
        F.greatest(F.max("ca") - F.min("ca"), F.max("cb") - F.min("cb")).alias("s")
    ).first()["s"] or 0.0
    found = []
    g = start_cell
    while True:
        last = g > 2 * span + 1.0
        cell = (lambda c: F.lit(0)) if last else (lambda c: F.floor(c / F.lit(g)).cast("bigint"))
        cells = centres.select("idx", "ca", "cb", cell(F.col("ca")).alias("cx"), cell(F.col("cb")).alias("cy"))
        offsets = [(0, 0)] if last else [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
        block = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])
        probes = pending.select("_a", "_b", F.explode(block).alias("_o")).select(
            "_a", "_b", (cell(F.col("_a")) + F.col("_o.dx")).alias("cx"), (cell(F.col("_b")) + F.col("_o.dy")).alias("cy")
        )
        d2 = F.pow(F.col("_a") - F.col("ca"), 2) + F.pow(F.col("_b") - F.col("cb"), 2)
        scored = probes.join(cells, ["cx", "cy"]).select("_a", "_b", "idx", d2.alias("_d2"))
        # Points are distinct here; each window holds the centres of one block.
        w = Window.partitionBy("_a", "_b").orderBy("_d2", "idx")
        best = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
        settled = best if last else best.where(F.col("_d2") < F.lit(g * g))
        done = settled.select("_a", "_b", F.col("idx").alias("_c")).checkpoint(eager=True)
        found.append(done)
        if last:
            break
        pending = pending.join(done.select("_a", "_b"), ["_a", "_b"], "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        g *= 2
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def weighted_kmeans(
    points: DataFrame,
    a: str,
    b: str,
    weight: str,
    start: Sequence[tuple[float, float]],
    max_rounds: int = 50,
) -> tuple[list[tuple[float, float]], list[int], int]:
    """Run rounds until one changes no assignment, or ``max_rounds``.

    Returns the final centres, the weight assigned to each in the last round
    and the number of rounds performed. A centre without points stays put.
    Without centres there is nothing to do.
    """
    if len(start) > MAX_CENTRES:
        raise ValueError(f"more than {MAX_CENTRES} centres; use weighted_kmeans_distributed")
    if not start:
        return [], [], 0
    shared_root(points.sparkSession)
    # Checkpointed (survives lost executors) and kept in memory for the rounds.
    pts = points.select(F.col(a).alias("_a"), F.col(b).alias("_b"), F.col(weight).alias("_w")).checkpoint(eager=True).persist()
    centres = [tuple(map(float, c)) for c in start]
    previous: list[tuple[float, float]] | None = None
    counts = [0] * len(centres)
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        assign = nearest_centre(F.col("_a"), F.col("_b"), centres)
        changed = nearest_centre(F.col("_a"), F.col("_b"), previous) != assign if previous else F.lit(True)
        stats = (
            pts.select(assign.alias("_c"), changed.alias("_chg"), "_a", "_b", "_w")
            .groupBy("_c")
            .agg(
                F.sum(F.col("_a") * F.col("_w")).alias("_sa"),
                F.sum(F.col("_b") * F.col("_w")).alias("_sb"),
                F.sum("_w").alias("_sw"),
                F.count_if("_chg").alias("_moved"),
            )
            .collect()
        )
        new = list(centres)
        counts = [0] * len(centres)
        moved = 0
        for r in stats:
            new[r["_c"]] = (r["_sa"] / r["_sw"], r["_sb"] / r["_sw"])
            counts[r["_c"]] = int(r["_sw"])
            moved += r["_moved"]
        previous, centres = centres, new
        if rounds > 1 and moved == 0:
            break
    pts.unpersist()
    return centres, counts, rounds


def weighted_kmeans_distributed(
    points: DataFrame,
    a: str,
    b: str,
    weight: str,
    centres: DataFrame,
    max_rounds: int = 50,
) -> tuple[DataFrame, int]:
    """``weighted_kmeans`` for centre sets of any size: centres stay a
    DataFrame (``idx``, ``ca``, ``cb``; ties go to the lower ``idx``), points
    are assigned by grid search, and only the number of moved points reaches
    the driver each round. Returns the final centres with the weight assigned
    in the last round (``idx``, ``ca``, ``cb``, ``points``) and the rounds
    performed; every round's centres and assignment are checkpointed."""
    shared_root(points.sparkSession)
    pts = points.select(F.col(a).alias("_a"), F.col(b).alias("_b"), F.col(weight).alias("_w")).checkpoint(eager=True)
    cur = centres.select("idx", "ca", "cb").checkpoint(eager=True)
    k = max(cur.count(), 1)
    extent = pts.agg(F.greatest(F.max("_a") - F.min("_a"), F.max("_b") - F.min("_b"))).first()[0] or 1.0
    start_cell = max(extent / k**0.5, 1e-9)
    previous = None
    weights = None
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        assign = nearest_centre_grid(pts, cur, start_cell)
        weighted = pts.join(assign, ["_a", "_b"])
        sums = weighted.groupBy(F.col("_c").alias("idx")).agg(
            F.sum(F.col("_a") * F.col("_w")).alias("_sa"),
            F.sum(F.col("_b") * F.col("_w")).alias("_sb"),
            F.sum("_w").alias("points"),
        )
        moved = None
        if previous is not None:
            moved = assign.join(previous, ["_a", "_b"]).where(F.col("_c") != F.col("_before")).limit(1).count()
        cur = (
            cur.join(sums, "idx", "left")
            .select(
                "idx",
                F.coalesce(F.col("_sa") / F.col("points"), F.col("ca")).alias("ca"),
                F.coalesce(F.col("_sb") / F.col("points"), F.col("cb")).alias("cb"),
                F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
            )
            .checkpoint(eager=True)
        )
        weights = cur
        cur = cur.select("idx", "ca", "cb")
        previous = assign.withColumnRenamed("_c", "_before").checkpoint(eager=True)
        if moved == 0:
            break
    return weights, rounds
