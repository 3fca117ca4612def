"""Choose sites among candidates so that weighted points are close to one (p-median).

The search begins on a summary of the map, whose cells are as fine as a bounded number
allows: sites are added one by one, each time the one that lowers the total distance
most, then single exchanges of a chosen site for a candidate follow. From the sites
found there it goes on with all points and candidates, as long as an exchange lowers the
total noticeably. Points and candidates are dealt into groups of bounded size and every
pair of groups meets in a task, which returns for each candidate only how the total
changes when it replaces each chosen site.

Distances during the search are those through the ellipsoid, bent to its mean radius:
exact to about a metre within a city.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.geodesy import WGS84_A, WGS84_F
from beatlens.sources.tables import fresh_dir

GROUP_POINTS = 4096
GROUP_CANDIDATES = 1024
CACHED_POINTS = 128
MOST_TASKS = 2000
# Cells of the summary, for points and for candidates each.
SUMMARY_CELLS = 3000
# An exchange must lower the total by this share.
LEAST_GAIN = 2e-4


def distances_m(lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray) -> np.ndarray:
    """Metres from every point (rows) to every place (columns)."""
    e2 = WGS84_F * (2 - WGS84_F)

    def earth_centred(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        phi, lam = np.radians(lat), np.radians(lon)
        n = WGS84_A / np.sqrt(1 - e2 * np.sin(phi) ** 2)
        return np.column_stack([n * np.cos(phi) * np.cos(lam), n * np.cos(phi) * np.sin(lam), n * (1 - e2) * np.sin(phi)])

    here, there = earth_centred(lat, lon), earth_centred(to_lat, to_lon)
    # Seen from the middle of the places the products are small, so their difference stays exact.
    middle = there.mean(axis=0)
    here, there = here - middle, there - middle
    square = here @ (-2 * there.T)
    square += (here**2).sum(axis=1)[:, None]
    square += (there**2).sum(axis=1)
    np.maximum(square, 0, out=square)
    line = np.sqrt(square)
    square /= 24 * WGS84_A**2
    square += 1
    line *= square
    return line


def total_changes(lat: np.ndarray, lon: np.ndarray, w: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray, chosen: list[tuple[float, float]], exchange: bool) -> np.ndarray:
    """How the total changes when a candidate (columns) is added or, with ``exchange``, replaces each chosen site (rows)."""
    away = distances_m(lat, lon, to_lat, to_lon)
    if not chosen:
        return (w @ away)[None, :]
    old = distances_m(lat, lon, *np.array(chosen).T)
    rows, nearest = np.arange(len(old)), old.argmin(axis=1)
    first = old[rows, nearest][:, None]
    away -= first
    added = np.minimum(away, 0)
    change = (w @ added)[None, :]
    if not exchange:
        return change
    # Points of the site that goes move to the new one or to their second nearest.
    old[rows, nearest] = np.inf
    moved = np.minimum(away, old.min(axis=1)[:, None] - first, out=away)
    moved -= added
    served = np.zeros((len(chosen), len(w)))
    served[nearest, rows] = w
    return change + served @ moved


def changes(points: DataFrame, candidates: DataFrame, chosen: list[tuple[float, float]], exchange: bool) -> DataFrame:
    """``lat, lon, out, change``: how the total changes when a candidate is added (``out`` is -1) or, with ``exchange``, replaces chosen site ``out``."""

    def compare(own: pa.Table, new: pa.Table) -> pa.Table:
        to_lat, to_lon = new["lat"].to_numpy(), new["lon"].to_numpy()
        lat, lon, w = (own[c].to_numpy() for c in ("lat", "lon", "w"))
        if not len(w) or not len(to_lat):
            return pa.schema([("lat", pa.float64()), ("lon", pa.float64()), ("out", pa.int32()), ("change", pa.float64())]).empty_table()
        # A few points at a time, so that their distances stay in the processor's cache.
        parts = (slice(i, i + CACHED_POINTS) for i in range(0, len(w), CACHED_POINTS))
        change = sum(total_changes(lat[p], lon[p], w[p], to_lat, to_lon, chosen, exchange) for p in parts)
        outs = np.repeat(np.arange(len(change)) if exchange else [-1], len(to_lat)).astype(np.int32)
        return pa.table({"lat": np.tile(to_lat, len(change)), "lon": np.tile(to_lon, len(change)), "out": outs, "change": change.ravel()})

    met = points.groupBy("a", "b").cogroup(candidates.groupBy("a", "b")).applyInArrow(compare, "lat double, lon double, out int, change double")
    return met.groupBy("lat", "lon", "out").agg(F.sum("change").alias("change"))


def total_distance(points: DataFrame, chosen: list[tuple[float, float]]) -> float:
    """The sum of all points' weighted distances to their nearest chosen site."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lat, lon, w = (batch[c].to_numpy() for c in ("lat", "lon", "w"))
            yield pa.RecordBatch.from_pydict({"total": [float(w @ distances_m(lat, lon, *np.array(chosen).T).min(axis=1))]})

    return points.select("lat", "lon", "w").mapInArrow(measure, "total double").agg(F.sum("total")).first()[0]


def map_cells(places: DataFrame, *values: Column) -> DataFrame:
    """``values`` for each cell of the finest map grid that has about ``SUMMARY_CELLS`` cells with ``places``, or fewer."""

    def cell(fineness: int) -> Column:
        return F.struct(*(F.floor(F.col(c) * 2.0**fineness) for c in ("lat", "lon")))

    levels = range(-6, 18)
    counts = places.agg(*(F.approx_count_distinct(cell(i)) for i in levels)).first()
    finest = max((i for i, n in zip(levels, counts, strict=True) if n <= SUMMARY_CELLS), default=levels[0])
    return places.groupBy(cell(finest).alias("cell")).agg(*values)


def improved(chosen: list[tuple[float, float]], total: float, k: int, best: Callable[[list[tuple[float, float]], bool], tuple]) -> list[tuple[float, float]]:
    """Add sites up to ``k``, then exchange single ones while that lowers ``total`` by ``LEAST_GAIN``.

    ``best`` gives the lat, lon, site to replace and change of the best step. Ends early where no new site can be added.
    """
    chosen = list(chosen)
    while True:
        exchange = len(chosen) == k
        lat, lon, out, change = best(chosen, exchange)
        if exchange and change > -LEAST_GAIN * total or not exchange and (lat, lon) in chosen:
            return chosen
        total += change
        if exchange:
            chosen[out] = (lat, lon)
        else:
            chosen.append((lat, lon))


def first_choice(points: DataFrame, candidates: DataFrame, k: int) -> list[tuple[float, float]]:
    """Up to ``k`` good candidates, found on a summary of the map."""
    weight = F.sum("w")
    cells = map_cells(points, *((F.sum(F.col(c) * F.col("w")) / weight).alias(c) for c in ("lat", "lon")), weight.alias("w")).toPandas()
    places = map_cells(candidates, F.min(F.struct("lat", "lon")).alias("place")).select("place.*").orderBy("lat", "lon").toPandas()
    lat, lon, w = (cells[c].to_numpy(float) for c in ("lat", "lon", "w"))
    to_lat, to_lon = (places[c].to_numpy(float) for c in ("lat", "lon"))

    def best(chosen: list[tuple[float, float]], exchange: bool) -> tuple:
        change = total_changes(lat, lon, w, to_lat, to_lon, chosen, exchange)
        out, i = np.unravel_index(change.argmin(), change.shape)
        return float(to_lat[i]), float(to_lon[i]), int(out), float(change[out, i])

    return improved([], 0.0, k, best)


def choose_sites(points: DataFrame, candidates: DataFrame, k: int) -> list[tuple[float, float]]:
    """The ``(lat, lon)`` of ``k`` candidates, or of all when there are fewer, in ascending order.

    ``points``: lat, lon and w (their weight); ``candidates``: distinct lat, lon. Ends where no exchange of one site lowers
    the total distance by ``LEAST_GAIN``. Without points the first candidates are taken.
    """
    spark = points.sparkSession
    n_points, n_candidates = points.count(), candidates.count()
    if n_candidates <= k or not n_points or not k:
        return [(r["lat"], r["lon"]) for r in candidates.orderBy("lat", "lon").limit(k).collect()]

    start = first_choice(points, candidates, k)

    def dealt(df: DataFrame, own: str, n: int, size: int, other: str, m: int, other_size: int, name: str) -> DataFrame:
        folder = fresh_dir(spark, name)
        rows = df.withColumn(own, F.pmod(F.xxhash64("lat", "lon"), F.lit(-(-n // size))).cast("int"))
        rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(-(-m // other_size) - 1)))).write.parquet(folder)
        return spark.read.parquet(folder)

    points = dealt(points.select("lat", "lon", F.col("w").cast("double")), "a", n_points, GROUP_POINTS, "b", n_candidates, GROUP_CANDIDATES, "points")
    candidates = dealt(candidates.select("lat", "lon"), "b", n_candidates, GROUP_CANDIDATES, "a", n_points, GROUP_POINTS, "candidates")

    # The groups are small in bytes but not in work: a fixed count keeps Spark from joining them in few tasks.
    tasks = min(-(-n_points // GROUP_POINTS) * -(-n_candidates // GROUP_CANDIDATES), MOST_TASKS)
    points, candidates = points.repartition(tasks, "a", "b"), candidates.repartition(tasks, "a", "b")

    def best(chosen: list[tuple[float, float]], exchange: bool) -> tuple:
        return tuple(changes(points, candidates, chosen, exchange).select("lat", "lon", "out", "change").orderBy("change", "lat", "lon", "out").first())

    chosen = improved(start, total_distance(points.where("b = 0"), start), k, best)
    if len(chosen) < k:
        # The points have no more places than there are sites: any other candidates do.
        rest = candidates.select("lat", "lon").distinct().orderBy("lat", "lon").limit(k).collect()
        chosen += [s for s in ((r["lat"], r["lon"]) for r in rest) if s not in chosen][: k - len(chosen)]
    return sorted(chosen)
