"""Nearest-station search without pairing every incident with every station.

The stations are a small, fixed lookup. After checking their number they are
embedded in the plan as one literal array, so each task scores its own rows
against all stations with array functions (no join, no shuffle):

1. a cheap spherical distance to every station;
2. keep the stations whose spherical distance is within
   ``SPHERE_TO_ELLIPSOID_SLACK`` times the smallest plus 2 m. The ellipsoidal
   and spherical distances differ by at most that factor, so the true nearest
   station (and any station tying with it after rounding) always survives;
   about one station per point remains;
3. the exact WGS-84 distance for the survivors only.

Choosing one station per key (record number) is a hash aggregate over a
single long that orders candidates by (distance, station, year), so a key
repeated across many rows is reduced map-side before any shuffle.

Beyond ``MAX_STATIONS`` stations the array would not fit every task, and an
exact grid search takes over (``nearest_per_key_grid``).
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.geodesy import MEAN_RADIUS_M, SPHERE_TO_ELLIPSOID_SLACK, haversine_m, with_geodesic_distance
from beatlens.sources.tables import shared_root

# Upper bound on stations scored per row through the literal array.
MAX_STATIONS = 10_000

# Bit layout of the ordering key: distance (31 bits) | station index (17) | year (14).
_IDX_BITS = 17
_YEAR_BITS = 14
_DIST_SHIFT = _IDX_BITS + _YEAR_BITS


class StationSet:
    """Stations collected once, checked for size, in ascending ``prec`` order."""

    def __init__(self, stations: DataFrame, rows=None):
        if rows is None:
            rows = self._collect(stations)
            if len(rows) > MAX_STATIONS:
                raise ValueError(f"more than {MAX_STATIONS} stations; the array search is sized for a small lookup")
        self.rows = rows

    @staticmethod
    def _collect(stations: DataFrame) -> list:
        return (
            stations.select("prec", "division", F.col("y").alias("lat"), F.col("x").alias("lon"))
            .orderBy("prec")
            .limit(MAX_STATIONS + 1)
            .collect()
        )

    @classmethod
    def bounded(cls, stations: DataFrame) -> "StationSet | None":
        """The station set when it has at most ``MAX_STATIONS`` rows, else None
        (one bounded collect either way)."""
        rows = cls._collect(stations)
        return cls(stations, rows) if len(rows) <= MAX_STATIONS else None

    def __len__(self) -> int:
        return len(self.rows)

    def _sql_array(self, items: list[str], element: str) -> Column:
        # One SQL expression for the whole literal: parsed once, however
        # many stations there are. The type also holds without stations.
        return F.expr(f"CAST(array({', '.join(items)}) AS array<{element}>)")

    def array(self) -> Column:
        """Literal array of struct(idx, prec, lat, lon)."""
        return self._sql_array(
            [
                f"named_struct('idx', {i}, 'prec', CAST({int(r['prec'])} AS BIGINT), "
                f"'lat', CAST({float(r['lat'])!r} AS DOUBLE), 'lon', CAST({float(r['lon'])!r} AS DOUBLE))"
                for i, r in enumerate(self.rows)
            ],
            "struct<idx: int, prec: bigint, lat: double, lon: double>",
        )

    def prec_at(self, idx: Column) -> Column:
        return F.element_at(self.precs(), idx + 1)

    def division_at(self, idx: Column) -> Column:
        return F.element_at(self._sql_array([_sql_text(r["division"]) for r in self.rows], "string"), idx + 1)

    def precs(self) -> Column:
        return self._sql_array([f"CAST({int(r['prec'])} AS BIGINT)" for r in self.rows], "bigint")


def _sql_text(v: str | None) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def station_candidates(points: DataFrame, stations: StationSet, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Each point row with its candidate stations (idx, st_lat, st_lon),
    one row per candidate, and their WGS-84 distance ``distance_m``."""
    scored = F.transform(
        stations.array(),
        lambda s: F.struct(
            s["idx"].alias("idx"),
            s["lat"].alias("lat"),
            s["lon"].alias("lon"),
            haversine_m(F.col(lat), F.col(lon), s["lat"], s["lon"]).alias("h"),
        ),
    )
    with_scores = points.withColumn("_scores", scored)
    hmin = F.array_min(F.transform("_scores", lambda x: x["h"]))
    bound = hmin * F.lit(SPHERE_TO_ELLIPSOID_SLACK) + F.lit(2.0)
    kept = with_scores.withColumn("_cand", F.explode(F.filter("_scores", lambda x: x["h"] <= bound)))
    flat = kept.select(
        *points.columns,
        F.col("_cand.idx").alias("st_idx"),
        F.col("_cand.lat").alias("st_lat"),
        F.col("_cand.lon").alias("st_lon"),
    )
    return with_geodesic_distance(flat, lat, lon, "st_lat", "st_lon").drop("st_lat", "st_lon")


def ordering_key(distance_m: Column, station_idx: Column, year: Column) -> Column:
    """One long ordering candidates by distance, then station, then year."""
    return (
        F.shiftleft(distance_m.cast("bigint"), _DIST_SHIFT)
        + F.shiftleft(station_idx.cast("bigint"), _YEAR_BITS)
        + year.cast("bigint")
    )


def key_distance(key: Column) -> Column:
    return F.shiftright(key, _DIST_SHIFT)


def key_station(key: Column) -> Column:
    return (F.shiftright(key, _YEAR_BITS) % F.lit(1 << _IDX_BITS)).cast("int")


def key_year(key: Column) -> Column:
    return (key % F.lit(1 << _YEAR_BITS)).cast("int")


def nearest_per_key(points: DataFrame, stations: StationSet, key: str, extra_min_by: tuple[str, ...] = ()) -> DataFrame:
    """Per ``key``, the (distance, station, year) minimum over its rows and
    all stations. ``points`` needs key, lat, lon and year columns.

    Columns: key, year, prec, division, distance_m, and for each name in
    ``extra_min_by`` the value of that column on the chosen row.
    """
    cands = station_candidates(points, stations).where(F.col("distance_m").isNotNull())
    keyed = cands.select(key, ordering_key(F.col("distance_m"), F.col("st_idx"), F.col("year")).alias("_k"), *extra_min_by)
    best = keyed.groupBy(key).agg(
        F.min("_k").alias("_k"), *[F.min_by(c, "_k").alias(c) for c in extra_min_by]
    )
    idx = key_station(F.col("_k"))
    return best.select(
        key,
        key_year(F.col("_k")).alias("year"),
        stations.prec_at(idx).alias("prec"),
        stations.division_at(idx).alias("division"),
        key_distance(F.col("_k")).alias("distance_m"),
        *extra_min_by,
    )


# ---------------------------------------------------------------------------
# Grid search for station sets too large for one literal array.
# ---------------------------------------------------------------------------

# Starting cell edge of the grid search, in degrees (about 2 km).
GRID_START_DEG = 0.02

_DEC = "decimal(38,0)"
_PREC_SHIFT = 10**4
_DIST_SHIFT_DEC = 10**24
_PREC_OFFSET = 2**63


def _dec(v: int) -> Column:
    return F.lit(Decimal(v)).cast(_DEC)


def _decimal_key(distance_m: Column, prec: Column, year: Column) -> Column:
    """One decimal ordering candidates by distance, then prec, then year;
    a hash aggregate can take its minimum."""
    return (
        distance_m.cast(_DEC) * _dec(_DIST_SHIFT_DEC) + (prec.cast(_DEC) + _dec(_PREC_OFFSET)) * _dec(_PREC_SHIFT) + year.cast(_DEC)
    ).cast(_DEC)


def _outside_block_m(lat: Column, cell_deg: float) -> Column:
    """Lower bound (spherical metres) on the distance from a point to any
    point outside the 3 x 3 block of cells around it: at least one cell edge
    of latitude or of longitude away, the latter shrinking towards the poles."""
    g = cell_deg * math.pi / 180.0
    lat_max = F.least(F.lit(90.0), F.abs(lat) + F.lit(2 * cell_deg))
    lon_gap = F.lit(2 * MEAN_RADIUS_M) * F.asin(F.cos(lat_max * F.lit(math.pi / 180.0)) * F.lit(math.sin(g / 2)))
    return F.least(F.lit(MEAN_RADIUS_M * g), lon_gap)


def grid_station_candidates(locations: DataFrame, stations: DataFrame, start_deg: float = GRID_START_DEG) -> DataFrame:
    """For each distinct (lat, lon), the stations that can still be its
    nearest, found without pairing it with every station.

    Stations are bucketed into square cells; each location probes the 3 x 3
    block of cells around its own through an equi-join. A location is settled
    once every station outside the block is provably farther (spherical
    bound) than the pruning bound; the others retry with cells twice as
    large. Once a cell spans half the globe the block holds every station.
    Returns lat, lon, prec, st_lat, st_lon (one row per surviving pair);
    settled pairs of every round are checkpointed.
    """
    shared_root(locations.sparkSession)
    st = stations.select("prec", F.col("y").alias("st_lat"), F.col("x").alias("st_lon"))
    pending = locations.select("lat", "lon").distinct().checkpoint(eager=True)
    found = []
    g = start_deg
    while True:
        last = g >= 180.0
        cell = (lambda c: F.lit(0)) if last else (lambda c: F.floor(c / F.lit(g)).cast("bigint"))
        cells = st.select("*", cell(F.col("st_lat")).alias("cx"), cell(F.col("st_lon")).alias("cy"))
        offsets = [(0, 0)] if last else [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
        block = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])
        probes = pending.select("lat", "lon", F.explode(block).alias("_o")).select(
            "lat", "lon", (cell(F.col("lat")) + F.col("_o.dx")).alias("cx"), (cell(F.col("lon")) + F.col("_o.dy")).alias("cy")
        )
        scored = probes.join(cells, ["cx", "cy"]).select(
            "lat", "lon", "prec", "st_lat", "st_lon", haversine_m(F.col("lat"), F.col("lon"), F.col("st_lat"), F.col("st_lon")).alias("h")
        )
        # Locations are distinct here, so no window group is larger than the
        # stations of one block.
        bound = F.min("h").over(Window.partitionBy("lat", "lon")) * F.lit(SPHERE_TO_ELLIPSOID_SLACK) + F.lit(2.0)
        with_bound = scored.withColumn("_bound", bound)
        settled = F.lit(True) if last else (
            (F.col("_bound") <= _outside_block_m(F.col("lat"), g)) & (F.abs(F.col("lon")) + F.lit(2 * g) <= F.lit(180.0))
        )
        kept = with_bound.where(settled & (F.col("h") <= F.col("_bound"))).select("lat", "lon", "prec", "st_lat", "st_lon")
        kept = kept.checkpoint(eager=True)
        found.append(kept)
        if last:
            break
        pending = pending.join(kept.select("lat", "lon").distinct(), ["lat", "lon"], "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        g *= 2
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def nearest_per_key_grid(points: DataFrame, stations: DataFrame, key: str, extra_min_by: tuple[str, ...] = ()) -> DataFrame:
    """``nearest_per_key`` for any number of stations (grid search)."""
    cands = grid_station_candidates(points, stations)
    dist = with_geodesic_distance(cands, "lat", "lon", "st_lat", "st_lon").where(F.col("distance_m").isNotNull())
    pairs = points.select(key, "lat", "lon", "year", *extra_min_by).join(dist.drop("st_lat", "st_lon"), ["lat", "lon"])
    keyed = pairs.select(key, _decimal_key(F.col("distance_m"), F.col("prec"), F.col("year")).alias("_k"), *extra_min_by)
    best = keyed.groupBy(key).agg(F.min("_k").alias("_k"), *[F.min_by(c, "_k").alias(c) for c in extra_min_by])
    k = F.col("_k")
    decoded = best.select(
        key,
        F.pmod(k, _dec(_PREC_SHIFT)).cast("int").alias("year"),
        (F.pmod(F.floor(k / _dec(_PREC_SHIFT)), _dec(_DIST_SHIFT_DEC // _PREC_SHIFT)) - _dec(_PREC_OFFSET)).cast("bigint").alias("prec"),
        F.floor(k / _dec(_DIST_SHIFT_DEC)).cast("bigint").alias("distance_m"),
        *extra_min_by,
    )
    divisions = stations.select("prec", "division")
    return decoded.join(divisions, "prec", "left").select(key, "year", "prec", "division", "distance_m", *extra_min_by)


def nearest_station(points: DataFrame, stations: DataFrame, key: str, extra_min_by: tuple[str, ...] = ()) -> DataFrame:
    """Per ``key``: year, prec, division, distance_m of the nearest station.

    Counts the stations first: a bounded set is scored through one literal
    array in every task; a larger one goes through the grid search.
    """
    small = StationSet.bounded(stations)
    if small is not None:
        return nearest_per_key(points, small, key, extra_min_by)
    return nearest_per_key_grid(points, stations, key, extra_min_by)
