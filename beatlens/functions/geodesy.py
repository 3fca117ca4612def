"""Ellipsoidal (WGS-84) distance as staged native Spark expressions.

The distance between two points on the WGS-84 ellipsoid is computed with
Vincenty's inverse method (Survey Review 23(176), 1975): a fixed number of
updates of the auxiliary longitude, then the series for the geodesic length.

Every intermediate quantity is a named column computed in its own projection
level and referred to by name afterwards, so the plan stays linear in the
number of updates instead of nesting the formula into one exponentially large
expression. The levels are written as one SQL statement over the input
DataFrame, so the whole chain is analysed once. The result is rounded half up
to whole metres and held as a bigint, so sums and means do not depend on
partitioning.

The function ends with a one-element ``explode``. Without that barrier the
optimizer pushes filters on the distance through the projections and inlines
all of them into the filter condition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# Mean Earth radius (m), used only by the spherical pre-filter.
MEAN_RADIUS_M = 6371008.8

# Largest ratio between the ellipsoid's radii of curvature (polar meridian
# versus equatorial meridian), with a margin. A spherical distance can
# understate or overstate the ellipsoidal one by at most this factor.
SPHERE_TO_ELLIPSOID_SLACK = 1.011

DEFAULT_UPDATES = 5
CONVERGENCE_RAD = 1e-9

_P = "_geo_"

# Nested projection levels per SQL statement; the analyzer resolves one
# level per iteration and stops at a fixed iteration budget.
_LEVELS_PER_STATEMENT = 40
_DEG = math.pi / 180.0


def _rad(c: Column) -> Column:
    return c * F.lit(_DEG)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on the mean sphere (cheap, approximate)."""
    dlat = _rad(lat2 - lat1)
    dlon = _rad(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(_rad(lat1)) * F.cos(_rad(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * MEAN_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _v(name: str) -> str:
    return f"`{_P}{name}`"


def _sigma_levels(k: int) -> list[dict[str, str]]:
    """Levels computing sigma, alpha and 2*sigma_m terms from lambda_k."""
    lam, ca2 = _v(f"lam{k}"), f"(1D - {_v(f'sa{k}')} * {_v(f'sa{k}')})"
    return [
        {
            f"ss{k}": f"sqrt(power({_v('cu2')} * sin({lam}), 2) + "
            f"power({_v('cu1')} * {_v('su2')} - {_v('su1')} * {_v('cu2')} * cos({lam}), 2))",
            f"cs{k}": f"{_v('su1')} * {_v('su2')} + {_v('cu1')} * {_v('cu2')} * cos({lam})",
        },
        {
            f"sg{k}": f"atan2({_v(f'ss{k}')}, {_v(f'cs{k}')})",
            f"sa{k}": f"CASE WHEN {_v(f'ss{k}')} != 0 THEN {_v('cu1')} * {_v('cu2')} * sin({lam}) / {_v(f'ss{k}')} ELSE 0D END",
        },
        {
            f"ca2{k}": ca2,
            f"c2m{k}": f"CASE WHEN {ca2} != 0 THEN {_v(f'cs{k}')} - 2D * {_v('su1')} * {_v('su2')} / {ca2} ELSE 0D END",
            f"cc{k}": f"{WGS84_F!r}D / 16D * {ca2} * (4D + {WGS84_F!r}D * (4D - 3D * {ca2}))",
        },
    ]


def _lambda_level(k: int) -> dict[str, str]:
    cc, c2m = _v(f"cc{k}"), _v(f"c2m{k}")
    return {
        f"lam{k + 1}": f"{_v('L')} + (1D - {cc}) * {WGS84_F!r}D * {_v(f'sa{k}')} * ({_v(f'sg{k}')} + "
        f"{cc} * {_v(f'ss{k}')} * ({c2m} + {cc} * {_v(f'cs{k}')} * (-1D + 2D * power({c2m}, 2))))"
    }


def geodesic_levels(lat1: str, lon1: str, lat2: str, lon2: str, updates: int) -> list[dict[str, str] | tuple[str, ...]]:
    """Projection levels of Vincenty's inverse method, in SQL expression text.

    A dict adds named columns; a tuple narrows to the input columns plus the
    named intermediates.
    """

    def q(column: str) -> str:
        return f"`{column}`"

    levels: list[dict[str, str] | tuple[str, ...]] = [
        {
            "L": f"({q(lon2)} - {q(lon1)}) * {_DEG!r}D",
            "U1": f"atan({1 - WGS84_F!r}D * tan({q(lat1)} * {_DEG!r}D))",
            "U2": f"atan({1 - WGS84_F!r}D * tan({q(lat2)} * {_DEG!r}D))",
        },
        {
            "su1": f"sin({_v('U1')})",
            "cu1": f"cos({_v('U1')})",
            "su2": f"sin({_v('U2')})",
            "cu2": f"cos({_v('U2')})",
            "lam0": _v("L"),
        },
    ]
    for k in range(updates):
        levels += _sigma_levels(k)
        levels.append(_lambda_level(k))
    n = updates
    levels += _sigma_levels(n)
    e2 = (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
    u2 = f"({_v(f'ca2{n}')} * {e2!r}D)"
    levels.append(
        {
            "A": f"1D + {u2} / 16384D * (4096D + {u2} * (-768D + {u2} * (320D - 175D * {u2})))",
            "B": f"{u2} / 1024D * (256D + {u2} * (-128D + {u2} * (74D - 47D * {u2})))",
        }
    )
    bb, ss, cs, c2m = _v("B"), _v(f"ss{n}"), _v(f"cs{n}"), _v(f"c2m{n}")
    dsig = (
        f"{bb} * {ss} * ({c2m} + {bb} / 4D * ({cs} * (-1D + 2D * power({c2m}, 2)) - "
        f"{bb} / 6D * {c2m} * (-3D + 4D * power({ss}, 2)) * (-3D + 4D * power({c2m}, 2))))"
    )
    levels.append({"s": f"{WGS84_B!r}D * {_v('A')} * ({_v(f'sg{n}')} - {dsig})"})
    settled = f"abs({_v(f'lam{n}')} - {_v(f'lam{n - 1}')}) <= {CONVERGENCE_RAD!r}D" if n > 0 else "true"
    levels.append({"metres": f"CASE WHEN {settled} THEN CAST(floor({_v('s')} + 0.5D) AS BIGINT) END"})
    levels.append(("metres",))
    return levels


def with_geodesic_distance(
    df: DataFrame,
    lat1: str,
    lon1: str,
    lat2: str,
    lon2: str,
    out: str = "distance_m",
    updates: int = DEFAULT_UPDATES,
) -> DataFrame:
    """Add ``out``: WGS-84 distance in whole metres (rounded half up) between
    ``(lat1, lon1)`` and ``(lat2, lon2)``, all in degrees.

    Identical points give 0. A pair for which the iteration has not settled
    after ``updates`` steps (possible only for nearly antipodal points) or with
    a NULL coordinate gives NULL.
    """
    spark = df.sparkSession
    base = [f"`{c}`" for c in df.columns]
    levels = geodesic_levels(lat1, lon1, lat2, lon2, updates)
    staged = df
    for start in range(0, len(levels), _LEVELS_PER_STATEMENT):
        sql = "SELECT * FROM {src}"
        for i, level in enumerate(levels[start : start + _LEVELS_PER_STATEMENT]):
            if isinstance(level, tuple):
                cols = ", ".join(base + [_v(k) for k in level])
            else:
                cols = "*, " + ", ".join(f"{e} AS {_v(n)}" for n, e in level.items())
            sql = f"SELECT {cols} FROM ({sql}) AS lvl{i}"
        staged = spark.sql(sql, src=staged)
    return staged.select(*[F.col(c) for c in df.columns], F.explode(F.array(F.col(_P + "metres"))).alias(out))
