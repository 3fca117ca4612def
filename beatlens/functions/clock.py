"""Occurrence-time text and the four parts of the day.

``time_occ`` is valid only as exactly four digits ``HHmm`` with HH 00-23 and
mm 00-59. Nothing is padded: ``930`` is invalid, as are ``2400`` and ``1260``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_SHAPE = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"

# Parts of the day as [start, end) in HHmm; Night wraps past midnight.
DAY_PARTS = (
    ("Morning", 500, 1200),
    ("Afternoon", 1200, 1700),
    ("Evening", 1700, 2100),
    ("Night", 2100, 500),
)
DAY_PART_NAMES = tuple(name for name, _, _ in DAY_PARTS)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_clock(c: str | Column) -> Column:
    """True when the text is a valid ``HHmm`` time (NULL input gives false)."""
    return F.coalesce(_col(c).rlike(CLOCK_SHAPE), F.lit(False))


def clock_text(c: str | Column) -> Column:
    """``HH:mm:00`` for a valid ``HHmm`` text, NULL otherwise."""
    c = _col(c)
    return F.when(
        valid_clock(c),
        F.concat(F.substring(c, 1, 2), F.lit(":"), F.substring(c, 3, 2), F.lit(":00")),
    )


def in_time_range(hhmm: Column, start: int, end: int) -> Column:
    """Half-open test ``start <= t < end``; wraps past midnight when start > end."""
    if start <= end:
        return (hhmm >= start) & (hhmm < end)
    return (hhmm >= start) | (hhmm < end)


def day_part(c: str | Column) -> Column:
    """Name of the part of the day of a valid ``HHmm`` text, NULL otherwise."""
    c = _col(c)
    hhmm = F.when(valid_clock(c), c.cast("int"))
    expr = None
    for name, start, end in DAY_PARTS:
        cond = in_time_range(hhmm, start, end)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
