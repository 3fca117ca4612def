"""Report formatting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(num: Column, den: Column) -> Column:
    """Floor division of positive integers, exact while the quotient fits a double mantissa."""
    return ((num - F.pmod(num, den)) / den).cast("bigint")


def mean_metres_half_up(total_m: Column, n: Column) -> Column:
    """Mean of whole metres rounded half up: ``(2*total + n) div (2*n)``."""
    return int_div(F.lit(2) * total_m + n, F.lit(2) * n)


def metres_as_km_text(metres: Column) -> Column:
    """Whole metres as kilometre text with three decimals and comma
    thousands separators, e.g. 1234567 -> '1,234.567'. Built from integer
    parts, so no binary fraction is rounded.
    """
    frac = F.pmod(metres, F.lit(1000))
    km = int_div(metres, F.lit(1000))
    return F.concat(F.format_number(km, 0), F.lit("."), F.lpad(frac.cast("string"), 3, "0"))
