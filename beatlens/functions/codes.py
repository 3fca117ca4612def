"""Code tables and cleaning rules of the incident data."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Victim descent codes and their published labels, in code order.
DESCENT_LABELS = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}

# Weapon codes 100-199 are firearms.
FIREARM_CODES = (100, 199)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def descent_label(c: str | Column) -> Column:
    """Label of a descent code; unknown codes pass through, NULL stays NULL."""
    c = _col(c)
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(DESCENT_LABELS.items())])
    return F.coalesce(F.try_element_at(mapping, c), c)


def money_to_int(c: str | Column) -> Column:
    """Every non-digit removed, as an int; NULL when no digit is left.

    ``$41,250.37`` becomes 4125037, as the source data's rule demands.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("int"))


def zip_code(c: str | Column) -> Column:
    """A geocode's ZIP as a bigint: surrounding white space removed, digits only.

    ZIP+4 text, empty text and NULL give NULL.
    """
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("bigint"))


def is_firearm(c: str | Column) -> Column:
    """Weapon code within the firearm range, both ends inclusive; NULL is not."""
    lo, hi = FIREARM_CODES
    return F.coalesce(_col(c).between(lo, hi), F.lit(False))


def is_located(lat: str | Column, lon: str | Column) -> Column:
    """Both coordinates known: non-NULL and non-zero (zero marks unknown)."""
    lat, lon = _col(lat), _col(lon)
    return F.coalesce((lat != 0) & (lon != 0), F.lit(False))
