"""Strict parsing of the incident date text and of job timestamps.

Incident dates are written ``MM/dd/yyyy hh:mm:ss a`` (for example
``03/14/2015 12:00:00 AM``). The shape is checked with a regular expression
(Spark's own date parser is lenient about case and accepts longer years),
and the calendar (day of month, leap years) with integer arithmetic on the
digits, so year and month come straight from the text without building a
date per row. Anything else, including NULL, yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit month and day, four-digit year, 12-hour clock 01-12, upper-case AM/PM.
REPORT_DATE_SHAPE = (
    r"^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} "
    r"(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"
)

# Job record timestamps such as 2024-01-07T16:10:27.965GMT (always UTC).
JOB_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}GMT\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(c: Column) -> tuple[Column, Column, Column]:
    return (
        F.substring(c, 7, 4).try_cast("int"),
        F.substring(c, 1, 2).try_cast("int"),
        F.substring(c, 4, 2).try_cast("int"),
    )


def valid_report_date(c: str | Column) -> Column:
    """True when the text is a ``MM/dd/yyyy hh:mm:ss a`` date of a real
    calendar day (year 0001 or later); false otherwise, NULL included."""
    c = _col(c)
    y, m, d = _parts(c)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (
        F.when(m.isin(4, 6, 9, 11), F.lit(30))
        .when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .otherwise(F.lit(31))
    )
    return F.coalesce(c.rlike(REPORT_DATE_SHAPE) & (y >= 1) & (d <= days), F.lit(False))


def parse_report_date(c: str | Column) -> Column:
    """Date of a ``MM/dd/yyyy hh:mm:ss a`` text; NULL for any other text."""
    c = _col(c)
    y, m, d = _parts(c)
    return F.when(valid_report_date(c), F.make_date(y, m, d))


def report_year(c: str | Column) -> Column:
    """Calendar year of a strictly parsed report date, NULL when it fails."""
    c = _col(c)
    return F.when(valid_report_date(c), _parts(c)[0])


def report_month(c: str | Column) -> Column:
    """Calendar month of a strictly parsed report date, NULL when it fails."""
    c = _col(c)
    return F.when(valid_report_date(c), _parts(c)[1])


def job_time_millis(c: str | Column) -> Column:
    """Epoch milliseconds of a ``yyyy-MM-ddTHH:mm:ss.SSSGMT`` text, else NULL.

    The zone is written into the parsed text, so the session time zone does
    not matter.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(
        F.concat(F.substring(c, 1, 23), F.lit("Z")),
        F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"),
    )
    return F.when(c.rlike(JOB_TIME_SHAPE), F.unix_millis(parsed))
