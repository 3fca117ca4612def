"""Parse CSV records held one per row as text.

The raw extract arrives as ``(file_name, line_no, line)`` rows. A field may
be enclosed in double quotes, inside which commas are literal and a doubled
quote stands for one quote; no record spans lines. Every line equal to its
file's first line (the header) is dropped wherever it occurs, and so is every
empty line. A line with an unbalanced quote or a field count other than the
expected one is malformed and goes to a quarantine.

Everything is a native expression: one regular expression validates the
line, ``regexp_extract_all`` splits it, ``transform`` unquotes the fields and
``try_cast`` types them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.sources.tables import INCIDENT_COLUMNS, broadcast_if_bounded, set_aside

# One CSV field: quoted (doubled quotes inside) or bare, where quotes may stand
# in pairs. Possessive quantifiers keep the regex engine linear on long fields.
FIELD = r'"(?:[^"]++|"")*+"(?=,|\z)|(?:[^",]++(?:"[^",]*+")?+)*+'
LINE_SHAPE = rf"^(?:{FIELD})(?:,(?:{FIELD}))*+\z"
WHOLE = r"^ *[+-]?[0-9]+ *\z"
DECIMAL = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
FIELD_AFTER_COMMA = rf",({FIELD})"


class ParsedLines(NamedTuple):
    records: DataFrame
    quarantine: DataFrame


def csv_fields(line: Column) -> Column:
    """Array of the unquoted fields of a well-formed CSV line.

    An empty field is NULL, quoted or not; others keep their exact text.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1)
    text = F.transform(
        raw,
        lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
        .otherwise(f),
    )
    return F.transform(text, lambda f: F.when(f != "", f))


def number_or_null(value: Column, typ: str) -> Column:
    """Text as a number of type ``typ``; NULL unless it is written as one (``NaN`` and ``1.5f`` are not)."""
    return F.when(value.rlike(WHOLE if typ in ("int", "bigint") else DECIMAL), value.try_cast(typ))


def typed_record(fields: Column, columns=INCIDENT_COLUMNS) -> list[Column]:
    """Columns of a record from its field array; bad numbers become NULL."""
    out = []
    for i, (name, typ) in enumerate(columns):
        v = fields.getItem(i)
        out.append((v if typ == "string" else number_or_null(v, typ)).alias(name))
    return out


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header``: the line equals its file's first line.

    Line numbers start at 1 in every file, so the headers are the rows with
    ``line_no = 1``: a filtered scan that Parquet statistics mostly skip. The
    header table (one row per file) is counted and broadcast, so the lines
    themselves are never shuffled for it.
    """
    first = broadcast_if_bounded(
        lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("_header"))
    )
    return (
        lines.join(first, "file_name", "left")
        .withColumn("is_header", F.coalesce(F.col("line") == F.col("_header"), F.lit(False)))
        .drop("_header")
    )


def parse_lines(lines: DataFrame, columns=INCIDENT_COLUMNS) -> ParsedLines:
    """Split raw CSV lines into typed records and a quarantine of bad lines.

    ``records``: file_name, line_no and one column per entry of ``columns``.
    ``quarantine``: file_name, line_no, line and a reason for malformed lines.
    """
    return parse_marked_lines(mark_headers(lines.select("file_name", "line_no", "line")), columns)


def parse_marked_lines(marked: DataFrame, columns=INCIDENT_COLUMNS, keep: tuple[str, ...] = (), split_once: bool = False) -> ParsedLines:
    """As ``parse_lines`` for lines that already carry ``is_header``; the records also get the columns ``keep``.

    With ``split_once`` the lines are split now and their fields kept in the shared folder. That pays when records and
    quarantine are both read, as splitting costs far more than reading the fields.
    """
    n = len(columns)
    body = marked.where(~F.col("is_header") & (F.col("line") != ""))
    well_formed = F.col("line").rlike(LINE_SHAPE)
    checked = body.select(
        *dict.fromkeys(("file_name", "line_no", "line", *keep)),
        F.when(well_formed, csv_fields(F.col("line"))).alias("_fields"),
    )
    if split_once:
        checked = set_aside(checked, "split_lines")
    ok = F.col("_fields").isNotNull() & (F.size("_fields") == n)
    records = checked.where(ok).select("file_name", "line_no", *keep, *typed_record(F.col("_fields"), columns))
    quarantine = checked.where(~ok).select(
        "file_name",
        "line_no",
        "line",
        F.when(F.col("_fields").isNull(), F.lit("unbalanced quote"))
        .otherwise(F.concat(F.lit("expected %d fields, found " % n), F.size("_fields").cast("string")))
        .alias("reason"),
    )
    return ParsedLines(records, quarantine)
