"""Raw CSV extracts as files: read with their published headers, write back.

The extracts carry headers such as ``DR_NO``, ``Date Rptd`` and ``AREA ``
(with a trailing space). Columns are read as text, the header names are
normalised to snake_case (``Date Rptd`` -> ``date_rptd``) and values are
typed with ``try_cast``, so a bad number becomes NULL instead of failing the
job, and leading zeros of text such as ``0030`` survive. Type inference is
avoided: it costs an extra pass over the files and turns ``0030`` into 30.
Quotes follow RFC 4180 (a doubled quote inside a quoted field).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.sources.csv_text import number_or_null
from beatlens.sources.tables import INCIDENT_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def snake_case(header: str) -> str:
    """``Date Rptd`` -> ``date_rptd``; ``AREA `` -> ``area``; ``Part 1-2`` -> ``part_1_2``."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def read_csv_text(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None, multi_line: bool = False
) -> DataFrame:
    """CSV files with a header, every column as text, names in snake_case;
    optionally only ``columns`` (snake_case names). With ``multi_line``, quoted
    fields may hold line breaks; each file is then read by one task."""
    options = CSV_OPTIONS | ({"multiLine": "true", "lineSep": "\n"} if multi_line else {})
    df = spark.read.options(**options).csv(list(paths) if not isinstance(paths, str) else paths)
    renamed = df.select(*[F.col(f"`{c}`").alias(snake_case(c)) for c in df.columns])
    return renamed.select(*columns) if columns else renamed


def read_incident_csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Incident extracts as the typed incident table (28 columns). Several
    extracts are appended by position, like the source files themselves."""
    text = read_csv_text(spark, paths, multi_line=multi_line)
    cols = list(text.columns)
    if len(cols) != len(INCIDENT_COLUMNS):
        raise ValueError(f"expected {len(INCIDENT_COLUMNS)} columns, found {len(cols)}")
    return text.select(
        *[
            (F.col(c) if typ == "string" else number_or_null(F.col(c), typ)).alias(name)
            for c, (name, typ) in zip(cols, INCIDENT_COLUMNS)
        ]
    )


def write_csv(
    df: DataFrame,
    out_dir: str,
    headers: Sequence[str] | None = None,
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write CSV with a header line (optionally renamed to ``headers``);
    ``mode="overwrite"`` replaces earlier output. ``single_file`` funnels all
    rows through one writer task, so it is only for small reports."""
    if headers is not None:
        df = df.select(*[F.col(c).alias(h) for c, h in zip(df.columns, headers)])
    if single_file:
        df = df.coalesce(1)
    df.write.mode(mode).options(**CSV_OPTIONS).csv(out_dir)
