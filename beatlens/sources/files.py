"""Writers: Parquet staging and CSV exports.

Writers fail when their target already exists unless the caller passes
``mode="overwrite"`` to replace earlier output there, so a path handed in is
never cleared by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from beatlens.sources.csv_files import write_csv

ERROR_IF_EXISTS = "errorifexists"


def write_single_csv(df: DataFrame, out_dir: str, mode: str = ERROR_IF_EXISTS) -> None:
    """One CSV part file with a header line. Only for small reports: all rows
    pass through a single writer task."""
    write_csv(df, out_dir, single_file=True, mode=mode)


def write_csv_parts(df: DataFrame, out_dir: str, mode: str = ERROR_IF_EXISTS) -> None:
    """CSV part files written in parallel, each starting with the header line."""
    write_csv(df, out_dir, mode=mode)


def write_parquet(df: DataFrame, out_dir: str, partition_by: Sequence[str] = (), mode: str = ERROR_IF_EXISTS) -> None:
    """Stage a table as Parquet, optionally partitioned by columns."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(out_dir)
