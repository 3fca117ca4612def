"""Reference SQL of the reports, one DuckDB statement per report.

Each ``<report>.sql`` file states the report's result over the input tables
registered as views under their own names (``incidents``, ``stations``,
``geocodes``, ``zip_income``, ``incident_lines``, ``app_runs``,
``job_runs``). The tests run them with DuckDB and compare with Spark.
Reports whose result is an estimate or a model have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference statement of one report, or None."""
    f = resources.files(__name__) / f"{name}.sql"
    return f.read_text() if f.is_file() else None


def all_reference_sql() -> dict[str, str]:
    """Report name -> reference statement, for every report that has one."""
    return {
        f.name[: -len(".sql")]: f.read_text()
        for f in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }
