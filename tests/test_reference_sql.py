"""Every report with reference SQL equals its DuckDB statement, row for row,
on the smallest scale and on the table set with NULLs, repeats and dirt."""

from __future__ import annotations

import importlib

import pytest

from beatlens.plans.reference_sql import all_reference_sql
from tests.compare import assert_same_rows, duck_rows

MODULES = (
    "beatlens.plans.months",
    "beatlens.plans.day_parts",
    "beatlens.plans.zips",
    "beatlens.plans.distances",
    "beatlens.plans.quality",
    "beatlens.plans.profiles",
    "beatlens.plans.jobs",
    "beatlens.plans.loading",
    "beatlens.plans.sketches",
    "beatlens.plans.totals",
    "beatlens.plans.trends",
    "beatlens.streaming.jobs",
)

# Reports whose rows come in a defined order.
ORDERED = {
    "assigned_distance_by_year",
    "assigned_distance_by_division",
    "nearest_distance_by_year",
    "nearest_distance_by_division",
    "descent_in_richest_zips",
    "descent_in_poorest_zips",
    "export_busiest_months_csv",
}


def report_function(name: str):
    for m in MODULES:
        fn = getattr(importlib.import_module(m), f"run_{name}", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_report_matches_reference(spark, data_root, name, tables):
    tables_dir = f"{data_root}/{tables}"
    df = report_function(name)(spark, tables_dir)
    rows = df.collect()
    names, expected = duck_rows(tables_dir, all_reference_sql()[name])
    assert_same_rows(df.columns, rows, names, expected, ordered=name in ORDERED)
