"""Changes of level and overlapping intervals against plain searches."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from beatlens.operators.breaks import level_breaks
from beatlens.operators.intervals import covered_length, overlap_levels
from beatlens.plans import trends
from tests.test_edge_cases import incidents


def cheapest_split(values: list[int], penalty: float) -> list[int]:
    """All splits, cheapest first; equal costs go to fewer, then to earlier breaks."""
    cost = lambda run: float(((np.array(run) - np.mean(run)) ** 2).sum())
    whole = cost(values)
    splits = [c for k in range(len(values)) for c in combinations(range(1, len(values)), k)]
    total = {s: sum(cost(values[a:b]) for a, b in zip((0, *s), (*s, len(values)), strict=True)) + penalty * whole * len(s) for s in splits}
    least = min(total.values())
    return list(min((s for s in splits if total[s] < least + 1e-9 * whole or total[s] == least), key=lambda s: (len(s), s)))


def test_breaks_equal_a_search_of_all_splits():
    rng = random.Random(5)
    series = [[3], [2, 2, 2], [0, 0, 5, 5], [1, 0, 1, 0, 1], [0, 9, 0, 9, 0, 9, 0, 9]]
    series += [[rng.randint(0, 3) + 4 * (i // rng.randint(2, 6) % 2) for i in range(rng.randint(2, 11))] for _ in range(150)]
    for values in series:
        for penalty in (0.02, 0.1):
            assert level_breaks(np.array(values, np.int64), penalty) == cheapest_split(values, penalty), values


def test_a_series_without_values_has_no_breaks():
    assert level_breaks(np.zeros(0, np.int64), 0.1) == []


def test_long_series_with_two_changes():
    values = np.concatenate([np.full(3000, 10), np.full(2000, 30), np.full(3000, 12)]) + np.arange(8000) % 3
    assert level_breaks(values, 0.1) == [3000, 5000]


def test_area_count_breaks(spark):
    at = lambda area, month, n: [{"area": area, "date_rptd": f"{month % 12 + 1:02d}/05/{2019 + month // 12} 12:00:00 AM"}] * n
    rows = [r for m in range(24) for r in at(1, m, 2 if m < 15 else 8) + at(2, m, 3)] + at(3, 20, 5) + [{"area": 1, "date_rptd": "1/5/2020"}, {"area": 1}]
    got = {tuple(r) for r in trends.area_count_breaks(incidents(spark, *rows)).collect()}
    assert {r for r in got if r[0] < 3} == {(1, 2020, 4, 2.0, 8.0)}
    assert {r for r in got if r[0] == 3} == {(3, 2020, 9, 0.0, 5.0), (3, 2020, 10, 5.0, 0.0)}
    twice = {tuple(r) for r in trends.area_count_breaks(incidents(spark, *rows, *rows)).collect()}
    assert twice == {(a, y, m, 2 * b, 2 * c) for a, y, m, b, c in got}
    assert trends.area_count_breaks(incidents(spark)).collect() == []


def test_overlaps_equal_counting_every_moment(spark):
    rng = random.Random(3)
    spans = [("hot", a, a + rng.randint(-2, 30)) for a in (rng.randrange(200) for _ in range(120))] + [("b", 5, 9), ("b", 9, 12), ("c", 4, 4)]
    expected = {}
    for key in ("hot", "b", "c"):
        own = [(a, b) for k, a, b in spans if k == key and b > a]
        for t in range(min((a for a, _ in own), default=0), max((b for _, b in own), default=0)):
            level = sum(a <= t < b for a, b in own)
            first, total = expected.get((key, level), (t, 0))
            expected[key, level] = (first, total + 1)
    table = spark.createDataFrame(spans, "k string, a bigint, b bigint")
    assert {(r.k, r.level): (r.first, r.total) for r in overlap_levels(table, "k", "a", "b", bucket=16).collect()} == {k: v for k, v in expected.items()}
    covered = {r.k: r.covered for r in covered_length(table, "k", "a", "b", bucket=16).collect()}
    assert covered == {k: sum(total for (key, level), (_, total) in expected.items() if key == k and level) for k in ("hot", "b")}


def test_an_interval_of_thousands_of_years_is_two_moments(spark):
    table = spark.createDataFrame([("a", 0, 253_402_300_799_000), ("a", 5, 10)], "k string, a bigint, b bigint")
    assert covered_length(table, "k", "a", "b").first().covered == 253_402_300_799_000


def test_late_reports_are_expected(spark):
    at = lambda occ, rep, n: [{"date_occ": f"{occ:02d}/01/2020 12:00:00 AM", "date_rptd": f"{rep:02d}/09/2020 12:00:00 AM"}] * n
    rows = incidents(spark, *at(1, 1, 10), *at(1, 2, 10), *at(2, 2, 20), *at(2, 3, 10), *at(3, 3, 30), *at(5, 4, 9))
    got = {r.month: (r.reported, r.expected) for r in trends.late_report_estimate(rows).collect()}
    # Past months grew from 30 to 50 after the month of the incident.
    assert got == {1: (20, 20.0), 2: (30, 30.0), 3: (30, pytest.approx(50.0))}
