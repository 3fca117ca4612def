"""Site choice, record linkage and bursts on small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatlens.operators import site_choice
from beatlens.operators.linkage import link_records, short_texts
from beatlens.operators.site_choice import choose_sites, distances_m
from beatlens.plans import loading, spatial
from beatlens.sources import tables
from beatlens.streaming.reports import crime_bursts
from tests.test_edge_cases import incidents


def test_no_exchange_of_a_site_is_better(spark, monkeypatch):
    monkeypatch.setattr("beatlens.operators.site_choice.GROUP_POINTS", 20)
    monkeypatch.setattr("beatlens.operators.site_choice.GROUP_CANDIDATES", 15)


    rng = np.random.default_rng(4)
    places = np.round(rng.normal([34, -118], 0.05, (70, 2)), 4)
    weights = rng.integers(1, 9, 70)
    points = spark.createDataFrame([(*map(float, p), int(w)) for p, w in zip(places, weights, strict=True)], "lat double, lon double, w bigint")
    candidates = spark.createDataFrame([tuple(map(float, p)) for p in places[::2]], "lat double, lon double").distinct()
    total = lambda sites: float(weights @ distances_m(*places.T, *np.array(sites).T).min(axis=1))
    chosen = choose_sites(points, candidates, 4)
    others = [tuple(map(float, p)) for p in places[::2]]
    assert len(set(chosen)) == 4 and set(chosen) <= set(others)
    assert all(total([*(s for s in chosen if s != out), new]) >= 0.999 * total(chosen) for out in chosen for new in others)
    assert choose_sites(points, candidates.limit(3), 4) == sorted(tuple(r) for r in candidates.limit(3).collect())
    assert len(choose_sites(points.limit(1), candidates, 4)) == 4


def test_search_of_sites_takes_few_passes_over_the_points(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(site_choice, "changes", lambda *a, f=site_choice.changes: passes.append(a) or f(*a))
    rng = np.random.default_rng(6)
    places = np.round(rng.normal([34, -118], 0.1, (400, 2)), 4).tolist()
    points = spark.createDataFrame([(*p, 1) for p in places], "lat double, lon double, w bigint")
    assert len(choose_sites(points, points.select("lat", "lon").distinct(), 12)) == 12
    assert len(passes) < 12


def test_station_sites_serve_all_firearm_incidents(spark, data_root):
    source = f"{data_root}/sf0.001"
    rows = spatial.run_choose_station_sites(spark, source).collect()
    demand = tables.incidents(spark, source).where("weapon_used_cd between 100 and 199 and lat != 0 and lon != 0").count()
    assert len(rows) == tables.stations(spark, source).count() and sum(r.incidents for r in rows) == demand
    none = spatial.choose_station_sites(incidents(spark), tables.stations(spark, source), tables.geocodes(spark, source)).collect()
    assert len(none) == 21 and {(r.incidents, r.mean_distance_m) for r in none} == {(0, None)}


def test_damaged_records_find_their_own(spark):
    # Made-up people with repeated values, of whom every third is unknown.
    rng = random.Random(8)
    people = [(i, f"d{rng.randrange(40)}", *(f"v{rng.randrange(12)}" for _ in range(7))) for i in range(3000)]
    fields = ["day", *"abcdefg"]
    known = spark.createDataFrame([p for p in people if p[0] % 3], ["no", *fields])
    asked = [list(p) for p in people[:600]]
    for p in asked:
        p[2 + p[0] % 7] = None
        p[2 + (p[0] + 3) % 7] = "changed"
    records = spark.createDataFrame(asked, "id bigint, " + ", ".join(f"{f} string" for f in fields))
    got = {r.id: r.no for r in link_records(records, known, ["id"], "no", fields, [["day"]]).collect()}
    linked = {i: no for i, no in got.items() if no is not None}
    assert len(got) == 600 and sum(i == no for i, no in linked.items()) >= 0.95 * len(linked)
    assert sum(got[i] == i for i in got if i % 3) >= 0.9 * 400
    assert {(r.no, r.match_probability) for r in link_records(records, known.limit(0), ["id"], "no", fields, [["day"]]).collect()} == {(None, 0.0)}


def test_long_texts_are_compared_in_short(spark):
    texts = ["x" * 500, "x" * 499, "", None, "x" * 500]
    short = short_texts(spark.createDataFrame(list(enumerate(texts)), "n int, t string").coalesce(1), ["n", "t"])
    assert short.dtypes == [("n", "int"), ("t", "bigint")]
    got = [r.t for r in short.orderBy("n").collect()]
    assert got[0] == got[4] and got[3] is None and len(set(got)) == 4


def test_unnumbered_incidents(spark):
    row = {"date_rptd": "01/05/2020 12:00:00 AM", "date_occ": "01/04/2020 12:00:00 AM", "time_occ": "0930", "rpt_dist_no": 101, "crm_cd": 510, "lat": 34.0, "lon": -118.0}
    known = incidents(spark, *[row | {"dr_no": i, "rpt_dist_no": 100 + i, "time_occ": f"{i:02d}15", "crm_cd": 300 + i, "location": f"{i} MAIN ST"} for i in range(20)])
    asked = known.drop("dr_no").withColumns({"file_name": F.lit("f"), "line_no": (F.col("crm_cd") - 300).cast("bigint"), "location": F.lit(None).cast("string")})
    got = {r.line_no: r.dr_no for r in loading.link_unnumbered_records(asked, known).collect()}
    assert got == {i: i for i in range(20)}


def test_bursts_need_days_to_compare_with(spark):
    days = [(1, i, 0, 1) for i in range(40)] + [(1, 27, 6, 9), (1, 28, 6, 9), (1, 35, 0, 5), (2, 39, 0, 2), (2, 39, 6, 3)]
    counts = spark.createDataFrame([d for d in days if d != (1, 35, 0, 1)], "area bigint, i int, from_hour int, n bigint")
    counts = counts.select("area", F.date_add(F.lit("2020-01-01").cast("date"), F.col("i")).alias("day"), "from_hour", "n")
    got = {(r.area, r.day.isoformat(), r.from_hour, r.n): r.usual for r in crime_bursts(counts).collect()}
    assert got == {(1, "2020-01-29", 6, 9): pytest.approx(9 / 28), (1, "2020-02-05", 0, 5): 1.0, (2, "2020-02-09", 6, 3): 0.0}
