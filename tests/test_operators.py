"""Table operators checked against brute force on small built inputs."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from beatlens.operators.intervals import covered_length
from beatlens.operators.kmeans import weighted_kmeans
from beatlens.operators.grid_clusters import connected_cells
from beatlens.operators.nearest import StationSet, nearest_per_key
from beatlens.operators.ranking import top_n_per_group
from beatlens.operators.setops import symmetric_except_all, union_by_position


def test_except_all_both_ways(spark):
    a = spark.createDataFrame([("a",), ("a",)], "v string")
    b = spark.createDataFrame([("a",)], "v string")
    c = spark.createDataFrame([("a",), ("b",)], "v string")
    assert sorted(tuple(r) for r in symmetric_except_all(a, b, "l", "r").collect()) == [("l", "a")]
    assert sorted(tuple(r) for r in symmetric_except_all(b, c, "l", "r").collect()) == [("r", "b")]
    n = spark.createDataFrame([(None,), (None,)], "v string")
    assert symmetric_except_all(n, n, "l", "r").count() == 0


def test_union_by_position_keeps_first_names(spark):
    first = spark.createDataFrame([(1, "x")], "`AREA ` int, name string")
    second = spark.createDataFrame([(1, "x")], "AREA int, name string")
    both = union_by_position(first, second)
    assert both.columns == ["AREA ", "name"] and both.count() == 2


def test_top_n_ties_go_to_lower_key(spark):
    df = spark.createDataFrame([(2020, m, 10) for m in (4, 2, 9, 1)], "year int, month int, n long")
    got = top_n_per_group(df, "year", [F.col("n").desc(), F.col("month").asc()], 3).orderBy("rank").collect()
    assert [(r.month, r.rank) for r in got] == [(1, 1), (2, 2), (4, 3)]


def test_covered_length_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for key in ("a", "b", "c"):
        for _ in range(40):
            s = rng.randrange(0, 20_000_000)
            rows.append((key, s, s + rng.randrange(-5, 9_000_000)))
    df = spark.createDataFrame(rows, "k string, s long, e long")
    got = {r.k: r.covered for r in covered_length(df, "k", "s", "e", bucket=3_600_000).collect()}
    for key in ("a", "b", "c"):
        ivs = sorted((s, e) for k, s, e in rows if k == key and e > s)
        total, cur_s, cur_e = 0, None, None
        for s, e in ivs:
            if cur_e is None or s > cur_e:
                total += 0 if cur_e is None else cur_e - cur_s
                cur_s, cur_e = s, e
            else:
                cur_e = max(cur_e, e)
        total += cur_e - cur_s
        assert got[key] == total


def test_nearest_station_ties_and_repeated_records(spark):
    stations = spark.createDataFrame(
        [(2, "EAST", 34.0, -118.0 + 0.01), (1, "WEST", 34.0, -118.0 - 0.01), (3, "FAR", 35.0, -118.0)],
        "prec long, division string, y double, x double",
    )
    points = spark.createDataFrame(
        [
            (10, 34.0, -118.0, 2020),  # exactly between stations 1 and 2
            (11, 34.0, -118.005, 2021),  # record 11 at two places: the nearer one wins
            (11, 34.9, -118.0, 2019),
        ],
        "dr_no long, lat double, lon double, year int",
    )
    got = {r.dr_no: (r.prec, r.year) for r in nearest_per_key(points, StationSet(stations), "dr_no").collect()}
    assert got == {10: (1, 2020), 11: (1, 2021)}


def test_kmeans_matches_brute_force(spark):
    rng = random.Random(3)
    pts = [(rng.uniform(0, 10), rng.uniform(0, 10), rng.randrange(1, 4)) for _ in range(300)]
    start = [(1.0, 1.0), (5.0, 5.0), (9.0, 1.0), (2.0, 8.0)]
    centres, counts, rounds = weighted_kmeans(spark.createDataFrame(pts, "a double, b double, w long"), "a", "b", "w", start)

    def assign(cs):
        return [min(range(len(cs)), key=lambda i: ((a - cs[i][0]) ** 2 + (b - cs[i][1]) ** 2, i)) for a, b, _ in pts]

    cs, prev, r = [tuple(c) for c in start], None, 0
    for r in range(1, 51):
        lab = assign(cs)
        new = list(cs)
        for i in range(len(cs)):
            mine = [(a, b, w) for (a, b, w), c in zip(pts, lab) if c == i]
            if mine:
                sw = sum(w for _, _, w in mine)
                new[i] = (sum(a * w for a, _, w in mine) / sw, sum(b * w for _, b, w in mine) / sw)
        done = prev is not None and lab == prev
        prev, cs = lab, new
        if done:
            break
    assert rounds == r
    for (x, y), (u, v) in zip(centres, cs):
        assert abs(x - u) < 1e-9 and abs(y - v) < 1e-9
    assert counts == [sum(w for (_, _, w), c in zip(pts, prev) if c == i) for i in range(len(start))]


def test_connected_cells_match_union_find(spark):
    rng = random.Random(11)
    cells = {(rng.randrange(0, 15), rng.randrange(0, 15)) for _ in range(90)}
    got = connected_cells(spark.createDataFrame(sorted(cells), "cx long, cy long")).collect()
    label = {(r.cx, r.cy): r.label for r in got}
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for (x, y), (dx, dy) in itertools.product(cells, [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]):
        if (x + dx, y + dy) in cells:
            parent[find((x, y))] = find((x + dx, y + dy))
    for a, b in itertools.combinations(cells, 2):
        assert (label[a] == label[b]) == (find(a) == find(b))


def test_grid_search_equals_array_search(spark, data_root, monkeypatch):
    from beatlens.operators import nearest
    from beatlens.plans import distances
    from beatlens.sources import tables

    d = f"{data_root}/odd"
    inc, st = tables.incidents(spark, d), tables.stations(spark, d)
    by_array = sorted(tuple(r) for r in distances.nearest_station_per_record(inc, st).collect())
    monkeypatch.setattr(nearest, "MAX_STATIONS", 0)
    by_grid = sorted(tuple(r) for r in distances.nearest_station_per_record(inc, st).collect())
    assert by_grid == by_array
    mismatch = sorted(tuple(r) for r in distances.assigned_vs_nearest_mismatch(inc, st).collect())
    monkeypatch.setattr(nearest, "MAX_STATIONS", 10_000)
    assert mismatch == sorted(tuple(r) for r in distances.assigned_vs_nearest_mismatch(inc, st).collect())


def test_grid_search_far_points_and_many_stations(spark):
    from beatlens.operators.nearest import nearest_per_key_grid

    # Stations and points made up for the test: a dense patch of stations,
    # one isolated station, points near and very far from all of them.
    stations = [(i, f"S{i}", 34.0 + (i % 10) * 0.01, -118.0 + (i // 10) * 0.01) for i in range(100)]
    stations.append((500, "FAR", -33.9, 151.2))
    points = [(1, 34.005, -117.995, 2020), (2, -33.0, 150.0, 2021), (3, 0.0, 30.0, 2022), (4, 34.0, -118.0, 2023)]
    st = spark.createDataFrame(stations, "prec long, division string, y double, x double")
    pts = spark.createDataFrame(points, "dr_no long, lat double, lon double, year int")
    got = {r.dr_no: (r.prec, r.distance_m) for r in nearest_per_key_grid(pts, st, "dr_no").collect()}
    from beatlens.operators.nearest import StationSet, nearest_per_key

    want = {r.dr_no: (r.prec, r.distance_m) for r in nearest_per_key(pts, StationSet(st), "dr_no").collect()}
    assert got == want
    assert got[2][0] == 500 and got[4] == (0, 0)


def test_distributed_kmeans_equals_array_kmeans(spark, data_root, monkeypatch):
    from beatlens.plans import spatial
    from beatlens.sources import tables

    d = f"{data_root}/sf0.001"
    inc, st = tables.incidents(spark, d), tables.stations(spark, d)
    small = {r.prec: r for r in spatial.station_relocation_kmeans(inc, st).collect()}
    monkeypatch.setattr(spatial, "MAX_CENTRES", 0)
    big = {r.prec: r for r in spatial.station_relocation_kmeans(inc, st).collect()}
    assert small.keys() == big.keys()
    for prec, r in small.items():
        o = big[prec]
        assert (r.division, r.points, r.rounds) == (o.division, o.points, o.rounds)
        assert abs(r.lat - o.lat) < 1e-9 and abs(r.lon - o.lon) < 1e-9
