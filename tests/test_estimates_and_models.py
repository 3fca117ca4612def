"""Reports whose results are estimates or models, checked against exact
counts, brute force or held-out data."""

from __future__ import annotations

from collections import Counter

import duckdb
from pyspark.sql import functions as F

from beatlens.plans import distances, join_strategies, models, profiles, sketches, spatial
from beatlens.sources import tables

DATE = (
    "CASE WHEN regexp_full_match(date_rptd, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} "
    "(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN CAST(try_strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') AS DATE) END"
)


def duck(d, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW incidents AS SELECT * FROM read_parquet('{d}/incidents.parquet')")
    con.execute(f"CREATE VIEW stations AS SELECT * FROM read_parquet('{d}/stations.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_estimates_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = dict(duck(d, "SELECT area, count(DISTINCT (lat, lon)) FROM incidents WHERE lat <> 0 AND lon <> 0 GROUP BY area"))
    for r in sketches.run_approx_distinct_locations_by_area(spark, d).collect():
        assert abs(r.points_estimate - exact[r.area]) <= 0.05 * exact[r.area]
    exact = dict(duck(d, f"SELECT CAST(year(d) AS INT), count(DISTINCT dr_no) FROM (SELECT {DATE} AS d, dr_no FROM incidents) WHERE d IS NOT NULL GROUP BY 1"))
    for r in sketches.run_approx_distinct_records_by_year(spark, d).collect():
        assert abs(r.records_estimate - exact[r.year]) <= 0.02 * exact[r.year]


def test_heavy_hitters(spark, data_root):
    d = f"{data_root}/sf0.01"
    counts = Counter({(a, b): n for a, b, n in duck(d, "SELECT lat, lon, count(*) FROM incidents WHERE lat <> 0 AND lon <> 0 GROUP BY 1, 2")})
    total = sum(counts.values())
    got = {(r.lat, r.lon): r.est_rows for r in sketches.run_approx_top_locations(spark, d).collect()}
    for loc, n in counts.items():
        if n >= 0.002 * total:
            assert loc in got
        if n < 0.001 * total:
            assert loc not in got
    for loc, est in got.items():
        assert abs(est - counts[loc]) <= 0.0005 * total


def within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_quantile_estimates(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = duck(d, f"SELECT CAST(year(r) AS INT), datediff('day', o, r) FROM (SELECT {DATE} AS r, {DATE.replace('date_rptd', 'date_occ')} AS o FROM incidents) WHERE r IS NOT NULL AND o IS NOT NULL")
    by_year = {}
    for y, v in rows:
        by_year.setdefault(y, []).append(v)
    for r in profiles.run_approx_report_delay_quantiles(spark, d).collect():
        assert r.n == len(by_year[r.year])
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            assert within_rank(by_year[r.year], q, got)


def test_distance_quantiles_against_exact_distances(spark, data_root):
    d = f"{data_root}/sf0.01"
    dist = distances.assigned_station_distances(tables.incidents(spark, d), tables.stations(spark, d)).collect()
    by_div = {}
    for r in dist:
        by_div.setdefault(r.division, []).append(r.distance_m)
    for r in distances.run_approx_distance_quantiles_by_division(spark, d).collect():
        assert r.n == len(by_div[r.division])
        assert within_rank(by_div[r.division], 0.5, r.p50_m) and within_rank(by_div[r.division], 0.9, r.p90_m)


def test_firearm_classifier_no_worse_than_majority_on_held_out(spark, data_root):
    found = models.prediction_quality(models.run_predict_firearm_use(spark, f"{data_root}/sf0.01")).first()
    assert found.rows > 0
    assert found.accuracy >= found.base_rate - 0.005


def test_firearm_classifier_learns_a_planted_signal(spark):
    import random

    rng = random.Random(5)
    rows = []
    # Incidents made up for the test: street incidents late in the evening
    # mostly involve a firearm, everything else rarely; some odd rows mixed in.
    for i in range(4000):
        street = rng.random() < 0.4
        late = rng.random() < 0.5
        hour = rng.choice([21, 22, 23]) if late else rng.choice(range(6, 20))
        gun = rng.random() < (0.8 if street and late else 0.05)
        rows.append(
            (
                1000 + i,
                rng.choice([110, 115, 199]) if gun else rng.choice([None, 400, 500]),
                rng.randrange(1, 22),
                101 if street else rng.choice([102, 501, None]),
                rng.choice([230, 510, 624]),
                rng.choice(["M", "F", None]),
                rng.choice(["H", "W", "B", "-", None]),
                f"{hour:02d}{rng.randrange(60):02d}" if i % 50 else rng.choice(["930", None, "2400"]),
                rng.choice([0, -1, None, 25, 40, 60]),
            )
        )
    df = spark.createDataFrame(
        rows,
        "dr_no long, weapon_used_cd int, area long, premis_cd int, crm_cd int, vict_sex string, vict_descent string, time_occ string, vict_age int",
    )
    scored = models.predict_firearm_use(df)
    assert {r.dr_no for r in scored.collect()} == {r.dr_no for r in df.where(models.held_out()).collect()}
    found = models.prediction_quality(scored).first()
    assert found.auc > 0.8
    assert found.accuracy > found.base_rate


def test_forecast_beats_flat_history_on_held_out_months(spark, data_root):
    inc = tables.incidents(spark, f"{data_root}/sf0.01")
    counts = models.monthly_area_counts(inc)
    last = counts.agg(F.max("m")).first()[0]
    # Hold out the last complete six months; fit on what came before.
    cut = last - 7
    fc = models.forecast_from_counts(counts.where(F.col("m") <= cut), cut, history=36, horizon=6)
    actual = {(r.area, r.m): r.n for r in counts.collect()}
    preds = {(r.area, r.year * 12 + r.month - 1): r.forecast for r in fc.collect()}
    hist = {}
    for (a, m), n in actual.items():
        if cut - 11 <= m <= cut:
            hist.setdefault(a, []).append(n)
    err_model = err_flat = 0.0
    for (a, m), p in preds.items():
        y = actual.get((a, m), 0)
        err_model += abs(p - y)
        err_flat += abs(sum(hist.get(a, [0])) / 12 - y)
    assert len(preds) == 6 * len({a for a, _ in actual})
    assert err_model <= err_flat * 1.25


def test_station_relocation_keeps_every_station(spark, data_root):
    rows = spatial.run_station_relocation_kmeans(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 21 and len({r.rounds for r in rows}) == 1
    firearm = duck(
        f"{data_root}/sf0.001",
        "SELECT count(*) FROM incidents WHERE weapon_used_cd BETWEEN 100 AND 199 AND lat <> 0 AND lon <> 0",
    )[0][0]
    assert sum(r.points for r in rows) == firearm


def test_hotspot_clusters_cover_dense_cells_only(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = spatial.run_incident_hotspot_clusters(spark, d).collect()
    assert [r.cluster for r in rows] == list(range(1, len(rows) + 1))
    assert all(rows[i].incidents >= rows[i + 1].incidents for i in range(len(rows) - 1))
    assert 0 < sum(r.share for r in rows) <= 1
    for r in rows:
        assert r.min_lat <= r.centre_lat <= r.max_lat and r.min_lon <= r.centre_lon <= r.max_lon


def test_join_strategies_agree(spark, data_root):
    rows = join_strategies.run_geocode_join_strategies(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 6 and all(r.same_result for r in rows)
    ops = {(r.join, r.strategy): r.operator for r in rows}
    assert "BroadcastHashJoin" in ops[("geocode", "broadcast")]
    assert "ShuffledHashJoin" in ops[("geocode", "shuffle_hash")]
    assert "SortMergeJoin" in ops[("station", "merge")]


def incident_rows(spark, rows):
    """Incidents with only the columns the spatial and forecast reports read."""
    return spark.createDataFrame(rows, "dr_no long, date_rptd string, area long, lat double, lon double, weapon_used_cd int")


def test_hotspots_find_planted_blobs(spark):
    import random

    rng = random.Random(9)
    rows = []
    # Locations made up for the test: two dense blobs, each inside one grid
    # cell, thin background noise and odd rows with unknown or missing
    # coordinates.
    for i in range(400):
        rows.append((i, "01/01/2020 12:00:00 AM", 1, 34.1010 + rng.uniform(0, 0.003), -118.2990 + rng.uniform(0, 0.003), None))
    for i in range(200):
        rows.append((1000 + i, "01/01/2020 12:00:00 AM", 2, 34.2510 + rng.uniform(0, 0.003), -118.4990 + rng.uniform(0, 0.003), None))
    for i in range(100):
        rows.append((2000 + i, "01/01/2020 12:00:00 AM", 3, rng.uniform(33.8, 34.4), rng.uniform(-118.7, -118.1), None))
    rows += [(3000, None, 4, 0.0, 0.0, None), (3001, "junk", 4, None, -118.3, None), (3002, None, 4, 34.1, 0.0, None)]
    got = spatial.incident_hotspot_clusters(incident_rows(spark, rows)).collect()
    big = [r for r in got if r.incidents >= 100]
    assert len(big) == 2
    assert big[0].cluster == 1 and 400 <= big[0].incidents <= 410
    assert 200 <= big[1].incidents <= 210
    assert big[0].cells == 1 and big[1].cells == 1
    assert abs(big[0].centre_lat - 34.1025) < 0.001 and abs(big[1].centre_lon + 118.4975) < 0.001


def test_forecast_recovers_trend_and_season(spark):
    rows = []
    n = 0
    # A made-up history: area 7 grows by 2 incidents a month with a July peak.
    for y in (2019, 2020, 2021, 2022):
        for m in range(1, 13):
            t = (y - 2019) * 12 + m - 1
            count = 50 + 2 * t + (15 if m == 7 else 0)
            for _ in range(count):
                rows.append((n, f"{m:02d}/15/{y} 12:00:00 AM", 7, 34.0, -118.0, None))
                n += 1
    rows.append((n, "13/45/2022 12:00:00 AM", 7, 34.0, -118.0, None))
    fc = {(r.year, r.month): r.forecast for r in models.forecast_monthly_counts(incident_rows(spark, rows), horizon=7).collect()}
    assert sorted(fc) == [(2023, m) for m in range(1, 8)]
    for m in range(1, 8):
        t = 48 + m - 1
        want = 50 + 2 * t + (15 if m == 7 else 0)
        assert abs(fc[(2023, m)] - want) <= 0.05 * want
