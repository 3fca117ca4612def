"""Reports by place and rules between method codes against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import chain, combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from beatlens.operators.ranking import numbered
from beatlens.plans import mocodes, places, spatial
from beatlens.sources import tables
from tests.test_edge_cases import incidents


@pytest.fixture(scope="module")
def located(data_root):
    sql = f"SELECT dr_no, lat, lon FROM read_parquet('{data_root}/sf0.01/incidents.parquet') WHERE lat <> 0 AND lon <> 0"
    return duckdb.sql(sql).fetchall()


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(1000).select((F.col("id") % 97).alias("v"))
    got = [(r.number, r.v) for r in numbered(rows, F.col("v").asc()).collect()]
    assert sorted(n for n, _ in got) == list(range(1, 1001))
    assert [v for _, v in sorted(got)] == sorted(i % 97 for i in range(1000))


def test_significant_cells_equal_plain_python(spark, data_root, located):
    cells = defaultdict(set)
    for dr_no, lat, lon in located:
        cells[math.floor(round(lat * 1e6) / 10_000), math.floor(round(lon * 1e6) / 10_000)].add(dr_no)
    count = {c: len(v) for c, v in cells.items()}
    n, mean = len(count), sum(count.values()) / len(count)
    spread = math.sqrt(sum((v - mean) ** 2 for v in count.values()) / n)
    z = {}
    for a, b in count:
        own = [count[a + i, b + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (a + i, b + j) in count]
        z[a, b] = (sum(own) - len(own) * mean) / (spread * math.sqrt((n * len(own) - len(own) ** 2) / (n - 1)))
    p = sorted(math.erfc(v / math.sqrt(2)) / 2 for v in z.values())
    last = max((i + 1 for i, v in enumerate(p) if v <= 0.05 * (i + 1) / n), default=0)
    rows = spatial.run_hotspot_significance(spark, f"{data_root}/sf0.01").collect()
    assert {(r.lat_cell, r.lon_cell): r.records for r in rows} == count
    assert all(r.z == pytest.approx(z[r.lat_cell, r.lon_cell], rel=1e-9) for r in rows)
    assert sum(r.significant for r in rows) == last > 0


def test_cells_that_allow_no_comparison(spark):
    one = incidents(spark, {"dr_no": 1, "lat": 34.0, "lon": -118.0}, {"dr_no": 1, "lat": 34.0, "lon": -118.0})
    assert [tuple(r) for r in spatial.hotspot_significance(one).collect()] == [(3400, -11800, 1, None, False)]
    assert spatial.hotspot_significance(incidents(spark)).collect() == []


def test_layout_skips_files(spark, data_root, located, scratch_dir):
    source = tables.incidents(spark, f"{data_root}/sf0.01")
    files = places.incidents_by_place(source, f"{scratch_dir}/layout").collect()
    total = source.count()
    assert sum(f.n for f in files) == total and max(f.n for f in files) <= -(-total // 50)
    assert spark.read.parquet(f"{scratch_dir}/layout").exceptAll(source).isEmpty()
    extra = []
    for _, lat, lon in located[::200]:
        meets = lambda f: f.lat_min <= lat + 0.01 and f.lat_max >= lat - 0.01 and f.lon_min <= lon + 0.01 and f.lon_max >= lon - 0.01
        inside = sum(abs(a - lat) <= 0.01 and abs(b - lon) <= 0.01 for _, a, b in located)
        extra.append((sum(f.n for f in files if meets(f)) - inside) / total)
    assert sum(extra) / len(extra) < 0.1


def test_places_of_any_years(spark, data_root):
    exact = duckdb.sql(f"""
        WITH kept AS (SELECT lat, lon, year(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p')) AS y FROM read_parquet('{data_root}/sf0.01/incidents.parquet')
                      WHERE lat <> 0 AND lon <> 0 AND regexp_full_match(date_rptd, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} .*')),
             years AS (SELECT DISTINCT y FROM kept WHERE y IS NOT NULL)
        SELECT a.y, b.y, count(*), count(DISTINCT (lat, lon)) FROM years a JOIN years b ON a.y <= b.y JOIN kept k ON k.y BETWEEN a.y AND b.y GROUP BY ALL""").fetchall()
    got = {(r.from_year, r.to_year): r for r in places.run_distinct_places_any_period(spark, f"{data_root}/sf0.01").collect()}
    assert {k: r.n for k, r in got.items()} == {(a, b): n for a, b, n, _ in exact}
    assert all(abs(got[a, b].places_estimate - d) <= 0.05 * d for a, b, _, d in exact)


def test_nearest_zip(spark):
    rows = incidents(spark, *[{"dr_no": i, "lat": 34.0 + i / 100, "lon": -118.0} for i in range(4)], {"dr_no": 3, "lat": 34.03, "lon": -118.0}, {"dr_no": 9, "lat": 0.0, "lon": 0.0})
    codes = spark.createDataFrame(
        [(34.0, -118.0, "90001"), (34.01, -118.0, "90002-1111"), (34.02, -118.0, None), (34.05, -118.0, "90009 "), (34.05, -118.0, "90008"), (0.0, 0.0, "90005")],
        "lat double, lon double, zipcode string",
    )
    got = sorted(tuple(r) for r in places.nearest_zip_for_ungeocoded(rows, codes).select("dr_no", "zip", "distance_m").collect())
    # A hundredth of a degree of latitude is 1,109 m here.
    assert got == [(1, 90001, 1109), (2, 90001, 2218), (3, 90008, 2218), (3, 90008, 2218)]
    assert {tuple(r)[3:] for r in places.nearest_zip_for_ungeocoded(rows, codes.limit(0)).collect()} == {(None, None)}


def test_rules_equal_plain_python(spark, data_root):
    rows = [set(m.split()) for (m,) in duckdb.sql(f"SELECT mocodes FROM read_parquet('{data_root}/sf0.001/incidents.parquet') WHERE mocodes IS NOT NULL").fetchall()]
    rows = [r for r in rows if r]
    sets = Counter(s for r in rows for s in chain.from_iterable(combinations(sorted(r), k) for k in range(1, len(r) + 1)))
    often = {s: n for s, n in sets.items() if n >= max(5, len(rows) / 2000)}
    closed = {s for s in often if len(s) > 1 and not any(set(s) < set(b) and often[b] == often[s] for b in often)}
    expected = {}
    for s in closed:
        for c in s:
            rest = tuple(x for x in s if x != c)
            confidence = sets[s] / sets[rest]
            expected[" ".join(rest), c] = (sets[s], pytest.approx(confidence), pytest.approx(confidence / (sets[c,] / len(rows))))
    got = {(r.if_codes, r.then_code): (r.n, r.confidence, r.lift) for r in mocodes.run_mocode_rules(spark, f"{data_root}/sf0.001").collect()}
    assert got == expected and got
    assert mocodes.mocode_rules(incidents(spark)).collect() == []


def test_tasks_that_search_code_sets_get_few_rows(spark, monkeypatch):
    sizes = []

    class Observed(mocodes.FPGrowth):
        def fit(self, dataset, params=None):
            sizes.extend(dataset.groupBy(F.spark_partition_id()).count().toPandas()["count"])
            return super().fit(dataset, params)

    monkeypatch.setattr(mocodes, "FPGrowth", Observed)
    monkeypatch.setattr(mocodes, "TASK_ROWS", 20, raising=False)
    table = incidents(spark, *({"dr_no": i, "mocodes": "0344 1822"} for i in range(400))).coalesce(1)
    found = {(r.if_codes, r.then_code, r.n) for r in mocodes.mocode_rules(table).collect()}
    assert found == {("0344", "1822", 400), ("1822", "0344", 400)}
    assert sum(sizes) == 400 and max(sizes) <= 40


def test_code_lists_are_read_once_to_count_and_once_to_search(spark):
    # Texts made up for the test: repeated codes, spaces only, other white space, none.
    texts = ["0344 1822", " 1822  0344 0344", "0344\t 1822", "", "  ", None]
    read = spark.sparkContext.accumulator(0)

    def text(i):
        read.add(1)
        return texts[i % len(texts)]

    numbered_rows = spark.range(60).select(F.col("id").cast("int").alias("i"))
    table = numbered_rows.select(F.udf(text, "string").asNondeterministic()("i").alias("mocodes"))
    found = {(r.if_codes, r.then_code, r.n) for r in mocodes.mocode_rules(table).collect()}
    assert found == {("0344", "1822", 20), ("1822", "0344", 20), ("0344\t", "1822", 10), ("1822", "0344\t", 10)}
    assert read.value <= 2 * 60
