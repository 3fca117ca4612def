"""Column functions: strict parsing, codes, day parts, distance, formatting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from beatlens.functions.clock import clock_text, day_part
from beatlens.functions.codes import descent_label, is_firearm, is_located, money_to_int, zip_code
from beatlens.functions.dates import job_time_millis, parse_report_date
from beatlens.functions.formatting import mean_metres_half_up, metres_as_km_text
from beatlens.functions.geodesy import with_geodesic_distance


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(df.columns[0])).collect()]


def test_report_date_strict(spark):
    texts = [
        "01/08/2020 12:00:00 AM",
        "junk",
        "02/30/2020 12:00:00 AM",
        "1/8/2020 12:00:00 AM",
        "02/29/2020 11:59:59 PM",
        "01/08/2020 12:00:00 am",
        "01/08/2020 00:00:00 AM",
        "01/08/20201 12:00:00 AM",
        None,
    ]
    got = [str(d) if d else None for d in one_col(spark, texts, "s string", parse_report_date)]
    assert got == ["2020-01-08", None, None, None, "2020-02-29", None, None, None, None]


def test_job_time_millis(spark):
    texts = ["1970-01-01T00:00:01.500GMT", "2024-01-07T16:10:27GMT", "2024-02-30T00:00:00.000GMT", None]
    assert one_col(spark, texts, "s string", job_time_millis) == [1500, None, None, None]


def test_day_part_boundaries(spark):
    texts = ["0500", "1159", "1200", "1659", "1700", "2059", "2100", "2359", "0000", "0459", "2400", "1260", "930", " 930", None]
    want = ["Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night", "Night", "Night"] + [None] * 5
    assert one_col(spark, texts, "s string", day_part) == want


def test_clock_text(spark):
    assert one_col(spark, ["0030", "2359", "930", None], "s string", clock_text) == ["00:30:00", "23:59:00", None, None]


def test_money_and_zip(spark):
    assert one_col(spark, ["$38,500", "$1,234.56", "n/a", None, "$41,250.37"], "s string", money_to_int) == [
        38500,
        123456,
        None,
        None,
        4125037,
    ]
    assert one_col(spark, ["90012", "90012 ", " 90012", "90123-4567", "", None], "s string", zip_code) == [
        90012,
        90012,
        90012,
        None,
        None,
        None,
    ]


def test_descent_labels(spark):
    assert one_col(spark, ["K", "-", "h", None, "H"], "s string", descent_label) == [
        "Korean",
        "-",
        "h",
        None,
        "Hispanic/Latin/Mexican",
    ]


def test_firearm_and_location_predicates(spark):
    assert one_col(spark, [99, 100, 199, 200, None], "c int", is_firearm) == [False, True, True, False, False]
    df = spark.createDataFrame([(0.0, 0.0), (34.0, 0.0), (0.0, -118.0), (None, -118.0), (34.0, -118.0)], "lat double, lon double")
    assert [r[0] for r in df.select(is_located("lat", "lon")).collect()] == [False, False, False, False, True]


@pytest.mark.parametrize(
    "a,b,metres",
    [
        ((34.0, -118.0), (34.0, -118.0), 0),
        ((0.0, 0.0), (0.0, 1.0), 111319),  # one degree of the equator, 111,319.491 m
        ((0.0, 0.0), (90.0, 0.0), 10001966),  # the quarter meridian, 10,001,965.729 m
    ],
)
def test_geodesic_known_distances(spark, a, b, metres):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "lat1 double, lon1 double, lat2 double, lon2 double")
    got = with_geodesic_distance(df, "lat1", "lon1", "lat2", "lon2").collect()[0]["distance_m"]
    assert got == metres


def test_geodesic_symmetry_and_filter_barrier(spark):
    rows = [(34.05 + i / 100, -118.25 - i / 70, 34.0 + i / 90, -118.3 + i / 60) for i in range(30)]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    fwd = with_geodesic_distance(df, "lat1", "lon1", "lat2", "lon2")
    back = with_geodesic_distance(df, "lat2", "lon2", "lat1", "lon1")
    assert sorted(r.distance_m for r in fwd.collect()) == sorted(r.distance_m for r in back.collect())
    # A filter on the distance stays above the explode barrier: the plan stays small.
    filtered = fwd.where(F.col("distance_m") > 1000)
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 200_000
    assert filtered.count() == sum(1 for r in fwd.collect() if r.distance_m > 1000)


def test_km_text_and_mean(spark):
    df = spark.createDataFrame([(2715, 1), (1234567, 1), (5, 2), (7, 2), (0, 1)], "total long, n long")
    got = [r[0] for r in df.select(metres_as_km_text(mean_metres_half_up(F.col("total"), F.col("n")))).collect()]
    assert got == ["2.715", "1,234.567", "0.003", "0.004", "0.000"]
