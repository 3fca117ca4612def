"""How far are firearm incidents from the police stations.

Firearm incidents are rows with weapon code 100-199 and a known location
(both coordinates non-zero). Distances are WGS-84 geodesics in whole metres
(``beatlens.functions.geodesy``). Station coordinates are ``y`` (latitude)
and ``x`` (longitude).

Two views:

* assigned: each row against the station of its own area (``area = prec``);
  every joined row counts;
* nearest: each record number against every station, one winner per record
  number (``beatlens.operators.nearest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.functions.clock import DAY_PART_NAMES, day_part
from beatlens.functions.codes import is_firearm, is_located
from beatlens.functions.dates import report_year
from beatlens.functions.formatting import mean_metres_half_up, metres_as_km_text
from beatlens.functions.geodesy import SPHERE_TO_ELLIPSOID_SLACK, haversine_m, with_geodesic_distance
from beatlens.operators.nearest import nearest_station
from beatlens.operators.ranking import sort_small
from beatlens.sources import tables
from beatlens.sources.files import write_csv_parts

QUANTILE_ACCURACY = 10_000
# Stations that one row carries while incidents are paired with all of them.
STATIONS_PER_ROW = 1000


def firearm_points(incidents: DataFrame, dated: bool = True) -> DataFrame:
    """Located firearm rows: dr_no, area, lat, lon (and year when ``dated``,
    dropping rows whose report date does not parse)."""
    if dated:
        return firearm_points_with(incidents)
    return incidents.where(is_firearm("weapon_used_cd") & is_located("lat", "lon")).select("dr_no", "area", "lat", "lon")


def station_lookup(stations: DataFrame) -> DataFrame:
    return stations.select(
        F.col("prec"), F.col("division"), F.col("y").alias("st_lat"), F.col("x").alias("st_lon")
    )


def assigned_distances(incidents: DataFrame, stations: DataFrame, dated: bool = True) -> DataFrame:
    """Each located firearm row joined to its area's station with distance_m.

    Columns: dr_no, area, lat, lon, [year,] prec, division, distance_m. The
    station table is counted and broadcast, so incidents are not shuffled.
    """
    points = firearm_points(incidents, dated)
    joined = points.join(
        tables.broadcast_if_bounded(station_lookup(stations)), F.col("area") == F.col("prec"), "inner"
    )
    return with_geodesic_distance(joined, "lat", "lon", "st_lat", "st_lon").drop("st_lat", "st_lon")


def summarize_distances(distances: DataFrame, by: str) -> DataFrame:
    """Per ``by``: n and the mean distance as kilometre text."""
    agg = distances.groupBy(by).agg(F.count("*").alias("n"), F.sum("distance_m").alias("_total"))
    return agg.select(
        by, metres_as_km_text(mean_metres_half_up(F.col("_total"), F.col("n"))).alias("mean_distance_km"), "n"
    )


def assigned_distance_by_year(incidents: DataFrame, stations: DataFrame, distances: DataFrame | None = None) -> DataFrame:
    """year, mean_distance_km, n; ascending year. ``distances``: the
    ``assigned_distances`` of the incidents, when they are already known."""
    if distances is None:
        distances = assigned_distances(incidents, stations)
    return sort_small(summarize_distances(distances, "year"), "year")


def assigned_distance_by_division(incidents: DataFrame, stations: DataFrame, distances: DataFrame | None = None) -> DataFrame:
    """division, mean_distance_km, n; largest n first, then division.
    ``distances`` as in ``assigned_distance_by_year``."""
    if distances is None:
        distances = assigned_distances(incidents, stations)
    return sort_small(summarize_distances(distances, "division"), F.col("n").desc(), F.col("division").asc())


def distance_by_division_year(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """division, year, mean_distance_km, n."""
    d = assigned_distances(incidents, stations)
    agg = d.groupBy("division", "year").agg(F.count("*").alias("n"), F.sum("distance_m").alias("_total"))
    return agg.select(
        "division", "year", metres_as_km_text(mean_metres_half_up(F.col("_total"), F.col("n"))).alias("mean_distance_km"), "n"
    )


def assigned_station_distances(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per located firearm row (no date needed): dr_no, area, division, distance_m."""
    return assigned_distances(incidents, stations, dated=False).select("dr_no", "area", "division", "distance_m")


def approx_distance_quantiles_by_division(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division: exact n and approximate p50_m, p90_m of assigned distances.

    ``percentile_approx`` keeps a bounded sketch per group and merges them, so
    no group's values are gathered in one place; its rank error is at most
    1/accuracy of the group size.
    """
    d = assigned_distances(incidents, stations, dated=False)
    agg = d.groupBy("division").agg(
        F.count("*").alias("n"),
        F.percentile_approx("distance_m", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("division", "n", F.col("_q")[0].alias("p50_m"), F.col("_q")[1].alias("p90_m"))


def with_station_lists(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Each point with all ``sites``, as ``_list`` arrays of about
    ``STATIONS_PER_ROW`` of them: one row per point and array."""
    parts = max(-(-sites.count() // STATIONS_PER_ROW), 1)
    part = F.pmod(F.xxhash64(*sites.columns), F.lit(parts)).cast("int")
    lists = sites.groupBy(part.alias("_part")).agg(F.collect_list(F.struct(*sites.columns)).alias("_list"))
    repeated = points.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return repeated.join(tables.broadcast_if_bounded(lists, 100), "_part").drop("_part")


def station_distance_matrix(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Every located firearm row paired with every station (the pairs are the
    requested output): dr_no, lat, lon, prec, distance_m."""
    sites = stations.select("prec", F.col("y").alias("lat"), F.col("x").alias("lon"))
    points = firearm_points(incidents, dated=False).select("dr_no", "lat", "lon")
    pairs = with_station_lists(points, sites).select("dr_no", "lat", "lon", F.explode("_list").alias("_s"))
    flat = pairs.select(
        "dr_no", "lat", "lon", F.col("_s.prec").alias("prec"), F.col("_s.lat").alias("st_lat"), F.col("_s.lon").alias("st_lon")
    )
    return with_geodesic_distance(flat, "lat", "lon", "st_lat", "st_lon").drop("st_lat", "st_lon")


def nearest_station_per_record(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per record number: year, prec, division and distance_m of its nearest
    station over all its located, dated firearm rows (ties to the lower prec,
    then the earlier year)."""
    best = nearest_station(firearm_points(incidents), stations, "dr_no")
    return best.select("dr_no", "year", "prec", "division", "distance_m")


def nearest_distance_by_year(incidents: DataFrame, stations: DataFrame, distances: DataFrame | None = None) -> DataFrame:
    """year, mean_distance_km, n (record numbers); ascending year. ``distances``:
    the ``nearest_station_per_record`` of the incidents, when already known."""
    if distances is None:
        distances = nearest_station_per_record(incidents, stations)
    return sort_small(summarize_distances(distances, "year"), "year")


def nearest_distance_by_division(incidents: DataFrame, stations: DataFrame, distances: DataFrame | None = None) -> DataFrame:
    """division (of the nearest station), mean_distance_km, n; largest n first.
    ``distances`` as in ``nearest_distance_by_year``."""
    if distances is None:
        distances = nearest_station_per_record(incidents, stations)
    return sort_small(summarize_distances(distances, "division"), F.col("n").desc(), F.col("division").asc())


def assigned_vs_nearest_mismatch(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per area: records (whose chosen row's area has a station), elsewhere
    (nearest station differs from the area) and their share."""
    best = nearest_station(firearm_points(incidents), stations, "dr_no", extra_min_by=("area",))
    kept = best.join(stations.select(F.col("prec").alias("area")), "area", "left_semi")
    agg = kept.groupBy("area").agg(
        F.count("*").alias("records"), F.count_if(F.col("prec") != F.col("area")).alias("elsewhere")
    )
    return agg.withColumn("share", F.col("elsewhere") / F.col("records"))


def station_catchment_counts(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: firearm rows assigned to it by area and record numbers
    for which it is the nearest; zeros kept."""
    points = firearm_points(incidents)
    assigned = points.groupBy(F.col("area").alias("prec")).agg(F.count("*").alias("assigned"))
    nearest = nearest_station(points, stations, "dr_no").groupBy("prec").agg(F.count("*").alias("nearest"))
    base = stations.select("prec", "division")
    return (
        base.join(assigned, "prec", "left")
        .join(nearest, "prec", "left")
        .select(
            "prec",
            "division",
            F.coalesce("assigned", F.lit(0)).cast("bigint").alias("assigned"),
            F.coalesce("nearest", F.lit(0)).cast("bigint").alias("nearest"),
        )
    )


def station_closure_impact(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: the firearm records nearest to it, their mean distance, and
    their mean distance to the next station if it closed.

    Columns: fid, prec, division, records, mean_distance_m,
    mean_distance_without_m. A record is as far from a station as the closest of
    its rows; ties go to the lower prec, then the lower fid.
    """
    sites = stations.select("fid", "prec", F.col("y").alias("lat"), F.col("x").alias("lon"))
    points = firearm_points(incidents, dated=False).select("dr_no", "lat", "lon").distinct()
    scored = with_station_lists(points, sites).withColumn(
        "_list", F.transform("_list", lambda s: s.withField("h", haversine_m(F.col("lat"), F.col("lon"), s["lat"], s["lon"])))
    )
    # A record's two nearest stations are among the two nearest of its rows. The slack covers the
    # difference between sphere and ellipsoid.
    near = F.array_sort(F.transform("_list", lambda s: s["h"]))
    second = F.coalesce(F.get(near, F.lit(1)), F.get(near, F.lit(0)))
    kept = scored.withColumn("_most", second * F.lit(SPHERE_TO_ELLIPSOID_SLACK) + F.lit(2.0))
    pairs = kept.select("dr_no", "lat", "lon", F.explode(F.filter("_list", lambda s: s["h"] <= F.col("_most"))).alias("_s"))
    flat = pairs.select("dr_no", "lat", "lon", "_s.fid", "_s.prec", F.col("_s.lat").alias("st_lat"), F.col("_s.lon").alias("st_lon"))
    distances = with_geodesic_distance(flat, "lat", "lon", "st_lat", "st_lon").where("distance_m is not null")

    by_station = distances.groupBy("dr_no", "prec", "fid").agg(F.min("distance_m").alias("distance_m"))
    nearest_first = Window.partitionBy("dr_no").orderBy("distance_m", "prec", "fid")
    nearest = by_station.select(
        "fid", "distance_m", F.lead("distance_m").over(nearest_first).alias("next_m"), F.row_number().over(nearest_first).alias("place")
    ).where("place = 1")
    impact = nearest.groupBy("fid").agg(
        F.count("*").alias("records"), F.avg("distance_m").alias("mean_distance_m"), F.avg("next_m").alias("mean_distance_without_m")
    )
    return (
        stations.select("fid", "prec", "division")
        .join(impact, "fid", "left")
        .withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
    )


def station_workload_by_day_part(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Firearm record numbers per nearest station and part of the day, for
    shift planning: prec, division, day_part, records.

    Each record counts once, at its nearest station (as in
    ``nearest_station_per_record``) and in the part of the day of the row
    that won; records whose winning row has no valid time are left out.
    """
    part_code = F.when(day_part("time_occ").isNotNull(), F.array_position(F.array(*[F.lit(p) for p in DAY_PART_NAMES]), day_part("time_occ")))
    points = firearm_points_with(incidents, part_code.cast("int").alias("part"))
    best = nearest_station(points, stations, "dr_no", extra_min_by=("part",))
    named = best.where(F.col("part").isNotNull()).select(
        "prec", "division", F.element_at(F.array(*[F.lit(p) for p in DAY_PART_NAMES]), F.col("part")).alias("day_part")
    )
    return named.groupBy("prec", "division", "day_part").agg(F.count("*").alias("records"))


def firearm_points_with(incidents: DataFrame, *extra) -> DataFrame:
    """``firearm_points`` (dated) with extra columns computed from the row."""
    kept = incidents.where(is_firearm("weapon_used_cd") & is_located("lat", "lon"))
    return kept.select("dr_no", "area", "lat", "lon", report_year("date_rptd").alias("year"), *extra).where(
        F.col("year").isNotNull()
    )


def firearm_incidents_located(incidents: DataFrame) -> DataFrame:
    """Per area: located firearm rows and their distinct record numbers."""
    return (
        firearm_points(incidents, dated=False)
        .groupBy("area")
        .agg(F.count("*").alias("rows"), F.count_distinct("dr_no").alias("record_numbers"))
    )


def firearm_incidents_by_area_year(incidents: DataFrame) -> DataFrame:
    """Per (area, report year) with firearm rows: firearm and located counts."""
    rows = incidents.where(is_firearm("weapon_used_cd")).select(
        "area", report_year("date_rptd").alias("year"), is_located("lat", "lon").alias("located")
    )
    return (
        rows.where(F.col("year").isNotNull())
        .groupBy("area", "year")
        .agg(F.count("*").alias("firearm"), F.count_if("located").alias("located"))
    )


# Header of the per-incident distance export.
STATION_DISTANCE_FIELDS = ("dr_no", "area", "division", "distance_m")


def export_station_distances_csv(
    spark: SparkSession, incidents: DataFrame, stations: DataFrame, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write per-row assigned distances as CSV part files (in parallel, each
    with the header line; ``mode="overwrite"`` replaces earlier output) and
    return them read back as text."""
    write_csv_parts(assigned_station_distances(incidents, stations), out_dir, mode)
    schema = ", ".join(f"{c} string" for c in STATION_DISTANCE_FIELDS)
    return spark.read.option("header", True).schema(schema).csv(out_dir)


def _t(spark, d):
    return tables.incidents(spark, d), tables.stations(spark, d)


def run_assigned_distance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assigned_distance_by_year(*_t(spark, tables_dir))


def run_assigned_distance_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assigned_distance_by_division(*_t(spark, tables_dir))


def run_distance_by_division_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_by_division_year(*_t(spark, tables_dir))


def run_assigned_station_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assigned_station_distances(*_t(spark, tables_dir))


def run_approx_distance_quantiles_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distance_quantiles_by_division(*_t(spark, tables_dir))


def run_station_distance_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_distance_matrix(*_t(spark, tables_dir))


def run_nearest_station_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_station_per_record(*_t(spark, tables_dir))


def run_nearest_distance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_distance_by_year(*_t(spark, tables_dir))


def run_nearest_distance_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_distance_by_division(*_t(spark, tables_dir))


def run_assigned_vs_nearest_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assigned_vs_nearest_mismatch(*_t(spark, tables_dir))


def run_station_catchment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_catchment_counts(*_t(spark, tables_dir))


def run_station_closure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_closure_impact(*_t(spark, tables_dir))


def run_station_workload_by_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_workload_by_day_part(*_t(spark, tables_dir))


def run_firearm_incidents_located(spark: SparkSession, tables_dir: str) -> DataFrame:
    return firearm_incidents_located(tables.incidents(spark, tables_dir))


def run_firearm_incidents_by_area_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return firearm_incidents_by_area_year(tables.incidents(spark, tables_dir))


def run_export_station_distances_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = tables.fresh_dir(spark, "station_distances_csv")
    return export_station_distances_csv(spark, *_t(spark, tables_dir), out, mode="overwrite")
