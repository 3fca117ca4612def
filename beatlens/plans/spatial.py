"""Spatial models of firearm incidents and hotspots.

* ``station_relocation_kmeans`` moves the stations towards the firearm
  incidents they serve by Lloyd's k-means, started from the current sites.
* ``incident_hotspot_clusters`` finds dense clusters of incident locations
  on a grid.
* ``hotspot_significance`` finds map cells whose surroundings hold more
  incidents than chance allows.
* ``choose_station_sites`` picks the best station sites among known points.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.functions.codes import is_firearm, is_located
from beatlens.operators.grid_clusters import connected_cells, dense_cells, grid_cells
from beatlens.operators.kmeans import MAX_CENTRES, weighted_kmeans, weighted_kmeans_distributed
from beatlens.operators.nearest import StationSet, station_candidates
from beatlens.operators.ranking import numbered
from beatlens.operators.site_choice import choose_sites
from beatlens.sources import tables

MAX_ROUNDS = 50

# Hotspot grid: cell edge in degrees (about 550 m north-south) and the
# density multiple of the mean non-empty cell.
HOTSPOT_CELL_DEG = 0.005
HOTSPOT_DENSITY = 3.0
# Expected share of false ones among significant cells.
FALSE_HOTSPOTS = 0.05


def station_relocation_kmeans(incidents: DataFrame, stations: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """One row per station: prec, division, final centre lat and lon, points
    assigned in the last round and rounds performed.

    Points are located firearm rows (repeats each a point) as plane (lat,
    lon); each round assigns points to the nearest centre (ties to the lower
    prec) and moves centres to their points' mean.
    """
    spark = incidents.sparkSession
    sites = stations.select("prec", "division", "y", "x").orderBy("prec").limit(MAX_CENTRES + 1).collect()
    points = (
        incidents.where(is_firearm("weapon_used_cd") & is_located("lat", "lon"))
        .groupBy("lat", "lon")
        .agg(F.count("*").alias("w"))
    )
    if len(sites) > MAX_CENTRES:
        # Too many stations for one literal array: centres stay distributed,
        # identified by prec so that ties still go to the lower prec.
        start = stations.select(F.col("prec").alias("idx"), F.col("y").alias("ca"), F.col("x").alias("cb"))
        final, rounds = weighted_kmeans_distributed(points, "lat", "lon", "w", start, max_rounds)
        return stations.select("prec", "division").join(final.withColumnRenamed("idx", "prec"), "prec").select(
            "prec",
            "division",
            F.col("ca").alias("lat"),
            F.col("cb").alias("lon"),
            "points",
            F.lit(rounds).cast("int").alias("rounds"),
        )
    centres, counts, rounds = weighted_kmeans(points, "lat", "lon", "w", [(r["y"], r["x"]) for r in sites], max_rounds)
    rows = [
        (r["prec"], r["division"], float(c[0]), float(c[1]), int(n), rounds)
        for r, c, n in zip(sites, centres, counts)
    ]
    return spark.createDataFrame(rows, "prec bigint, division string, lat double, lon double, points bigint, rounds int")


def incident_hotspot_clusters(
    incidents: DataFrame, cell_deg: float = HOTSPOT_CELL_DEG, density: float = HOTSPOT_DENSITY
) -> DataFrame:
    """Clusters of dense grid cells over located incidents.

    Columns: cluster (1 = most incidents), cells, incidents, share of all
    located incidents, centre_lat, centre_lon (mean of its incidents) and
    the bounding box of its cells (min_lat, min_lon, max_lat, max_lon).
    """
    located = incidents.where(is_located("lat", "lon")).select("lat", "lon")
    tables.shared_root(incidents.sparkSession)
    cells = grid_cells(located, "lat", "lon", cell_deg).checkpoint(eager=True)
    total = cells.agg(F.sum("n")).scalar()
    dense = dense_cells(cells, density)
    labels = connected_cells(dense.select("cx", "cy"))
    members = dense.join(labels, ["cx", "cy"])
    clusters = members.groupBy("label").agg(
        F.count("*").alias("cells"),
        F.sum("n").alias("incidents"),
        (F.sum("sum_lat") / F.sum("n")).alias("centre_lat"),
        (F.sum("sum_lon") / F.sum("n")).alias("centre_lon"),
        (F.min("cx") * F.lit(cell_deg)).alias("min_lat"),
        (F.min("cy") * F.lit(cell_deg)).alias("min_lon"),
        ((F.max("cx") + 1) * F.lit(cell_deg)).alias("max_lat"),
        ((F.max("cy") + 1) * F.lit(cell_deg)).alias("max_lon"),
    )
    # One row per cluster: a small table, numbered without partitioning.
    w = Window.orderBy(F.col("incidents").desc(), F.col("label").asc())
    return clusters.select(
        F.row_number().over(w).alias("cluster"),
        "cells",
        "incidents",
        (F.col("incidents") / total).alias("share"),
        "centre_lat",
        "centre_lon",
        "min_lat",
        "min_lon",
        "max_lat",
        "max_lon",
    )


def choose_station_sites(incidents: DataFrame, stations: DataFrame, geocodes: DataFrame) -> DataFrame:
    """As many sites as there are stations, among the geocoded points, so that firearm incidents are close to one.

    Columns: lat, lon, incidents (to which the site is the nearest, ties to the lower lat, then lon) and mean_distance_m
    (NULL without incidents).
    """
    spark = incidents.sparkSession
    tables.shared_root(spark)
    points = incidents.where(is_firearm("weapon_used_cd") & is_located("lat", "lon")).groupBy("lat", "lon").agg(F.count("*").alias("w")).checkpoint(eager=True)
    candidates = geocodes.where(is_located("lat", "lon")).select("lat", "lon").distinct().checkpoint(eager=True)
    chosen = choose_sites(points, candidates, stations.count())
    sites = spark.createDataFrame([(i, "", lat, lon) for i, (lat, lon) in enumerate(chosen)], "prec bigint, division string, y double, x double")
    near = station_candidates(points, StationSet(sites)).where("distance_m is not null")
    near = near.groupBy("lat", "lon", "w").agg(F.min(F.struct("distance_m", "st_idx")).alias("s")).select("w", "s.*")
    served = near.groupBy(F.col("st_idx").cast("bigint").alias("prec")).agg(F.sum("w").alias("incidents"), (F.sum(F.col("w") * F.col("distance_m")) / F.sum("w")).alias("mean_distance_m"))
    return sites.join(served, "prec", "left").select(F.col("y").alias("lat"), F.col("x").alias("lon"), F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"), "mean_distance_m")


def run_choose_station_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return choose_station_sites(tables.incidents(spark, tables_dir), tables.stations(spark, tables_dir), tables.geocodes(spark, tables_dir))


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value is at least ``z``."""

    @F.pandas_udf("double")
    def tail(values: pd.Series) -> pd.Series:
        return values.map(lambda v: math.erfc(v / math.sqrt(2)) / 2, na_action="ignore")

    return tail(z)


def map_cell(degrees: str) -> Column:
    """The hundredth of a degree that a coordinate lies in, after rounding it to millionths."""
    return F.floor(F.round(F.col(degrees) * 1_000_000) / 10_000).cast("bigint")


def hotspot_significance(incidents: DataFrame, false_share: float = FALSE_HOTSPOTS) -> DataFrame:
    """Map cells of a hundredth of a degree: lat_cell, lon_cell, records (distinct record numbers), z and significant.

    ``z`` compares the records of a cell and its eight neighbours with what as many cells would hold if all records were
    dealt over the cells by chance (Getis-Ord statistic). Cells without incidents don't count. As many cells are tested,
    ``significant`` holds for those that keep the expected share of false ones below ``false_share``
    (Benjamini-Hochberg). z is NULL where the cells allow no comparison.
    """
    tables.shared_root(incidents.sparkSession)
    located = incidents.where(is_located("lat", "lon")).select(map_cell("lat").alias("lat_cell"), map_cell("lon").alias("lon_cell"), "dr_no")
    # Counted from distinct pairs, so that a busy cell doesn't gather its records in one task.
    cells = located.distinct().groupBy("lat_cell", "lon_cell").agg(F.count("dr_no").alias("records")).checkpoint(eager=True)
    n, mean, spread = cells.agg(F.count("*"), F.avg("records"), F.stddev_pop("records")).first()
    offsets = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)))
    around = cells.select("lat_cell", "lon_cell", "records", F.explode(offsets).alias("o"))
    around = around.groupBy((F.col("lat_cell") + F.col("o.a")).alias("lat_cell"), (F.col("lon_cell") + F.col("o.b")).alias("lon_cell"))
    around = around.agg(F.count("*").alias("k"), F.sum("records").alias("t"))
    k, t = F.col("k").cast("double"), F.col("t")
    chance = F.lit(spread) * F.sqrt(F.try_divide(n * k - k * k, F.lit(n - 1)))
    scored = cells.join(around, ["lat_cell", "lon_cell"]).withColumn("z", F.try_divide(t - k * F.lit(mean), chance))
    tested = numbered(scored.withColumn("p", upper_tail(F.col("z"))), F.col("p").asc_nulls_last())
    limit = tested.where(F.col("p") <= false_share * F.col("number") / n).agg(F.max("p")).first()[0]
    significant = F.coalesce(F.col("p") <= F.lit(limit).cast("double"), F.lit(False))
    return tested.select("lat_cell", "lon_cell", "records", "z", significant.alias("significant"))


def run_hotspot_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotspot_significance(tables.incidents(spark, tables_dir))


def run_station_relocation_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_relocation_kmeans(tables.incidents(spark, tables_dir), tables.stations(spark, tables_dir))


def run_incident_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_hotspot_clusters(tables.incidents(spark, tables_dir))
