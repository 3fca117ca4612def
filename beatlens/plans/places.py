"""Incidents by place: a table laid out by location, and distinct places of any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.codes import is_located, zip_code
from beatlens.functions.dates import parse_report_date
from beatlens.functions.geodesy import with_geodesic_distance
from beatlens.operators.nearest import grid_station_candidates
from beatlens.sources import tables
from beatlens.sources.files import write_parquet

# Rows of one file of the layout, and the largest share of all rows that one may hold.
FILE_ROWS = 1_000_000
FILE_SHARE = 0.02
# Size of a day's summary: estimates are off by 0.8 % on average.
SKETCH_BITS = 14


def spread_bits(value: Column) -> Column:
    """A number below 2**31 with a free bit after each of its bits."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
    return value


def place_on_curve(lat: str, lon: str) -> Column:
    """Position on a curve through the whole map that mostly passes near places one after the other (Z-order)."""
    step = lambda c, low, span: F.floor((F.greatest(F.lit(low), F.least(F.lit(low + span), F.col(c))) - low) / span * ((1 << 31) - 1)).cast("bigint")
    return F.shiftleft(spread_bits(step(lat, -180.0, 360.0)), 1).bitwiseOR(spread_bits(step(lon, -180.0, 360.0)))


def incidents_by_place(incidents: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write all incidents so that a query for a small part of the map reads few files, and describe the files.

    Parquet keeps the range of each column per file, so a filter on ``lat`` and ``lon`` skips files elsewhere. Rows are dealt
    along a curve through the map; rows without a location get files of their own. A place with very many rows fills
    several files. Columns: file, n, lat_min, lat_max, lon_min, lon_max.
    """
    n = incidents.count()
    files = max(int(2 / FILE_SHARE), -(-n // FILE_ROWS))
    keys = [is_located("lat", "lon"), place_on_curve("lat", "lon"), F.xxhash64("dr_no", "date_rptd", "location")]
    most = max(1, -(-n * int(FILE_SHARE * 100) // 100))
    dealt = incidents.repartitionByRange(files, *keys).sortWithinPartitions(*keys[:2])
    dealt.write.mode(mode).option("maxRecordsPerFile", min(most, 2 * FILE_ROWS)).parquet(out_dir)
    stored = incidents.sparkSession.read.schema(incidents.schema).parquet(out_dir)
    ranges = [f(c).alias(f"{c}_{f.__name__}") for c in ("lat", "lon") for f in (F.min, F.max)]
    return stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("n"), *ranges)


def store_daily_places(incidents: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write one summary per report day: day, n (located incidents) and places, a sketch of their distinct locations."""
    day = parse_report_date("date_rptd")
    rows = incidents.where(is_located("lat", "lon")).select(day.alias("day"), F.xxhash64("lat", "lon").alias("place")).where("day is not null")
    daily = rows.groupBy("day").agg(F.count("*").alias("n"), F.hll_sketch_agg("place", SKETCH_BITS).alias("places"))
    write_parquet(daily, out_dir, mode=mode)
    return incidents.sparkSession.read.schema(daily.schema).parquet(out_dir)


def distinct_places(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """For each period (``first, last`` day) with incidents: n and places_estimate, from the daily summaries alone."""
    within = F.col("day").between(F.col("first"), F.col("last"))
    merged = daily.join(F.broadcast(periods), within).groupBy("first", "last").agg(F.sum("n").alias("n"), F.hll_union_agg("places").alias("places"))
    return merged.select("first", "last", "n", F.hll_sketch_estimate("places").alias("places_estimate"))


def distinct_places_by_years(incidents: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Distinct places of every span of whole years: from_year, to_year, n, places_estimate.

    Writes the daily summaries to ``out_dir`` and answers from them.
    """
    daily = store_daily_places(incidents, out_dir, mode)
    # A handful of years: days of one year are merged once, then years.
    years = daily.groupBy(F.year("day").alias("year")).agg(F.sum("n").alias("n"), F.hll_union_agg("places").alias("places"))
    years = years.select(F.make_date("year", F.lit(1), F.lit(1)).alias("day"), "n", "places")
    starts = years.select(F.col("day").alias("first")).checkpoint(eager=True)
    periods = starts.join(starts.select(F.col("first").alias("last")), F.col("first") <= F.col("last"))
    found = distinct_places(years, periods)
    return found.select(F.year("first").alias("from_year"), F.year("last").alias("to_year"), "n", "places_estimate")


def nearest_zip_for_ungeocoded(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """The ZIP code of the nearest geocoded point for incidents whose exact location has none.

    Columns: dr_no, lat, lon, zip, distance_m (NULL without any usable geocode); one row per incident. Places are searched
    once each, in map cells around them that grow until the nearest point is certain.
    """
    tables.shared_root(incidents.sparkSession)
    usable = geocodes.where(is_located("lat", "lon")).select("lat", "lon", zip_code("zipcode").alias("zip")).where("zip is not null").distinct()
    located = incidents.where(is_located("lat", "lon")).select("dr_no", "lat", "lon")
    missing = located.join(usable, ["lat", "lon"], "left_anti")
    near = grid_station_candidates(missing, usable.select(F.col("zip").alias("prec"), F.col("lat").alias("y"), F.col("lon").alias("x")))
    near = with_geodesic_distance(near, "lat", "lon", "st_lat", "st_lon").where("distance_m is not null")
    best = near.groupBy("lat", "lon").agg(F.min(F.struct("distance_m", "prec")).alias("best"))
    found = missing.join(best, ["lat", "lon"], "left")
    return found.select("dr_no", "lat", "lon", F.col("best.prec").alias("zip"), F.col("best.distance_m").cast("bigint").alias("distance_m"))


def run_incidents_by_place_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents_by_place(tables.incidents(spark, tables_dir), tables.fresh_dir(spark, "incidents_by_place"), mode="overwrite")


def run_distinct_places_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables.shared_root(spark)
    return distinct_places_by_years(tables.incidents(spark, tables_dir), tables.fresh_dir(spark, "daily_places"), mode="overwrite")


def run_nearest_zip_for_ungeocoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_zip_for_ungeocoded(tables.incidents(spark, tables_dir), tables.geocodes(spark, tables_dir))
