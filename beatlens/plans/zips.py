"""Who are the victims in rich and poor neighbourhoods.

Incidents get a ZIP code by exact match of both coordinates with the
geocodes table; ZIP codes get an income from the income table. The lookups
(geocodes, incomes) are small fixed tables: they are counted and broadcast,
so the incident side is never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.functions.codes import descent_label, money_to_int, zip_code
from beatlens.functions.dates import report_year
from beatlens.operators.ranking import sort_small, top_k
from beatlens.sources import tables

REPORT_YEAR = 2015
TOP_ZIPS = 3
INCOME_BANDS = 5


def geocode_zips(geocodes: DataFrame) -> DataFrame:
    """Geocode rows with their parsed ZIP: lat, lon, zipcode, zip."""
    return geocodes.select("lat", "lon", "zipcode", zip_code("zipcode").alias("zip"))


def parse_zip_income(zip_income: DataFrame) -> DataFrame:
    """zip_code, community, income (digits of the money text, or NULL)."""
    return zip_income.select("zip_code", "community", money_to_int("estimated_median_income").alias("income"))


def distinct_geocoded_zips(geocodes: DataFrame) -> DataFrame:
    """Each ZIP of the geocodes with its number of geocode rows: zip, points."""
    return (
        geocode_zips(geocodes).where(F.col("zip").isNotNull()).groupBy("zip").agg(F.count("*").alias("points"))
    )


def income_zips_with_geocodes(zip_income: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Income rows whose ZIP occurs in the geocodes (semi join); NULL incomes kept."""
    zips = geocode_zips(geocodes).where(F.col("zip").isNotNull()).select(F.col("zip").alias("zip_code")).distinct()
    return parse_zip_income(zip_income).join(zips, "zip_code", "left_semi")


def income_candidates(zip_income: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Geocoded ZIPs with a known income: zip_code, community, income."""
    return income_zips_with_geocodes(zip_income, geocodes).where(F.col("income").isNotNull())


def richest_zips(zip_income: DataFrame, geocodes: DataFrame, k: int = TOP_ZIPS) -> DataFrame:
    """The ``k`` highest-income geocoded ZIPs, ties to the lower ZIP: rank, zip_code, income."""
    best = top_k(income_candidates(zip_income, geocodes), [F.col("income").desc(), F.col("zip_code").asc()], k)
    return best.select("rank", "zip_code", "income")


def poorest_zips(zip_income: DataFrame, geocodes: DataFrame, k: int = TOP_ZIPS) -> DataFrame:
    """The ``k`` lowest-income geocoded ZIPs (NULL incomes excluded): rank, zip_code, income."""
    worst = top_k(income_candidates(zip_income, geocodes), [F.col("income").asc(), F.col("zip_code").asc()], k)
    return worst.select("rank", "zip_code", "income")


def geocode_incidents(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """One row per (incident, geocode) pair with equal lat and lon:
    dr_no, area, lat, lon, zipcode, zip. Repeats on either side multiply."""
    lookup = tables.broadcast_if_bounded(geocode_zips(geocodes))
    return incidents.select("dr_no", "area", "lat", "lon").join(lookup, ["lat", "lon"], "inner").select(
        "dr_no", "area", "lat", "lon", "zipcode", "zip"
    )


def ungeocoded_incidents(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Incident rows whose point has no geocode (zero points included)."""
    points = tables.broadcast_if_bounded(geocodes.select("lat", "lon").distinct())
    return incidents.select("dr_no", "area", "lat", "lon").join(points, ["lat", "lon"], "left_anti").select(
        "dr_no", "area", "lat", "lon"
    )


def is_victim_of(year: int) -> Column:
    """The incident was reported in ``year`` and its victim's descent is known."""
    # The strict format puts the year at characters 7-10; testing them first
    # skips the date parse for other years.
    return (
        (F.substring("date_rptd", 7, 4) == F.lit(f"{year:04d}"))
        & F.col("vict_descent").isNotNull()
        & (report_year("date_rptd") == year)
    )


def _victims_in_year(incidents: DataFrame, year: int) -> DataFrame:
    return incidents.where(is_victim_of(year)).select("lat", "lon", "vict_descent")


def _descent_in_chosen(incidents: DataFrame, geocodes: DataFrame, chosen: DataFrame, year: int) -> DataFrame:
    # Reduce the geocodes to the chosen ZIPs before touching the incidents.
    chosen_points = geocode_zips(geocodes).join(
        F.broadcast(chosen.select(F.col("zip_code").alias("zip"))), "zip", "left_semi"
    )
    pairs = _victims_in_year(incidents, year).join(
        tables.derived_lookup(chosen_points.select("lat", "lon")), ["lat", "lon"], "inner"
    )
    counts = pairs.groupBy("vict_descent").agg(F.count("*").alias("n"))
    labelled = counts.select(descent_label("vict_descent").alias("victim_descent"), "n")
    return sort_small(labelled, F.col("n").desc(), F.col("victim_descent").asc())


def descent_in_richest_zips(
    incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame, year: int = REPORT_YEAR, k: int = TOP_ZIPS
) -> DataFrame:
    """Victims of one report year by descent label, pooled over the ``k``
    richest geocoded ZIPs: victim_descent, n; largest n first."""
    return _descent_in_chosen(incidents, geocodes, richest_zips(zip_income, geocodes, k), year)


def descent_in_poorest_zips(
    incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame, year: int = REPORT_YEAR, k: int = TOP_ZIPS
) -> DataFrame:
    """As ``descent_in_richest_zips`` for the ``k`` poorest ZIPs."""
    return _descent_in_chosen(incidents, geocodes, poorest_zips(zip_income, geocodes, k), year)


def decode_victim_descent(incidents: DataFrame) -> DataFrame:
    """Rows per stored descent code (NULL its own row) with its label: code, victim_descent, n."""
    counts = incidents.groupBy(F.col("vict_descent").alias("code")).agg(F.count("*").alias("n"))
    return counts.select("code", descent_label("code").alias("victim_descent"), "n")


def descent_mix_by_zip(incidents: DataFrame, geocodes: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Victims of one report year per (zip, descent code): zip, code, n."""
    lookup = tables.broadcast_if_bounded(geocode_zips(geocodes).where(F.col("zip").isNotNull()).select("lat", "lon", "zip"))
    pairs = _victims_in_year(incidents, year).join(lookup, ["lat", "lon"], "inner")
    return pairs.groupBy("zip", F.col("vict_descent").alias("code")).agg(F.count("*").alias("n"))


def incidents_per_income_zip(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame) -> DataFrame:
    """Every geocoded ZIP with an income row: zip_code, income, incidents
    (pairs with that ZIP, 0 when none) and income_rank (highest first, ties
    to the lower ZIP, NULL incomes last)."""
    lookup = tables.broadcast_if_bounded(geocode_zips(geocodes).where(F.col("zip").isNotNull()).select("lat", "lon", "zip"))
    per_zip = (
        incidents.select("lat", "lon").join(lookup, ["lat", "lon"], "inner").groupBy("zip").agg(F.count("*").alias("incidents"))
    )
    zips = income_zips_with_geocodes(zip_income, geocodes)
    joined = zips.join(per_zip.withColumnRenamed("zip", "zip_code"), "zip_code", "left")
    # One row per income ZIP: a bounded table, ranked without partitioning.
    w = Window.orderBy(F.col("income").desc_nulls_last(), F.col("zip_code").asc())
    return joined.select(
        "zip_code",
        "income",
        F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
        F.row_number().over(w).alias("income_rank"),
    )


def income_bands(zip_income: DataFrame, geocodes: DataFrame, bands: int = INCOME_BANDS) -> DataFrame:
    """Candidate ZIPs with their income band 1..bands (1 poorest): zip, band."""
    w = Window.orderBy(F.col("income").asc(), F.col("zip_code").asc())
    ranked = income_candidates(zip_income, geocodes).select(
        "zip_code", F.row_number().over(w).alias("r"), F.count("*").over(Window.partitionBy()).alias("m")
    )
    return ranked.select(
        F.col("zip_code").alias("zip"),
        (F.floor(F.lit(bands) * (F.col("r") - 1) / F.col("m")) + 1).cast("int").alias("band"),
    )


def descent_by_income_band(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame) -> DataFrame:
    """Victims per (income band, descent code) over all years: band, code, n."""
    banded_points = geocode_zips(geocodes).join(income_bands(zip_income, geocodes), "zip", "inner")
    pairs = (
        incidents.where(F.col("vict_descent").isNotNull())
        .select("lat", "lon", "vict_descent")
        .join(tables.derived_lookup(banded_points.select("lat", "lon", "band")), ["lat", "lon"], "inner")
    )
    return pairs.groupBy("band", F.col("vict_descent").alias("code")).agg(F.count("*").alias("n"))


def enrich_incidents_with_income(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame) -> DataFrame:
    """Every incident with the ZIP and income of each matching geocode;
    unmatched incidents keep one row with NULLs: dr_no, area, zip, income."""
    incomes = parse_zip_income(zip_income).select(F.col("zip_code").alias("zip"), "income")
    enriched_points = geocode_zips(geocodes).select("lat", "lon", "zip").join(incomes, "zip", "left")
    lookup = tables.derived_lookup(enriched_points)
    return incidents.select("dr_no", "area", "lat", "lon").join(lookup, ["lat", "lon"], "left").select(
        "dr_no", "area", "zip", "income"
    )


def _t(spark, d):
    return tables.incidents(spark, d), tables.geocodes(spark, d), tables.zip_income(spark, d)


def run_descent_in_richest_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return descent_in_richest_zips(*_t(spark, tables_dir))


def run_descent_in_poorest_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return descent_in_poorest_zips(*_t(spark, tables_dir))


def run_decode_victim_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_victim_descent(tables.incidents(spark, tables_dir))


def run_geocode_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode_incidents(tables.incidents(spark, tables_dir), tables.geocodes(spark, tables_dir))


def run_ungeocoded_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ungeocoded_incidents(tables.incidents(spark, tables_dir), tables.geocodes(spark, tables_dir))


def run_distinct_geocoded_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_geocoded_zips(tables.geocodes(spark, tables_dir))


def run_parse_zip_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_zip_income(tables.zip_income(spark, tables_dir))


def run_income_zips_with_geocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_zips_with_geocodes(tables.zip_income(spark, tables_dir), tables.geocodes(spark, tables_dir))


def run_richest_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return richest_zips(tables.zip_income(spark, tables_dir), tables.geocodes(spark, tables_dir))


def run_poorest_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return poorest_zips(tables.zip_income(spark, tables_dir), tables.geocodes(spark, tables_dir))


def run_descent_mix_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return descent_mix_by_zip(tables.incidents(spark, tables_dir), tables.geocodes(spark, tables_dir))


def run_incidents_per_income_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents_per_income_zip(*_t(spark, tables_dir))


def run_descent_by_income_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return descent_by_income_band(*_t(spark, tables_dir))


def run_enrich_incidents_with_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_incidents_with_income(*_t(spark, tables_dir))
