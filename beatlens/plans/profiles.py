"""Profiles of the incidents: victims, crime types, case status, method
codes and reporting delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.functions.dates import parse_report_date, report_year
from beatlens.operators.ranking import top_n_per_group
from beatlens.sources import tables
from beatlens.sources.files import write_parquet

LATE_REPORT_DAYS = 30


def victim_age_by_descent(incidents: DataFrame) -> DataFrame:
    """Per stored descent code (NULL its own group), over ages above 0:
    victims, mean_age, min_age, max_age."""
    return (
        incidents.where(F.col("vict_age") > 0)
        .groupBy("vict_descent")
        .agg(
            F.count("*").alias("victims"),
            F.avg("vict_age").alias("mean_age"),
            F.min("vict_age").alias("min_age"),
            F.max("vict_age").alias("max_age"),
        )
    )


def crime_type_top_per_area(incidents: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` crime codes per area by rows, ties to the lower code:
    area, crm_cd, n, rank."""
    counts = incidents.groupBy("area", "crm_cd").agg(F.count("*").alias("n"))
    ranked = top_n_per_group(counts, "area", [F.col("n").desc(), F.col("crm_cd").asc()], top, "rank")
    return ranked.select("area", "crm_cd", "n", "rank")


def status_mix_by_area(incidents: DataFrame) -> DataFrame:
    """Per (area, status) present: n and its share of the area's rows.

    The area totals come from the (area, status) counts, a small table, so
    no incident row is windowed.
    """
    counts = incidents.groupBy("area", "status").agg(F.count("*").alias("n"))
    totals = counts.groupBy("area").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "area").select("area", "status", "n", (F.col("n") / F.col("_total")).alias("share"))


def mocode_frequencies(incidents: DataFrame) -> DataFrame:
    """Per method code: rows whose mocodes list it at least once."""
    codes = F.array_distinct(F.split(F.trim(F.col("mocodes")), r" +"))
    exploded = incidents.where(F.col("mocodes").isNotNull()).select(F.explode(codes).alias("mocode"))
    return exploded.where(F.col("mocode") != "").groupBy("mocode").agg(F.count("*").alias("rows"))


def _delays(incidents: DataFrame) -> DataFrame:
    rptd = parse_report_date("date_rptd")
    occ = parse_report_date("date_occ")
    return incidents.select(F.year(rptd).alias("year"), F.datediff(rptd, occ).alias("delay")).where(
        F.col("delay").isNotNull()
    )


def report_delay_by_year(incidents: DataFrame, late_days: int = LATE_REPORT_DAYS) -> DataFrame:
    """Per report year: rows, mean_days, max_days and late (delay over ``late_days``)."""
    return _delays(incidents).groupBy("year").agg(
        F.count("*").alias("rows"),
        F.avg("delay").alias("mean_days"),
        F.max("delay").alias("max_days"),
        F.count_if(F.col("delay") > late_days).alias("late"),
    )


def approx_report_delay_quantiles(incidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per report year: exact n and approximate p50/p90/p99 of the delay in days.

    Per-group quantile sketches are merged across tasks; rank error at most
    1/accuracy of the group size.
    """
    agg = _delays(incidents).groupBy("year").agg(
        F.count("*").alias("n"), F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return agg.select(
        "year", "n", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"), F.col("_q")[2].alias("p99_days")
    )


# Victim age bands: lower bound of each band, in ascending order.
AGE_BAND_STARTS = (1, 18, 30, 45, 65)


def age_band(age: Column) -> Column:
    """Text label of the band of a known age (above 0), e.g. '18-29', '65+'."""
    expr = None
    for i, lo in enumerate(AGE_BAND_STARTS):
        label = f"{lo}+" if i == len(AGE_BAND_STARTS) - 1 else f"{lo}-{AGE_BAND_STARTS[i + 1] - 1}"
        cond = age >= lo
        expr = F.when(cond, F.lit(label)) if expr is None else F.when(cond, F.lit(label)).otherwise(expr)
    return F.when(age > 0, expr)


def victim_age_bands(incidents: DataFrame) -> DataFrame:
    """Victims per (descent code, age band) over known ages (above 0):
    vict_descent (NULL its own group), age_band, victims."""
    return (
        incidents.where(F.col("vict_age") > 0)
        .groupBy("vict_descent", age_band(F.col("vict_age")).alias("age_band"))
        .agg(F.count("*").alias("victims"))
    )


def incident_trend_by_area(incidents: DataFrame) -> DataFrame:
    """Rows per (area, report year) with the previous reported year of the
    same area: area, year, n, prev_year, prev_n, change (n - prev_n).

    The lag runs over the (area, year) counts, a table of areas x years."""
    counts = (
        incidents.select("area", report_year("date_rptd").alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("area", "year")
        .agg(F.count("*").alias("n"))
    )
    w = Window.partitionBy("area").orderBy("year")
    return counts.select(
        "area",
        "year",
        "n",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("n").over(w).alias("prev_n"),
        (F.col("n") - F.lag("n").over(w)).alias("change"),
    )


def run_victim_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return victim_age_bands(tables.incidents(spark, tables_dir))


def run_incident_trend_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_trend_by_area(tables.incidents(spark, tables_dir))


def area_crime_mix_shift(incidents: DataFrame, from_year: int = 2010, to_year: int = 2023) -> DataFrame:
    """How each area's mix of crime codes changed between two report years:
    area, crm_cd, from_n, to_n, from_share, to_share, share_change. A year
    without any incident in the area has NULL shares."""
    rows = incidents.select("area", "crm_cd", report_year("date_rptd").alias("year")).where(F.col("year").isin(from_year, to_year))
    counts = rows.groupBy("area", "crm_cd").agg(F.count_if(F.col("year") == from_year).alias("from_n"), F.count_if(F.col("year") == to_year).alias("to_n"))
    # A few hundred codes per area are left here.
    total = Window.partitionBy("area")
    shares = {f"{k}_share": F.try_divide(F.col(f"{k}_n").cast("double"), F.sum(f"{k}_n").over(total).cast("double")) for k in ("from", "to")}
    return counts.withColumns(shares).withColumn("share_change", F.col("to_share") - F.col("from_share"))


# Code columns of the incidents and the columns with their texts.
CODE_TEXTS = {
    "area": ("area", "area_name"),
    "crime": ("crm_cd", "crm_cd_desc"),
    "premises": ("premis_cd", "premis_desc"),
    "weapon": ("weapon_used_cd", "weapon_desc"),
    "status": ("status", "status_desc"),
}


def code_lookups(incidents: DataFrame) -> DataFrame:
    """The usual text of every code, and how many rows have another one:
    kind, code, label, n, n_other."""
    pairs = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(code).cast("string").alias("code"), F.col(text).alias("text")) for kind, (code, text) in CODE_TEXTS.items()))
    counts = incidents.select(F.explode(pairs).alias("p")).select("p.*").where("code is not null").groupBy("kind", "code", "text").agg(F.count("*").alias("n"))
    best = F.min_by("text", F.when(F.col("text").isNotNull(), F.struct(-F.col("n"), "text")))
    found = counts.groupBy("kind", "code").agg(best.alias("label"), F.max(F.when(F.col("text").isNotNull(), F.col("n"))).alias("_most"), F.sum(F.when(F.col("text").isNotNull(), F.col("n"))).alias("_named"), F.sum("n").alias("n"))
    return found.select("kind", "code", "label", "n", F.coalesce(F.col("_named") - F.col("_most"), F.lit(0)).alias("n_other"))


def build_code_lookups(incidents: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write one lookup table per kind under ``out_dir`` and return them read back."""
    write_parquet(code_lookups(incidents), out_dir, partition_by=("kind",), mode=mode)
    schema = "code string, label string, n bigint, n_other bigint, kind string"
    return incidents.sparkSession.read.schema(schema).parquet(out_dir).select("kind", "code", "label", "n", "n_other")


def run_area_crime_mix_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_crime_mix_shift(tables.incidents(spark, tables_dir))


def run_build_code_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_code_lookups(tables.incidents(spark, tables_dir), tables.fresh_dir(spark, "code_lookups"))


def run_victim_age_by_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return victim_age_by_descent(tables.incidents(spark, tables_dir))


def run_crime_type_top_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_type_top_per_area(tables.incidents(spark, tables_dir))


def run_status_mix_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_mix_by_area(tables.incidents(spark, tables_dir))


def run_mocode_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mocode_frequencies(tables.incidents(spark, tables_dir))


def run_report_delay_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_delay_by_year(tables.incidents(spark, tables_dir))


def run_approx_report_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_report_delay_quantiles(tables.incidents(spark, tables_dir))
