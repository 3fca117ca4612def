"""Predictive models over the incidents, trained with Spark ML.

* ``predict_firearm_use``: a logistic-regression classifier of whether an
  incident involves a firearm, from area, premises, crime code, hour of day
  and victim fields, scored on held-out record numbers.
* ``forecast_monthly_counts``: next months' reported incidents per area from
  a per-area linear trend plus a calendar-month seasonal effect, fitted with
  plain aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.clock import valid_clock
from beatlens.functions.codes import is_firearm
from beatlens.functions.dates import parse_report_date
from beatlens.sources import tables

CATEGORICAL = ("area", "premis_cd", "crm_cd", "vict_sex", "vict_descent", "hour")
HELD_OUT_PERCENT = 20

# L2 penalty of the classifier: firm enough that sparse one-hot levels do not
# fit noise.
REGULARIZATION = 0.01


def firearm_features(incidents: DataFrame) -> DataFrame:
    """Model input: dr_no, label (1.0 firearm), categorical fields as text,
    the hour of a valid occurrence time and the victim age (unknown as 0)."""
    return incidents.select(
        "dr_no",
        is_firearm("weapon_used_cd").cast("double").alias("label"),
        F.col("area").cast("string").alias("area"),
        F.col("premis_cd").cast("string").alias("premis_cd"),
        F.col("crm_cd").cast("string").alias("crm_cd"),
        F.col("vict_sex").alias("vict_sex"),
        F.col("vict_descent").alias("vict_descent"),
        F.when(valid_clock("time_occ"), F.substring("time_occ", 1, 2)).alias("hour"),
        F.greatest(F.coalesce(F.col("vict_age"), F.lit(0)), F.lit(0)).cast("double").alias("vict_age"),
    )


def held_out(dr_no: str = "dr_no", percent: int = HELD_OUT_PERCENT):
    """Deterministic split by record number, so versions of one record never
    fall on both sides."""
    return F.pmod(F.xxhash64(F.col(dr_no)), F.lit(100)) < percent


def firearm_pipeline() -> Pipeline:
    indexed, encoded = [f"{c}_idx" for c in CATEGORICAL], [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*encoded, "vict_age"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=REGULARIZATION),
        ]
    )


def predict_firearm_use(incidents: DataFrame) -> DataFrame:
    """Train on about 80% of record numbers and score the rows of the others.

    Columns: dr_no, firearm (what the weapon code says), probability of a
    firearm, predicted. Without incidents to train on there is no row.
    """
    data = firearm_features(incidents)
    train = data.where(~held_out())
    if train.isEmpty():
        return incidents.sparkSession.createDataFrame([], "dr_no bigint, firearm boolean, probability double, predicted boolean")
    scored = firearm_pipeline().fit(train).transform(data.where(held_out()))
    return scored.select(
        "dr_no",
        (F.col("label") == 1).alias("firearm"),
        F.get(vector_to_array("probability"), F.lit(1)).alias("probability"),
        (F.col("prediction") == 1).alias("predicted"),
    )


def prediction_quality(scored: DataFrame) -> DataFrame:
    """One row on the output of ``predict_firearm_use``: rows, auc, accuracy and
    base_rate (accuracy of always giving the more frequent answer)."""
    labelled = scored.select(F.col("firearm").cast("double").alias("label"), "probability", "firearm", "predicted")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability").evaluate(labelled)
    return labelled.agg(
        F.count("*").alias("rows"),
        F.lit(auc).alias("auc"),
        F.avg((F.col("firearm") == F.col("predicted")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("base_rate"),
    )


FORECAST_HORIZON = 6
# A month counts as reported when it has this share of the median month's rows.
REPORTED_SHARE = 0.1


def monthly_area_counts(incidents: DataFrame) -> DataFrame:
    """Rows per (area, month index) of the report date; month index is
    year * 12 + month - 1."""
    d = parse_report_date("date_rptd")
    return (
        incidents.select("area", (F.year(d) * 12 + F.month(d) - 1).alias("m"))
        .where(F.col("m").isNotNull())
        .groupBy("area", "m")
        .agg(F.count("*").alias("n"))
    )


def forecast_from_counts(
    counts: DataFrame, last_month: int, history: int, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Fit per area on months (last_month - history, last_month] and forecast
    ``horizon`` months after ``last_month``.

    Model: n = a + b * t + s[calendar month], least squares for (a, b) on the
    window (missing months count 0), s the mean residual per calendar month.
    Columns: area, year, month, forecast (never below 0).
    """
    first = last_month - history + 1
    areas = counts.select("area").distinct()
    grid = areas.select("area", F.explode(F.sequence(F.lit(first), F.lit(last_month))).alias("m"))
    window = grid.join(counts, ["area", "m"], "left").select(
        "area", "m", F.coalesce("n", F.lit(0)).cast("double").alias("n"), (F.col("m") - F.lit(first)).cast("double").alias("t")
    )
    fit = window.groupBy("area").agg(
        F.count("*").alias("k"), F.sum("t").alias("st"), F.sum("n").alias("sn"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("n")).alias("stn"),
    )
    den = F.col("k") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("k") * F.col("stn") - F.col("st") * F.col("sn")) / den).otherwise(F.lit(0.0))
    coef = fit.select("area", slope.alias("b"), ((F.col("sn") - slope * F.col("st")) / F.col("k")).alias("a"))
    resid = window.join(coef, "area").select(
        "area", F.pmod(F.col("m"), F.lit(12)).alias("cal"), (F.col("n") - F.col("a") - F.col("b") * F.col("t")).alias("r")
    )
    seasonal = resid.groupBy("area", "cal").agg(F.avg("r").alias("s"))
    future = coef.select("area", "a", "b", F.explode(F.sequence(F.lit(last_month + 1), F.lit(last_month + horizon))).alias("m"))
    joined = future.withColumn("cal", F.pmod(F.col("m"), F.lit(12))).join(seasonal, ["area", "cal"], "left")
    value = F.col("a") + F.col("b") * (F.col("m") - F.lit(first)) + F.coalesce(F.col("s"), F.lit(0.0))
    return joined.select(
        "area",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.pmod(F.col("m"), F.lit(12)) + 1).cast("int").alias("month"),
        F.greatest(value, F.lit(0.0)).alias("forecast"),
    )


def forecast_monthly_counts(incidents: DataFrame, horizon: int = FORECAST_HORIZON, history: int | None = None) -> DataFrame:
    """Forecast the ``horizon`` months after the last reported month, per area,
    from all months since the first reported one or from the last ``history``.

    Months with hardly any rows, such as those of a mistyped year, don't
    extend the series. Without incidents there is no row.
    """
    tables.shared_root(incidents.sparkSession)
    counts = monthly_area_counts(incidents).checkpoint(eager=True)
    months = counts.groupBy("m").agg(F.sum("n").alias("n"))
    usual = months.agg((F.median("n") * REPORTED_SHARE).alias("least"))
    first, last = months.join(F.broadcast(usual), F.col("n") >= F.col("least")).agg(F.min("m"), F.max("m")).first()
    if last is None:
        return forecast_from_counts(counts, 0, 1, horizon)
    return forecast_from_counts(counts, last, history or last - first + 1, horizon)


def run_predict_firearm_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_firearm_use(tables.incidents(spark, tables_dir))


def run_forecast_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_monthly_counts(tables.incidents(spark, tables_dir))
