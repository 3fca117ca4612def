"""Reject documents whose text statistics are far from those of their language and source.

Two plain rules come first: too few words, or mostly repeated words. For the
rest, each text gives a vector of transformed statistics. The minimum-covariance-
determinant estimate finds the centre and spread of the bulk of these vectors:
the three quarters of the documents nearest to the centre give the next centre
and covariance, again and again. It starts from several first estimates and goes
on with the one whose covariance has the smallest determinant. Documents beyond
a cut-off of the Mahalanobis distance are rejected. All of this is aggregation
over all documents; no sample is drawn.

Estimates are made for each source of a language, each language and all
documents. A source is judged by a mean of the three, in which its own estimate
weighs more the more documents it has; no number of documents is a threshold.

Odd input: a NULL or empty text has no words and is rejected by the first rule.
NULL languages and sources form groups of their own. Repeated rows are judged
alike. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.llm.text_stats import with_text_counts
from beatlens.sources.tables import broadcast_if_bounded, derived_lookup, fresh_dir, read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BULK = 0.75
# Steps taken from every start, and then from the best one.
FIRST_STEPS, LAST_STEPS = 2, 3
# With so many documents a source's own estimate weighs as much as that of its language.
EVEN_SIZE = 50
# Chi-square with six degrees of freedom: its median, and the point that one vector in 10**9 exceeds.
CHI2_MEDIAN = 5.348
CUT_OFF = 53.1


def statistics() -> dict[str, tuple[Column, float]]:
    """Each statistic from the counts, and the least spread that a group is taken to have."""
    chars, n = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {
        "word_length": (F.log(chars / n), 0.08),
        "symbols": (F.sqrt(F.col("n_symbols") / chars), 0.03),
        "capitals": (F.sqrt(F.col("n_upper") / chars), 0.05),
        "marks": (F.sqrt(F.col("n_marks") / chars), 0.05),
        "repeats": (F.col("n_repeat_words") / n, 0.06),
        "same_lines": (F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))), 0.12),
    }


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from ``centre`` and ``inverse`` (row by row)."""
    p = len(names)
    off = [F.col(n) - F.col("centre")[i] for i, n in enumerate(names)]
    return sum(off[i] * off[j] * F.col("inverse")[i * p + j] * (1 if i == j else 2) for i in range(p) for j in range(i, p))


def _moments(vectors: DataFrame, names: list[str]) -> DataFrame:
    """Number, sums and sums of products of the vectors of each pool and start."""
    products = [F.sum(F.col(names[i]) * F.col(names[j])) for i in range(len(names)) for j in range(i, len(names))]
    return vectors.groupBy("pool", "start").agg(
        F.count("*").alias("n"), F.array(*(F.sum(n) for n in names)).alias("sums"), F.array(*products).alias("products")
    )


def _estimates(moments: DataFrame, least: np.ndarray) -> DataFrame:
    """Centre, covariance, its inverse and the logarithm of its determinant, for each pool and start."""
    p = len(least)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for r in rows.itertuples(index=False):
                mean = np.array(r.sums) / r.n
                covariance = np.zeros((p, p))
                covariance[np.triu_indices(p)] = np.array(r.products) / r.n
                covariance = covariance + np.triu(covariance, 1).T - np.outer(mean, mean) + np.diag(least**2)
                size = float(np.linalg.slogdet(covariance)[1])
                out.append((r.pool, r.start, mean.tolist(), covariance.ravel().tolist(), np.linalg.inv(covariance).ravel().tolist(), size))
            yield pd.DataFrame(out, columns=["pool", "start", "centre", "covariance", "inverse", "log_det"])

    # The few sums are stored first: Python then starts in a few tasks, not in each of the shuffle's.
    sums, folder = fresh_dir(moments.sparkSession, "moments"), fresh_dir(moments.sparkSession, "estimates")
    moments.write.parquet(sums)
    schema = "pool string, start int, centre array<double>, covariance array<double>, inverse array<double>, log_det double"
    moments.sparkSession.read.schema(moments.schema).parquet(sums).mapInPandas(solve, schema).write.parquet(folder)
    return moments.sparkSession.read.parquet(folder)


def _first_estimates(vectors: DataFrame, names: list[str], least: np.ndarray) -> DataFrame:
    """Two starts for each pool, from vectors drawn in towards the medians: each
    statistic on its own, or the whole vector to one length."""
    middle = derived_lookup(
        vectors.groupBy("pool").agg(*(F.percentile_approx(n, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{n}_at") for n in names))
    )
    at = [F.col(f"{n}_at") for n in names]
    spread = [F.greatest((q[2] - q[0]) / 1.349, F.lit(float(s))) for q, s in zip(at, least, strict=True)]
    scaled = vectors.join(middle, "pool").withColumns({f"{n}_z": (F.col(n) - q[1]) / s for n, q, s in zip(names, at, spread, strict=True)})
    z = [F.col(f"{n}_z") for n in names]
    length = F.greatest(F.sqrt(sum(x * x for x in z)), F.lit(1e-9))
    drawn_in = [[F.tanh(x) for x in z], [x / length for x in z]]
    starts = F.array(*(F.struct(F.lit(k).alias("start"), *((q[1] + s * x).alias(n) for n, q, s, x in zip(names, at, spread, own, strict=True))) for k, own in enumerate(drawn_in)))
    return _estimates(_moments(scaled.select("pool", F.explode(starts).alias("_s")).select("pool", "_s.*"), names), least)


def bulk_estimates(vectors: DataFrame, names: list[str], least: np.ndarray) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``pool``: pool, size, centre, covariance."""

    def measured(model: DataFrame) -> DataFrame:
        own = model.select("pool", "start", "centre", "inverse")
        return vectors.join(broadcast_if_bounded(own), "pool").withColumn("distance", _distance(names))

    def step(model: DataFrame) -> DataFrame:
        near = measured(model)
        bulk = derived_lookup(near.groupBy("pool", "start").agg(F.percentile_approx("distance", F.lit(BULK)).alias("_limit")))
        return _estimates(_moments(near.join(bulk, ["pool", "start"]).where("distance <= _limit"), names), least)

    model = _first_estimates(vectors, names, least)
    for _ in range(FIRST_STEPS):
        model = step(model)
    model = model.groupBy("pool").agg(F.min_by(F.struct("start", "centre", "covariance", "inverse"), F.struct("log_det", "start")).alias("_best")).select("pool", "_best.*")
    for _ in range(LAST_STEPS):
        model = step(model)
    # The bulk is narrower than the whole; the median distance shows by how much.
    scale = measured(model).groupBy("pool").agg(
        F.count("*").alias("size"), F.greatest(F.percentile_approx("distance", F.lit(0.5)) / CHI2_MEDIAN, F.lit(1.0)).alias("_scale")
    )
    return model.join(scale, "pool").select("pool", "size", "centre", F.transform("covariance", lambda c: c * F.col("_scale")).alias("covariance"))


def outlying(counts: DataFrame) -> DataFrame:
    """``counts`` with ``distance``, the squared robust distance of each row from its source."""
    spark = counts.sparkSession
    stats = statistics()
    names, least = list(stats), np.array([s for _, s in stats.values()])
    folder = fresh_dir(spark, "text-statistics")
    lang, source = (F.coalesce(F.to_json(F.struct(c)), F.lit("{}")) for c in ("lang", "source"))
    pools = {"_all": F.lit(""), "_lang": lang, "_group": F.concat(lang, source)}
    counts.withColumns({n: c for n, (c, _) in stats.items()} | pools).write.parquet(folder)
    rows = spark.read.parquet(folder)

    found = derived_lookup(bulk_estimates(rows.select(F.explode(F.array(*pools)).alias("pool"), *names), names, least))
    judged = rows.select(*pools).distinct()
    for k, pool in enumerate(pools):
        own = found.select(F.col("pool").alias(pool), "size", F.concat("centre", "covariance").alias("_own"))
        weight = F.col("size") / (F.col("size") + EVEN_SIZE)
        mean = F.zip_with("_own", "_mean", lambda a, b: a * weight + b * (1 - weight)) if k else F.col("_own")
        judged = judged.join(own, pool).withColumn("_mean", mean).drop("_own", "size")
    p = len(names)

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inverse = [np.linalg.inv(np.array(m[p:]).reshape(p, p)).ravel().tolist() for m in batch["_mean"]]
            yield pd.DataFrame({"_group": batch["_group"], "centre": [m[:p].tolist() for m in batch["_mean"]], "inverse": inverse})

    model = derived_lookup(judged.select("_group", "_mean").mapInPandas(invert, "_group string, centre array<double>, inverse array<double>"))
    return rows.join(model, "_group").withColumn("distance", _distance(names)).drop("centre", "inverse", *pools, *names)


def judge_documents(docs: DataFrame, cut_off: float = CUT_OFF) -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance``.

    ``distance`` is NULL for documents that the plain rules reject.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "text-counts")
    with_text_counts(docs, "doc_id", "lang", "source").write.parquet(folder)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = spark.read.parquet(folder).withColumn("base_failed", failed)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rest = outlying(counts.where("not base_failed"))
    rejected = counts.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return rest.select(*columns, (F.col("distance") <= cut_off).alias("kept"), "distance").union(rejected)


def run_judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every text of the ``documents`` table."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
