"""Score texts for quality, learning from good examples and unlabelled text alone.

Positive-unlabelled learning: some documents are known to be good, the others
are a mixture of good and bad. A logistic model of text statistics minimises the
unbiased estimate of the risk that this mixture allows; where the estimated risk
on bad text falls below zero, which shows over-fitting, a step undoes it (the
non-negative correction). The share of good text among the unlabelled is itself
estimated, from how a first model ranks the two groups.

Every pass is an aggregation over all rows of a small table of statistics.

Odd input: a NULL or empty text is scored by its counts, all zero. Rows of
``labels`` with a NULL id or label are not used. Repeated documents get equal
scores. With no good example every score is 0.5. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.llm.text_stats import with_text_counts
from beatlens.sources.tables import fresh_dir, read_table

STEPS = 12
RIDGE = 1e-3
# The prior is read off where at least this share of the good examples ranks higher.
LEAST_TAIL = 0.5
FEATURES = ("symbols", "capitals", "marks", "digits", "repeats", "same_lines", "distinct", "word_length", "line_length", "words")


def features() -> dict[str, Column]:
    """Statistics of a text, each between about 0 and 1."""
    chars, n = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    lines = F.greatest("n_lines", F.lit(1))
    values = (
        F.least(F.lit(1.0), 10 * F.col("n_symbols") / chars),
        F.least(F.lit(1.0), 4 * F.col("n_upper") / chars),
        F.least(F.lit(1.0), 4 * F.col("n_marks") / chars),
        F.least(F.lit(1.0), 4 * F.col("n_digits") / chars),
        F.col("n_repeat_words") / n,
        F.col("n_dup_lines") / lines,
        F.col("n_distinct_words") / n,
        F.least(F.lit(1.0), chars / n / 20),
        F.log1p(n / lines) / 10,
        F.log1p("n_words") / 12,
    )
    return dict(zip(FEATURES, values, strict=True))


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[list(FEATURES)].to_numpy(float)])


def _sums(rows: DataFrame, weights: np.ndarray) -> dict[bool, np.ndarray]:
    """For good examples and all text: count, loss as bad, loss as good, both gradients and the curvature."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for good in (True, False):
                x = _matrix(batch[batch.good] if good else batch)
                z = x @ weights
                p = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
                curve = (x * (p * (1 - p))[:, None]).T @ x
                values = np.concatenate([[len(x), np.logaddexp(0, z).sum(), np.logaddexp(0, -z).sum()], x.T @ p, x.sum(axis=0), curve.ravel()])
                yield pd.DataFrame({"good": good, "k": np.arange(len(values)), "value": values})

    found = rows.mapInPandas(partial, "good boolean, k int, value double").groupBy("good", "k").agg(F.sum("value").alias("value")).toPandas()
    size = 3 + 2 * len(weights) + len(weights) ** 2
    out = {good: np.zeros(size) for good in (True, False)}
    for good, part in found.groupby("good"):
        out[bool(good)][part.k] = part.value
    return out


def fit(rows: DataFrame, prior: float, steps: int = STEPS) -> np.ndarray:
    """Weights that minimise the non-negative risk for a share ``prior`` of good text."""
    d = len(FEATURES) + 1
    weights = np.zeros(d)
    for _ in range(steps):
        sums = _sums(rows, weights)
        (n_good, bad_loss_good, *_), (n_all, bad_loss_all, *_) = sums[True], sums[False]
        if not n_good:
            return weights
        p_good, x_good = sums[True][3 : 3 + d] / n_good, sums[True][3 + d : 3 + 2 * d] / n_good
        p_all = sums[False][3 : 3 + d] / n_all
        curve = sums[False][3 + 2 * d :].reshape(d, d) / n_all + RIDGE * np.eye(d)
        as_bad = p_all - prior * p_good
        if bad_loss_all / n_all - prior * bad_loss_good / n_good < 0:
            gradient = -as_bad
        else:
            gradient = prior * (p_good - x_good) + as_bad
        step = np.linalg.solve(curve, gradient + RIDGE * weights)
        length = np.linalg.norm(step)
        weights = weights - step * min(1.0, 8.0 / max(length, 1e-12))
        if length < 0.05:
            break
    return weights


def scored(rows: DataFrame, weights: np.ndarray, *keep: str) -> DataFrame:
    z = sum((F.col(f) * float(w) for f, w in zip(FEATURES, weights[1:], strict=True)), F.lit(float(weights[0])))
    return rows.select(*keep, (1 / (1 + F.exp(-z))).alias("score"))


def good_share(rows: DataFrame, weights: np.ndarray) -> float:
    """Share of good text among all: the least ratio between how many of all rows
    and how many good examples rank above a score, over scores that most good examples reach."""
    bins = scored(rows, weights, "good").groupBy(F.floor(F.col("score") * 1000).alias("bin")).agg(F.count("*").alias("n"), F.count_if("good").alias("n_good"))
    found = bins.orderBy(F.desc("bin")).toPandas()  # at most 1001 rows
    if not found.n_good.sum():
        return 0.5
    tail, tail_good = found.n.cumsum() / found.n.sum(), found.n_good.cumsum() / found.n_good.sum()
    return float(np.clip((tail / tail_good)[tail_good >= LEAST_TAIL].min(), 0.05, 0.99))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Labels of ``labels`` (``doc_id, quality``) are learnt only from documents
    that are not held out, and of those only the good ones.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    trusted = labels.where((F.col("quality") == 1) & ~held_out).select("doc_id", F.lit(True).alias("good")).distinct()
    folder = fresh_dir(spark, "quality-features")
    counts = with_text_counts(docs, "doc_id").join(trusted, "doc_id", "left")
    counts.select("doc_id", held_out.alias("held_out"), F.coalesce("good", F.lit(False)).alias("good"), *(c.alias(n) for n, c in features().items())).write.parquet(folder)
    rows = spark.read.parquet(folder)
    # A first model, as if half of the text were good, ranks the rows; the ranking gives the share.
    weights = fit(rows, good_share(rows, fit(rows, 0.5)))
    result = scored(rows, weights, "doc_id", "held_out")
    return result.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every text of the ``documents`` table."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
