"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

1. Anchors and rows are dealt into groups of bounded size, and each pair of groups
   meets once, as blocks of a matrix product. A task keeps for each anchor only the
   best rows of its block, so pairs are never stored.
2. With the positives known, the groups meet again and keep, for each positive, the
   best rows of its window of scores.
3. What is left is shuffled by anchor and sorted by (anchor, descending score, kind,
   id) within partitions. A task reads this order as a stream: a positive opens its
   window, and the negatives that follow are handed out while it is open. No
   anchor's rows are ever held together.

Scores are inner products of the components scaled and rounded down to integers,
exact while they stay below 2**63. A shorter vector counts as filled up with zeros.

Odd input: rows without an id, label or vector, and those with a missing or
non-finite component take no part. Of rows that share an id one counts, that with
the smallest label and vector. An anchor without positives, or whose windows hold
no row, gives no rows; an empty table gives none. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.sources.tables import fresh_dir

SCALE = 256
GROUP_ROWS = 1 << 12
GROUP_ANCHORS = 1 << 11
# Anchors of a group that are multiplied at once.
ANCHORS_AT_ONCE = 256


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, v``: one row per id, with integer components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), whole.alias("v"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def products(anchors: pa.Table, rows: pa.Table) -> Iterator[np.ndarray]:
    """The scores of all rows, one anchor after the other."""
    a, b = (t["v"].combine_chunks() for t in (anchors, rows))
    width = max(int(x.value_lengths().to_numpy().max()) for x in (a, b))
    a, b = matrix(a, width), matrix(b, width)
    largest = [float(np.abs(x).max(initial=0)) for x in (a, b)]
    if width * largest[0] * largest[1] < 2**53:
        a, b = a.astype(float), b.astype(float)
    for begin in range(0, len(a), ANCHORS_AT_ONCE):
        yield from (a[begin : begin + ANCHORS_AT_ONCE] @ b.T).astype(np.int64)


def best(scores: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores among the given ones; the earlier of equal scores comes first."""
    own = scores[among]
    if len(own) > n:
        keep = own >= np.partition(own, -n)[-n]
        among, own = among[keep], own[keep]
    return among[np.argsort(-own, kind="stable")[:n]]


def meet(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, choose) -> DataFrame:
    """``anchor_id, vec_id, score`` of the rows that ``choose(anchor, labels, ids, scores)`` picks in each block."""
    row_groups, anchor_groups = -(-n_rows // GROUP_ROWS), -(-n_anchors // GROUP_ANCHORS)

    def dealt(df: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn(other, each)

    def block(some: pa.Table, these: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(some) and len(these):
            these = these.sort_by("vec_id")
            ids, labels = these["vec_id"].to_numpy(), these["label"].to_numpy()
            for anchor, scores in zip(some.drop_columns("v").to_pylist(), products(some, these), strict=True):
                picked = choose(anchor, labels, ids, scores)
                for column, values in zip(found, ([anchor["vec_id"]] * len(picked), ids[picked], scores[picked]), strict=True):
                    column.append(np.asarray(values, np.int64))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in found]
        return pa.table(columns, names=["anchor_id", "vec_id", "score"])

    left = dealt(anchors, "a", anchor_groups, "b", row_groups).groupBy("a", "b")
    right = dealt(rows, "b", row_groups, "a", anchor_groups).groupBy("a", "b")
    return left.cogroup(right).applyInArrow(block, "anchor_id bigint, vec_id bigint, score bigint")


def in_windows(pairs: DataFrame, n_negatives: int, low: int, high: int) -> DataFrame:
    """Read pairs (``anchor_id, vec_id, score, positive``) in order of falling scores and hand out negatives to open windows."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for anchor_id, fall, negative, vec_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                score = -fall
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not negative:
                    windows.append([vec_id, score, 0])
                    continue
                for window in windows:
                    if window[2] < n_negatives and low * window[1] <= 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((anchor_id, window[0], window[2], vec_id, window[1], score))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in out], schema)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    schema = pa.schema([(c, pa.int32() if c == "rank" else pa.int64()) for c in names])
    # Positives come first among equal scores, so that their window is open.
    keys = pairs.select("anchor_id", (-F.col("score")).alias("fall"), (~F.col("positive")).alias("negative"), "vec_id")
    ordered = keys.repartition("anchor_id").sortWithinPartitions(*keys.columns)
    return ordered.mapInArrow(stream, ", ".join(f"{c} {'int' if c == 'rank' else 'bigint'}" for c in names))


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95, scale: int = SCALE) -> DataFrame:
    """Per anchor and positive the first negatives that score ``low`` to ``high`` percent of the positive.

    ``vectors``: ``vec_id, label, embedding``. ``is_anchor`` is a condition on ``vec_id``. An anchor's positives are its
    ``n_positives`` best other rows of the same label. Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.
    """
    spark = vectors.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        folder = fresh_dir(spark, name)
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    rows = stored(usable_vectors(vectors, scale), "whole-vectors")
    anchors = stored(rows.where(is_anchor), "anchors")
    n_rows, n_anchors = rows.count(), anchors.count()
    if not n_anchors:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")

    def positives_of(anchor: dict, labels: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return best(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), n_positives)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = meet(anchors, rows, n_anchors, n_rows, positives_of).withColumn("place", F.row_number().over(order))
    near = stored(near.where(F.col("place") <= n_positives).drop("place"), "positives")

    def negatives_of(anchor: dict, labels: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        other = labels != anchor["label"]
        picked = [np.zeros(0, np.int64)]
        for score in anchor["scores"]:
            inside = other & (scores >= -(-low * score // 100)) & (scores <= high * score // 100)
            picked.append(best(scores, np.flatnonzero(inside), n_negatives))
        return np.unique(np.concatenate(picked))

    scored = near.groupBy("anchor_id").agg(F.collect_set("score").alias("scores")).withColumnRenamed("anchor_id", "vec_id")
    far = meet(anchors.join(scored, "vec_id"), rows, n_anchors, n_rows, negatives_of)
    return in_windows(near.withColumn("positive", F.lit(True)).union(far.withColumn("positive", F.lit(False))), n_negatives, low, high)
