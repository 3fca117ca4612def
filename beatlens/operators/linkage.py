"""Find which known record a record without a key belongs to (Fellegi-Sunter record linkage).

Pairs that agree on all columns of a block are compared field by field: each field
agrees, differs or is missing on one side. How much an agreement or a difference tells
is learned from the pairs themselves by expectation maximisation, without any labelled
pair: only the counts of the distinct comparison patterns are needed, whose number is
bounded by the number of fields, so this step is small at any size of the tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from beatlens.sources.tables import fresh_dir

ROUNDS = 200
# Chance agreement starts from the frequencies of the values, with the weight of so many pairs.
PRIOR_PAIRS = 1000
AGREE, DIFFER, MISSING = "1", "0", "-"


def short_texts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Texts as 64-bit hashes: they are only compared for equality, and long ones make up most of what a join moves."""
    texts = [f for f in fields if df.schema[f].dataType == StringType()]
    return df.withColumns({f: F.when(F.col(f).isNotNull(), F.xxhash64(f)) for f in texts})


def chance_agreement(known: DataFrame, fields: Sequence[str]) -> np.ndarray:
    """Per field, how often two rows picked at random have the same value."""
    cells = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.col(f).cast("string").alias("v")) for i, f in enumerate(fields))))
    counts = known.select(cells.alias("c")).select("c.*").where("v is not null").groupBy("i", "v").agg(F.count("*").cast("double").alias("n"))
    found = {r["i"]: r["same"] for r in counts.groupBy("i").agg((F.sum(F.col("n") * F.col("n")) / F.pow(F.sum("n"), F.lit(2))).alias("same")).collect()}
    return np.clip([found.get(i, 0.5) for i in range(len(fields))], 1e-6, 1 - 1e-6)


def learned_odds(blocks: np.ndarray, patterns: list[str], counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The odds that a pair with each pattern is a match."""
    cells = np.array([list(p) for p in patterns])
    agree, differ = (cells == AGREE).astype(float), (cells == DIFFER).astype(float)
    match, other = np.full(len(chance), 0.9), chance.copy()
    share = np.full(blocks.max() + 1, 0.5)
    for _ in range(ROUNDS):
        told = agree @ np.log(match / other) + differ @ np.log((1 - match) / (1 - other))
        odds = np.exp(np.clip(told + np.log(share / (1 - share))[blocks], -500, 500))
        weight = counts * odds / (1 + odds)
        rest = counts - weight
        match = np.clip((weight @ agree + 0.9) / (weight @ (agree + differ) + 1), 1e-4, 1 - 1e-4)
        other = np.clip((rest @ agree + PRIOR_PAIRS * chance) / (rest @ (agree + differ) + PRIOR_PAIRS), 1e-6, 1 - 1e-6)
        share = np.clip(np.bincount(blocks, weight, len(share)) / np.maximum(np.bincount(blocks, counts, len(share)), 1), 1e-6, 1 - 1e-6)
    return odds


def link_records(records: DataFrame, known: DataFrame, record_key: Sequence[str], known_key: str, fields: Sequence[str], blocks: Sequence[Sequence[str]], least: float = 0.5) -> DataFrame:
    """One row per record: its key, ``known_key`` of the known record that it belongs to, and ``match_probability``.

    Both tables have all ``fields``, NULL where unknown. A record's candidates agree with it on all fields of at least one
    of ``blocks``; those fields don't count as evidence again. ``known_key`` is NULL where even the best candidate is less
    probable than ``least``. Known records may have several rows, of which the best counts.
    """
    spark = records.sparkSession
    known = short_texts(known.where(F.col(known_key).isNotNull()).select(known_key, *fields), fields)
    compact = short_texts(records.select(*record_key, *fields), fields)

    def pairs_in(i: int, block: Sequence[str]) -> DataFrame:
        theirs = known.select(known_key, *(F.col(f).alias(f if f in block else f"_{f}") for f in fields))
        compared = [F.lit(MISSING) if f in block else F.coalesce((F.col(f) == F.col(f"_{f}")).cast("int").cast("string"), F.lit(MISSING)) for f in fields]
        return compact.join(theirs, list(block)).select(*record_key, known_key, F.lit(i).alias("block"), F.concat(*compared).alias("pattern"))

    folder = fresh_dir(spark, "compared-pairs")
    reduce(DataFrame.union, [pairs_in(i, b) for i, b in enumerate(blocks)]).distinct().write.parquet(folder)
    pairs = spark.read.parquet(folder)
    seen = pairs.groupBy("block", "pattern").agg(F.count("*").alias("n")).orderBy("block", "pattern").collect()
    if not seen:
        return records.select(*record_key, F.lit(None).cast(known.schema[known_key].dataType).alias(known_key), F.lit(0.0).alias("match_probability"))
    odds = learned_odds(np.array([r["block"] for r in seen]), [r["pattern"] for r in seen], np.array([r["n"] for r in seen], float), chance_agreement(known.distinct(), fields))
    weights = spark.createDataFrame([(r["block"], r["pattern"], float(o)) for r, o in zip(seen, odds, strict=True)], "block int, pattern string, odds double")
    # One exchange by record serves both groupings.
    scored = pairs.join(F.broadcast(weights), ["block", "pattern"]).repartition(*record_key).groupBy(*record_key, known_key).agg(F.max("odds").alias("odds"))
    best = scored.groupBy(*record_key).agg(F.max(F.struct("odds", known_key)).alias("best"), F.sum("odds").alias("all"))
    probability = F.coalesce(F.col("best.odds") / (1 + F.col("all")), F.lit(0.0))
    own = list(record_key)
    return records.select(*own).join(best, own, "left").select(*own, F.when(probability >= least, F.col(f"best.{known_key}")).alias(known_key), probability.alias("match_probability"))
