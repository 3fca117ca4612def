"""Mix sources to target numbers of words, by entropy balancing.

Every document gets a rate, the number of times the mix takes it on average. Of all
rates that give each source its target, those are chosen that change the documents'
words least (smallest relative entropy), while languages are held near the share
that they have in the whole table. The solution has the form

    rate = min(most, exp(a[source] + b[language]))

and its multipliers are the optimum of a convex dual. Newton steps find them: in turn
one step for all languages and a few for all sources, from sums that Spark makes over
(source, language). A penalty on ``b`` lets a language miss its share where the
sources leave no choice; the targets of the sources hold exactly.

Rates become whole copies in groups of some hundred documents of one source, from
the longest to the shortest: each document takes over what the ones before it left
open, so a group misses its target by a few words only.

Everything is built from DataFrame functions, and runs repeat exactly.

Odd input: a NULL text has size 0. A NULL source or language is one of its own.
Repeated rows are documents of their own and share the copies evenly. An empty table
gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.sources.tables import fresh_dir, read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 2
GROUP_DOCS = 512
ROUNDS = 15
SETTLED = 1e-3
# How strongly a language is held to its share; smaller is stronger.
SLACK = 0.1


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def places(sources: DataFrame) -> DataFrame:
    """``sources`` with their ``place`` (from 0) by code point, NULL last, without sorting in one task."""
    key = F.col("source").asc_nulls_last()
    parts = stored(sources.repartitionByRange(key).withColumn("part", F.spark_partition_id()), "ordered-sources")
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    starts = parts.groupBy("part").agg(F.count("*").alias("n")).select("part", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(key))
    return parts.join(starts, "part").select(*sources.columns, (F.col("start") + within - 1).alias("place"))


def weighted_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target``: ``percent`` of all words, shared by weight.

    The weights repeat over the sources in order. A target stops at ``most`` times its source's size; the others share what is left.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    weighted = stored(places(sources).withColumn("weight", weight), "weighted-sources")
    limit = F.col("source_size") * most
    share, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(share) > limit
        now_full, all_words, given, open_weight = weighted.agg(
            F.count_if(above), F.sum("source_size"), F.sum(F.when(above, limit).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight")))
        ).first()
        if now_full == full or not open_weight:
            break
        full, share = now_full, (all_words * percent / 100 - given) / open_weight
    return weighted.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.lit(share)).alias("target"))


def source_steps(cells: DataFrame, steps: int, most: int) -> DataFrame:
    """Newton steps on the logarithm of each source's words, by its multiplier ``a``."""
    source = Window.partitionBy("source")
    # Above this, all of the source is at the limit.
    highest = F.log(F.lit(float(most))) - F.min("b").over(source)
    for _ in range(steps):
        free = F.exp(F.col("a") + F.col("b"))
        taken = F.sum(F.col("size") * F.least(F.lit(float(most)), free)).over(source)
        moving = F.sum(F.when(free <= most * (1 + 1e-9), F.col("size") * free).otherwise(0.0)).over(source)
        step = F.log(F.col("target") / taken) * F.try_divide(taken, moving)
        step = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(step, F.lit(0.0))))
        cells = cells.withColumn("a", F.round(F.least(F.col("a") + step, highest), 12))
    return cells


def balanced_rates(cells: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``source, lang, rate`` for the words (``size``) of each source and language, given each source's ``target``."""
    total = cells.agg(F.sum("size"), F.sum(F.col("size") * F.col("target") / F.col("source_size"))).first()
    factor = (total[1] or 0.0) / (total[0] or 1)
    start = F.log(F.col("target") / F.col("source_size"))
    current = stored(cells.where("size > 0 and target > 0").withColumns({"a": start, "b": F.lit(0.0)}), "rates")
    for _ in range(ROUNDS):
        free = F.exp(F.col("a") + F.col("b"))
        wish = F.sum("size") * factor
        taken = F.sum(F.col("size") * F.least(F.lit(float(most)), free))
        moving = F.sum(F.when(free <= most, F.col("size") * free).otherwise(0.0))
        step = (wish - taken - wish * SLACK * F.first("b")) / (moving + wish * SLACK)
        step = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step))
        languages = current.groupBy("lang").agg(F.round(F.first("b") + step, 12).alias("new_b"), step.alias("step"))
        languages = languages.withColumnRenamed("lang", "new_lang")
        moved = current.join(languages, F.col("lang").eqNullSafe(F.col("new_lang"))).withColumn("b", F.col("new_b"))
        current = stored(source_steps(moved.select(*cells.columns, "a", "b", "step"), 3, most), "rates").drop("step")
        moves = languages.agg(F.max(F.abs("step"))).first()[0]
        if moves is None or moves < SETTLED:
            break
    rate = F.least(F.lit(float(most)), F.exp(F.col("a") + F.col("b")))
    return source_steps(current, 8, most).select("source", "lang", F.round(rate, 9).alias("rate"))


def copies(group: Column, most: int) -> Column:
    """Copies for each entry (``size, n, rate, chance``) of an array: up to ``most`` for each of its ``n`` equal documents."""

    def take(state: Column, doc: Column) -> Column:
        wanted = state["open"] / F.greatest(doc["size"], F.lit(1)) + doc["n"] * doc["rate"]
        taken = F.greatest(F.lit(0), F.least(doc["n"] * most, F.floor(wanted + doc["chance"])))
        left = state["open"] + doc["size"] * (doc["n"] * doc["rate"] - taken)
        return F.struct(left.alias("open"), F.concat(state["taken"], F.array(taken)).alias("taken"))

    start = F.struct(F.lit(0.0).alias("open"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(group, start, take, lambda state: state["taken"])


def mixed(docs: DataFrame, most: int = MOST_COPIES, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies, source, lang``: how often the mix takes each document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("lang").cast("string"), size.alias("size"))
    rows = stored(rows.groupBy(*rows.columns).agg(F.count("*").alias("n")), "document-sizes")
    cells = rows.groupBy("source", "lang").agg(F.sum(F.col("size") * F.col("n")).alias("size"), F.sum("n").alias("docs"))
    cells = stored(cells, "source-languages")
    targets = stored(weighted_targets(cells.groupBy("source").agg(F.sum("size").alias("source_size")), weights, percent, most), "targets")
    targets = targets.withColumnRenamed("source", "of")
    cells = cells.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rates = balanced_rates(cells, most).select(F.col("source").alias("s"), F.col("lang").alias("l"), "rate")
    many = F.sum("docs").over(Window.partitionBy("source"))
    known = cells.withColumn("groups", F.ceil(many / GROUP_DOCS)).join(rates, F.col("source").eqNullSafe(F.col("s")) & F.col("lang").eqNullSafe(F.col("l")), "left")
    known = stored(known.select(F.col("source").alias("s"), F.col("lang").alias("l"), "source_size", "target", "groups", F.coalesce("rate", F.lit(0.0)).alias("rate")), "rates")

    rated = rows.join(known, F.col("source").eqNullSafe(F.col("s")) & F.col("lang").eqNullSafe(F.col("l")))
    order = F.xxhash64("doc_id", "size", "lang")
    doc = F.struct((-F.col("size")).alias("first"), order.alias("order"), "doc_id", "lang", "size", "n", "rate")
    groups = rated.groupBy("source", "source_size", "target", F.pmod(order, "groups").alias("group")).agg(F.sort_array(F.collect_list(doc)).alias("docs"))
    # The last few are rounded to the nearest, the others by chance, so that long documents get their share.
    chance = lambda d, i: F.when(i < F.size("docs") - 8, F.pmod(F.xxhash64(d["order"]), F.lit(1 << 20)) / float(1 << 20)).otherwise(0.5)
    entries = F.transform("docs", lambda d, i: F.struct(d["size"].alias("size"), d["n"].alias("n"), d["rate"].alias("rate"), chance(d, i).alias("chance")))
    taken = groups.withColumn("taken", copies(entries, most)).select("source", "source_size", "target", F.explode(F.arrays_zip("docs", "taken")).alias("d"))
    each = taken.select("source", "source_size", "target", "d.docs.*", "d.taken").withColumn("i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))))
    own = F.floor(F.col("taken") * F.col("i") / F.col("n")) - F.floor(F.col("taken") * (F.col("i") - 1) / F.col("n"))
    return each.withColumn("copies", own).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source", "lang")


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all sources of the ``documents`` table."""
    return mixed(read_table(spark, tables_dir, "documents"))
