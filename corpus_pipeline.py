"""Turn the ``documents`` table into packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, tables_dir)``. All but the last
return the rows of ``docs`` that they keep, with the same columns.

A row without a ``doc_id`` is known by its text: it is judged like any other, and
of rows with one text a single one counts. NULL and empty texts pass the stages
unless the quality rules reject them, which they do. Columns beyond ``doc_id``,
``text``, ``lang`` and ``source`` may have any names and are kept as they are; an
empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.llm.decontaminate import benchmark_items, contaminated
from beatlens.llm.disclosure import sanitised
from beatlens.llm.jaccard_join import similar_documents
from beatlens.llm.outliers import judge_documents
from beatlens.llm.packing import pack_documents
from beatlens.llm.token_ids import tokenizer_file
from beatlens.sources.tables import derived_lookup, fresh_dir, read_table


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id, text, lang, source`` and the whole ``row``; rows without an id get one from their text."""
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(F.coalesce("text", F.lit(""))))
    own = [F.col(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in ("text", "lang", "source")]
    return docs.select(key.alias("doc_id"), *own, F.struct("*").alias("row"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``identified`` documents whose id is not in ``dropped``, in their own columns."""
    return docs.join(derived_lookup(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select("row.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Repeated rows stay or go together."""
    named = identified(docs)
    return without(named, judge_documents(named.drop("row")).where("not kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of each id."""
    named = identified(docs)
    copies = similar_documents(named.drop("row"), size=5, percent=80).where("component_id != doc_id")
    repeated = derived_lookup(named.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    one = named.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without(named.join(repeated, "doc_id", "left_anti").union(one), copies)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark. Repeated rows stay or go together."""
    named = identified(docs)
    return without(named, contaminated(named, benchmark_items(read_table(spark, tables_dir, "benchmark"))))


def remove_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and terms that give it away, by their kind. Every row stays."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    cleaned = sanitised(docs)
    return cleaned if length is None else cleaned.withColumn("n_chars", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 tokens. Every row is packed, each on its own."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("similar_documents", keep_one_of_similar),
    ("decontamination", drop_benchmark_text),
    ("private_data", remove_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, each written to the shared folder and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
