"""Remove passages that an earlier document already has.

A text is cut into lines, and these into clauses at punctuation marks that end a
word. Lines are compared with lines and clauses with clauses, by a hash of their
words, without regard to case and spacing. Over the whole corpus the occurrence
in the lowest document id, and there the first, is kept. Every whole line that
occurs earlier is removed, however short. Within other lines a run of
neighbouring clauses that occur earlier is removed if it has enough words; short
phrases that many texts share stay. What is removed side by side is one passage.

Spans are offsets into the original text, in characters.

Odd input: a NULL or empty text has no lines. Rows with a NULL id are neither
searched nor changed. A repeated row counts as the same document, so one of its
copies does not remove the other. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.llm.spans import replaced
from beatlens.llm.text_arrays import mixed, powers, slices, words
from beatlens.sources.tables import fresh_dir, read_table

MIN_WORDS = 25
# Shorter clauses are common by chance; they go where their neighbours go.
CLAUSE_WORDS = 4
CLAUSE_ENDS = np.isin(np.arange(256), list(b".!?,;:"))


def units(docs: DataFrame) -> DataFrame:
    """Every line, and every clause that is long enough: its place in characters and in words, and its digest."""
    names = ["doc_id", "line", "unit", "start", "end", "first_word", "end_word", "digest"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part, fold_case=True)
                n = len(found.starts)
                if not n:
                    continue
                text = found.text_of
                breaks = np.cumsum(part.data == 10)
                line_ends = np.ones(n, bool)
                line_ends[:-1] = (breaks[found.starts[1:]] > breaks[found.starts[:-1]]) | (text[1:] != text[:-1])
                clause_ends = line_ends | CLAUSE_ENDS[part.data[found.ends - 1]]
                up, down = powers(max(20, n.bit_length()))
                # Characters before each byte: bytes that don't continue one.
                chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
                for line, ends, least in ((True, line_ends, 1), (False, clause_ends, CLAUSE_WORDS)):
                    last = np.flatnonzero(ends)
                    first = np.concatenate([[0], last[:-1] + 1])
                    digest = mixed(np.add.reduceat(found.hashes * up[:n], first) * down[first])
                    keep = last - first + 1 >= least
                    first, last, digest = first[keep], last[keep], digest[keep]
                    base, word = chars[part.offsets[text[first]]], found.offsets[text[first]]
                    number = np.arange(len(first)) - np.searchsorted(text[first], text[first])
                    ids = batch.column(0).slice(part.first_row, len(part)).take(pa.array(text[first]))
                    columns = [np.full(len(first), line), number, chars[found.starts[first]] - base, chars[found.ends[last]] - base, first - word, last + 1 - word, digest.astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    return rows.mapInArrow(cut, ", ".join(f"{n} {'boolean' if n == 'line' else 'bigint'}" for n in names))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, start, end, n_words, kept_doc_id, kept_start``: passages to remove, and where each occurs first.

    ``min_words`` holds for clauses cut out of a line, not for whole lines.
    """
    found = units(docs)
    place = F.struct("doc_id", "start")
    first = found.groupBy("line", "digest").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last").select("line", "digest", "kept")
    # Stored, the first occurrences are a plain table, and Spark can split the join where one line is in very many documents.
    folder = fresh_dir(docs.sparkSession, "first-occurrences")
    first.write.parquet(folder)
    first = docs.sparkSession.read.schema(first.schema).parquet(folder)
    again = found.join(first, ["line", "digest"]).where((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("start") != F.col("kept.start")))
    again = again.dropDuplicates(["doc_id", "line", "unit"])
    # Neighbouring clauses of a document have equal differences between number and rank; clauses come before lines.
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("line", "unit"))
    runs = again.withColumn("run", F.when(F.col("line"), F.col("unit")).otherwise(F.col("unit") - rank)).groupBy("doc_id", "line", "run")
    ends = [F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")]
    runs = runs.agg(*ends, F.sum(F.col("end_word") - F.col("first_word")).alias("n_words"), F.min_by("kept", "unit").alias("kept"))
    runs = runs.where(F.col("line") | (F.col("n_words") >= min_words))
    # Runs that overlap or touch become one passage.
    in_order = Window.partitionBy("doc_id").orderBy("first_word", F.desc("end_word"), "line")
    reached = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("apart", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
    runs = runs.withColumn("passage", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    passages = runs.groupBy("doc_id", "passage").agg(*ends, F.min_by("kept", F.struct("first_word", "line")).alias("kept"))
    return passages.select(
        "doc_id", "start", "end", (F.col("end_word") - F.col("first_word")).alias("n_words"), F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start")
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of ``text``."""
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", F.lit("").alias("label")))).alias("_cuts"))
    return replaced(docs, cuts.select(F.col("doc_id").alias("_doc"), "_cuts"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the ``documents`` table that an earlier document has."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
