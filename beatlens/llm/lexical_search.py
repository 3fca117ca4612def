"""Rank documents for short texts by the terms they share, in exact integers.

A document's length gives its normaliser, and documents of equal normaliser form
a stratum of the index. Within a stratum a term's documents are ordered by how
often they hold it, so that the weight of an occurrence count is computed once for
all documents with that count. The highest count of each term bounds the score of
a whole stratum: for each item the strata are visited from the highest bound down
until none can still change the best documents found so far.

1. One pass over the texts keeps, for every document, the terms of the items that
   it holds with their counts. Document counts per term come from this table.
2. The table is dealt by normaliser, so a task sees few and large strata, and a
   frequent length is dealt over several tasks. A task indexes some thousand
   documents at a time and carries the best documents of each item along.
3. The best documents of all tasks are ranked.

Items are taken in blocks of a bounded number of terms, so any number of them can
be searched.

A term is a run of ASCII letters and digits and of characters beyond ASCII; only
A-Z are lower-cased. Terms are told apart by 64-bit hashes.

Odd input: a NULL or empty text has no terms; such an item finds nothing and such
a document is never found. Repeated items count once, and texts that share an id
are ranked apart. Repeated documents are ranked each; those without an id count in
the statistics but are not returned. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.llm.text_arrays import Words, slices, words
from beatlens.sources.tables import fresh_dir, read_table

TOP = 20
# Terms of the items that are searched at once, and documents indexed at once.
BLOCK_TERMS = 1 << 20
INDEX_DOCS = 1 << 14
# Bytes that are in no term.
BREAKS = np.array([b < 0x30 or 0x3A <= b <= 0x40 or 0x5B <= b <= 0x60 or 0x7B <= b <= 0x7F for b in range(256)])


def terms(texts) -> Words:
    return words(texts, fold_case=True, breaks=BREAKS)


def normaliser(n: int | np.ndarray, n_docs: int, n_terms: int):
    """Grows with a document's number of terms ``n`` relative to the mean."""
    return 75 + (25 * n * n_docs) // n_terms


class Items:
    """The terms of a block of items: a vocabulary, and each item's terms with their number of repeats."""

    def __init__(self, texts: list[str | None]):
        values, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in slices(pa.array(texts, pa.string())):
            found = terms(part)
            values.append(found.hashes)
            owners.append(found.text_of + part.first_row)
        self.vocabulary, of = np.unique(np.concatenate(values), return_inverse=True)
        pairs, self.repeats = np.unique(np.stack([np.concatenate(owners), of]), axis=1, return_counts=True)
        self.terms = pairs[1]
        self.bounds = np.searchsorted(pairs[0], np.arange(len(texts) + 1))


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n`` (terms of the text) and the terms of ``vocabulary`` in it (``held``, by position) with their ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = terms(part)
                at = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
                known = vocabulary[at] == found.hashes
                keys, times = np.unique(found.text_of[known] * len(vocabulary) + at[known], return_counts=True)
                text, term = np.divmod(keys, len(vocabulary))
                offsets = pa.array(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, times)]
                ids = batch.column(0).slice(part.first_row, len(part))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(found.offsets)), *lists], ["doc_id", "n", "held", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(count, "doc_id bigint, n bigint, held array<int>, counts array<int>")


def holders(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    found = counted.select("held").mapInArrow(partial, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(n_terms, np.int64)
    total[found["term"].to_numpy()] = found["n"].to_numpy()
    return total


class StratifiedIndex:
    """Some thousand documents, grouped by normaliser ``m``.

    ``runs`` are the postings with equal term, stratum and count, in that order;
    ``lists`` the runs of one term in one stratum.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, held: np.ndarray, counts: np.ndarray, sizes: np.ndarray, weights: np.ndarray):
        self.ids = ids
        strata, stratum = np.unique(m, return_inverse=True)
        self.n_strata = len(strata)
        doc = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((counts, stratum[doc], held))
        self.docs, term, counts, stratum = doc[order], held[order], counts[order], stratum[doc[order]]
        new_list = np.concatenate([[True], (np.diff(term) != 0) | (np.diff(stratum) != 0)]) if len(term) else np.zeros(0, bool)
        new_run = new_list.copy()
        new_run[1:] |= np.diff(counts) != 0
        self.runs = np.append(np.flatnonzero(new_run), len(term))
        at = self.runs[:-1]
        self.impacts = weights[term[at]] * ((1_000_000_000 * counts[at].astype(np.int64)) // (1000 * counts[at].astype(np.int64) + 12 * strata[stratum[at]]))
        self.lists = np.append(np.searchsorted(at, np.flatnonzero(new_list)), len(at))
        first = np.flatnonzero(new_list)
        self.list_stratum = stratum[first]
        self.term_lists = np.searchsorted(term[first], np.arange(len(weights) + 1))

    def best(self, own: np.ndarray, repeats: np.ndarray, top: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` highest scores, with ids, of these documents and of those already found."""
        begin, n = self.term_lists[own], np.diff(self.term_lists)[own]
        lists = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        times = np.repeat(repeats, n)
        bounds = np.zeros(self.n_strata, np.int64)
        # A list's last run has the highest count.
        np.add.at(bounds, self.list_stratum[lists], times * self.impacts[self.lists[lists + 1] - 1])
        visit = np.argsort(-bounds, kind="stable")
        visit = visit[bounds[visit] > 0]
        place = np.full(self.n_strata, -1)
        place[visit] = np.arange(len(visit))
        begin, step = 0, 1
        while begin < len(visit):
            if len(scores) >= top and bounds[visit[begin]] < scores[-1]:
                break
            here = (place[self.list_stratum[lists]] >= begin) & (place[self.list_stratum[lists]] < begin + step)
            first, last = self.lists[lists[here]], self.lists[lists[here] + 1]
            runs = np.repeat(first - (np.cumsum(last - first) - (last - first)), last - first) + np.arange(int((last - first).sum()))
            impact = np.repeat(times[here], last - first) * self.impacts[runs]
            length = self.runs[runs + 1] - self.runs[runs]
            postings = np.repeat(self.runs[runs] - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
            total = np.zeros(len(self.ids), np.int64)
            np.add.at(total, self.docs[postings], np.repeat(impact, length))
            found = np.flatnonzero(total >= (scores[-1] if len(scores) >= top else 1))
            scores, ids = np.concatenate([scores, total[found]]), np.concatenate([ids, self.ids[found]])
            order = np.lexsort((ids, -scores))[:top]
            scores, ids = scores[order], ids[order]
            begin, step = begin + step, 2 * step
        return scores, ids


def search_block(docs: DataFrame, block: DataFrame, top: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` for a bounded number of items."""
    spark = docs.sparkSession
    rows = block.toArrow()
    items = Items(rows["text"].to_pylist())
    folder = fresh_dir(spark, "term-counts")
    if not len(items.vocabulary):
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    term_counts(docs, items.vocabulary).write.parquet(folder)
    counted = spark.read.parquet(folder)
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = holders(counted, len(items.vocabulary))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_items = len(items.bounds) - 1
        none = np.zeros(0, np.int64)
        best = [(none, none)] * n_items
        waiting: list[pa.RecordBatch] = []

        def add() -> None:
            part = pa.Table.from_batches(waiting).combine_chunks()
            held = part["held"].combine_chunks()
            index = StratifiedIndex(
                part["doc_id"].to_numpy(), normaliser(part["n"].to_numpy(), n_docs, n_terms), held.flatten().to_numpy(),
                part["counts"].combine_chunks().flatten().to_numpy(), held.value_lengths().to_numpy(), weights,
            )
            for i in range(n_items):
                own = slice(items.bounds[i], items.bounds[i + 1])
                best[i] = index.best(items.terms[own], items.repeats[own], top, *best[i])

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= INDEX_DOCS:
                add()
                waiting = []
        if waiting:
            add()
        scores, ids = (np.concatenate([b[k] for b in best]) if best else none for k in (0, 1))
        owner = np.repeat(np.arange(n_items), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    # Documents of one length may be many, so they are dealt by a hash as well.
    found = counted.where("doc_id is not null and size(held) > 0").repartitionByRange("n", F.xxhash64("doc_id")).mapInArrow(search, "item bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top)
    named = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(rows))), "item_id": rows["item_id"]}))
    return ranked.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """For each item (``item_id, text``) the ``top`` documents with the highest scores: ``item_id, rank, doc_id, score``."""
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).distinct()
    # A term and its separator take two bytes at least.
    most_terms = items.agg(F.coalesce(F.sum(F.octet_length("text") / 2 + 1), F.lit(0))).first()[0]
    n_blocks = int(most_terms // BLOCK_TERMS) + 1
    blocks = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == b) for b in range(n_blocks)]
    return reduce(DataFrame.union, [search_block(docs, b, top) for b in blocks])


def run_rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for each item of the ``benchmark`` table."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
