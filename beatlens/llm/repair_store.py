"""Store token ids compressed by a grammar, and read any part of them back.

Re-Pair: a frequent pair of neighbouring ids is replaced by a new symbol, again
and again. Each block of the store has its own rules. A batch of the most
frequent pairs is replaced at a time, from left to right, so that a pass over a
block is a few array operations. With every rule the length of its expansion
is stored, so a reader finds the symbols that cover a position and expands
those alone.

The store is a Parquet folder with one row per block, in ascending order of
document id. Odd input: a NULL or empty text is the end id alone; rows with a
NULL id come first; repeated rows are stored each on its own; an empty table
gives an empty store. Columns other than the id and the text are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.llm.text_arrays import slices
from beatlens.llm.token_ids import encoder, tokenizer_file
from beatlens.sources.tables import fresh_dir, read_table

BLOCK_TOKENS = 1 << 20
MIN_PAIR_COUNT = 24
# Words whose ids a worker keeps; a store is written on its own, so there is memory for more than elsewhere.
REMEMBERED_PIECES = 600_000
STORE = (
    "part int, block int, tokens_before bigint, n_tokens bigint, first_symbol int, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "rule_left binary, rule_right binary, rule_length binary, symbols binary"
)


def compress(ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """First new symbol, both sides of each rule, and the remaining symbols.

    Stops when no pair occurs ``min_count`` times or a pass saves under 1 %.
    """
    first = next_symbol = int(ids.max()) + 1 if len(ids) else 0
    seq = ids.astype(np.uint32)
    left, right = [], []
    while len(seq) > 1:
        pairs = seq[:-1].astype(np.uint64) << np.uint64(32) | seq[1:]
        slot = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        # One pair stands for each slot of a small hash table; the others wait for a later pass.
        holder = np.zeros(1 << 20, np.uint64)
        often = np.bincount(slot, minlength=1 << 20)
        at = np.flatnonzero(often[slot] >= min_count)
        if not len(at):
            break
        slot, pairs = slot[at], pairs[at]
        holder[slot] = pairs
        same = holder[slot] == pairs
        slot, at = slot[same], at[same]
        count = np.bincount(slot, minlength=1 << 20)
        good = count[slot] >= max(min_count, int(count.max()) // 16)
        slot, at = slot[good], at[good]
        if not len(at):
            break
        # Of overlapping pairs every second one is taken.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
        slot, at = slot[place % 2 == 0], at[place % 2 == 0]
        count = np.bincount(slot, minlength=1 << 20)
        good = count[slot] >= min_count
        slot, at = slot[good], at[good]
        if len(at) < len(seq) // 100 or not len(at):
            break
        chosen = np.flatnonzero(np.bincount(slot, minlength=1 << 20))
        left.append(holder[chosen] >> np.uint64(32))
        right.append(holder[chosen] & np.uint64(0xFFFFFFFF))
        symbol = np.zeros(1 << 20, np.uint32)
        symbol[chosen] = next_symbol + np.arange(len(chosen))
        next_symbol += len(chosen)
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq[at] = symbol[slot]
        seq = seq[keep]
    join = lambda x: np.concatenate(x).astype(np.uint32) if x else np.zeros(0, np.uint32)
    return first, join(left), join(right), seq


def rule_lengths(first: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many ids each rule expands to; a rule uses only symbols made before it."""
    lengths: list[int] = []
    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        lengths.append((lengths[a - first] if a >= first else 1) + (lengths[b - first] if b >= first else 1))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, first: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(at := np.flatnonzero(symbols >= first)) and len(left):
        rule = symbols[at] - first
        out = np.repeat(symbols, np.where(symbols >= first, 2, 1))
        at = at + np.arange(len(at))
        out[at], out[at + 1] = left[rule], right[rule]
        symbols = out
    return symbols


class Block:
    """One row of a store, decoded on demand."""

    def __init__(self, row: dict) -> None:
        read = lambda name: np.frombuffer(row[name], "<u4")
        self.first, self.left, self.right = row["first_symbol"], read("rule_left"), read("rule_right")
        self.symbols, own = read("symbols"), read("rule_length")
        lengths = np.ones(len(self.symbols), np.int64)
        new = self.symbols >= self.first
        if len(own):
            lengths[new] = own[self.symbols[new] - self.first]
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block; only the symbols that cover them are expanded."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        a = int(np.searchsorted(self.bounds, start, "right")) - 1
        b = int(np.searchsorted(self.bounds, stop, "left"))
        found = expand(self.symbols[a:b], self.first, self.left, self.right)
        return found[start - self.bounds[a] : stop - self.bounds[a]]


def write_store(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the token ids of all documents to ``folder``, in ascending order of ``doc_id``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        held: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        sizes: list[int] = []

        def stored() -> pa.RecordBatch:
            first, left, right, symbols = compress(np.concatenate(held))
            raw = [x.astype("<u4").tobytes() for x in (left, right, rule_lengths(first, left, right), symbols)]
            values = [part, block, before, sum(sizes), first, doc_ids, sizes, *raw]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())] + [pa.binary()] * 4
            names = [c.split()[0] for c in STORE.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

        for batch in batches:
            texts = batch.column(1)
            for piece in slices(texts, 1 << 20):
                rows = range(piece.first_row, piece.first_row + len(piece))
                ids, bounds = encoder(tokenizer_path, REMEMBERED_PIECES).encode([texts[r].as_py() or "" for r in rows], end_id)
                held.append(ids)
                doc_ids += batch.column(0).slice(piece.first_row, len(piece)).to_pylist()
                sizes += np.diff(bounds).tolist()
                if sum(map(len, held)) >= block_tokens:
                    yield stored()
                    block, before = block + 1, before + sum(sizes)
                    held, doc_ids, sizes = [], [], []
        if held:
            yield stored()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, STORE).write.parquet(folder)


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``doc_id, start, n_tokens, ids_crc32``, from its decoded ids."""
    store = spark.read.schema(STORE).parquet(folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()
        for batch in batches:
            for row in range(len(batch)):
                stored = batch.slice(row, 1).to_pylist()[0]
                block, bounds = Block(stored), np.cumsum([0, *stored["doc_tokens"]])
                ids = block.ids(0, stored["n_tokens"]).astype("<u4")
                crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                n = len(crc)
                columns = [pa.array(stored["doc_ids"], pa.int64()), pa.array(bounds[:-1] + stored["tokens_before"]), pa.array(np.diff(bounds)), pa.array(crc, pa.int64()), pa.array([stored["part"]] * n, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "within", "n_tokens", "ids_crc32", "part"])

    # One row per written part, so this running sum stays small.
    totals = store.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    found = store.mapInArrow(decode, "doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint, part int")
    return found.join(base, "part").select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def run_store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``documents`` table as compressed token ids and read every document back."""
    folder = fresh_dir(spark, "token-ids")
    write_store(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1, folder)
    return read_digests(spark, folder)
