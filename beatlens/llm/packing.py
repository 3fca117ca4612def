"""Pack documents into training sequences of a fixed number of tokens.

Whether pieces fit together depends on their lengths alone, and there are at
most ``capacity`` different lengths. So the search works on the number of
pieces of each length, which stays small however large the corpus is, and a
packing is a list of patterns (lengths that share a sequence) with how often
each is used. A grouping genetic algorithm evolves such packings on islands,
one task each: crossover injects whole well-filled sequences of one parent
into another, removes what is then packed twice and best-fits the displaced
pieces; after each round the best packing of an island moves to the next one.
Pieces then look up their place by their rank among pieces of equal length.

Odd input: a NULL or empty text is a document of the end id alone. Repeated
rows are packed each on its own. An empty table gives no rows. Columns other
than the id and the text are not read.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.llm.text_arrays import slices
from beatlens.llm.token_ids import encoder, tokenizer_file
from beatlens.sources.tables import fresh_dir, read_table

CAPACITY = 2048
ISLANDS = 6
ROUNDS = 3
GENERATIONS = 6
POPULATION = 6
Packing = list[tuple[tuple[int, ...], int]]

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, chunk int, nth bigint"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise each document and cut those longer than ``capacity``; only the first piece may be shorter.

    ``nth`` numbers the pieces of one length within ``chunk``, the task that read them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, chunk = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            ids_of, texts = batch.column(0).to_pylist(), batch.column(1)
            for part in slices(texts, 1 << 20):
                rows = range(part.first_row, part.first_row + len(part))
                ids, bounds = encoder(tokenizer_path).encode([texts[r].as_py() or "" for r in rows], end_id)
                out: list[tuple] = []
                for row, begin, end in zip(rows, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    at = begin
                    piece = 0
                    while at < end:
                        size = (end - at) % capacity or capacity
                        crc = zlib.crc32(ids[at : at + size].astype("<u4").tobytes())
                        out.append((ids_of[row], piece, at - begin, size, crc, chunk, int(seen[size])))
                        seen[size] += 1
                        at, piece = at + size, piece + 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "chunk", "nth"]
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def used(packing: Packing) -> int:
    return sum(n for _, n in packing)


def badness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Number of sequences; among equals, packings with fuller and emptier sequences are better."""
    return used(packing), -sum(n * (sum(p) / capacity) ** 2 for p, n in packing)


def best_fit(left: np.ndarray, capacity: int, rng: np.random.Generator, whim: float = 0.0) -> Packing:
    """Pack all of ``left`` (pieces per length), each time with the longest piece that fits.

    With probability ``whim`` the next longest one is taken instead. A pattern
    repeats as long as all its pieces last, so there are about as many
    patterns as lengths. ``left`` is used up.
    """
    packing: Packing = []
    lengths = np.flatnonzero(left)
    while len(lengths):
        pattern, gap, times = Counter(), capacity, None
        fitting = len(lengths)
        while fitting:
            k = fitting - 1
            if whim and k and pattern and lengths[k] != gap and rng.random() < whim:
                k -= 1
            size = int(lengths[k])
            if left[size] > pattern[size]:
                pattern[size] += 1
                gap -= size
                fitting = min(int(np.searchsorted(lengths, gap, "right")), k + 1)
            else:
                fitting = k
        times = min(int(left[size]) // n for size, n in pattern.items())
        packing.append((tuple(pattern.elements()), times))
        for size, n in pattern.items():
            left[size] -= n * times
        lengths = lengths[left[lengths] > 0]
    return packing


def crossed(one: Packing, other: Packing, pieces: np.ndarray, capacity: int, rng: np.random.Generator) -> Packing:
    """Inject well-filled sequences of ``other`` into ``one`` and best-fit what they displace."""
    left = pieces.copy()
    child: Counter = Counter()

    def take(pattern: tuple[int, ...], times: int) -> None:
        need = Counter(pattern)
        times = min(times, *(int(left[size]) // n for size, n in need.items()))
        if times:
            child[tuple(sorted(pattern))] += times
            for size, n in need.items():
                left[size] -= n * times

    fill = np.array([sum(p) for p, _ in other])
    for k in np.flatnonzero((fill >= np.median(fill)) & (rng.random(len(other)) < 0.5)):
        take(*other[k])
    # The emptiest sequences of the receiving parent are dissolved.
    keep = sorted(one, key=lambda x: -sum(x[0]))
    for pattern, times in keep[: max(1, int(len(keep) * 0.95))]:
        take(pattern, times)
    # Displaced pieces go into the tightest gap that holds them, the rest into new sequences.
    gaps = sorted((capacity - sum(p), p) for p in child if sum(p) < capacity)
    for size in np.flatnonzero(left)[::-1].tolist():
        for gap, pattern in gaps:
            if not left[size]:
                break
            if gap >= size and child[pattern]:
                times = min(int(left[size]), child[pattern])
                child[pattern] -= times
                child[tuple(sorted((*pattern, size)))] += times
                left[size] -= times
    return [(p, n) for p, n in child.items() if n] + best_fit(left, capacity, rng)


def evolve(population: list[Packing], pieces: np.ndarray, capacity: int, seed: int) -> list[Packing]:
    """One island's round: the population after some generations, best first. Stops at the lower bound."""
    rng = np.random.default_rng(seed)
    least = -(-int((pieces * np.arange(len(pieces))).sum()) // capacity)
    population = sorted(population, key=lambda p: badness(p, capacity))
    while len(population) < POPULATION and not (population and used(population[0]) == least):
        population.append(best_fit(pieces.copy(), capacity, rng, whim=0.1 * (len(population) > 0)))
        population.sort(key=lambda p: badness(p, capacity))
    for _ in range(GENERATIONS):
        if used(population[0]) == least or len(population) < 2:
            break
        a, b = rng.choice(len(population), 2, replace=False)
        population.append(crossed(population[min(a, b)], population[max(a, b)], pieces, capacity, rng))
        population = sorted(population, key=lambda p: badness(p, capacity))[:POPULATION]
    return population


def search(spark: SparkSession, pieces: np.ndarray, capacity: int = CAPACITY, islands: int = ISLANDS, rounds: int = ROUNDS) -> Packing:
    """The best packing that islands find for ``pieces[length]`` pieces of each length."""

    def island_round(turn: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = pd.concat(batches)
            island = int(rows.island.iloc[0])
            start = [[(tuple(p), n) for p, n in json.loads(x)] for x in sorted(rows.packing) if x]
            found = evolve(start, pieces, capacity, 1000 * turn + island)
            # The best stays and also moves on to the next island.
            best = [(island, found[0]), ((island + 1) % islands, found[0])]
            best += [(island, p) for p in found[1:3]]
            yield pd.DataFrame({"island": [i for i, _ in best], "packing": [json.dumps(p) for _, p in best], "sequences": [used(p) for _, p in best]})

        return run

    state = spark.range(islands).select(F.col("id").cast("int").alias("island"), F.lit("").alias("packing"))
    for turn in range(rounds):
        # Each island is a partition, and so a task, of its own.
        each = state.select("island", "packing").repartitionById(islands, "island")
        state = each.mapInPandas(island_round(turn), "island int, packing string, sequences bigint")
    best = state.orderBy("sequences", "packing").limit(1).collect()[0].packing
    return [(tuple(p), n) for p, n in json.loads(best)]


def placed(pieces: DataFrame, capacity: int = CAPACITY, islands: int = ISLANDS, rounds: int = ROUNDS) -> DataFrame:
    """Give every row of a stored ``token_pieces`` table its sequence_id and offset."""
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    chunks = pieces.groupBy("chunk", "length").agg(F.count("*").alias("n"))
    for row in chunks.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        counts[row.length] = row.n
    packing = search(spark, counts, capacity, islands, rounds) if counts.any() else []

    # Per length: from which rank on pieces go to which sequences, at which offset.
    slots: list[tuple[int, int, int, int, int]] = []
    rank, sequence = np.zeros(capacity + 1, np.int64), 0
    for pattern, times in packing:
        offset = 0
        for size, n in sorted(Counter(pattern).items()):
            slots.append((size, int(rank[size]), sequence, n, offset))
            rank[size] += n * times
            offset += n * size
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    keys = (table[:, 0] << 50) + table[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder.cache_clear()  # all texts are tokenised by now
        for rows in batches:
            rank = (rows.before + rows.nth).to_numpy(np.int64)
            size = rows.length.to_numpy(np.int64)
            slot = table[np.searchsorted(keys, (size << 50) + rank, "right") - 1]
            turn = rank - slot[:, 1]
            rows["sequence_id"] = slot[:, 2] + turn // slot[:, 3]
            rows["offset"] = slot[:, 4] + turn % slot[:, 3] * size
            yield rows[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.select("chunk", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["chunk", "length"])
    return ranked.mapInPandas(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with the sequence and offset of each.

    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``; the
    pieces are written to the shared folder once, so no text is tokenised twice.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "pieces")
    token_pieces(docs, tokenizer_path, end_id, capacity).write.parquet(folder)
    return placed(spark.read.schema(PIECES).parquet(folder), capacity)


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
