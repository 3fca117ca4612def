"""Find training documents that contain items of a benchmark.

The items form an inverted index with BM25 weights, each as a share of what the
item scores against itself. Every window of words of every document is a query,
and all items that reach the threshold are retrieved. Items are held in blocks,
and for each block and word the largest weight is known. The words with the
smallest bounds together can't reach half of the threshold, so a window is
scored in a block only if its other words bring enough (block-max WAND, for all
windows of a batch at once). A retrieved item counts if enough of the word
shingles of its question, and of its answer where it has one, are in the window.

The index is part of each task. A benchmark with more words than one index may
hold is searched in several passes over the documents.

Odd input: NULL or empty texts match nothing, nor do items without a word.
Repeated items are reported under each of their ids, repeated documents once per
row. An empty table on either side gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.llm.text_arrays import Texts, Words, shingles, slices, words
from beatlens.sources.tables import read_table

THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE_WORDS = 5
BLOCK_ITEMS = 2
MAX_INDEX_WORDS = 2_000_000
# Pairs of a word in the text and a block of items that are looked at together.
ENTRIES = 1 << 21
K1, B = 1.2, 0.75


def _word_lists(texts: list[str]) -> list[np.ndarray]:
    """Hashes of the words of each text, in order."""
    return [own for part in slices(pa.array(texts, pa.string())) for found in [words(part)] for own in np.split(found.hashes, found.offsets[1:-1])]


def _shingle_sets(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Distinct shingles of each text, given as words; a text with fewer words is compared by its words."""
    bounds, none = np.cumsum([0, *map(len, texts)]), np.zeros(0, np.int64)
    runs, at = shingles(Words(none, none, np.concatenate(texts), bounds), SHINGLE_WORDS)
    own = np.split(runs, np.searchsorted(at, bounds[1:-1]))
    return [np.unique(r if len(r) else t) for r, t in zip(own, texts, strict=True)]


class Index:
    """BM25 weights of benchmark items, by word and by block of items."""

    def __init__(self, ids: list[int], questions: list[str], answers: list[str], threshold: float) -> None:
        self.ids, self.threshold = ids, threshold
        asked, answered = _word_lists(questions), _word_lists(answers)
        self.questions, self.answers = _shingle_sets(asked), _shingle_sets(answered)
        text = [np.concatenate(both) for both in zip(asked, answered, strict=True)]
        lengths = np.array([len(t) for t in text])
        # A window is two cells of words, so that every item lies within one.
        self.cell = max(64, int(lengths.max()))
        item = np.repeat(np.arange(len(text)), lengths)
        self.words, word = np.unique(np.concatenate(text), return_inverse=True)
        pairs, often = np.unique(word * len(text) + item, return_counts=True)
        word, item = pairs // len(text), pairs % len(text)
        in_items = np.bincount(word)
        idf = np.log(1 + (len(text) - in_items + 0.5) / (in_items + 0.5))
        weight = idf[word] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[item] / lengths.mean()))
        weight /= np.bincount(item, weight, len(text))[item]
        self.word, self.item, self.weight = word, item, weight
        self.begin = np.searchsorted(word, np.arange(len(self.words) + 1))

        self.blocks = -(-len(text) // BLOCK_ITEMS)
        keys, inverse = np.unique(word * self.blocks + item // BLOCK_ITEMS, return_inverse=True)
        bound = np.zeros(len(keys))
        np.maximum.at(bound, inverse, weight)
        word, block = keys // self.blocks, keys % self.blocks
        # Per block, words in as many items come first until their bounds add up to half of the threshold.
        order = np.lexsort((word, -in_items[word], block))
        total = np.cumsum(bound[order])
        start = np.searchsorted(block[order], np.arange(self.blocks))
        total -= (total[start] - bound[order][start])[block[order]]
        common = np.zeros(len(keys), bool)
        common[order] = total < threshold / 2
        self.missing = threshold - np.bincount(block[common], bound[common], self.blocks)
        self.key_word, self.key_block, self.key_bound = word[~common], block[~common], bound[~common]
        self.key_begin = np.searchsorted(self.key_word, np.arange(len(self.words) + 1))
        self.known = np.zeros(1 << 22, bool)
        self.known[(self.words[np.diff(self.key_begin) > 0] >> np.uint64(42)).astype(np.int64)] = True

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the index, or -1."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def matches(self, texts: Texts) -> dict[tuple[int, int], tuple[float, float]]:
        """Score and overlap by (text, item)."""
        found = words(texts)
        out: dict[tuple[int, int], tuple[float, float]] = {}
        counts = np.diff(found.offsets)
        cells = counts // self.cell + 2  # the last one is empty and keeps texts apart
        first_cell = np.concatenate([[0], np.cumsum(cells)])
        at = np.flatnonzero(self.known[(found.hashes >> np.uint64(42)).astype(np.int64)])
        word = self.lookup(found.hashes[at])
        at, word = at[word >= 0], word[word >= 0]
        text = np.searchsorted(found.offsets, at, "right") - 1
        cell = first_cell[text] + (at - found.offsets[text]) // self.cell
        cell, word = np.divmod(np.unique(cell * len(self.words) + word), len(self.words))
        for window in self.reached(cell, word):
            text = int(np.searchsorted(first_cell, window, "right")) - 1
            begin = found.offsets[text] + (window - first_cell[text]) * self.cell
            end = min(begin + 2 * self.cell, found.offsets[text + 1])
            own = found.hashes[begin:end]
            if not len(own):
                continue
            word = np.unique(self.lookup(own))
            word = word[word >= 0]
            n = self.begin[word + 1] - self.begin[word]
            entry = np.repeat(self.begin[word] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            score = np.bincount(self.item[entry], self.weight[entry], len(self.ids))
            for item in np.flatnonzero(score >= self.threshold):
                overlap = min(self.contained(own, s) for s in (self.questions[item], self.answers[item]) if len(s)) if len(self.questions[item]) else 0
                if overlap >= OVERLAP:
                    out[text, int(item)] = max(out.get((text, int(item)), (0.0, 0.0)), (float(score[item]), float(overlap)))
        return out

    def reached(self, cell: np.ndarray, word: np.ndarray) -> Iterator[int]:
        """Windows (a cell and the next) whose words bring enough in some block. ``cell`` is in ascending order."""
        n = self.key_begin[word + 1] - self.key_begin[word]
        begin = 0
        while begin < len(cell):
            # As many whole cells as give a bounded number of entries, and the cell behind them.
            end = begin + max(1, int(np.searchsorted(np.cumsum(n[begin : begin + ENTRIES]), ENTRIES)))
            end = int(np.searchsorted(cell, cell[end - 1], "right"))
            some = slice(begin, int(np.searchsorted(cell, cell[end - 1] + 1, "right")))
            m = n[some]
            entry = np.repeat(self.key_begin[word[some]] - (np.cumsum(m) - m), m) + np.arange(int(m.sum()))
            width = int(cell[end - 1] - cell[begin]) + 3
            key = self.key_block[entry] * width + np.repeat(cell[some] - cell[begin] + 1, m)
            keys, place = np.unique(np.concatenate([key, key - 1]), return_inverse=True)
            bound = np.bincount(place, np.tile(self.key_bound[entry], 2), len(keys))
            enough = np.unique(keys[bound >= self.missing[keys // width] - 1e-9] % width) + int(cell[begin]) - 1
            # The last window needs the cell behind it; that cell's own window is complete in the next turn.
            yield from enough[(enough >= 0) & (enough <= cell[end - 1])].tolist()
            begin = end

    @staticmethod
    def contained(own: np.ndarray, wanted: np.ndarray) -> float:
        """Share of the shingles (or, of a short text, words) that the window has."""
        none = np.zeros(0, np.int64)
        runs = shingles(Words(none, none, own, np.array([0, len(own)])), SHINGLE_WORDS)[0]
        return float(np.isin(wanted, np.concatenate([runs, own])).mean())


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, item_id, score, overlap`` for each document and each item that it contains.

    ``items`` has ``item_id, question, answer``; the answer may be NULL.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.lower("text").alias("text"))
    schema = "doc_id bigint, item_id bigint, score double, overlap double"

    def searched(index: Index) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch.column(1)):
                    found = index.matches(part)
                    ids = batch.column(0).slice(part.first_row, len(part)).take(pa.array([t for t, _ in found], pa.int64()))
                    columns = [pa.array([index.ids[i] for _, i in found], pa.int64()), *(pa.array([v[k] for v in found.values()], pa.float64()) for k in (0, 1))]
                    yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "item_id", "score", "overlap"])

        return rows.mapInArrow(search, schema)

    result = docs.sparkSession.createDataFrame([], schema)
    held: list[tuple[int, str, str]] = []
    size = 0
    for item in items.select(F.col("item_id").cast("bigint"), F.lower("question").alias("question"), F.lower("answer").alias("answer")).toLocalIterator():
        entry = (item.item_id, item.question or "", item.answer or "")
        if not entry[1].split():
            continue
        held.append(entry)
        size += len(entry[1].split()) + len(entry[2].split())
        if size >= MAX_INDEX_WORDS:
            result = result.union(searched(Index(*map(list, zip(*held, strict=True)), threshold)))
            held, size = [], 0
    return result.union(searched(Index(*map(list, zip(*held, strict=True)), threshold))) if held else result


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """A benchmark of plain texts as items: the whole text is the question."""
    return benchmark.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def run_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the ``documents`` table that contain an item of ``benchmark``."""
    return contaminated(read_table(spark, tables_dir, "documents"), benchmark_items(read_table(spark, tables_dir, "benchmark")))
