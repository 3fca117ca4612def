"""Counts that describe each text: words, kinds of characters, repeated lines and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.llm.text_arrays import IS_SPACE, Texts, Words, mixed, powers, shingles, slices, sums_between, words

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)


def _bytes_in(chars: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(chars.encode())] = True
    return found


SYMBOL = _bytes_in("#*$%&|<>")
UPPER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGIT = _bytes_in("0123456789")
MARK = _bytes_in("!\"'()+,-./:;=?@[\\]^_`{}~")
# Bytes that begin a character of a word.
WORD_CHAR = ~IS_SPACE & ((np.arange(256) & 0xC0) != 0x80)


def repeated(values: np.ndarray, text: np.ndarray, first_too: bool) -> np.ndarray:
    """Which values occur before in the same text; with ``first_too`` also the first of several."""
    key = mixed(values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = True
    if first_too:
        found[order[:-1][same]] = True
    return found


def line_counts(texts: Texts, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those among them equal to an earlier line of the text."""
    data, n = texts.data, len(texts)
    breaks = np.flatnonzero(data == 10)
    begins = np.union1d(texts.offsets[:-1], breaks + 1)
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    with_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, begins)
    begins, ends = begins[with_word], ends[with_word]
    text = np.searchsorted(texts.offsets, begins, "right") - 1
    # Line ends don't count, so that the last line can equal an earlier one.
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[10] = 0
    hashes = range_hashes(data, begins, ends, values)
    again = repeated(hashes, text, first_too=False)
    return np.bincount(text, minlength=n), np.bincount(text[again], minlength=n)


def range_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of each byte range, from a random value per byte and its place in the range."""
    up, down = powers(max(20, int(max(len(data), 1) - 1).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[: len(data)], dtype=np.uint64)])
    return mixed((total[ends] - total[begins]) * down[begins])


def counts_of(texts: Texts) -> dict[str, np.ndarray]:
    found, n = words(texts), len(texts)
    text = found.text_of
    value, at = shingles(found, 3)
    again = at[repeated(value, text[at], first_too=True)]
    covered = np.zeros(len(text), bool)
    for k in range(3):
        covered[again + k] = True
    lines, dup_lines = line_counts(texts, found)
    of = lambda kind: sums_between(kind[texts.data], texts.offsets)
    return {
        "n_words": np.diff(found.offsets),
        "word_chars": of(WORD_CHAR),
        "n_symbols": of(SYMBOL),
        "n_upper": of(UPPER),
        "n_digits": of(DIGIT),
        "n_marks": of(MARK),
        "n_lines": lines,
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(text[covered], minlength=n),
        "n_distinct_words": np.bincount(text[~repeated(found.hashes, text, first_too=False)], minlength=n),
    }


def with_text_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of every document, and the counts of its text; NULL counts as empty."""
    kept = docs.select(*keep, F.col("text").cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(len(keep))):
                own = batch.slice(part.first_row, len(part)).columns[: len(keep)]
                counts = counts_of(part)
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(counts[c], pa.int64()) for c in COUNTS)], [*keep, *COUNTS])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1]] + [f"{c} bigint" for c in COUNTS])
    return kept.mapInArrow(count, schema)
