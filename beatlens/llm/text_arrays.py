"""Words of a batch of texts as NumPy arrays.

Tasks receive texts as Arrow batches. These helpers find the words of a whole
batch at once and give each a 64-bit hash, so that no Python runs per word. A
word is a run of bytes other than ASCII white space (U+0020, U+0009 to U+000D).
Work is cut into slices of a few megabytes, which bounds the memory of a task;
a single longer text forms a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
HASHED_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool, breaks: bytes) -> np.ndarray:
    """A random value per byte, 0 for those that ``breaks`` marks; with ``fold_case`` A-Z share those of a-z."""
    values = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    values[np.frombuffer(breaks, bool)] = 0
    return values


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, 2**bits of each."""
    up = np.full(1 << bits, _BASE, _U)
    down = np.full(1 << bits, pow(_BASE, -1, 1 << 64), _U)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


@dataclass
class Texts:
    """Consecutive texts of a batch: their bytes, and where each begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray  # len(self) + 1 positions in data

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of ``Texts``: byte range and hash of each, and the range of words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = texts.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, content[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def words(texts: Texts, fold_case: bool = False, breaks: np.ndarray = IS_SPACE) -> Words:
    """The words of each text. ``breaks`` marks the bytes that end a word."""
    data, bounds = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(_U), np.zeros(len(bounds), np.int64))
    space = breaks[data]
    before = np.empty_like(space)
    before[0], before[1:] = True, space[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = True
    after = np.empty_like(space)
    after[-1], after[:-1] = True, space[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    hashes, values, word = np.empty(len(starts), _U), _byte_values(fold_case, breaks.tobytes()), 0
    while word < len(starts):
        # Each byte takes 16 more here, so only some words are hashed at a time.
        begin = int(starts[word])
        last = max(word + 1, int(np.searchsorted(ends, begin + HASHED_BYTES, "right")))
        some, at = data[begin : ends[last - 1]], starts[word:last] - begin
        up, down = powers(max(HASHED_BYTES.bit_length() - 1, int(len(some) - 1).bit_length()))
        hashes[word:last] = mixed(np.add.reduceat(values[some] * up[: len(some)], at) * down[at])
        word = last
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of each run's first word."""
    n = len(found.hashes)
    if n < size:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    left = np.repeat(found.offsets[1:], np.diff(found.offsets)) - np.arange(n)
    at = np.flatnonzero(left >= size)
    value = found.hashes[at]
    for k in range(1, size):
        value = value * _U(0xC2B2AE3D27D4EB4F) + found.hashes[at + k]
    return mixed(value), at


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds; empty ranges give 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
