"""Words and word windows of whole texts as 64-bit hashes, computed on flat numpy arrays.

A word is a maximal run of bytes other than space and the control characters
0x09 to 0x0D. Texts are read as UTF-8 bytes straight from Arrow batches, a few
megabytes at a time, so memory follows the batch and not the partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20
WORDS_PER_STEP = 1 << 15

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
BYTE_STEP = 0x9E3779B97F4A7C13
WORD_STEP = 0xD1342543DE82EF9B


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _weight_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(BYTE_STEP, count), powers(pow(BYTE_STEP, -1, 1 << 64), count)


def _weights(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte step and their inverses, for at least ``length`` bytes."""
    return _weight_tables(1 << max(20, (length - 1).bit_length()))


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def hash_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False
) -> np.ndarray:
    """A 64-bit hash of each word; fold_case makes A-Z equal to a-z."""
    values = FOLDED_VALUES if fold_case else BYTE_VALUES
    hashes = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), WORDS_PER_STEP):
        a, b = starts[first : first + WORDS_PER_STEP], ends[first : first + WORDS_PER_STEP]
        inside = data[a[0] : b[-1]]
        weights, inverse = _weights(len(inside))
        letters = values[inside] * weights[: len(inside)]
        totals = np.cumsum(letters, dtype=np.uint64)
        a, b = a - a[0], b - a[0] - 1
        hashes[first : first + WORDS_PER_STEP] = (totals[b] - totals[a] + letters[a]) * inverse[a]
    return mix(hashes)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by the word it starts at."""
    if len(hashes) < size:
        return hashes[:0]
    found, covered, block, width, step = None, 0, hashes, 1, np.array([WORD_STEP], np.uint64)
    while True:
        if size & width:
            if found is None:
                found = block
            else:
                later = block[covered:]
                found = found[: len(later)] * step + later[: len(found)]
            covered += width
            if covered == size:
                return mix(found)
        block = block[:-width] * step + block[width:]
        step = step * step
        width *= 2


def text_chunks(
    batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as bytes (NULL: empty), about ``limit`` bytes each.

    A single longer text forms a slice of its own.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary())
        sizes = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
        first = 0
        while first < len(column):
            last = int(np.searchsorted(sizes, sizes[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), len(column))
            yield batch.slice(first, last - first), [x or b"" for x in column.slice(first, last - first).to_pylist()]
            first = last


class Words:
    """All words of several texts: their hashes, and where each text's words begin."""

    def __init__(self, texts: list[bytes], fold_case: bool = False):
        self.data = np.frombuffer(b"\n".join(texts), np.uint8)
        self.starts, self.ends = word_spans(self.data)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        text_ends = np.cumsum(lengths + 1)
        self.bounds = np.concatenate([[0], np.searchsorted(self.starts, text_ends)])
        self.counts = np.diff(self.bounds)
        self.hashes = hash_words(self.data, self.starts, self.ends, fold_case)

    def text_of_word(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive bounds; zero where there are none."""
    totals = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return totals[bounds[1:]] - totals[bounds[:-1]]
