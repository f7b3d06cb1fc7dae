"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
A text's hash values come from one running sum over its bytes: the difference of
two sums is the polynomial hash of the bytes between them, once it is multiplied
by the inverse power of the start. No Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes, which bounds the working memory of a task.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that equal low or high parts do not stay equal."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + (1 << 18))
            both = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(size, base & _MASK, dtype=np.uint64)
                steps[0] = 1
                both.append(np.multiply.accumulate(steps))
            self.up, self.down = both
        return self.up, self.down


_powers = _Powers()


@dataclass
class WordBlock:
    """The words of consecutive texts: ``first[i]:first[i + 1]`` are those of text ``rows[0] + i``."""

    rows: tuple[int, int]
    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray
    down: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """For each word, the position of its text in the block."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return mix((self.sums[self.ends] - self.sums[self.starts]) * self.down[self.starts])

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes (whole words where they are shorter)."""
        ends = np.minimum(self.starts + length, self.ends)
        return mix((self.sums[ends] - self.sums[self.starts]) * self.down[self.starts] + np.uint64(length))


def word_blocks(column: pa.Array, fold_case: bool = True) -> Iterator[WordBlock]:
    """Split a string column into word blocks, in order, each row in exactly one; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, dtype=np.uint8)
    table = _FOLDED if fold_case else _EXACT
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), n)
        yield _block(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], (row, stop), table)
        row = stop


def _block(data: np.ndarray, offsets: np.ndarray, rows: tuple[int, int], table: np.ndarray) -> WordBlock:
    size = len(data)
    up, down = _powers.upto(size + 1)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(table[data] * up[:size], out=sums[1:])
    inside = ~_SPACE[data]
    # A text's first byte starts a word even where the text before it ended in one.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[tails] = inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return WordBlock(rows, data, np.searchsorted(starts, offsets), starts, ends, sums, down, offsets[:-1])


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; runs may cross texts, which callers mask out."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    if length < 5:
        total = words[:n].copy()
        for k in range(1, length):
            total *= np.uint64(_BASE)
            total += words[k:k + n]
        return mix(total)
    up, down = _powers.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * down[:n])
