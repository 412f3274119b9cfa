"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with NumPy.

A word is a run of bytes outside space and \\t\\n\\v\\f\\r.  Prefix sums of a
polynomial give every word, and every run of words, its hash without making
one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelflow.llm.perfect_hash import mix

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 11)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown as longer inputs come."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
                                  for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class Spans:
    """Hashes of spans ``[start, end)`` of a sequence of 64-bit values; equal spans hash alike anywhere."""

    def __init__(self, values: np.ndarray):
        up, self.down = _POWERS.upto(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offset at which each begins; a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):  # an empty column has no chunk to combine
        texts = pa.array([], pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes each; a longer row is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def string_hashes(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole string."""
    data, offsets = text_buffers(texts)
    return Spans(_BYTE_VALUES[data[offsets[0]:offsets[-1]]]).hashes(offsets[:-1] - offsets[0], offsets[1:] - offsets[0])


def hashed_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the index of each text's first word (with the total at the end)."""
    data, offsets = text_buffers(texts)
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in row_slices(offsets):
        at = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        letter = np.zeros(len(part) + 2, bool)
        letter[1:-1] = ~_IS_BLANK[part]
        begins = letter[1:-1] & ~letter[:-2]
        ends = letter[1:-1] & ~letter[2:]
        inner = at[(at > 0) & (at < len(part))]
        begins[inner] = letter[1:-1][inner]
        ends[inner - 1] = letter[1:-1][inner - 1]
        starts = np.flatnonzero(begins)
        hashes.append(Spans(_BYTE_VALUES[part]).hashes(starts, np.flatnonzero(ends) + 1))
        counts.append(np.diff(np.searchsorted(starts, at)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def rows_of(first: np.ndarray) -> np.ndarray:
    """The text each word belongs to, from the index of each text's first word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
