"""Vectorised word scanning over Arrow text columns.

Words are runs of bytes other than blanks (``\\x20`` and ``\\x09`` to ``\\x0D``), so
UTF-8 text is scanned as bytes without building a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text scanned at a time; a single longer text is one block.
BLOCK_BYTES = 1 << 21
_HASH_WORDS = 1 << 17
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows of a string column; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the row (counted from 0) that holds it."""
    word = (data != 32) & (data - np.uint8(9) > 4)
    edges = offsets[:-1][offsets[:-1] < data.size]
    before = np.concatenate(([False], word[:-1]))
    before[edges] = False
    starts = np.flatnonzero(word & ~before)
    after = np.concatenate((word[1:], [False]))
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that their order says nothing of their origin."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(starts.size, np.uint64)
    scale = powers(_BASE, int((ends - starts).max(initial=0)) + 1)
    for at in range(0, starts.size, _HASH_WORDS):
        first, lengths = starts[at : at + _HASH_WORDS], (ends - starts)[at : at + _HASH_WORDS]
        skip = np.cumsum(lengths) - lengths
        inside = np.arange(int(lengths.sum())) - np.repeat(skip, lengths)
        letters = data[inside + np.repeat(first, lengths)]
        out[at : at + _HASH_WORDS] = np.add.reduceat(_BYTE_VALUES[letters] * scale[inside], skip)
    return mix(out)


class Digests:
    """Hashes of word sequences, each in constant time from prefix sums over the words' hashes."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers(_BASE, hashes.size))))
        self._back = powers(np.uint64(pow(int(_BASE), -1, 2**64)), hashes.size + 1)

    def of(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The digest of the ``length`` words from word ``first``."""
        return mix((self._sums[first + length] - self._sums[first]) * self._back[first])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: values.size - rest], values[rest:]) if rest else values
