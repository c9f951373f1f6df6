"""Texts of an Arrow column as flat NumPy arrays: blocks of bytes, words and word hashes.

A Python loop over words is far too slow for a corpus, so the operators that leave the
JVM look at the bytes of many texts at once. Blocks hold about a megabyte; a longer text
is read in pieces cut between words, so memory follows the longest word, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
ASCII_SPACE = bytes([0x20, *range(0x09, 0x0E)])
"""Bytes between words where a word is ``[^\\x20\\x09-\\x0D]+``."""

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of whole texts; null counts as empty.

    A run ends before it exceeds ``BLOCK_BYTES``, so only a single long text can be larger.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""

    def powers(base: int) -> np.ndarray:
        factors = np.full(BLOCK_BYTES + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return powers(int(_ODD)), powers(pow(int(_ODD), -1, 1 << 64))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    """A random number per byte; with ``lower``, A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: bytes = ASCII_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a block start and end, and each text's first word (one entry more than texts)."""
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = ends[cuts] = True
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends), np.searchsorted(start, offsets)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hashes of the words at the given spans; equal bytes give equal hashes everywhere."""
    values, (power, inverse) = _byte_values(lower), _powers()
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        begin = start[at]
        stop = max(int(np.searchsorted(end, begin + BLOCK_BYTES, "right")), at + 1)
        if end[at] - begin > BLOCK_BYTES:
            hashes[at] = _long_word(data[begin : end[at]], values, power)
        else:
            piece = data[begin : end[stop - 1]]
            total = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(values[piece] * power[: len(piece)], dtype=np.uint64, out=total[1:])
            low = start[at:stop] - begin
            hashes[at:stop] = (total[end[at:stop] - begin] - total[low]) * inverse[low]
        at = stop
    return mix(hashes + _ODD)


def _long_word(word: np.ndarray, values: np.ndarray, power: np.ndarray) -> int:
    total, step = 0, 1
    for at in range(0, len(word), BLOCK_BYTES):
        piece = word[at : at + BLOCK_BYTES]
        total += step * int(np.sum(values[piece] * power[: len(piece)], dtype=np.uint64))
        step = step * int(power[BLOCK_BYTES]) & _MASK
    return total & _MASK


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes = ASCII_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a block, A-Z read as a-z, and say where each text's words begin."""
    start, end, bounds = word_spans(data, offsets, separators)
    return hash_spans(data, start, end), bounds


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words of one text; of the whole text if it has fewer."""
    n = len(words)
    if not n:
        return words
    size = min(size, n)
    total = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        total += words[k : n - size + 1 + k] * np.uint64(pow(int(_ODD), k + 1, 1 << 64))
    return mix(total)
