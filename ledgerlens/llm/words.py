"""Vectorised word hashing: all words of many texts in a few NumPy passes over their bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Text bytes hashed together; the arrays for them take about 50 times as much.
SLICE_BYTES = 1 << 18

_WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_LOWER = bytes(range(256)).lower()
#: Byte tables for ``hash_words``: 0x20 marks a separator, every other byte belongs to a word.
BY_WHITE_SPACE = bytes(0x20 if b in _WHITE_SPACE else b for b in range(256))
BY_ALPHANUMERIC = bytes(
    _LOWER[b] if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums and products of them behave like random numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % (1 << 64), dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def hash_words(texts: Sequence[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of UTF-8 ``texts`` and where each text's words begin.

    Words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``.  A word's hash depends on its
    bytes alone: prefix sums of byte value times base power, scaled back by the word's position.
    """
    joined = b" ".join([*texts, b""]).translate(table)
    data = np.frombuffer(joined, dtype=np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = np.concatenate(([False], data != 0x20, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data))
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, text_starts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` consecutive words, in order."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x2545F4914F6CDD1D) + words[k : k + n]
    return mix(out)


def slices(texts: Sequence[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``limit`` bytes each, at least one text per range."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield start, i
            start, size = i, 0
        size += len(t) + 1
    if start < len(texts):
        yield start, len(texts)
