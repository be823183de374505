"""Vectorised word and shingle hashes over Arrow text columns.

Texts arrive in tasks as Arrow string arrays. Their bytes are hashed with a
polynomial in 64-bit arithmetic: one prefix sum gives the hash of any word or
span, so no Python object is made per word. A word is a run of characters
other than space, tab, line feed, vertical tab, form feed and carriage return.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can serve as a bucket."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    h = h ^ (h >> np.uint64(29))
    h = h * _MIX
    return h ^ (h >> np.uint64(32))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_VALUES_FOLDED = _VALUES[_FOLD]
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * SLICE_BYTES)
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, np.uint64(base & _MASK))
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and the offsets at which its texts begin and end."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut an array into runs of about ``max_bytes``; a longer text forms a run of its own."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


class SpanHashes:
    """Hashes of arbitrary byte spans of one byte array."""

    def __init__(self, raw: np.ndarray, fold_case: bool = False) -> None:
        up, self._down = _power_tables(len(raw) + 1)
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((_VALUES_FOLDED if fold_case else _VALUES)[raw] * up[:len(raw)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of all words, and for each text the number of words before it."""
    inside = ~_SPACE[raw]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the number of words before it (one entry more than texts)."""
    raw, offsets = text_bytes(texts)
    first, last, counts = word_spans(raw, offsets)
    return SpanHashes(raw, fold_case)(first, last), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text each belongs to.

    A text with fewer words gives one shingle of all its words; a text
    without words gives none.
    """
    lengths = np.diff(counts)
    texts = np.repeat(np.arange(len(lengths)), np.maximum(lengths - size + 1, np.minimum(lengths, 1)))
    first = np.cumsum(np.maximum(lengths - size + 1, np.minimum(lengths, 1)))
    first = np.arange(len(texts)) - np.concatenate([[0], first])[texts] + counts[texts]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(texts), np.uint64)
    ends = counts[texts + 1]
    for k in range(size):
        part = padded[first + k]
        if k:
            part = np.where(first + k < ends, part, np.uint64(k))
        total = total * np.uint64(_BASE) + part
    return mix(total), texts
