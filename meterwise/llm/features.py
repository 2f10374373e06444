"""Hashed n-gram features of whole texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from meterwise.llm.common import _LOWER, span_hashes, sums_before, words

_MULTIPLIER = np.uint32(0x9E3779B1)


def characters(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 texts as one number per character, and the rows' offsets in characters.

    ``lower`` makes A to Z equal to a to z.
    """
    data = _LOWER[data] if lower else data
    inner = (data & 0xC0) == 0x80  # bytes that continue a character
    out = data.astype(np.uint32)
    if not inner.any():
        return out, offsets
    starts = np.flatnonzero(~inner)
    out, at = out[starts], np.arange(len(starts))
    for k in range(1, 4):
        at = at[starts[at] + k < len(data)]
        at = at[inner[starts[at] + k]]
        out[at] |= data[starts[at] + k].astype(np.uint32) << np.uint32(8 * k)
    return out, np.searchsorted(starts, offsets)


def ngram_buckets(chars: np.ndarray, offsets: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The bucket of the n characters from each one on; where a text ends sooner, the last bucket + 1."""
    h = np.full(len(chars), n, np.uint32)
    for k in range(n):
        h[: len(chars) - k] = (h[: len(chars) - k] ^ chars[k:]) * _MULTIPLIER
        h ^= h >> np.uint32(15)
    out = (h >> np.uint32(32 - bits)).astype(np.int64)
    ends = offsets[1:]
    for k in range(1, n):
        last = ends - k
        out[last[last >= offsets[:-1]]] = 1 << bits
    return out


def word_buckets(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each word, then each row's first word.

    A word that repeats the one before it goes to bucket 0: runs of the same
    word look alike whatever the word is.
    """
    starts, ends, rows = words(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), rows
    h = span_hashes(sums_before(data), starts, ends)
    out = (h >> np.uint64(64 - bits)).astype(np.int64)
    same = np.flatnonzero(h[1:] == h[:-1]) + 1
    out[np.setdiff1d(same, rows, assume_unique=False)] = 0
    return out, rows
