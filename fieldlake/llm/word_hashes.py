"""Hashes of words and of runs of words, for whole Arrow columns at once.

Words are what ASCII white space separates. Their bytes, and the words of a run,
are read as digits of a number modulo 2**64, so that running sums give the
value of any stretch; a final mix spreads it over all bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are hashed together up to so many bytes; a longer text by itself.
BYTES_AT_ONCE = 1 << 20

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_IS_WORD = np.ones(256, bool)
_IS_WORD[[*range(0x09, 0x0E), 0x20]] = False
_AS_GIVEN = np.arange(1, 257, dtype=np.uint64)
_LOWER = _AS_GIVEN.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32


class _Powers:
    """Powers of an odd number and of its inverse, as many as were asked for."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(0, np.uint64)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (_powers(x, n) for x in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_OF_BYTES, _OF_WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


class Words(NamedTuple):
    """Word hashes of several texts, and where each text's begin (and the end)."""

    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words within a text, and the index of
        each run's first word."""
        up, down = _OF_WORDS.first(len(self.hashes) + 1)
        starts = np.arange(max(0, len(self.hashes) - length + 1))
        text_end = np.repeat(self.bounds[1:], self.counts())[: len(starts)]
        starts = starts[starts + length <= text_end]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * up[:-1], dtype=np.uint64)])
        return _mixed((sums[starts + length] - sums[starts]) * down[starts]), starts


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Word hashes of a string column; null texts have no words. With ``lower``,
    A-Z count as a-z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    digits = _LOWER if lower else _AS_GIVEN
    hashes, counts, first = [], [], 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, "right")) - 1)
        last = min(last, len(texts))
        bounds = offsets[first : last + 1] - offsets[first]
        found, starts = _words_of(data[offsets[first] : offsets[last]], bounds, digits)
        hashes.append(found)
        counts.append(np.diff(np.searchsorted(starts, bounds)))
        first = last
    total = np.cumsum(np.concatenate([np.zeros(1, np.int64), *counts]))
    return Words(np.concatenate([np.zeros(0, np.uint64), *hashes]), total)


def _words_of(data: np.ndarray, bounds: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words of texts that lie end to end."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    word = _IS_WORD[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before[inner] = after[inner - 1] = False
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    up, down = _OF_BYTES.first(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digits[data] * up, dtype=np.uint64)])
    return _mixed((sums[ends] - sums[starts]) * down[starts]), starts
