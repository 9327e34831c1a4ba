"""Hashes of words and byte ranges for many texts at once, in NumPy."""

from __future__ import annotations

import numpy as np

from marketbars.llm.common import mix

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_KEYS = mix(np.arange(256, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD6E8FEB86659FD93
KEPT_POWERS = (2 << 20) + (1 << 17)  # a slice of texts and some room
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each.

    Up to KEPT_POWERS of them stay with the worker; more are made for one long text.
    """
    if _POWERS and len(_POWERS[0]) >= n:
        return _POWERS
    size = max(n, KEPT_POWERS)
    powers = [np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 2**64))]
    if size == KEPT_POWERS:
        _POWERS[:] = powers
    return powers


class TextHashes:
    """Running sums over the bytes of consecutive texts, from which any range's hash follows.

    ``offsets`` has the start of every text and the end of the last one. With
    ``lower``, the letters A-Z hash like a-z.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True):
        self.data, self.offsets = LOWER[data] if lower else data, offsets
        power, self.inverse = _powers(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[self.data] * power[:len(data)], out=self.total[1:])

    def ranges(self, starts, ends) -> np.ndarray:
        """Hashes of the bytes from each start up to each end; equal bytes hash equally."""
        return mix((self.total[ends] - self.total[starts]) * self.inverse[starts])

    def word_bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of words, which ASCII white space separates, and each text's first word."""
        n = len(self.data)
        word = np.zeros(n + 1, bool)
        word[:n] = ~SPACE[self.data]
        before = np.empty(n + 1, bool)
        before[0], before[1:] = False, word[:-1]
        edge = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        starts, ends = word & ~before, before & ~word
        starts[edge] = word[edge]
        ends[edge] |= before[edge]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        return starts, ends, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and the number of words before each text."""
        starts, ends, bounds = self.word_bounds()
        return self.ranges(starts, ends), bounds
