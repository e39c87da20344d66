"""Vectorised lookup of many integer keys at once."""

from __future__ import annotations

import numpy as np


class Lookup:
    """Finds the row of each known key by hashing; -1 where a key is unknown.

    Keys are distinct unsigned integers of 32 or 64 bits.
    """

    def __init__(self, keys: np.ndarray):
        width, bits = 8 * keys.dtype.itemsize, max(4, int(len(keys) * 2).bit_length())
        self.shift = keys.dtype.type(width - bits)
        self.factor = keys.dtype.type(0x9E3779B97F4A7C15 >> (64 - width) | 1)
        slots = 1 << bits
        self.rows = np.full(slots, -1, np.int32)
        self.keys = np.zeros(slots, keys.dtype)
        self.steps, rest = 0, np.arange(len(keys))
        place = self._slot(keys)
        while len(rest):
            free = rest[self.rows[place[rest]] < 0]
            self.rows[place[free]] = free
            self.keys[place[free]] = keys[free]
            rest = rest[self.rows[place[rest]] != rest]
            place[rest] = (place[rest] + 1) & (slots - 1)
            self.steps += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * self.factor) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        place = self._slot(keys)
        rows = np.where(self.keys[place] == keys, self.rows[place], -1)
        rest = np.flatnonzero(rows < 0)
        for step in range(1, self.steps):
            if not len(rest):
                break
            at = (place[rest] + step) & (len(self.rows) - 1)
            rows[rest] = np.where(self.keys[at] == keys[rest], self.rows[at], -1)
            rest = rest[(rows[rest] < 0) & (self.rows[at] >= 0)]
        return rows
