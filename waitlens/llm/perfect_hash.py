"""A minimal perfect hash: distinct keys to the numbers 0 to n - 1, without storing the keys."""

from __future__ import annotations

import numpy as np


class PerfectHash:
    """Levels of bit arrays over keys of two 64-bit halves.

    Keys that fall alone into a slot of a level stay there, the others go on to
    the next level; a key's number is the rank of its bit.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray, spread: int = 2):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0
        while len(first):
            slots = self._slots(first, second, len(self.levels), spread * len(first))
            alone = np.bincount(slots, minlength=spread * len(first)) == 1
            self.levels.append((alone, (np.cumsum(alone) - 1 + self.size).astype(np.int32)))
            self.size += int(alone.sum())
            first, second = first[~alone[slots]], second[~alone[slots]]

    @staticmethod
    def _slots(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (first + np.uint64(level) * (second | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def number(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each key; an unknown key gets any number, or -1."""
        out = np.full(len(first), -1, dtype=np.int64)
        left = np.arange(len(first))
        for level, (alone, rank) in enumerate(self.levels):
            slots = self._slots(first[left], second[left], level, len(alone))
            hit = alone[slots]
            out[left[hit]] = rank[slots[hit]]
            left = left[~hit]
        return out
