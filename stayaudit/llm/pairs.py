"""A table of symbol pairs for numpy: the rank of each merge and the symbol it makes."""

from __future__ import annotations

import numpy as np

#: Rank of a pair that makes nothing.
NO_MERGE = np.iinfo(np.int32).max


class PairTable:
    """Merges addressed by hash; a taken slot passes a pair on to the next."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray, made: np.ndarray):
        bits = int(len(left) * 4).bit_length()
        keys = left.astype(np.int64) << 32 | right
        self.shift, self.keys = np.uint64(64 - bits), np.full((1 << bits) + len(keys), -1, np.int64)
        self.ranks, self.made = np.full(len(self.keys), NO_MERGE, np.int32), np.zeros(len(self.keys), np.int64)
        for key, rank, symbol, slot in zip(keys.tolist(), ranks.tolist(), made.tolist(), self._slots(keys).tolist()):
            while self.keys[slot] >= 0:
                slot += 1
            self.keys[slot], self.ranks[slot], self.made[slot] = key, rank, symbol

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and product of the pair that begins at each symbol of ragged sequences; none at a sequence's end."""
        key = symbols << 32
        key[:-1] |= symbols[1:]
        key[starts[1:] - 1] = key[-1] = -2
        slot = self._slots(key)
        there = self.keys[slot]
        while len(on := np.flatnonzero((there != key) & (there >= 0))):
            slot[on] += 1
            there[on] = self.keys[slot[on]]
        return np.where(there == key, self.ranks[slot], NO_MERGE), self.made[slot]
