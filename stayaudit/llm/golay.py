"""The binary Golay code of 23 bits as a fuzzy hash.

Every 23-bit word lies within three bits of exactly one of 4,096 codewords.
The keys of a word are the codewords nearest to it and to all words one bit
away: one key, or six. Two words that differ in at most two bits have such a
neighbour in common, and with it a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BITS = 23
#: The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
#: Keys that a word has at most.
MOST_KEYS = 6
#: Fills the places of a word that has fewer keys.
NO_KEY = 1 << 12


def _remainders() -> np.ndarray:
    """Each bit's remainder by the generator."""
    found, value = [], 1
    for _ in range(BITS):
        found.append(value)
        value <<= 1
        if value >> 11:
            value ^= _GENERATOR
    return np.array(found, np.int64)


def _nearest() -> np.ndarray:
    """Number of the nearest codeword for every 23-bit word."""
    bits = _remainders()
    errors = np.zeros(1 << 11, np.int64)
    for n in range(4):
        for places in combinations(range(BITS), n):
            errors[int(np.bitwise_xor.reduce(bits[list(places)], initial=0))] = sum(1 << p for p in places)
    remainder = np.zeros(1, np.int64)
    for bit in bits:
        remainder = np.concatenate([remainder, remainder ^ bit])
    return ((np.arange(1 << BITS) ^ errors[remainder]) >> 11).astype(np.int16)


class GolayHash:
    def __init__(self):
        self.nearest = _nearest()

    def keys(self, words: np.ndarray) -> np.ndarray:
        """A row of ``MOST_KEYS`` distinct keys for each word, filled up with ``NO_KEY``."""
        near = words[:, None] ^ np.array([0, *(1 << i for i in range(BITS))])
        found = np.sort(self.nearest[near].astype(np.int64), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = NO_KEY
        return np.sort(found, axis=1)[:, :MOST_KEYS]
