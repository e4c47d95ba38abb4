"""The binary (23, 12) Golay code as a locality-sensitive hash of short bit strings.

The code is perfect: each 23-bit word lies within three bits of exactly one
codeword. Two words that differ in at most two bits have a word halfway
between them, one bit from either, and that word decodes to one codeword. So
the codewords reached from a word and its one-bit neighbours (one or six of
them) always include a common one for such a pair.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each single bit, and the error pattern of up to three bits for each remainder."""
    single = np.array([_remainder(1 << bit) for bit in range(LENGTH)], dtype=np.int64)
    errors = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            errors[np.bitwise_xor.reduce(single[list(bits)])] = sum(1 << b for b in bits)
    return single, errors


def codeword_indices(words: np.ndarray, bits: int) -> np.ndarray:
    """Indices of the codewords near each word of ``bits`` bits, as a row per word.

    Column 0 decodes the word itself, the others its one-bit neighbours; a row
    repeats indices.
    """
    single, errors = _tables()
    syndrome = np.zeros_like(words)
    for bit in range(bits):
        syndrome ^= (words >> bit & 1) * single[bit]
    flips = np.concatenate([[0], 1 << np.arange(bits)])
    shifts = np.concatenate([[0], single[:bits]])
    near = (words[:, None] ^ flips) ^ errors[syndrome[:, None] ^ shifts]
    return near >> CHECK_BITS
