"""Fuzzy hash keys from the binary Golay code.

Every 23-bit word lies within 3 bits of exactly one of the 4096 codewords. Taking as keys all codewords
within 4 bits (one or six of them), two words that differ in at most 2 bits share a key: the codeword
nearest to a word half-way between them is within 4 bits of both.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
CHECK_BITS = 11
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011
#: Codewords within 4 bits of a word: at most so many.
MOST_KEYS = 6


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of words, as polynomials over two elements, by the generator."""
    rest = words.astype(np.uint32)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest ^= ((rest >> bit) & 1) * np.uint32(GENERATOR << (bit - CHECK_BITS))
    return rest


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 bits and of the high 11, and for each syndrome its errors of up to 4 bits.

    Unused places repeat the first error.
    """
    errors = np.array([sum(1 << bit for bit in bits) for n in range(5) for bits in combinations(range(LENGTH), n)], np.uint32)
    table = np.zeros((1 << CHECK_BITS, MOST_KEYS), np.uint32)
    found = np.zeros(1 << CHECK_BITS, int)
    for error, syndrome in zip(errors.tolist(), _syndromes(errors).tolist(), strict=True):
        if found[syndrome] == 0:
            table[syndrome] = error
        table[syndrome, found[syndrome]] = error
        found[syndrome] += 1
    return _syndromes(np.arange(1 << 12)), _syndromes(np.arange(1 << 11) << 12), table


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word the 12-bit numbers of the codewords within 4 bits, one row of six places.

    A word with one such codeword has it in every place.
    """
    low, high, table = _tables()
    words = words.astype(np.uint32)
    errors = table[low[words & 0xFFF] ^ high[words >> 12]]
    return (words[:, None] ^ errors) >> CHECK_BITS  # the code is systematic: its high 12 bits tell a codeword
