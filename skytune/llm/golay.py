"""Binary Golay code (23, 12) as a fuzzy hash of 23-bit words.

The code is perfect: each word lies within three bits of exactly one codeword.
A word also lies four bits from five more codewords when its own is three bits
away.  So of two words that differ in at most one bit, either one's own
codeword is always among the codewords near the other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
NEAR = 6  # most codewords that one word gets


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes by (byte position, byte), and error patterns by syndrome (-1: none)."""
    single = []
    rest = 1
    for _ in range(LENGTH):
        single.append(rest)
        rest <<= 1
        if rest >> CHECK_BITS:
            rest ^= GENERATOR
    syndromes = np.zeros((3, 256), np.int32)
    for place in range(3):
        for value in range(256):
            for bit in range(8):
                if value >> bit & 1 and 8 * place + bit < LENGTH:
                    syndromes[place, value] ^= single[8 * place + bit]
    found: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= single[b]
            if weight < 4 or found[syndrome][0].bit_count() == 3:
                found[syndrome].append(sum(1 << b for b in bits))
    errors = np.full((1 << CHECK_BITS, NEAR), -1, np.int32)
    for syndrome, patterns in enumerate(found):
        errors[syndrome, :len(patterns)] = patterns
    return syndromes, errors


def near_codewords(words: np.ndarray) -> np.ndarray:
    """(n, 6) indices of the codewords near each word: its own first, -1 where there are fewer."""
    syndromes, errors = _tables()
    words = words.astype(np.int32)
    at = syndromes[0, words & 255] ^ syndromes[1, words >> 8 & 255] ^ syndromes[2, words >> 16]
    patterns = errors[at]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> CHECK_BITS)
