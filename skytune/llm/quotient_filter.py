"""Counting quotient filters: exact counters of word-id phrases in little space.

A phrase of up to four word ids is one number of fixed width.  A permutation
that can be undone spreads these numbers evenly.  The top bits of the result
(the quotient) are kept as places in a sorted list, at about two bits an entry,
and only the rest (the remainder) is written out, so nothing is lost.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

MAX_WORDS = 4
ROUNDS = 4
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio
HEADER = "<IBBB"  # entries, quotient bits, bytes of a remainder, bytes of a counter


@dataclass(frozen=True)
class PhraseKeys:
    """Two-part numbers for phrases of word ids from 1 to 2^bits - 1; 0 fills up short phrases."""

    bits: int

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 32:
            raise ValueError("word ids must have 1 to 32 bits")

    @property
    def half(self) -> int:
        return 2 * self.bits

    def _mix(self, part: np.ndarray, turn: int) -> np.ndarray:
        mixed = (part + np.uint64(turn + 1)) * MULTIPLIER
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MULTIPLIER
        return mixed >> np.uint64(64 - self.half)

    def permute(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pack four columns of ids and spread the numbers evenly, by a Feistel network."""
        shift = np.uint64(self.bits)
        high, low = words[0] << shift | words[1], words[2] << shift | words[3]
        for turn in range(ROUNDS):
            high, low = low, high ^ self._mix(low, turn)
        return high, low

    def restore(self, high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
        """Undo ``permute``."""
        for turn in reversed(range(ROUNDS)):
            high, low = low ^ self._mix(high, turn), high
        shift, mask = np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        return [high >> shift, high & mask, low >> shift, low & mask]


def count_keys(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the keys and add up the counts of equal ones."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.ones(len(high), bool)
    first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    at = np.flatnonzero(first)
    return high[at], low[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def write_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, high_bits: int, half: int) -> bytes:
    """Filter of sorted, distinct keys whose high part has ``high_bits`` bits and whose low part ``half``."""
    n = len(high)
    quotient_bits = min(high_bits, max(n, 1).bit_length() - 1)
    rest_bits = high_bits - quotient_bits
    quotient = (high >> np.uint64(rest_bits)).astype(np.int64) if rest_bits < 64 else np.zeros(n, np.int64)
    rest = high & np.uint64((1 << rest_bits) - 1)
    remainders = np.empty((n, 2), "<u8")
    remainders[:, 0] = low if half == 64 else rest << np.uint64(half) | low
    remainders[:, 1] = rest if half == 64 else rest >> np.uint64(64 - half)
    places = np.zeros(n + (1 << quotient_bits), bool)
    places[np.arange(n) + quotient] = True
    many = counts > 1
    counters = counts[many].astype(np.min_scalar_type(int(counts.max(initial=1))))
    width = (rest_bits + half + 7) // 8
    return b"".join([struct.pack(HEADER, n, quotient_bits, width, counters.itemsize), np.packbits(places).tobytes(),
                     remainders.view(np.uint8).reshape(n, 16)[:, :width].tobytes(), np.packbits(many).tobytes(),
                     counters.tobytes()])


def read_filter(data: bytes, high_bits: int, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and counts of a filter, sorted as they were written."""
    n, quotient_bits, width, counter_bytes = struct.unpack_from(HEADER, data)
    at = struct.calcsize(HEADER)
    bits = n + (1 << quotient_bits)
    places = np.unpackbits(np.frombuffer(data, np.uint8, (bits + 7) // 8, at), count=bits)
    at += (bits + 7) // 8
    remainders = np.zeros((n, 16), np.uint8)
    remainders[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
    at += n * width
    many = np.unpackbits(np.frombuffer(data, np.uint8, (n + 7) // 8, at), count=n).astype(bool)
    counts = np.ones(n, np.int64)
    counts[many] = np.frombuffer(data, f"<u{counter_bytes}", int(many.sum()), at + (n + 7) // 8)
    parts = remainders.view("<u8")
    rest_bits = high_bits - quotient_bits
    if half == 64:
        low, rest = parts[:, 0], parts[:, 1]
    else:
        low = parts[:, 0] & np.uint64((1 << half) - 1)
        rest = parts[:, 0] >> np.uint64(half) | parts[:, 1] << np.uint64(64 - half)
    quotient = (np.flatnonzero(places) - np.arange(n)).astype(np.uint64)
    return (quotient << np.uint64(rest_bits) | rest if rest_bits < 64 else rest), low, counts


def merge_filters(filters: list[bytes], high_bits: int, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and added-up counts of several filters of the same range."""
    parts = [read_filter(f, high_bits, half) for f in filters]
    return count_keys(*(np.concatenate(column) for column in zip(*parts, strict=True)))
