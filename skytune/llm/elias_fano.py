"""Elias-Fano lists: rising numbers in about two bits each plus their low bits, with random access."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class EliasFano:
    """``count`` rising numbers; number i has its upper part at the i-th set bit of ``high``."""

    count: int
    low_bits: int
    low: bytes
    high: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode numbers from 0 that never fall."""
        values = np.asarray(values, np.int64)
        n = len(values)
        width = max(int(values[-1]) // n, 1).bit_length() - 1 if n else 0
        lows = values[:, None] >> np.arange(width) & 1
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        pack = lambda bits: np.packbits(bits, bitorder="little").tobytes()
        return cls(n, width, pack(lows.astype(np.uint8)), pack(high))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        """Set bits of ``high`` before each of its 64-byte blocks."""
        counts = np.bitwise_count(np.frombuffer(self.high, np.uint8)).astype(np.int64)
        return np.concatenate([[0], np.cumsum(np.add.reduceat(counts, np.arange(0, len(counts), 64)))])

    def select(self, i: int) -> int:
        """The i-th number."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self._ones_before, i, "right")) - 1
        bits = np.unpackbits(np.frombuffer(self.high[64 * block:64 * block + 64], np.uint8), bitorder="little")
        one = 512 * block + int(np.flatnonzero(bits)[i - self._ones_before[block]])
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        window = int.from_bytes(self.low[first // 8:(last + 7) // 8], "little") >> first % 8
        return (one - i << self.low_bits) | window & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.count * self.low_bits)
        lows = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (ones - np.arange(self.count) << self.low_bits) | lows
