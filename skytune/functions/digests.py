"""MD5 digests of many texts at once: seeded draws need one for every track of every request."""

from __future__ import annotations

import numpy as np

START = 0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476
TURNS = [turn for turns in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for turn in turns * 4]
SINES = np.floor(np.abs(np.sin(np.arange(1, 65))) * 2.0**32).astype(np.uint32)
AT_ONCE = 1 << 14   # digests; their words stay in the processor's cache


def _digest(prefixes: list[bytes], texts: list[bytes]) -> np.ndarray:
    """The four words of each digest, for prefixes of one length and texts of one length."""
    start, end = len(prefixes[0]), len(prefixes[0]) + len(texts[0])
    size = (end + 8) // 64 * 64 + 64
    closing = b"\x80".ljust(size - end - 8, b"\0") + (8 * end).to_bytes(8, "little")
    # A message is the sum of its two parts, each with zeros in the place of the other.
    words = lambda parts: np.ascontiguousarray(np.frombuffer(b"".join(parts), "<u4").reshape(len(parts), -1).T)
    left = words([p.ljust(size, b"\0") for p in prefixes])[:, :, None]
    right = words([bytes(start) + t + closing for t in texts])[:, None, :]
    state = [np.full((len(prefixes), len(texts)), word, np.uint32) for word in START]
    for block in range(0, size // 4, 16):
        a, b, c, d = state
        for i, turn in enumerate(TURNS):
            if i < 16:
                mixed, word = c ^ d, i
                mixed &= b
                mixed ^= d
            elif i < 32:
                mixed, word = b ^ c, (5 * i + 1) % 16
                mixed &= d
                mixed ^= c
            elif i < 48:
                mixed, word = b ^ c, (3 * i + 5) % 16
                mixed ^= d
            else:
                mixed, word = ~d, 7 * i % 16
                mixed |= b
                mixed ^= c
            mixed += a
            mixed += right[block + word] + SINES[i]
            if 4 * (block + word) < start:
                mixed += left[block + word]
            turned = mixed << np.uint32(turn)
            mixed >>= np.uint32(32 - turn)
            turned |= mixed
            turned += b
            a, b, c, d = d, turned, b, c
        state = [old + new for old, new in zip(state, (a, b, c, d), strict=True)]
    return np.stack(state, axis=-1)


def md5_halves(prefixes: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """First and last 16 hex digits, as numbers, of the MD5 digest of every prefix followed by every text."""
    rows, columns = [p.encode() for p in prefixes], [t.encode() for t in texts]
    halves = np.empty((len(rows), len(columns), 2), np.uint64)
    row_sizes, column_sizes = np.array([len(r) for r in rows]), np.array([len(c) for c in columns])
    for row_size in np.unique(row_sizes):
        for column_size in np.unique(column_sizes):
            js = np.flatnonzero(column_sizes == column_size)
            alike = np.flatnonzero(row_sizes == row_size)
            step = max(1, AT_ONCE // len(js))
            for i in range(0, len(alike), step):
                part = alike[i:i + step]
                words = _digest([rows[k] for k in part], [columns[k] for k in js])
                halves[np.ix_(part, js)] = words.astype("<u4").view(">u8")
    return halves[..., 0], halves[..., 1]
