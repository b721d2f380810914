"""Removal of passages that several documents share, by content-defined chunking.

A gear rolling hash of the last bytes decides where chunks end, so a passage
falls into the same chunks wherever it stands and whatever comes before it.
Chunks are a few words long; only groups of them tell that a passage is shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytune.session import materialize
from skytune.sources.tables import table_file

GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
CUT_BITS = 4  # a chunk end every 16 bytes on average, before it moves to the end of the word
MIN_WORDS = 20
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C17  # odd, so it has an inverse modulo 2^64
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
NO_ID = (1 << 63) - 1
# First two UTF-8 bytes of characters in scripts that don't put spaces between words.
UNSPACED = np.zeros(1 << 16, bool)
for first, last in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF)):
    UNSPACED[first:last + 1] = True  # Thai and Lao, Burmese, Khmer, Japanese and Chinese


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash h = 2h + gear[byte] at every byte, over the last 16 bytes.

    Each step adds the hashes as far back as they reach already, so four steps
    cover sixteen bytes.
    """
    h = GEAR[data]
    for step in (1, 2, 4, 8):
        longer = h.copy()
        longer[step:] += h[:-step] << np.uint32(step)
        h = longer
    return h


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a UTF-8 text, in bytes; they stand before white space or between characters."""
    cuts = []
    for at in range(0, len(data), BLOCK):
        first = max(at - 16, 0)
        # These bits are the highest that the oldest byte of the window still reaches into from below.
        hashes = gear_hashes(data[first:at + BLOCK])[at - first:]
        cuts.append(at + 1 + np.flatnonzero(hashes >> np.uint32(16 - CUT_BITS) & np.uint32((1 << CUT_BITS) - 1) == 0))
    cuts = np.concatenate([np.empty(0, np.int64), *cuts])
    spaces = np.append(np.flatnonzero(data <= 32), len(data))
    ends = spaces[np.searchsorted(spaces, cuts)]
    far = ends - cuts > 64  # scripts without spaces: the next character will do
    if far.any():
        starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        ends[far] = starts[np.searchsorted(starts, cuts[far])]
    return np.unique(np.append(ends[ends > 0], len(data)))


def half_words(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Twice the words that start before each bound; characters of scripts without spaces count half a word each."""
    space = WHITE_SPACE[data]
    halves = 2 * np.searchsorted(np.flatnonzero(~space & np.append(True, space[:-1])[:len(data)]), bounds)
    if len(data) and data.max() >= 0xE0:
        pairs = data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]
        halves += np.searchsorted(np.flatnonzero(UNSPACED[pairs]), bounds)
    return halves


def groups(raw: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(digests, firsts, lasts, bounds) of a text's groups: the shortest runs of chunks with at least ``min_words`` words.

    Group i reaches from ``bounds[firsts[i]]`` to ``bounds[lasts[i]]``.  There
    is one from every chunk on and one up to every chunk, so the groups inside
    a passage cover all of its chunks.
    """
    data = np.frombuffer(raw, np.uint8)
    bounds = np.append(0, chunk_ends(data)) if raw else np.zeros(1, np.int64)
    halves, least = half_words(data, bounds), 2 * min_words
    n = len(bounds)
    last, first = np.searchsorted(halves, halves + least), np.searchsorted(halves, halves - least, "right") - 1
    pairs = np.concatenate([(np.arange(n) * n + last)[last < n], (first * n + np.arange(n))[first >= 0]])
    firsts, lasts = np.divmod(np.unique(pairs), n)
    if not len(firsts):
        return np.empty(0, np.int64), firsts, lasts, bounds
    ends = bounds.tolist()
    own = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(ends, ends[1:], strict=False)), np.uint64, n - 1)
    # Sums of digests times powers give the digest of any run at once, however long it is.
    power, inverse = (np.cumprod(np.append(np.uint64(1), np.full(n - 1, x, np.uint64))) for x in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(own * power[:-1]))
    return ((sums[lasts] - sums[firsts]) * inverse[firsts]).view(np.int64), firsts, lasts, bounds


def without_groups(text: str, shared: np.ndarray, min_words: int) -> tuple[str, list[str], int]:
    """Cut the chunks that lie in a shared group out of a text; also returns runs and words cut."""
    raw = text.encode("utf-8", "replace")
    digests, firsts, lasts, bounds = groups(raw, min_words)
    known = np.isin(digests, shared)
    depth = np.cumsum(np.bincount(firsts[known], minlength=len(bounds)) - np.bincount(lasts[known], minlength=len(bounds)))
    edges = bounds[np.flatnonzero(np.diff(depth > 0, prepend=False))]
    if not len(edges):
        return text, [], 0
    kept, cut, at = [], [], 0
    for start, end in edges.reshape(-1, 2).tolist():
        kept.append(raw[at:start])
        cut.append(f"{start}:{end}")
        at = end
    words = int(np.diff(half_words(np.frombuffer(raw, np.uint8), edges).reshape(-1, 2)).sum()) // 2
    return b"".join([*kept, raw[at:]]).decode("utf-8"), cut, words


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``docs`` without passages that a document with a smaller id also has.

    Documents are compared by groups of adjoining chunks that have at least
    ``min_words`` words together.  A group belongs to the smallest id that has
    it as a whole, and is cut out of all others; phrases that are known one by
    one from different documents stay.  In scripts without spaces two characters
    count as a word.  Digests have 64 bits: of n groups,
    about n^2 / 2^65 pairs agree by chance.  Two columns are added: ``removed_words`` and
    ``removed_spans`` (``start:end`` in bytes of the old text, comma-joined);
    columns of these names in ``docs`` are replaced.

    Null and empty texts stay as they are.  Rows that share an id don't take
    passages from each other, nor do rows without an id; these give way to all
    others.
    """
    own_id, text = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)), F.col(f"`{text_col}`")
    row_key = F.xxhash64(own_id, text)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["digests"] = [np.unique(groups((t or "").encode("utf-8", "replace"), min_words)[0]) for t in batch.pop("text")]
            yield batch

    def digests(key: Column) -> DataFrame:
        # Groups are found anew at each use: that takes less than to store and read them.
        cut_up = docs.select(key.alias("key"), text.alias("text")).mapInPandas(cut, "key long, digests array<long>")
        return cut_up.select("key", F.explode("digests").alias("digest"))

    owners = (digests(own_id).groupBy("digest").agg(F.min("key").alias("owner"), F.max("key").alias("last"))
              .where("owner < last").select("digest", "owner"))
    shared = (digests(row_key).join(materialize(spark, owners, "owners"), "digest").groupBy(F.col("key").alias("_row"))
              .agg(F.collect_set(F.struct("digest", "owner")).alias("_shared")))
    added = ["removed_words", "removed_spans"]
    columns = [c for c in docs.columns if c not in added]
    joined = docs.select(*[F.col(f"`{c}`") for c in columns], row_key.alias("_row")).join(shared, "_row", "left")
    others = F.transform(F.filter("_shared", lambda c: c["owner"] < own_id), lambda c: c["digest"])

    @F.pandas_udf("text string, removed_words long, removed_spans string")
    def rest(texts: pd.Series, shared: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, shared, strict=True):
            left, runs, words = (text, [], 0) if own is None or not len(own) else without_groups(text, own, min_words)
            rows.append((left, words, ",".join(runs)))
        return pd.DataFrame(rows, columns=["text", *added])

    result = joined.withColumn("_rest", rest(text, others))
    return result.select(*[F.col("_rest.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in columns],
                         "_rest.removed_words", "_rest.removed_spans")


def distinct_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table without passages repeated from other documents."""
    docs = spark.read.parquet(table_file(base_dir, "documents")).select("doc_id", "text")
    return remove_repeated_passages(spark, docs)
