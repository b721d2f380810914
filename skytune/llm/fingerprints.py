"""SimHash fingerprints of texts: 64 majority bits over hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 3
HASH_SEED = 42
BLOCK = 1 << 15


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text; bit b is set if more than half of the shingle hashes have it.

    A-Z are lower-cased and words are runs without ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    # bytes.split() cuts at exactly the six ASCII white-space characters.
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    n = max(len(tokens) - words + 1, 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(tokens[i:i + words]), HASH_SEED)
             for i in range(at, min(at + BLOCK, n))), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row; the fingerprint's 64 bits are held in a signed long."""
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t, words) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": marks.view(np.int64)})

    return source.mapInPandas(run, "doc_id long, fingerprint long")
