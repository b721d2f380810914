"""Packing of documents into training sequences of a fixed number of tokens, by best-two-fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytune.llm.token_ids import ID_TYPE, tokenizer_file, word_encoder
from skytune.session import materialize
from skytune.sources.tables import table_file

CAPACITY = 2048
END_ID = 0
ROWS_AT_ONCE = 2000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def fill_bins(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Pack ``counts[n]`` pieces of length n into bins; returns runs of equal places.

    A bin opens with the longest piece left and takes the longest that fits,
    again and again.  If a gap remains, its smallest piece gives way to two
    unpacked ones that fill the larger gap better.  The finished bin is used as
    often as pieces last, so the work depends on the number of different
    lengths, not on the number of pieces.

    Each row places the pieces number ``first`` and up of one length: ``copies``
    of them side by side from ``offset`` in each bin from ``sequence`` on.
    """
    left = counts.astype(np.int64).copy()
    taken = np.zeros_like(left)
    runs, sequence = [], 0
    while len(lengths := np.flatnonzero(left)):
        bin_counts: dict[int, int] = {}
        gap = capacity
        while len(fits := lengths[:np.searchsorted(lengths, gap, "right")]):
            n = int(fits[-1])
            bin_counts[n] = min(int(left[n]), gap // n)
            gap -= n * bin_counts[n]
            lengths = fits[:-1]
        smallest = min(bin_counts)
        if gap and sum(bin_counts.values()) > 1:
            free = left.copy()
            for n, k in bin_counts.items():
                free[n] -= k
            pair = best_two(free, gap + smallest)
            if sum(pair) > smallest:
                bin_counts[smallest] -= 1
                for n in pair:
                    bin_counts[n] = bin_counts.get(n, 0) + 1
        bin_counts = {n: k for n, k in bin_counts.items() if k}
        times = min(int(left[n]) // k for n, k in bin_counts.items())
        offset = 0
        for n, k in sorted(bin_counts.items(), reverse=True):
            runs.append((n, int(taken[n]), k, sequence, offset))
            taken[n] += k * times
            left[n] -= k * times
            offset += n * k
        sequence += times
    return pd.DataFrame(runs, columns=["length", "first", "copies", "sequence", "offset"], dtype="int64")


def best_two(free: np.ndarray, gap: int) -> tuple[int, ...]:
    """Lengths of the two unpacked pieces that fill ``gap`` best, or () if no two fit."""
    lengths = np.flatnonzero(free[:gap])
    if not len(lengths):
        return ()
    at = np.searchsorted(lengths, gap - lengths, "right") - 1
    at -= (at >= 0) & (lengths[at] == lengths) & (free[lengths] < 2)  # a single piece can't be taken twice
    total = np.where(at >= 0, lengths + lengths[at], 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(lengths[at[best]])) if total[best] else ()


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode every document, add ``end_id`` and cut what is longer than ``capacity``.

    ``place`` counts the task's earlier pieces of the same length.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    end = np.array([end_id], ID_TYPE).tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task = word_encoder(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        columns = [c.split()[0] for c in PIECE_SCHEMA.split(", ")] + ["ids"] * keep_ids

        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    part = ids[4 * a:4 * b]
                    row = (doc_id, piece, a, b - a, zlib.crc32(part), task, seen[b - a])
                    rows.append((*row, np.frombuffer(part, ID_TYPE).astype(np.int32)) if keep_ids else row)
                    seen[b - a] += 1
                    if len(rows) >= ROWS_AT_ONCE:
                        yield table(rows)
                        rows = []
        yield table(rows)

    return source.mapInPandas(run, PIECE_SCHEMA + ", ids array<int>" * keep_ids)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text",
                   keep_ids: bool = False) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start (the document's ids before
    it), length, ids_crc32, sequence_id, offset, and with ``keep_ids`` the ids.
    Only documents longer than a sequence are cut; their first piece may be
    shorter than the others.  The driver sees one count per length, at most
    ``capacity`` numbers, and packs by these; each piece then finds its place
    from its number among the pieces of its length.

    Null and empty texts are a piece of the end id alone, repeated rows and
    null doc_ids are packed like any other, and an empty table gives no rows.
    Other columns are not read.
    """
    pieces = materialize(spark, token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col, keep_ids), "pieces")
    counts = materialize(spark, pieces.groupBy("task", "length").count(), "lengths")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = n
    runs = fill_bins(histogram, capacity).sort_values(["length", "first"], kind="stable")
    # Runs of one length follow each other, so (length, number) finds its run by one search.
    lengths, firsts, copies, sequences, offsets = (runs[c].to_numpy() for c in runs)
    bounds = np.searchsorted(lengths, np.arange(capacity + 2))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["task", "length"]).withColumn("number", F.col("place") + F.col("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        at = np.empty(len(length), np.int64)
        for n in np.unique(length):
            own = length == n
            low, high = bounds[n], bounds[n + 1]
            at[own] = low + np.searchsorted(firsts[low:high], number[own], "right") - 1
        nth = number - firsts[at]
        return pd.DataFrame({"sequence_id": sequences[at] + nth // copies[at],
                             "offset": offsets[at] + nth % copies[at] * length})

    # Only the two numbers go through Python; the ids stay where they are.
    return numbered.withColumn("placed", place("length", "number")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids, "placed.*")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(spark, spark.read.parquet(table_file(base_dir, "documents")),
                          tokenizer_file("byte_bpe_50k.json"))
