"""Near-duplicate documents: SimHash fingerprints linked through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytune.llm.components import connected_components
from skytune.llm.fingerprints import SHINGLE_WORDS, with_fingerprints
from skytune.llm.golay import near_codewords
from skytune.session import materialize
from skytune.sources.tables import table_file

MAX_BITS = 3
# Three segments of a fingerprint: (first bit, length). At most three differing
# bits leave at least two segments with at most one differing bit each.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SEGMENT_PAIRS = ((0, 1), (0, 2), (1, 2))


def segment_keys(fingerprints: np.ndarray, probing: bool) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every key: one per segment pair, or all combinations of near codewords if probing."""
    codes = [near_codewords((fingerprints >> np.uint64(at)) & np.uint64((1 << n) - 1)) for at, n in SEGMENTS]
    rows, keys = [], []
    for table, (a, b) in enumerate(SEGMENT_PAIRS):
        left, right = (codes[a], codes[b]) if probing else (codes[a][:, :1], codes[b][:, :1])
        both = (left[:, :, None] >= 0) & (right[:, None, :] >= 0)
        key = (table << 24) + (left[:, :, None] << 12) + right[:, None, :]
        rows.append(np.nonzero(both)[0])
        keys.append(key[both])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(marks: DataFrame, probing: bool) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64)
            rows, keys = segment_keys(own.view(np.uint64), probing)
            yield pd.DataFrame({"key": keys.astype(np.int32), "fingerprint": own[rows]})

    return marks.mapInPandas(run, "key int, fingerprint long")


def fingerprint_links(marks: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most three bits; a pair may repeat.

    One side is stored under its own codewords, the other looks under all
    codewords near it; every pair is then checked on its full 64 bits.
    """
    stored = _keyed(marks, probing=False).withColumnRenamed("fingerprint", "a")
    asked = _keyed(marks, probing=True).withColumnRenamed("fingerprint", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return asked.join(stored, (asked["key"] == stored["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the
    smallest doc_id that can be reached over links of at most three differing
    bits.  Documents are first reduced to distinct fingerprints, so copies,
    however many, take part in the search once.

    Null and empty texts and texts of white space have fingerprint zero and are
    linked like any other.  Repeated rows each get a row.  A null doc_id stays
    null and counts for component_id only if its group has no other.  An empty
    table gives no rows; other columns are not read.
    """
    marked = materialize(spark, with_fingerprints(docs, id_col, text_col, words), "fingerprints")
    firsts = materialize(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    nodes = connected_components(spark, fingerprint_links(firsts.select("fingerprint")))
    rooted = (firsts.join(nodes, firsts["fingerprint"] == nodes["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    rooted = materialize(spark, rooted, "rooted")
    lowest = materialize(spark, rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "lowest")
    groups = materialize(spark, rooted.join(lowest, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group, one row with the smallest doc_id stays.

    Rows are told apart by id and text together, so different texts under one
    doc_id, or under none, are each judged alone.  Equal rows are reduced to
    one; rows without a doc_id give way to those that have one.
    """
    row = "_" + max(docs.columns, key=len)      # no column has this name
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(spark, rows, id_col=f"`{row}`").select("doc_id", "component_id").distinct()
    known = rows.select(F.col(row).alias("key"), F.col("doc_id").alias("own_id"))
    best = F.min(F.struct(F.col("own_id").isNull(), "own_id", "key"))
    kept = known.join(groups, F.col("key") == F.col("doc_id")).groupBy("component_id").agg(best.alias("best"))
    return (rows.join(kept.select(F.col("best.key").alias(row)), row, "left_semi")
            .dropDuplicates([row, "doc_id"]).select([F.col(f"`{c}`") for c in docs.columns]))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark, spark.read.parquet(table_file(base_dir, "documents")))
