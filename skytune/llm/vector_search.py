"""Exact nearest neighbours by inner product, as block matrix products over 8-bit codes.

Queries and candidates are dealt to a grid of tiles of bounded size.  In a
tile, products of 8-bit codes give every inner product up to a known error.
Only pairs that can still be among the nearest are computed in full.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytune.sources.tables import table_file

NEAREST = 20
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16_384
ROWS_AT_ONCE = 2048
EXACT_IN_FLOAT = 1024  # dimensions up to which sums of 127 * 127 are exact in 32-bit floats


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of each row with their scale, the length of what they stand for, and that of the error."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    near = codes * scale[:, None]
    return codes, scale, np.linalg.norm(near, axis=1), np.linalg.norm(x - near, axis=1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of matching rows, added up dimension by dimension, so equal rows give equal sums."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += a[:, i] * b[:, i]
    return total


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> list[list[tuple[float, int]]]:
    """For each query the k nearest of ``vectors`` as (-score, id), nearest first; its own id takes no part."""
    codes, scale, length, error = quantise(queries)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    least = np.full(len(queries), -np.inf)
    for at in range(0, len(ids), ROWS_AT_ONCE):
        some, some_ids = vectors[at:at + ROWS_AT_ONCE], ids[at:at + ROWS_AT_ONCE]
        c_codes, c_scale, c_length, c_error = quantise(some)
        product = np.zeros((len(queries), len(some)))
        for d in range(0, codes.shape[1], EXACT_IN_FLOAT):
            product += codes[:, d:d + EXACT_IN_FLOAT].astype(np.float32) @ c_codes[:, d:d + EXACT_IN_FLOAT].astype(np.float32).T
        product *= scale[:, None] * c_scale
        # <x, y> = <x', y'> + <x - x', y'> + <x, y - y'>; the last terms are within the product of their lengths.
        bound = error[:, None] * c_length + (length + error)[:, None] * c_error + 1e-9 * (length[:, None] * c_length + 1e-300)
        low = np.where(query_ids[:, None] == some_ids, -np.inf, product - bound)
        if len(some) > k:  # at least k candidates reach the k-th lower bound
            least = np.maximum(least, np.partition(low, -k, axis=1)[:, -k])
        q, c = np.nonzero((product + bound >= least[:, None]) & (query_ids[:, None] != some_ids))
        scores = inner_products(queries[q], some[c])
        starts = np.searchsorted(q, np.arange(len(queries) + 1))
        for i in range(len(queries)):
            own = slice(starts[i], starts[i + 1])
            found = zip((-scores[own]).tolist(), some_ids[c[own]].tolist(), strict=True)
            heaps[i] = heapq.nsmallest(k, [*heaps[i], *found])
            if len(heaps[i]) == k:
                least[i] = max(least[i], -heaps[i][-1][0])
    return heaps


def usable(vector: Column) -> Column:
    """False for vectors that are null, zero, or hold a null or a number that isn't finite."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEAREST, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k rows with the largest inner product for each query row: query_id, rank, vec_id, score.

    ``is_query`` picks the queries among the rows of ``vectors``; each is
    searched against all rows but those with its own id.  Ties go to the
    smaller id.  Rows without an id and vectors that are null, zero, or hold a
    null or a number that isn't finite take no part.  Vectors of different
    lengths have no inner product, so a query only meets those of its own.  Rows that repeat an id are candidates each, but one query, for
    which the smallest of their vectors stands.  An empty table, or no query,
    gives no rows.
    """
    stored = vectors.schema[vector_col].dataType.simpleString()  # floats travel as they are
    vector = F.col(vector_col).cast(stored if stored == "array<float>" else "array<double>")
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("size"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    n, asking = rows.agg(F.count("*"), F.coalesce(F.count_if("asks"), F.lit(0))).first()
    query_blocks, blocks = max(1, ceil(asking / QUERY_BLOCK)), max(1, ceil(n / CANDIDATE_BLOCK))

    # Every query goes to each block of candidates and every candidate to each
    # block of queries. Candidates are dealt by row, not by id, so repeated ids spread too.
    column = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector")).select(
        "id", "vector", F.size("vector").alias("size"),
        F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("row")).select(
        "id", "vector", "size", "row", every(blocks).alias("column"))
    candidates = rows.select("id", "vector", "size", column.alias("column")).select(
        "id", "vector", "size", every(query_blocks).alias("row"), "column")

    def tile(queries: pa.Table, others: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return table["id"].to_numpy(), flat.reshape(len(table), -1).astype(np.float64)

        found = []
        if len(queries) and len(others):
            (query_ids, x), (ids, y) = matrix(queries), matrix(others)
            for query, heap in zip(query_ids.tolist(), nearest_in_tile(query_ids, x, ids, y, k), strict=True):
                found += [(query, vec, -score) for score, vec in heap]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["size", "row", "column"]
    near = asked.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        tile, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector of ``embeddings`` among all of them."""
    return nearest_neighbours(spark.read.parquet(table_file(base_dir, "embeddings")), F.col("vec_id") % 20 == 0)
