"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are sorted by their turns and cut into shards, so the members of
a trie node stand side by side.  Each shard builds its part of the trie alone.
Only nodes on a shard's first or last path can go on in another shard; their
parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytune.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SHARD_TURNS = 500_000
TURN = np.dtype([("digest", "S16"), ("words", ">u8")])  # a turn in a path
ROOT_KEY = b""

NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
PART = f"{NODE}, shard long, key binary, parent_key binary, ends string, first_keys array<binary>, " \
       "last_keys array<binary>, last_words array<long>"


class TurnTree:
    """Ternary search tree over turn numbers; node 0 is the root, parents come before their children."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.lower, self.higher, self.down = [0], [0], [0]

    def _child(self, node: int, turn: int) -> int:
        """The child of ``node`` for ``turn``, found by binary search among its siblings or added there."""
        links, at = self.down, node
        while (found := links[at]) and self.turn[found] != turn:
            links, at = (self.lower if turn < self.turn[found] else self.higher), found
        if not found:
            found = links[at] = len(self.turn)
            for column, value in ((self.turn, turn), (self.parent, node), (self.depth, self.depth[node] + 1),
                                  (self.lower, 0), (self.higher, 0), (self.down, 0)):
                column.append(value)
        return found

    def insert(self, path: list[int]) -> list[int]:
        """Nodes of a path from the root on; missing ones are added."""
        nodes = [0]
        for turn in path:
            nodes.append(self._child(nodes[-1], turn))
        return nodes


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middles of both halves, and so on: keeps the tree balanced."""
    ranges = deque([(0, n)])
    while ranges:
        low, high = ranges.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _chain(path: np.ndarray) -> list[bytes]:
    """A key for every prefix of a path, of the same length however deep it is."""
    keys = [ROOT_KEY]
    for turn in path:
        keys.append(hashlib.blake2b(keys[-1] + bytes(turn["digest"]).ljust(16, b"\0"), digest_size=16).digest())
    return keys


def _digest(ids: str) -> str:
    return hashlib.sha256(ids.encode()).hexdigest()


def shard_nodes(shard: int, conv_ids: list[int], paths: list[bytes]) -> pd.DataFrame:
    """Trie nodes of sorted conversations: finished ones, parts of those on the edges, and a row with the edges.

    Each distinct path is inserted once.  Members, leaves and savings are then
    added up from the last node to the first, so every child comes before its parent.
    """
    starts = [i for i, path in enumerate(paths) if not i or path != paths[i - 1]]
    members = [conv_ids[a:b] for a, b in zip(starts, [*starts[1:], len(paths)])]
    turns = [np.frombuffer(paths[i], TURN) for i in starts]
    every = np.concatenate(turns)
    _, first, number = np.unique(every["digest"], return_index=True, return_inverse=True)
    words_of = every["words"][first].tolist()
    bounds = np.cumsum([0, *map(len, turns)])

    tree, ends = TurnTree(), {}
    for i in median_order(len(turns)):
        nodes = tree.insert(number[bounds[i]:bounds[i + 1]].tolist())
        ends[nodes[-1]] = members[i]
        if i == 0:
            first_path = nodes
        if i == len(turns) - 1:
            last_path = nodes

    size = len(tree.turn)
    convs, lowest, children, leaves, saved = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size
    for node in reversed(range(size)):
        own, parent = ends.get(node, []), tree.parent[node]
        convs[node] += len(own)
        lowest[node] = min(x for x in (lowest[node], own[0] if own else None) if x is not None)
        leaves[node] = leaves[node] or 1
        saved[node] += (convs[node] - 1) * (words_of[tree.turn[node]] if node else 0)
        if node:
            convs[parent] += convs[node]
            lowest[parent] = lowest[node] if lowest[parent] is None else min(lowest[parent], lowest[node])
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]

    first_keys, last_keys = _chain(turns[0]), _chain(turns[-1])
    edge = dict(zip(first_path, first_keys)) | dict(zip(last_path, last_keys))
    rows = []
    for node in range(size):
        own, parent = ",".join(map(str, ends.get(node, []))), tree.parent[node]
        key = edge.get(node)
        rows.append((lowest[node], tree.depth[node], lowest[parent] if node and parent not in edge else None, convs[node],
                     children[node], leaves[node], saved[node], None if key is not None else _digest(own), shard, key,
                     edge.get(parent), own if key is not None and own else None, None, None, None))
    last_words = [0, *turns[-1]["words"].tolist()]
    rows.append((None,) * 8 + (shard, None, None, None, first_keys, last_keys, last_words))
    integers = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PART.split(", ")]).astype(dict.fromkeys(integers, "Int64"))


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut a task's sorted conversations into shards of bounded size and build each one's nodes."""
    shard = TaskContext.get().partitionId() << 32
    conv_ids, paths, held = [], [], 0
    for batch in batches:
        for conv_id, path in zip(batch["conv_id"].tolist(), batch["path"], strict=True):
            conv_ids.append(conv_id)
            paths.append(path)
            held += len(path) // TURN.itemsize + 1
            if held >= SHARD_TURNS:
                yield shard_nodes(shard, conv_ids, paths)
                shard, conv_ids, paths, held = shard + 1, [], [], 0
    if conv_ids:
        yield shard_nodes(shard, conv_ids, paths)


def _join_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the id lists of each key, which arrive in order and are never held together."""
    key, digest = None, None
    for batch in batches:
        done = []
        for next_key, ids in zip(batch["key"], batch["ends"], strict=True):
            if next_key != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = next_key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def merge_edges(parts: DataFrame) -> DataFrame:
    """Nodes that several shards share, from the sums of their parts.

    Where a shard's last path and the next one's first path begin alike, each
    shared node was counted twice: once too often as a child, and once too
    often as the one conversation that has to be paid for.  The end of the last path is no
    leaf, or the same leaf again, if the next path goes on from it.
    """
    last_of_shard = Window.orderBy("shard")  # one row per shard
    edges = parts.where(F.col("first_keys").isNotNull()).select(
        "last_keys", "last_words", F.lead("first_keys").over(last_of_shard).alias("next_keys"))
    shared = edges.where(F.col("next_keys").isNotNull()).withColumn(
        "shared", F.size(F.array_intersect("last_keys", "next_keys")))
    twice = shared.withColumn("goes_on", F.col("shared") == F.size("last_keys")).select(
        "last_words", "shared", "goes_on", F.posexplode("last_keys").alias("depth", "key"))
    both = F.col("depth") < F.col("shared")
    words = F.aggregate(F.slice("last_words", F.col("depth") + 1, F.greatest(F.col("shared") - F.col("depth"), F.lit(0))),
                        F.lit(0).cast("long"), lambda total, n: total + n)
    corrections = twice.where(both).select(
        "key", (-(F.col("depth") < F.col("shared") - 1).cast("long")).alias("n_children"),
        (-F.col("goes_on").cast("long")).alias("n_leaves"), words.alias("saved_tokens"))
    pieces = parts.where(F.col("key").isNotNull())
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = pieces.select("key", "parent_key", "conv_id", "depth", *sums).unionByName(
        corrections, allowMissingColumns=True).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in sums])
    ends = (pieces.where(F.col("ends").isNotNull()).select("key", "shard", "ends").repartition("key")
            .sortWithinPartitions("key", "shard").mapInPandas(_join_digests, "key binary, ends_sha256 string"))
    return merged.join(ends, "key", "left").fillna(_digest(""), ["ends_sha256"])


def build_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id (smallest member), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves, saved_tokens (words that
    need not be read again in the node's subtree when each opening is read
    once) and ends_sha256 (of the sorted ids of members that end here).

    Turns are ordered by ``turn``, null first, then by content.  A null role or
    text is an empty one, repeated rows are turns of their own.  ``conversations``
    (conv_id) names those that count even without turns; they end at the root.
    Turns without a conv_id are left out, and an empty table gives no rows.  A conversation's turns, 24 bytes each, are
    held in one row.  Other columns are not read.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    coded = F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 16, "0"))
    rows = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("known"), "turn", coded.alias("code")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    paths = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.code", "")).alias("path"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = materialize(spark, ordered.mapInPandas(_build, PART), "trie-parts")
    edges = materialize(spark, merge_edges(parts), "trie-edges")

    names = [c.split()[0] for c in NODE.split(", ")]
    whole = parts.where(F.col("key").isNull() & F.col("first_keys").isNull())
    inner = whole.where(F.col("parent_key").isNull()).select(*names)
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = whole.drop("parent_conv_id").join(parents, "parent_key").select(*names)
    return inner.unionByName(below).unionByName(edges.join(parents, "parent_key", "left").select(*names))
