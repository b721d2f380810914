"""The prefix trie against a plain dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from skytune.llm import conversation_trie
from skytune.llm.conversation_trie import TurnTree, build_trie, median_order

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth int"


def plain_trie(conversations):
    """Every prefix with its members; all figures are then read off them."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv_id)
    found = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        parents = {p[:-1] for p in below if p}
        saved = sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(map(str, sorted(m for m in members if len(conversations[m]) == len(path))))
        found.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                      sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below), saved,
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def talks():
    """Made-up chats with a very common opening, copies, odd turns and one long conversation."""
    rnd = random.Random(3)
    turns = [("user", "hi there"), ("user", "hi"), ("", "hi"), ("assistant", ""), ("user", "é ß  漢字\n\x1f"), ("", "")]
    talks = {i: [rnd.choice(turns[:2] if d < 2 else turns) for d in range(rnd.randint(0, 5))] for i in range(150)}
    talks |= {1000 + i: turns[:3] for i in range(60)} | {-5: turns[:1], 3000: turns * 12, 3001: turns * 12 + turns[:1]}
    return talks


@pytest.mark.parametrize("shard_turns", [1, 7, 100, 500_000])
def test_equals_plain_prefixes(spark, talks, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rows = [(c, None if d == 0 else d, role or None, text or None, "own", 1)
            for c, turns in talks.items() for d, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    docs = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "own", 1)], SCHEMA)
    got = build_trie(spark, docs.repartition(3), ids).collect()
    assert sorted(map(tuple, got), key=repr) == plain_trie(talks)


def test_empty_table(spark):
    assert build_trie(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_median_order_keeps_siblings_balanced():
    tree = TurnTree()
    for turn in median_order(1000):
        tree.insert([turn])
    height = [0] * len(tree.turn)
    for node in reversed(range(1, len(tree.turn))):  # siblings are linked after those above them
        height[node] = 1 + max(height[tree.lower[node]], height[tree.higher[node]])
    assert max(height) == 10
