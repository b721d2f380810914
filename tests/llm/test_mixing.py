"""Mixing by weight schedules against a plain water-filling loop and direct integration."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from skytune.llm import curriculum
from skytune.llm.curriculum import MAX_REPEATS, SCHEDULES, integrate, mix_documents, training_order

SCHEMA = "doc_id long, text string, source string, size long, target string"


def plain_targets(sizes, weights):
    """Share the total by weight again and again until no source is above its limit."""
    targets, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > MAX_REPEATS * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in open_sources}
        targets |= {s: float(MAX_REPEATS * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def area_until(points, time):
    """Area under a schedule up to a time, by small steps."""
    steps, total = 20_000, 0.0
    for i in range(steps):
        t = (i + 0.5) / steps
        if t > time:
            break
        (a, v), (b, w) = next(p for p in zip(points, points[1:]) if p[0][0] <= t <= p[1][0])
        total += (v + (w - v) * (t - a) / (b - a)) / steps
    return total


@pytest.fixture()
def rows():
    """A large source, small ones that reach their limit, a null source, and texts without words."""
    found = [(i, "w " * (i % 17 + 1), "big") for i in range(400)]
    found += [(1000 + i, "one two three", name) for i, name in enumerate(["a", "b", "c", "d", None, "é"] * 4)]
    return [*found, (2000, None, "a"), (2001, "", "b"), (2002, " \t\n", None), (None, "no id", "c"), (None, None, None),
            (7, "again", "big"), (7, "again", "big"), (2003, None, "empty")]


def test_targets_and_words_taken(spark, rows):
    docs = spark.createDataFrame([(*r, 5, "own") for r in rows], SCHEMA)
    got = mix_documents(spark, docs.repartition(5), SCHEDULES).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(curriculum.WORD, text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = plain_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken == sum(c.words for c in r.copies) <= MAX_REPEATS * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = mix_documents(spark, docs.repartition(3), SCHEDULES).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_documents_are_due_as_the_schedule_asks(spark, rows):
    docs = spark.createDataFrame([(*r, 5, "own") for r in rows], SCHEMA)
    order = training_order(mix_documents(spark, docs, SCHEDULES)).collect()
    times = [r.position for r in order]
    assert times == sorted(times) and 0 <= times[0] and times[-1] <= 1
    points = SCHEDULES[sorted({r[2] for r in rows if r[2]}).index("big") % 3]
    own = [r for r in order if r.source == "big"]
    total, read = sum(r.words for r in own), 0
    for i, r in enumerate(own):
        if i % 60 == 0:
            assert read / total == pytest.approx(area_until(points, r.position) / integrate(points)[0], abs=0.002)
        read += r.words


def test_empty_table(spark):
    assert mix_documents(spark, spark.createDataFrame([], SCHEMA), SCHEDULES).collect() == []
