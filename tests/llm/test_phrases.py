"""Phrase mining against plain counting in Python, and the filters by round trip."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from skytune.llm import phrases
from skytune.llm.quotient_filter import PhraseKeys, count_keys, merge_filters, read_filter, write_filter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, min_count, top):
    """The definition spelled out: count all phrases, score all cuts, drop absorbed ones, rank."""
    found = {}
    for lang, text in rows:
        counts, total = found.setdefault(lang or "und", (Counter(), Counter()))
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total["words"] += len(words)
            for n in range(1, 5):
                counts.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, (counts, total) in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        absorbed = {p[i:i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                    if 100 * a >= 80 * often[p[i:i + n]]}
        scored = []
        for p, a in often.items():
            if p not in absorbed:
                score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total["words"], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def texts(request):
    rnd = random.Random(5)
    words = ["New", "York", "new", "city", "of", "the", "a\x01", "a", "é", "漢字", "İ", "x" * 300, "#1", "\x1f", "\xa0"]
    odd = [(None, None), ("en", ""), ("en", None), ("fr", " \t\r\n"), ("fr", "seul"), ("en", "new york " * 500)]
    made = []
    for i in range(400):
        text = "".join(rnd.choice(words) + rnd.choice([" "] * 9 + ["\t", "  ", ". ", ",", "\n", "\x0b"])
                       for _ in range(rnd.randint(0, 90)))
        made.append((rnd.choice(["en", "en", "en", "fr", None, "und"]), text))
    return odd + made + made[:40]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counting(spark, texts, monkeypatch, small):
    if small:  # many shards, buckets and blocks
        for name, value in {"SHARD_WORDS": 500, "BUCKET_PHRASES": 700, "BLOCK_BYTES": 100, "BUCKET_WORDS": 3}.items():
            monkeypatch.setattr(phrases, name, value)
    docs = spark.createDataFrame([(i, t, lang, 7, "own", 1) for i, (lang, t) in enumerate(texts)],
                                 "doc_id long, text string, lang string, n long, ids string, shard long")
    got = phrases.find_collocations(spark, docs.repartition(3), min_count=6, top=50)
    assert sorted(map(tuple, got.collect())) == plain_collocations(texts, 6, 50)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.find_collocations(spark, docs).collect() == []


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 31, 32])
@pytest.mark.parametrize("bucket_bits", [0, 2])
def test_filters_keep_every_key_and_count(bits, bucket_bits):
    rng = np.random.default_rng(bits)
    keys = PhraseKeys(bits)
    words = [rng.integers(0, 1 << bits, 5000, np.uint64) for _ in range(4)]
    high, low = keys.permute(words)
    assert all((a == b).all() for a, b in zip(keys.restore(high, low), words))
    counts = rng.integers(1, 1 << 40, 5000) ** rng.integers(0, 2, 5000)
    high_bits = keys.half - bucket_bits
    high &= np.uint64((1 << high_bits) - 1)
    whole = count_keys(high, low, counts)
    assert sum(whole[2]) == sum(counts)
    stored = write_filter(*whole, high_bits, keys.half)
    assert all((a == b).all() for a, b in zip(read_filter(stored, high_bits, keys.half), whole))
    parts = [write_filter(*count_keys(high[i::3], low[i::3], counts[i::3]), high_bits, keys.half) for i in range(3)]
    assert all((a == b).all() for a, b in zip(merge_filters(parts, high_bits, keys.half), whole))
