"""Digests of many texts at once, and the draws that are ordered by them."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from skytune import rules as R
from skytune.functions.digests import md5_halves
from skytune.operators import candidates as C
from skytune.operators import playlists as P


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_digests_of_all_lengths():
    prefixes = ["", "42:7:", "42:8:", "42:1234567:", "p" * 64]
    texts = ["", "é" * 9, *["x" * n for n in (1, 3, 50, 55, 56, 63, 64, 119, 120, 200)]]
    first, last = md5_halves(prefixes, texts)
    for i, prefix in enumerate(prefixes):
        assert [f"{a:016x}{b:016x}" for a, b in zip(first[i], last[i], strict=True)] == [md5(prefix + t) for t in texts]


def test_digests_with_equal_halves_are_ordered_by_the_rest_and_then_by_uri():
    first = np.array([[5, 5, 1, 5], [4, 3, 2, 1]], np.uint64)
    last = np.array([[9, 2, 8, 9], [0, 0, 0, 0]], np.uint64)
    assert C.digest_order(first, last, ["b", "z", "y", "a"]).tolist() == [[2, 1, 3, 0], [3, 2, 1, 0]]


def test_samples_of_different_sizes_and_pools(spark):
    pools = {"AT": [f"t{i}" for i in range(30)], "LI": ["é", "long" * 20, 'quoted "\\\n\u0001'], "VA": None}
    table = spark.createDataFrame([(m, p and [(u,) for u in p]) for m, p in pools.items()],
                                  "market string, pool array<struct<uri:string>>")
    asked = [(10**i, m, i) for i, m in enumerate(["AT", "LI", "VA", "DE", None, "LI", "AT", "AT"])]
    rows = C.sample_from_pool(spark.createDataFrame(asked, "request_id long, market string, n int"), table, ["market"],
                              F.col("n")).collect()
    want = {i: sorted(pools.get(m) or [], key=lambda u, i=i: md5(f"42:{i}:{u}"))[:n] for i, m, n in asked}
    assert {r.request_id: [e.uri for e in r.sample] for r in rows} == want


def test_shown_tracks_open_the_whole_sample(spark):
    pool = spark.createDataFrame([("AT", ["chill"], [(f"t{i}",) for i in range(30)])],
                                 "market string, pool_genres array<string>, pool array<struct<uri:string>>")
    asked = spark.range(9).select(F.col("id").alias("request_id"), F.lit("AT").alias("market"),
                                  F.array(F.lit("chill")).alias("pool_genres"))
    whole = {r.request_id: r for r in P.sample_requests(asked, pool).collect()}
    for r in P.sample_requests(asked, pool, shown=6).collect():
        assert r.track_count == whole[r.request_id].track_count == 20
        assert r.sample == whole[r.request_id].sample[:6]


def test_weighted_draw_follows_its_formula(spark):
    tracks = [(f"t{i}", i / 40, None if i % 7 == 0 else 0.5, 0.2, 80.0 + i) for i in range(40)]
    targets = dict(zip(R.AUDIO_FEATURES, (0.8, 0.6, 0.2, 110.0), strict=True))
    entry = ", ".join(f"{f}:double" for f in R.AUDIO_FEATURES)
    pool = spark.createDataFrame([(tracks,)], f"pool array<struct<uri:string, {entry}>>").select(
        F.to_json("pool").alias("pool"))
    asked = spark.range(95, 105).select(F.col("id").alias("request_id"), *[F.lit(v).alias(f) for f, v in targets.items()])
    drawn = asked.crossJoin(pool).select("request_id", C.weighted_sample().alias("s")).collect()

    def weight(track):
        apart = [1.0 if v is None else abs(v - t) / (100 if f == "tempo" else 1)
                 for v, (f, t) in zip(track[1:], targets.items(), strict=True)]
        return math.exp(-2 * sum(apart))

    for r in drawn:
        wait = lambda t: -math.log((int(md5(f"42:{r.request_id}:{t[0]}")[:13], 16) + 0.5) / 2**52) / weight(t)
        want = sorted(tracks, key=wait)[:20]
        assert [e.uri for e in r.s] == [t[0] for t in want]
        assert np.allclose([e.weight for e in r.s], [weight(t) for t in want])
