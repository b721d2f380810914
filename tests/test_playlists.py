"""Pools, samples, gate, preview and header against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from skytune.operators import candidates as C
from skytune.operators import playlists as P
from skytune.operators import state as ST
from skytune.sources import catalog as CAT

CAT_SCHEMA = ("track_id bigint, uri string, title string, artists array<string>, images array<string>, "
              "genres array<string>, markets array<string>, popularity int, valence double, energy double, "
              "tempo double, acousticness double, duration_ms int, updated_at timestamp, removed boolean")
T0 = dt.datetime(2026, 1, 1)


def make_catalog(spark, n=300, seed=7):
    rnd = random.Random(seed)
    genres = ["chill", "ambient", "pop", "jazz"]
    rows = []
    for i in range(n):
        g = rnd.sample(genres, rnd.randint(0, 2))
        if g and rnd.random() < 0.1:
            g = g + [g[0]]                      # a genre listed twice
        m = rnd.sample(["AT", "LI", "VA"], rnd.randint(0, 2))
        pop = None if rnd.random() < 0.05 else rnd.randint(0, 30)   # many popularity ties
        artists = [] if rnd.random() < 0.1 else [f"artist{i}", "x"]
        images = [] if rnd.random() < 0.1 else [f"img{i}/l", f"img{i}/s"]
        rows.append((i, f"u{i:04d}", f"title {i}|x" if i % 17 == 0 else f"title {i}", artists, images, g, m, pop,
                     0.5, 0.5, 100.0, 0.2, 1000, T0, False))
    # a newer version that removes a track, and an exact copy
    rows.append((rows[0][0],) + rows[0][1:13] + (T0 + dt.timedelta(days=1), True))
    rows.append(rows[1])
    return spark.createDataFrame(rows, CAT_SCHEMA), rows


def brute_pools(rows, markets, genres, desired=20, limit=50):
    """The candidate rules written out directly over Python lists."""
    latest = {}
    for r in rows:
        if r[0] not in latest or r[13] > latest[r[0]][13]:
            latest[r[0]] = r
    cat = [r for r in latest.values() if not r[14]]

    def key(r):
        return (r[7] is None, -(r[7] or 0), r[0])

    out = {}
    for m in markets:
        stage0 = []
        for g in genres:
            hits = sorted([r for r in cat if g in r[5] and m in r[6]], key=key)[:limit]
            stage0 += [r[1] for r in hits]
        cands = list(stage0)
        if len(stage0) < desired:
            cands += [r[1] for r in sorted([r for r in cat if set(genres) & set(r[5]) and m in r[6]], key=key)[:limit]]
        out[m] = list(dict.fromkeys(cands))
    return out, {r[1]: r for r in cat}


def pools_df(spark, markets, genres):
    return spark.createDataFrame([(m, genres) for m in markets], "market string, pool_genres array<string>")


def test_pools_match_brute_force(spark):
    df, rows = make_catalog(spark)
    catalog = CAT.merge_track_catalog(df)
    markets, genres = ["AT", "LI", "VA", "XX"], ["chill", "ambient"]
    deduped = C.dedupe_candidates(P.pool_candidates(pools_df(spark, markets, genres), catalog))
    got = {}
    for r in deduped.orderBy("market", "pool_position").collect():
        got.setdefault(r.market, []).append(r.uri)
    want, _ = brute_pools(rows, markets, genres)
    assert got == {m: v for m, v in want.items() if v}


def test_top_up_runs_only_when_primary_hits_are_short(spark):
    df, rows = make_catalog(spark, n=40)
    catalog = CAT.merge_track_catalog(df)
    cands = P.pool_candidates(pools_df(spark, ["AT", "VA"], ["chill", "ambient"]), catalog)
    stats = {r.market: r for r in cands.groupBy("market").agg(
        F.count(F.when(F.col("stage") == 0, 1)).alias("p"), F.count(F.when(F.col("stage") == 1, 1)).alias("a")
    ).collect()}
    for r in stats.values():
        assert (r.a > 0) == (r.p < 20)


def md5_order(request_id, uris, seed=42):
    return sorted(uris, key=lambda u: (hashlib.md5(f"{seed}:{request_id}:{u}".encode()).hexdigest(), u))


def test_sample_is_seeded_distinct_and_from_pool(spark):
    df, rows = make_catalog(spark)
    catalog = CAT.merge_track_catalog(df)
    markets = ["AT", "LI", "VA"]
    table = P.build_pool_table(pools_df(spark, markets, ["chill", "ambient"]), catalog)
    reqs = spark.createDataFrame([(1000 + i, 1, markets[i % 3], ["chill", "ambient"]) for i in range(30)],
                                 "request_id bigint, session_id bigint, market string, pool_genres array<string>")
    sampled = P.sample_requests(reqs, table).repartition(7)
    want, _ = brute_pools(rows, markets, ["chill", "ambient"])
    for r in sampled.collect():
        uris = [e.uri for e in r.sample]
        assert uris == md5_order(r.request_id, want[r.market])[:20]
        assert r.track_count == min(20, len(want[r.market])) == len(set(uris))


def test_sample_ties_break_by_uri():
    # The sortable key is digest + uri + separator + index: a uri that is a
    # prefix of another must still sort first when digests are equal.
    a = "d" * 32 + "abc" + C.SORT_SEPARATOR + "7"
    b = "d" * 32 + "abcd" + C.SORT_SEPARATOR + "1"
    assert sorted([b, a]) == [a, b]


def sample_frame(spark, samples):
    entry = "struct<uri:string, artist:string, title:string, image_url:string>"
    return spark.createDataFrame([(rid, s, len(s)) for rid, s in samples],
                                 f"request_id bigint, sample array<{entry}>, sampled_count int")


def test_gate_messages(spark):
    df = spark.createDataFrame([(1, 0), (2, 4), (3, 5), (4, 20)], "request_id bigint, n int")
    got = {r.request_id: r.m for r in df.select("request_id", P.gate_status(F.col("n")).alias("m")).collect()}
    assert got == {1: "Not enough tracks (0).", 2: "Not enough tracks (4).", 3: None, 4: None}


def test_preview_sentinel_only_for_first_six(spark):
    def t(i, artist="a"):
        return (f"u{i}", artist, f"t{i}", f"i{i}")
    full = [t(i) for i in range(10)]
    third_missing = [t(0), t(1), t(2, None)] + [t(i) for i in range(3, 10)]
    seventh_missing = [t(i) for i in range(6)] + [t(6, None)] + [t(i) for i in range(7, 10)]
    rows = P.preview_rows(sample_frame(spark, [(1, full), (2, third_missing), (3, seventh_missing), (4, full[:4])]))
    got = {}
    for r in rows.collect():
        got.setdefault(r.request_id, []).append((r.position, r.artist, r.title, r.image_url))
    assert len(got[1]) == 6 and got[1][0] == (1, "a", "t0", "i0")
    assert got[2] == [(1, "System", "Preview Unavailable", "")]
    assert len(got[3]) == 6
    assert 4 not in got


def test_finish_statuses_and_null_payloads(spark):
    entry = "struct<uri:string, artist:string, title:string, image_url:string>"
    s = [("u1", "A|x", "T", ""), ("u2", None, "T2", "i")] + [(f"u{i}", "A", "T", "i") for i in range(3, 8)]
    df = spark.createDataFrame([
        (1, 10, s, 7, "Clear Day", 0.8, 0.7, 125.5, ["pop", "disco", "summer"]),
        (2, 11, s, 7, "Clear Day", 0.8, 0.7, 125.5, ["pop"]),
        (3, 10, s[:3], 3, "Clear Day", 0.8, 0.7, 125.5, ["pop"])],
        f"request_id bigint, session_id bigint, sample array<{entry}>, track_count int, mood string, "
        "valence double, energy double, tempo double, genres array<string>")
    owners = spark.createDataFrame([(10, "owner")], "session_id bigint, owner_id string")
    got = {r.request_id: r for r in P.finish(df, owners).collect()}
    assert (got[1].status, got[1].tempo_int, got[1].track_count) == ("Playlist Created!", 125, 7)
    assert got[1].preview == ["System|Preview Unavailable|"]
    assert (got[2].status, got[2].preview, got[2].valence) == ("Creation Error", None, None)
    assert (got[3].status, got[3].mood, got[3].track_count) == ("Not enough tracks (3).", "Clear Day", None)


def test_latest_state_and_state_at_clicks(spark):
    base = dt.datetime(2026, 2, 1, 10, 0)
    results = spark.createDataFrame([
        (1, 100, base, "Rain | 1.0°C | Wind 2.0 km/h", "Playlist Created!", "Rain Day", ["A|x|"]),
        (3, 100, base + dt.timedelta(minutes=2), "Clear | 1.0°C | Wind 2.0 km/h", "Creation Error", "Clear Day", None),
        (5, 200, base, "Offline Mode", "Playlist Created!", "Neutral Day", ["B|y|"])],
        "request_id bigint, session_id bigint, local_ts timestamp_ntz, description string, status string, "
        "mood string, preview array<string>")
    resets = spark.createDataFrame([(2, 200, base + dt.timedelta(minutes=1))],
                                   "request_id bigint, session_id bigint, local_ts timestamp_ntz")
    events = ST.state_events(results, resets)
    state = {r.session_id: r for r in ST.latest_state(events).collect()}
    assert (state[100].last_request_id, state[100].weather_description, state[100].mood, state[100].preview) == (
        3, "Clear | 1.0°C | Wind 2.0 km/h", None, None)
    assert (state[200].last_request_id, state[200].weather_description) == (2, None)
    clicks = spark.createDataFrame([(9, 100, base + dt.timedelta(minutes=1)), (8, 200, base - dt.timedelta(minutes=1)),
                                    (7, 200, base + dt.timedelta(seconds=30)),
                                    (6, 100, base + dt.timedelta(days=2)),      # no event that day: carries over
                                    (4, 300, base)],                            # session without events
                                   "request_id bigint, session_id bigint, local_ts timestamp_ntz")
    at = {r.request_id: r.preview for r in ST.state_at_clicks(events, clicks).collect()}
    assert at == {9: ["A|x|"], 8: None, 7: ["B|y|"], 6: None, 4: None}
    later = spark.createDataFrame([(10, 200, base + dt.timedelta(days=3))],
                                  "request_id bigint, session_id bigint, local_ts timestamp_ntz")
    one_day = ST.state_events(results.filter("request_id = 5"), resets.limit(0))
    assert [r.preview for r in ST.state_at_clicks(one_day, later).collect()] == [["B|y|"]]


def test_catalog_merge_keeps_tombstones(spark):
    df, rows = make_catalog(spark, n=5)
    state = CAT.merge_state(df)
    older = spark.createDataFrame([rows[0][:13] + (T0 - dt.timedelta(days=1), False)], CAT_SCHEMA)
    again = CAT.current_catalog(CAT.merge_state(older, state))
    assert 0 not in [r.track_id for r in again.collect()]
    assert again.count() == 4


def test_novelty_follows_tracks_through_a_session(spark):
    day1, day2 = dt.datetime(2026, 2, 1, 9), dt.datetime(2026, 2, 2, 9)
    playlists = spark.createDataFrame(
        [(12, 1, day1), (11, 1, day1), (13, 1, day2), (14, 1, day2 + dt.timedelta(hours=1)), (20, 2, day1)],
        "playlist_id long, session_id long, local_ts timestamp").withColumn("local_date", F.to_date("local_ts"))
    tracks = {11: "abc", 12: "bcd", 13: "ae", 14: "aeb", 20: "ab"}
    items = spark.createDataFrame([(p, u) for p, uris in tracks.items() for u in uris], "playlist_id long, uri string")
    got = {r.playlist_id: tuple(r)[2:] for r in P.track_novelty(P.number_playlists(playlists), items).collect()}
    # number, tracks, new to the session, also in the playlist before
    assert got == {11: (1, 3, 3, 0), 12: (2, 3, 1, 2), 13: (3, 2, 1, 0), 14: (4, 3, 0, 2), 20: (1, 2, 2, 0)}
