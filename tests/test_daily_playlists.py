"""Daily runs against the plain playlist job over tables cut off at the end of the day; reruns and late versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from skytune import rules as R
from skytune.operators import playlists as P
from skytune.plans import daily_jobs as dj
from skytune.plans import playlist_jobs as pj
from skytune.sources import responses as RS
from skytune.sources.catalog import merge_track_catalog
from skytune.sources.tables import read_table, table_file

TABLES = ["requests", "hourly_payloads", "track_catalog", "user_responses"]


@pytest.fixture(scope="module")
def copied(data_root, tmp_path_factory):
    """A copy of the tables, so that a test can change them between runs."""
    folder = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")
    return str(folder)


def plain_run(spark, base_dir, day):
    """Playlists of one day, as the plain job makes them from what existed by then."""
    def known(name, time):
        return read_table(spark, base_dir, name).where(F.to_date(time) <= F.lit(day))

    requests = read_table(spark, base_dir, "requests").where(F.to_date("received_at") == F.lit(day))
    results = P.playlist_results(requests, known("hourly_payloads", "fetched_at"),
                                 merge_track_catalog(known("track_catalog", "updated_at")),
                                 RS.user_dimension(known("user_responses", "fetched_at")))
    return results.where(F.col("status") == R.STATUS_CREATED).select(
        F.col("request_id").alias("playlist_id"), F.lit(day).alias("run_date"), "owner_id", "mood", "track_count",
        F.col("sample.uri").alias("tracks"))


def test_runs_know_only_their_past_and_are_frozen(spark, copied):
    middle = dt.date(2026, 2, 14)
    early = spark_rows(dj.add_daily_playlists(spark, copied, until=middle))
    assert early and max(r[1] for r in early) <= middle
    for day in (dt.date(2026, 2, 3), middle):
        assert {r for r in early if r[1] == day} == set(spark_rows(plain_run(spark, copied, day)))

    # Every track is removed as of long ago: later runs find none, earlier playlists stay as they are.
    feed = pq.read_table(table_file(copied, "track_catalog"))
    removed = pa.array([True] * len(feed))
    pq.write_table(feed.set_column(feed.column_names.index("removed"), "removed", removed),
                   table_file(copied, "track_catalog"))
    assert spark_rows(dj.add_daily_playlists(spark, copied)) == early
    assert spark_rows(dj.add_daily_playlists(spark, copied)) == early


def test_one_run_over_all_days_equals_single_runs(spark, sf001):
    every = spark_rows(dj.add_daily_playlists(spark, sf001))
    for day in (dt.date(2026, 2, 1), dt.date(2026, 2, 20), dt.date(2026, 3, 1)):
        assert {r for r in every if r[1] == day} == set(spark_rows(plain_run(spark, sf001, day)))
    assert spark_rows(dj.add_daily_playlists(spark, sf001)) == every


def test_stored_playlists_name_their_market(spark, sf001):
    dj.add_daily_playlists(spark, sf001)
    stored = dj.stored_playlists(spark, dj.table_path(spark, "daily_playlists", sf001)).select("playlist_id", "market")
    markets = {r.request_id: r.market or R.DEFAULT_MARKET for r in read_table(spark, sf001, "requests").collect()}
    rows = stored.collect()
    assert rows and all(r.market == markets[r.playlist_id] for r in rows)


def plain_repair(playlist_id, tracks, playable, pool):
    """A playlist after its repair, track by track."""
    order = sorted(pool, key=lambda uri: (hashlib.md5(f"{R.SEED}:{playlist_id}:{uri}".encode()).hexdigest(), uri))
    spare = iter([uri for uri in order if uri not in tracks])
    mended = [t if t in playable else next(spare, None) for t in tracks]
    left = [t for t in mended if t]
    return left, sum(t not in playable for t in tracks) - len(tracks) + len(left), len(tracks) - len(left)


def change_catalog(folder, name, values):
    feed = pq.read_table(table_file(folder, "track_catalog"))
    column = feed.column_names.index(name)
    pq.write_table(feed.set_column(column, name, pa.array(values(feed), feed.schema.field(name).type)),
                   table_file(folder, "track_catalog"))


def test_repairs_replace_only_unplayable_tracks(spark, data_root, tmp_path):
    for name in TABLES:  # the larger catalog has pools with more tracks than a playlist
        shutil.copyfile(f"{data_root}/{'sf0.01' if name == 'track_catalog' else 'sf0.001'}/{name}.parquet",
                        tmp_path / f"{name}.parquet")
    folder = str(tmp_path)
    original = {r.playlist_id: list(r.tracks) for r in dj.add_daily_playlists(spark, folder).collect()}
    markets = {r.request_id: r.market or R.DEFAULT_MARKET for r in read_table(spark, folder, "requests").collect()}
    totals = {i: (0, 0) for i in original}
    tracks = dict(original)

    def gone(share):  # every track whose number is below the share is removed
        return lambda feed: [r or t * 7919 % 100 < share
                             for r, t in zip(feed["removed"].to_pylist(), feed["track_id"].to_pylist(), strict=True)]

    versions = 0
    for share in (30, 97):
        change_catalog(folder, "removed", gone(share))
        playable, pools = {}, {}
        for r in merge_track_catalog(read_table(spark, folder, "track_catalog")).collect():
            for market in r.markets:
                playable.setdefault(market, set()).add(r.uri)
        for r in pj.dedupe_candidates(spark, folder).collect():
            pools.setdefault(r.market, []).append(r.uri)
        changed = 0
        for i, old in tracks.items():
            new, replaced, dropped = plain_repair(i, old, playable.get(markets[i], ()), pools.get(markets[i], ()))
            changed += new != old
            tracks[i], totals[i] = new, (totals[i][0] + replaced, totals[i][1] + dropped)
        versions += changed
        for _ in range(2):  # a repeated run returns the same and writes nothing
            got = {r.playlist_id: (list(r.tracks), (r.replaced, r.dropped)) for r in dj.repair_playlists(spark, folder).collect()}
            assert got == {i: (tracks[i], totals[i]) for i in tracks}
            assert all(len(t) + n[1] == len(original[i]) for i, (t, n) in got.items())
            repairs = f"{dj.table_path(spark, 'daily_playlists', folder)}/repairs"
            assert (spark.read.parquet(repairs).count() if versions else 0) == versions
    assert any(dropped for _, dropped in totals.values()) and any(replaced for replaced, _ in totals.values())
    assert {r.playlist_id: list(r.tracks) for r in dj.add_daily_playlists(spark, folder).collect()} == original
