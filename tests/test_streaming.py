"""Streams equal their batch jobs, whatever the batch cuts, and survive restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from skytune import schemas
from skytune.plans import activity_jobs as aj
from skytune.plans import catalog_jobs as cj
from skytune.plans import forecast_jobs as fj
from skytune.plans import playlist_jobs as pj
from skytune.plans import weather_jobs as wj
from skytune.sources.tables import read_table
from skytune.streaming import jobs as sj


def split_table(src: str, dest: str, parts: int, first: int = 0, last: int | None = None) -> str:
    """Write row slices of a parquet file as separate files, in arrival (file) order."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(first, parts if last is None else last):
        pq.write_table(table.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")
        time.sleep(0.01)          # distinct modification times keep the order
    return dest


@pytest.fixture()
def feed(sf01, tmp_path):
    def make(name, parts=4, first=0, last=None, folder=None):
        return split_table(f"{sf01}/{name}.parquet", str(folder or tmp_path / name), parts, first, last)
    return make


def test_dedupe_requests_equals_batch_and_restarts(spark, sf01, feed, tmp_path):
    folder = tmp_path / "requests"
    feed("requests", parts=5, last=2, folder=folder)
    sj.stream_dedupe_requests(spark, sf01, source=str(folder), files_per_batch=1)
    feed("requests", parts=5, first=2, folder=folder)          # more files land after a stop
    once = sj.stream_dedupe_requests(spark, sf01, source=str(folder), files_per_batch=1)
    twice = sj.stream_dedupe_requests(spark, sf01, source=str(folder), files_per_batch=1)
    want = spark_rows(cj.ingest_requests(spark, sf01))
    assert spark_rows(once) == want == spark_rows(twice)


def test_mood_profiles_equal_batch(spark, sf01, feed):
    got = sj.stream_mood_profiles(spark, sf01, source=feed("observations", 3), files_per_batch=1)
    assert spark_rows(got) == spark_rows(wj.mood_profile(spark, sf01))


def test_hourly_payload_stream_equals_read_hourly(spark, sf01, feed):
    got = sj.stream_ingest_hourly_payloads(spark, sf01, source=feed("hourly_payloads", 3), files_per_batch=1)
    assert spark_rows(got) == spark_rows(fj.read_hourly(spark, sf01))


def test_catalog_stream_equals_merge(spark, sf01, feed):
    got = sj.stream_catalog_merge(spark, sf01, source=feed("track_catalog", 4), files_per_batch=1)
    want = cj.current_catalog(spark, sf01).select("track_id", "uri", "title", "popularity", "markets", "updated_at")
    assert spark_rows(got) == spark_rows(want)


def test_user_dimension_stream_equals_batch(spark, sf01, feed):
    got = sj.stream_user_dimension(spark, sf01, source=feed("user_responses", 3), files_per_batch=1)
    assert spark_rows(got) == spark_rows(cj.owners(spark, sf01))


def test_latest_conditions_stream(spark, sf01, feed):
    got = {r.location_id: r for r in
           sj.stream_latest_conditions(spark, sf01, source=feed("observations", 3), files_per_batch=1).collect()}
    rows = read_table(spark, sf01, "observations").collect()
    best = {}
    for r in rows:
        k = (r.local_ts, r.received_at, r.obs_id)
        if r.location_id not in best or k > best[r.location_id][0]:
            best[r.location_id] = (k, r)
    assert sorted(got) == sorted(best)
    for loc, (_, r) in best.items():
        assert (got[loc].obs_id, got[loc].temperature, got[loc].wind_speed) == (r.obs_id, r.temperature, r.wind_speed)


def test_generate_activity_counts(spark, sf01, feed):
    got = sj.stream_generate_activity(spark, sf01, source=feed("requests", 4), files_per_batch=1)
    rows = {}
    for r in read_table(spark, sf01, "requests").collect():
        if r.action == "generate":
            key = (r.location_id, r.local_ts.replace(minute=0, second=0, microsecond=0))
            rows.setdefault(key, {})[r.request_id] = r.session_id
    want = {k: (len(v), len(set(v.values()))) for k, v in rows.items()}
    assert {(r.location_id, r.window_start): (r.generates, r.sessions) for r in got.collect()} == want


def test_playlist_stream_equals_batch_and_state(spark, sf01, feed):
    source = feed("requests", 4)
    got = sj.stream_playlists(spark, sf01, source=source, files_per_batch=1)
    batch = pj.generate_playlists(spark, sf01)
    gen = got.filter("action = 'generate'").select("request_id", "session_id", "status", "mood", "is_offline",
                                                   "track_count", "preview")
    assert spark_rows(gen) == spark_rows(batch.select(*gen.columns))
    resets = got.filter("action = 'reset'").collect()
    assert resets and all(r.status is None and r.preview is None for r in resets)
    state = sj.stream_session_state(spark, sf01, source=source, files_per_batch=1)
    assert spark_rows(state) == spark_rows(pj.latest_state(spark, sf01))
    items = spark.read.parquet(f"{sj.stream_dir(spark, 'playlists', source)}/playlist_items")
    created = batch.filter("status = 'Playlist Created!'")
    assert items.select("playlist_id").distinct().count() == created.count()
    assert items.count() == created.agg({"track_count": "sum"}).first()[0]


def test_visits_survive_restarts_late_clicks_and_copies(spark, sf01, feed, tmp_path):
    folder = tmp_path / "clicks"
    feed("requests", parts=5, last=2, folder=folder)
    sj.stream_session_visits(spark, sf01, source=str(folder), files_per_batch=1)
    feed("requests", parts=5, first=2, folder=folder)
    got = sj.stream_session_visits(spark, sf01, source=str(folder), files_per_batch=2)
    want = aj.session_visits(spark, sf01)
    assert spark_rows(got) == spark_rows(want)
    assert got.agg({"clicks": "sum"}).first()[0] == cj.ingest_requests(spark, sf01).count()


def test_a_late_click_joins_two_visits(spark, tmp_path):
    noon, schema = dt.datetime(2026, 2, 3, 23, 40), schemas.TABLES["requests"]

    def land(name, *minutes):
        rows = [(m, 7, 1, noon + dt.timedelta(minutes=m), noon, "generate", "AT", "web") for m in minutes]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        visits = sj.stream_session_visits(spark, name, source=str(tmp_path / "in")).collect()
        return sorted((r.visit_start, r.visit_end, r.clicks) for r in visits)

    at = lambda m: noon + dt.timedelta(minutes=m)
    assert land("late", 0, 50, 81) == [(at(0), at(0), 1), (at(50), at(50), 1), (at(81), at(81), 1)]
    assert land("late", 25, 50) == [(at(0), at(50), 3), (at(81), at(81), 1)]


def test_awaited_forecasts_are_answered_once(spark, sf01, feed, tmp_path):
    payloads = pq.read_table(f"{sf01}/hourly_payloads.parquet").sort_by("fetched_at")
    (tmp_path / "sorted").mkdir()
    pq.write_table(payloads, tmp_path / "sorted/hourly_payloads.parquet")
    whole = spark_rows(sj.await_forecasts(spark, sf01))
    clicks, fetched = tmp_path / "clicks", tmp_path / "fetched"
    options = {"requests": str(clicks), "payloads": str(fetched), "files_per_batch": 1}
    feed("requests", parts=3, last=2, folder=clicks)
    split_table(str(tmp_path / "sorted/hourly_payloads.parquet"), str(fetched), 3, last=2)
    early = spark_rows(sj.await_forecasts(spark, sf01, input_ended=False, **options))
    assert early and not early - whole        # what was answered before the stop is final
    feed("requests", parts=3, first=2, folder=clicks)
    split_table(str(tmp_path / "sorted/hourly_payloads.parquet"), str(fetched), 3, first=2)
    assert spark_rows(sj.await_forecasts(spark, sf01, **options)) == whole
