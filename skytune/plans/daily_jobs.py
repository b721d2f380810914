"""Playlists added day by day, each day's run knowing only what existed by its end, and their later repair."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from skytune import rules as R
from skytune.functions.arrays import explode_positions
from skytune.operators import candidates as C
from skytune.operators import mood as M
from skytune.operators import playlists as P
from skytune.operators import weather as W
from skytune.operators.history import SPAN, daily_versions, known_on
from skytune.plans.catalog_jobs import current_catalog
from skytune.plans.playlist_jobs import neutral_pools
from skytune.session import materialize, table_path
from skytune.sources import responses as RS
from skytune.sources import sinks
from skytune.sources.tables import read_table

NEUTRAL_GENRES = R.MOOD_GENRES[R.NEUTRAL]
STATE = ["tracks", "version", "replaced", "dropped"]    # what a repair changes of a playlist


def catalog_by_day(feed: DataFrame, genres: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """The catalog at the end of every day from ``first`` to ``last``, tracks of ``genres`` only.

    Markets are named '<day> <market>', so one search covers all days without mixing them.
    """
    read = feed.select("track_id", "uri", "popularity", "genres", "markets", "removed", "updated_at")
    versions = daily_versions(read, ["track_id"], ["updated_at"]).where(
        ~F.col("removed") & F.arrays_overlap("genres", F.array(*[F.lit(g) for g in genres])))
    start = F.greatest("known_from", F.lit(first))
    end = F.least(F.coalesce(F.date_sub("known_to", 1), F.lit(last)), F.lit(last))
    days = versions.where(start <= end).withColumn("day", F.explode(F.sequence(start, end)))
    return days.withColumn("markets", F.transform("markets", lambda m: F.concat_ws(" ", "day", m)))


def playlists_of_runs(requests: DataFrame, hourly_payloads: DataFrame, feed: DataFrame, users: DataFrame,
                      first: dt.date, last: dt.date, store=lambda pools: pools) -> DataFrame:
    """Created playlists (wide results) of distinct generate requests with a ``run_date`` from first to last.

    Forecasts, profile lookups and the catalog are those known at the end of
    the run date.  ``store`` may write the small tables of pools before they are joined.
    """
    run_date = F.col("run_date")
    keys = ["location_id", "local_date", "h"]
    hours = W.hour_readings(daily_versions(W.hour_arrays(hourly_payloads), ["location_id", "issue_date"],
                                           ["fetched_at", "payload_id"]), SPAN)
    asked = W.with_local_hour(requests)
    found = asked.join(hours, keys).where(known_on(run_date)).select("request_id", *[c for c in hours.columns
                                                                                     if c.startswith("f_")])
    profiled = M.mood_profile(W.observe(asked.join(found, "request_id", "left")))

    pools = requests.select(F.concat_ws(" ", "run_date", "market").alias("market")).distinct().withColumn(
        "pool_genres", F.array(*[F.lit(g) for g in NEUTRAL_GENRES]))
    tracks = C.dedupe_candidates(P.pool_candidates(pools, catalog_by_day(feed, NEUTRAL_GENRES, first, last), store=store))
    pool_table = store(tracks.groupBy(F.col("market").alias("daily_market")).agg(F.collect_list(F.struct("uri")).alias("pool")))
    lookups = daily_versions(RS.read_users(users).select("session_id", "owner_id", "fetched_at", "response_id"),
                             ["session_id"], ["fetched_at", "response_id"]).where(F.col("owner_id").isNotNull())
    owned = profiled.join(lookups.select("session_id", "owner_id", *SPAN), "session_id").where(known_on(run_date))
    # Samples are drawn last, from requests that lie together by run date: no shuffle carries them.
    together = owned.withColumn("daily_market", F.concat_ws(" ", "run_date", "market")).hint("rebalance", "run_date")
    sampled = C.sample_from_pool(together, pool_table.where(F.size("pool") >= R.MIN_TRACKS), ["daily_market"], how="inner")
    return (sampled.withColumn("track_count", P.playlist_size(F.size("pool"))).drop("pool")
            .withColumn("status", F.lit(R.STATUS_CREATED)))


def add_daily_playlists(spark: SparkSession, base_dir: str, until: dt.date | None = None) -> DataFrame:
    """Add the playlists of every day that has no run yet, up to ``until``, and return all stored playlists.

    A run serves the generate requests received on its UTC date.  Its
    playlists are written to that date's partition and the run is recorded last:
    a run that failed half-way is written anew, a recorded one is never touched
    again, whatever has become known since.  Days may be run one by one, as they
    end, or many at once; the playlists are the same.
    """
    base = table_path(spark, "daily_playlists", base_dir)
    headers, items, runs = f"{base}/playlists", f"{base}/playlist_items", f"{base}/runs"
    requests = W.generate_requests(read_table(spark, base_dir, "requests")).withColumn(
        "run_date", F.to_date("received_at"))
    if until:
        requests = requests.where(F.col("run_date") <= F.lit(until))
    if sinks.exists(spark, runs):
        requests = requests.join(spark.read.parquet(runs), "run_date", "left_anti")
    first, last = requests.agg(F.min("run_date"), F.max("run_date")).first()
    if first:
        requests = materialize(spark, requests, "new-requests")
        made = playlists_of_runs(requests, *[read_table(spark, base_dir, t) for t in
                                             ("hourly_payloads", "track_catalog", "user_responses")],
                                 first, last, lambda pools: materialize(spark, pools, "daily-pools"))
        listed = P.playlist_header(made.withColumn("tracks", F.col("sample.uri")),
                                   extra=["mood", "track_count", "tracks", "run_date", "market"])
        listed = materialize(spark, listed, "daily-playlists")
        sinks.overwrite_partitions(listed, headers, ["run_date"], gathered=True)
        rows = explode_positions(listed, F.col("tracks"), ["playlist_id", "run_date"]).select(
            "playlist_id", (F.col("p") + 1).alias("position"), F.col("e").alias("uri"), "run_date")
        sinks.overwrite_partitions(rows, items, ["run_date"], gathered=True)
        requests.select("run_date").distinct().coalesce(1).write.mode("append").parquet(runs)
    elif not sinks.exists(spark, runs):
        return spark.createDataFrame([], "playlist_id long, run_date date, owner_id string, mood string, "
                                         "track_count int, tracks array<string>")
    return stored_playlists(spark, base).select("playlist_id", "run_date", "owner_id", "mood", "track_count", "tracks")


def stored_playlists(spark: SparkSession, base: str) -> DataFrame:
    """Headers of the daily playlists in the folder ``base``, as they were made, with their tracks."""
    stored = sinks.read_written(spark, f"{base}/playlists")
    if "tracks" not in stored.columns:      # tables begun before headers listed their tracks
        tracks = sinks.read_written(spark, f"{base}/playlist_items").groupBy("playlist_id").agg(
            F.array_sort(F.collect_list(F.struct("position", "uri"))).alias("t"))
        stored = stored.join(tracks, "playlist_id").withColumn("tracks", F.col("t.uri"))
    return stored


def repair_playlists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace tracks of the daily playlists that can no longer be played, and return all playlists as they are now.

    The newest version of each playlist is checked against the current catalog.
    Only playlists that change get a new version, in a table beside the
    original ones, which stay as they were made.  ``replaced`` and ``dropped`` add up over
    a playlist's repairs, so a repeated run returns the same and writes nothing.
    """
    base = table_path(spark, "daily_playlists", base_dir)
    path = f"{base}/repairs"
    original = add_daily_playlists(spark, base_dir)
    if sinks.exists(spark, f"{base}/runs"):
        original = stored_playlists(spark, base)
    if "market" not in original.columns:    # tables begun before headers named their market
        original = original.join(W.generate_requests(read_table(spark, base_dir, "requests")).select(
            F.col("request_id").alias("playlist_id"), "market"), "playlist_id")
    original = original.select("playlist_id", "market", "tracks", *[F.lit(0).alias(c) for c in STATE[1:]])

    def newest() -> DataFrame:
        if not sinks.exists(spark, path):
            return original
        repairs = spark.read.parquet(path).groupBy("playlist_id").agg(F.max_by(F.struct(*STATE), "version").alias("r"))
        return original.join(repairs, "playlist_id", "left").select("playlist_id", "market", *[
            F.coalesce(F.col(f"r.{c}"), F.col(c)).alias(c) for c in STATE])

    catalog = current_catalog(spark, base_dir)
    now = materialize(spark, newest(), "playlists-now") if sinks.exists(spark, path) else original
    gone = P.unplayable_tracks(now, catalog, lambda df: materialize(spark, df, "gone-tracks"))
    store = lambda df: materialize(spark, df, "repair-pools")
    pools = C.dedupe_candidates(P.pool_candidates(neutral_pools(spark, base_dir), catalog, store=store)).groupBy(
        "market").agg(F.collect_list(F.struct("uri")).alias("pool"))
    changed = materialize(spark, P.replace_gone(gone, store(pools)).withColumn("version", F.col("version") + 1), "repaired")
    if not changed.isEmpty():
        changed.write.mode("append").parquet(path)
    return newest().select("playlist_id", "tracks", "replaced", "dropped")
