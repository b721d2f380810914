"""The end-to-end playlist job and its parts: gate, preview, header, items.

Plan shape: distinct generate requests -> forecast-slot lookup (keyed by
place, date and hour) -> mood profile (projection) -> owner lookup by session
-> track count and status (from the size of the request's pool) -> pool lookup
(one small row per pool; AQE broadcasts it when its measured size allows,
otherwise a skew-split shuffle join) -> sample and preview of each row, where
it lies.  Requests never join the catalog, and sampled tracks, many times wider
than their requests, are added last so that no shuffle carries them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from skytune import rules as R
from skytune.functions import previews
from skytune.functions.arrays import explode_positions
from skytune.operators import candidates as C
from skytune.operators.mood import mood_profile, resolve_mood_genres
from skytune.operators.weather import current_conditions, generate_requests

GENRE_SOURCES = ("mood_table", "profile")

RESULT_COLUMNS = ["request_id", "session_id", "status", "mood", "is_offline", "valence", "energy",
                  "tempo_int", "genres", "track_count", "preview"]


def profiled_requests(requests: DataFrame, hourly_payloads: DataFrame,
                      genre_source: str = "mood_table") -> DataFrame:
    """Generate requests with observation, mood profile and the genres their pool searches."""
    if genre_source not in GENRE_SOURCES:
        raise ValueError(f"genre_source must be one of {GENRE_SOURCES}")
    prof = mood_profile(current_conditions(requests, hourly_payloads))
    if genre_source == "mood_table":
        return resolve_mood_genres(prof, out="pool_genres")
    return prof.withColumn("pool_genres", F.col("genres"))


def request_pools(profiled: DataFrame) -> DataFrame:
    """Distinct (market, pool_genres) needed by a batch of requests."""
    return profiled.select(*C.POOL).distinct()


def searched_pools(requests: DataFrame) -> DataFrame:
    """Pools of the mood table's searches: one per market of a generate request.

    Mood labels never match the table's keys, so all of them search the Neutral genres.
    """
    neutral = F.array(*[F.lit(g) for g in R.MOOD_GENRES[R.NEUTRAL]])
    return generate_requests(requests).select("market").distinct().withColumn("pool_genres", neutral)


def pool_candidates(pools: DataFrame, catalog: DataFrame, desired: int = R.DESIRED_COUNT,
                    store=lambda small: small) -> DataFrame:
    """Ordered candidates (stage, genre_pos, position) of each pool from the current catalog.

    ``store`` may write the pools and their genres' top tracks: both are small
    and used several times, and the catalog then meets the pools in broadcast joins.
    """
    pools = store(pools)
    genres = C.pool_genre_rows(pools)
    top = store(C.top_in_genres(C.market_genre_tracks(catalog, pools.select("market"), genres), genres))
    return C.top_up_candidates(pools, top, C.any_genre_top(top, pools), desired)


def build_pool_table(pools: DataFrame, catalog: DataFrame, desired: int = R.DESIRED_COUNT,
                     store=lambda small: small) -> DataFrame:
    """One row per pool with its distinct tracks (in pool order) and their preview details.

    ``store`` is that of ``pool_candidates``; it may write the pools' tracks, too,
    so that only their details are taken from the catalog.
    """
    deduped = store(C.dedupe_candidates(pool_candidates(pools, catalog, desired, store)))
    pooled = catalog.join(deduped.select("track_id"), "track_id", "left_semi")
    return C.pool_arrays(deduped, C.catalog_details(pooled))


def preview_of(sample: F.Column, count: int = R.PREVIEW_COUNT) -> F.Column:
    """Preview entries (artist, title, image_url) of the first ``count`` sampled tracks.

    One track without artist replaces the whole preview by the sentinel entry.
    """
    head = F.slice(sample, 1, count)
    sentinel = F.array(F.struct(*[F.lit(v).alias(k) for k, v in
                                  zip(("artist", "title", "image_url"), R.PREVIEW_SENTINEL)]))
    entries = F.transform(head, lambda e: F.struct(e["artist"].alias("artist"), e["title"].alias("title"),
                                                   e["image_url"].alias("image_url")))
    return F.when(F.exists(head, lambda e: e["artist"].isNull()), sentinel).otherwise(entries)


def gate_status(track_count: F.Column, minimum: int = R.MIN_TRACKS) -> F.Column:
    """Rejection message for fewer than ``minimum`` sampled tracks, else null."""
    message = F.concat(F.lit("Not enough tracks ("), track_count.cast("string"), F.lit(")."))
    return F.when(track_count < minimum, message)


def playlist_size(pool_size: F.Column, n: int = R.DESIRED_COUNT) -> F.Column:
    """Tracks that a sample of ``n`` takes from a pool; a pool's tracks are distinct, so its size tells."""
    return F.least(F.lit(n), F.greatest(F.coalesce(pool_size, F.lit(0)), F.lit(0))).cast("int")


def sample_requests(profiled: DataFrame, pool_table: DataFrame, n: int = R.DESIRED_COUNT,
                    seed: int = R.SEED, shown: int | None = None) -> DataFrame:
    """Attach each request's seeded sample (array of pool entries) and its size.

    With ``shown``, only the first so many of the drawn tracks are put in the row.
    """
    placed = C.draw_places(profiled, pool_table, C.POOL, n, seed)
    if shown is not None:
        placed = placed.withColumn("places", F.slice("places", 1, shown))
    sampled = C.sample_at_places(placed, pool_table, C.POOL)
    # Reports that only count draw no sample.
    return sampled.withColumn("track_count", playlist_size(F.size("pool"), n)).drop("pool")


def with_status(counted: DataFrame, owners: DataFrame, minimum: int = R.MIN_TRACKS) -> DataFrame:
    """Add the owner and the status of requests with a ``track_count``."""
    j = counted.join(owners.select("session_id", "owner_id"), "session_id", "left")
    rejected = gate_status(F.col("track_count"), minimum)
    return j.withColumn("status", F.when(rejected.isNotNull(), rejected)
                        .when(F.col("owner_id").isNull(), F.lit(R.STATUS_NO_OWNER))
                        .otherwise(F.lit(R.STATUS_CREATED)))


def created_only(sampled: DataFrame) -> DataFrame:
    """The preview, and the columns that only created playlists show, of sampled requests with a status."""
    created = F.col("status") == R.STATUS_CREATED
    preview = F.transform(preview_of(F.col("sample")), previews.encode_struct)
    return (sampled.withColumn("preview", F.when(created, preview))
             .withColumn("valence", F.when(created, F.col("valence")))
             .withColumn("energy", F.when(created, F.col("energy")))
             .withColumn("tempo_int", F.when(created, F.col("tempo").cast("int")))
             .withColumn("profile_genres", F.col("genres"))
             .withColumn("genres", F.when(created, F.slice(F.col("genres"), 1, 3)))
             .withColumn("sampled_count", F.col("track_count"))
             .withColumn("track_count", F.when(created, F.col("track_count"))))


def finish(sampled: DataFrame, owners: DataFrame, minimum: int = R.MIN_TRACKS) -> DataFrame:
    """Status, owner and the created-only payload columns of each request."""
    return created_only(with_status(sampled, owners, minimum))


def serve_profiled(profiled: DataFrame, pool_table: DataFrame, owners: DataFrame, n: int = R.DESIRED_COUNT,
                   seed: int = R.SEED, minimum: int = R.MIN_TRACKS, arrange=lambda judged: judged) -> DataFrame:
    """Results of profiled requests; ``arrange`` may filter or move the judged requests while they have no tracks yet."""
    sizes = pool_table.select(*C.POOL, F.size("pool").alias("pool_size"))
    counted = profiled.join(sizes, C.POOL, "left").withColumn("track_count", playlist_size(F.col("pool_size"), n))
    placed = C.draw_places(with_status(counted.drop("pool_size"), owners, minimum), pool_table, C.POOL, n, seed)
    return created_only(C.sample_at_places(arrange(placed), pool_table, C.POOL).drop("pool"))


def playlist_results(requests: DataFrame, hourly_payloads: DataFrame, catalog: DataFrame,
                     owners: DataFrame, genre_source: str = "mood_table", seed: int = R.SEED,
                     n: int = R.DESIRED_COUNT, minimum: int = R.MIN_TRACKS,
                     materialize_pools=None, arrange=lambda judged: judged) -> DataFrame:
    """Every distinct generate request with its full result (wide form).

    ``catalog`` is the current catalog and ``owners`` the user dimension
    (session_id, owner_id).  Besides ``RESULT_COLUMNS`` the frame keeps the
    request, observation and sample columns for the writers and reports.

    ``materialize_pools`` (DataFrame -> DataFrame), when given, stores the
    pool table, and the small tables it is made from, before the requests are joined to it.  The pool key is heavily
    skewed (most requests share a market), so the join should be a broadcast:
    a stored table lets the planner decide that from its real size.
    ``arrange`` is that of ``serve_profiled``.
    """
    profiled = profiled_requests(requests, hourly_payloads, genre_source)
    pools = searched_pools(requests) if genre_source == "mood_table" else request_pools(profiled)
    store = materialize_pools or (lambda small: small)
    pool_table = store(build_pool_table(pools, catalog, n, store))
    return serve_profiled(profiled, pool_table, owners, n, seed, minimum, arrange)


def sample_rows(results: DataFrame) -> DataFrame:
    """(request_id, position, uri) of every request's sample, in sample order."""
    rows = explode_positions(results, F.col("sample"), ["request_id"])
    return rows.select("request_id", (F.col("p") + 1).cast("int").alias("position"),
                       F.col("e.uri").alias("uri"))


def preview_rows(results: DataFrame, minimum: int = R.MIN_TRACKS) -> DataFrame:
    """Preview rows of every request whose sample passes the minimum."""
    passing = results.filter(F.col("sampled_count") >= minimum)
    rows = explode_positions(passing, preview_of(F.col("sample")), ["request_id"])
    return rows.select("request_id", (F.col("p") + 1).cast("int").alias("position"),
                       "e.artist", "e.title", "e.image_url")


def playlist_header(results: DataFrame, name_prefix: str = "City Mix", name_suffix: str = "(AT)",
                    extra: list[str] | None = None) -> DataFrame:
    """Header of each created playlist (playlist_id = request_id), plus ``extra`` columns."""
    created = results.filter(F.col("status") == R.STATUS_CREATED)
    name = F.concat(F.lit(f"{name_prefix}: "), F.col("condition"), F.lit(f" {name_suffix}"))
    description = F.concat(F.lit("Weather: "), F.col("description"), F.lit(" | Mood: "), F.col("mood"))
    return created.select(F.col("request_id").alias("playlist_id"), "owner_id", name.alias("name"),
                          description.alias("description"), F.lit(True).alias("public"), *(extra or []))


def playlist_items(results: DataFrame) -> DataFrame:
    """Ordered items of each created playlist."""
    created = results.filter(F.col("status") == R.STATUS_CREATED)
    rows = explode_positions(created.withColumnRenamed("request_id", "playlist_id"), F.col("sample"),
                             ["playlist_id", "local_date"])
    return rows.select("playlist_id", (F.col("p") + 1).cast("int").alias("position"),
                       F.col("e.uri").alias("uri"), "local_date")


def _in_session():
    return Window.partitionBy("session_id").orderBy("local_ts", "playlist_id")


def number_playlists(playlists: DataFrame) -> DataFrame:
    """Add each playlist's 1-based ``number`` within its session, by (local_ts, playlist_id).

    Rows should be narrow: they are brought together and put in order by session.
    """
    return playlists.withColumn("number", F.row_number().over(_in_session()).cast("int"))


def track_novelty(numbered: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Per numbered playlist: its tracks, those new to the session and those in the playlist just before.

    The tracks are in the array ``uris``, or in ``items`` as rows (playlist_id,
    uri).  Arrays that were added to the rows of ``number_playlists`` are not
    moved or sorted again: a session's tracks are counted where it lies.
    """
    if items is not None:
        numbered = numbered.join(items.groupBy("playlist_id").agg(F.collect_list("uri").alias("uris")), "playlist_id")
    again = F.size(F.array_intersect("uris", F.coalesce(F.lag("uris").over(_in_session()), F.array().cast("array<string>"))))
    counted = numbered.withColumn("repeated", again)
    # One row for the playlist, and one for each track: of the latter a session's first stays.
    null = F.lit(None)
    row = lambda *values: F.struct(*[v.cast(t).alias(c) for v, (c, t) in zip(values, (
        ("uri", "string"), ("playlist_id", "long"), ("track_count", "int"), ("repeated", "int")), strict=True)])
    playlist = F.array(row(null, F.col("playlist_id"), F.size("uris"), F.col("repeated")))
    rows = counted.select("session_id", "number", F.inline(
        F.concat(playlist, F.transform("uris", lambda uri: row(uri, null, null, null)))))
    firsts = rows.groupBy("session_id", "uri", "playlist_id").agg(
        *[F.min(c).alias(c) for c in ("number", "track_count", "repeated")])
    return firsts.groupBy("session_id", "number").agg(
        F.max("playlist_id").alias("playlist_id"), F.max("track_count").alias("track_count"),
        F.count("uri").cast("int").alias("new_tracks"), F.max("repeated").alias("repeated_from_previous")).select(
        "playlist_id", "session_id", "number", "track_count", "new_tracks", "repeated_from_previous")


def unplayable_tracks(playlists: DataFrame, catalog: DataFrame, store=lambda gone: gone) -> DataFrame:
    """Playlists with tracks that no current track of their market has, and these as ``gone``.

    ``playlists`` has (playlist_id, market, tracks) and maybe more.  Each track is
    looked up once per market, not once per playlist; ``store`` may write the few
    that are gone before the playlists are searched for them.  Only playlists that
    hold one are moved.
    """
    held = playlists.withColumn("uri", F.explode("tracks"))
    playable = catalog.select("uri", F.explode("markets").alias("market"))
    gone = store(held.select("market", "uri").distinct().join(playable, ["market", "uri"], "left_anti"))
    others = [F.first(c).alias(c) for c in playlists.columns if c != "playlist_id"]
    return held.join(gone, ["market", "uri"]).groupBy("playlist_id").agg(*others, F.collect_set("uri").alias("gone"))


def replace_gone(playlists: DataFrame, pools: DataFrame, seed: int = R.SEED) -> DataFrame:
    """Put other tracks of the market's pool in the places of those in ``gone``, in the playlist's sample order.

    Replaces ``tracks`` and adds the numbers of tracks ``replaced`` and ``dropped`` to
    those of the row; tracks are dropped, and later ones move up, once the pool has no other.
    """
    # As many pool tracks as the playlist is long: at most those that stay are among them, so enough others are.
    ordered = C.sample_from_pool(playlists.withColumnRenamed("playlist_id", "request_id"), pools, ["market"],
                                 F.size("tracks"), seed)
    lost = F.filter("tracks", lambda t: F.array_contains("gone", t))
    others = F.slice(F.array_except(F.col("sample.uri"), F.array_except("tracks", "gone")), F.lit(1), F.size("gone"))
    found = ordered.withColumn("lost", lost).withColumn("others", others)
    place = lambda t: F.array_position("lost", t).cast("int")
    mended = F.transform("tracks", lambda t: F.when(place(t) == 0, t).otherwise(F.get("others", place(t) - 1)))
    return found.withColumn("tracks", F.filter(mended, lambda t: t.isNotNull())).select(
        F.col("request_id").alias("playlist_id"), "version", "tracks",
        (F.col("replaced") + F.size("others")).alias("replaced"),
        (F.col("dropped") + F.size("lost") - F.size("others")).alias("dropped"))
