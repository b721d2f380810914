"""Candidate pools and seeded samples.

A *pool* is one distinct (market, ordered genre list).  Its candidates are
the per-genre top 50 of the current catalog (stage 0, in genre order) and, when
those are fewer than the desired count, the any-genre top 50 (stage 1).  Pools
depend only on the catalog, never on individual requests, so they are built
once and shared: requests never join the catalog.

Scale notes:

* the top 50 per (market, genre) is a ``row_number() <= 50`` window, which
  Spark plans as a WindowGroupLimit on both sides of the shuffle, so a genre
  holding a third of the catalog sends at most 50 rows per map task;
* a pool holds at most ``2 * 50 * len(genres)`` rows, so per-pool grouping is
  bounded;
* a request's sample needs only its own row and its pool: batches of requests
  are drawn where they lie, with no shuffle or window.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, IntegerType

from skytune import rules as R
from skytune.functions.digests import md5_halves

POOL = ["market", "pool_genres"]


def pool_name(genres: Column) -> Column:
    """Readable pool label: the genres joined by ','."""
    return F.array_join(genres, ",")


def market_genre_tracks(catalog: DataFrame, markets: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """One row per (market, genre, track) of the current catalog, for the given markets.

    Genres and markets listed twice on a track count once.  With ``wanted`` (a
    column ``genre``), tracks of other genres are dropped before the others are
    multiplied by their markets.
    """
    rows = catalog.select("track_id", "uri", "popularity", F.col("genres").alias("track_genres"), "markets",
                          F.explode(F.array_distinct("genres")).alias("genre"))
    if wanted is not None:
        rows = rows.join(wanted.select("genre").distinct(), "genre", "left_semi")
    rows = rows.select("track_id", "uri", "popularity", "track_genres", "genre",
                       F.explode(F.array_distinct("markets")).alias("market"))
    return rows.join(markets.select("market").distinct(), "market", "left_semi")


def _rank_order():
    return [F.col("popularity").desc_nulls_last(), F.col("track_id").asc()]


def top_in_genres(tracks: DataFrame, wanted: DataFrame, limit: int = R.PER_SEARCH_LIMIT) -> DataFrame:
    """The ``tracks`` rows of the top ``limit`` per wanted (market, genre), with their ``position``."""
    keys = wanted.select("market", "genre").distinct()
    rows = tracks.join(keys, ["market", "genre"], "left_semi")
    w = Window.partitionBy("market", "genre").orderBy(*_rank_order())
    ranked = rows.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= limit)
    return ranked.withColumn("position", F.col("position").cast("int"))


def genre_top(tracks: DataFrame, wanted: DataFrame, limit: int = R.PER_SEARCH_LIMIT) -> DataFrame:
    """Top ``limit`` tracks per wanted (market, genre), as a single-genre search returns them."""
    return top_in_genres(tracks, wanted, limit).select("market", "genre", "position", "track_id", "uri")


def pool_genre_rows(pools: DataFrame) -> DataFrame:
    """(market, pool_genres, genre_pos, genre): each pool's genres with their 1-based order."""
    exploded = pools.select(*POOL, F.posexplode("pool_genres").alias("p", "genre"))
    return exploded.select(*POOL, (F.col("p") + 1).cast("int").alias("genre_pos"), "genre")


def any_genre_top(tracks: DataFrame, pools: DataFrame, limit: int = R.PER_SEARCH_LIMIT) -> DataFrame:
    """Top ``limit`` tracks per pool matching any of its genres, each track once.

    A track matching several genres of a pool keeps only the row of its first
    matching genre, so the ranking needs no separate distinct.  As it stands no
    lower there than in the pool, ``tracks`` may be the rows of ``top_in_genres``.
    """
    pg = pool_genre_rows(pools).select(*POOL, "genre")
    rows = tracks.join(pg, ["market", "genre"])
    first_match = F.try_element_at(
        F.filter(F.array_distinct("track_genres"), lambda g: F.array_contains(F.col("pool_genres"), g)), F.lit(1))
    rows = rows.filter(F.col("genre") == first_match)
    w = Window.partitionBy(*POOL).orderBy(*_rank_order())
    ranked = rows.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= limit)
    return ranked.select(*POOL, F.col("position").cast("int").alias("position"), "track_id", "uri")


def top_up_candidates(pools: DataFrame, per_genre: DataFrame, any_genre: DataFrame,
                      desired: int = R.DESIRED_COUNT) -> DataFrame:
    """Ordered candidates per pool: stage 0 per-genre hits, then stage 1 when short.

    The shortness test counts stage 0 rows with duplicates, before any dedupe;
    an empty stage 0 qualifies.
    """
    stage0 = (pool_genre_rows(pools).join(per_genre, ["market", "genre"])
              .select(*POOL, F.lit(0).alias("stage"), "genre_pos", "position", "track_id", "uri"))
    counts = stage0.groupBy(*POOL).agg(F.count(F.lit(1)).alias("primary_hits"))
    short = (pools.select(*POOL).distinct().join(counts, POOL, "left")
             .filter(F.coalesce(F.col("primary_hits"), F.lit(0)) < desired).select(*POOL))
    stage1 = (any_genre.join(short, POOL, "left_semi")
              .select(*POOL, F.lit(1).alias("stage"), F.lit(0).alias("genre_pos"), "position",
                      "track_id", "uri"))
    return stage0.unionByName(stage1)


def dedupe_candidates(candidates: DataFrame) -> DataFrame:
    """Distinct tracks per pool at their first occurrence, with 1-based ``pool_position``."""
    order = F.struct("stage", "genre_pos", "position")
    firsts = candidates.groupBy(*POOL, "uri").agg(F.min(order).alias("o"), F.first("track_id").alias("track_id"))
    w = Window.partitionBy(*POOL).orderBy("o")
    return (firsts.withColumn("pool_position", F.row_number().over(w).cast("int"))
                  .select(*POOL, "pool_position", "uri", "track_id"))


def pool_arrays(deduped: DataFrame, details: DataFrame) -> DataFrame:
    """One row per pool: its distinct tracks in pool order, each with preview details.

    ``details`` has (track_id, artist, title, image_url).  The collected list
    is bounded by the pool size.
    """
    rows = deduped.join(details, "track_id", "left")
    entry = F.struct("pool_position", "uri", "artist", "title", "image_url")
    collected = rows.groupBy(*POOL).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return collected.select(*POOL, F.transform(
        "_e", lambda e: F.struct(e["uri"].alias("uri"), e["artist"].alias("artist"),
                                 e["title"].alias("title"), e["image_url"].alias("image_url")))
        .alias("pool"))


def catalog_details(catalog: DataFrame) -> DataFrame:
    """Preview details per current track: first artist, title, last (smallest) image."""
    return catalog.select(
        "track_id",
        F.when(F.size("artists") > 0, F.try_element_at("artists", F.lit(1))).alias("artist"),
        "title",
        F.when(F.size("images") > 0, F.try_element_at("images", F.lit(-1))).otherwise(F.lit("")).alias("image_url"))


SORT_SEPARATOR = "\u0001"   # sorts below every character of a uri


def _by_pool(pools: pa.Array) -> Iterator[tuple[list, np.ndarray]]:
    """Each distinct pool of a batch, read from its JSON text, with the numbers of the rows that have it."""
    coded = pools.dictionary_encode()
    codes = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    for code, text in enumerate(coded.dictionary.to_pylist()):
        yield json.loads(text), np.flatnonzero(codes == code)


def _lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """``values`` as one list per row, of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def digest_order(first: np.ndarray, last: np.ndarray, uris: list[str]) -> np.ndarray:
    """Places of each row's digests in ascending order, given as halves; equal ones are ordered by uri."""
    order = np.argsort(first)
    ranked = np.take_along_axis(first, order, 1)
    for row in np.flatnonzero((ranked[:, 1:] == ranked[:, :-1]).any(1)):
        order[row] = sorted(range(len(uris)), key=lambda i: (
            f"{first[row, i]:016x}{last[row, i]:016x}{uris[i]}{SORT_SEPARATOR}{i}"))
    return order


@F.arrow_udf(ArrayType(IntegerType()))
def _drawn_places(prefixes: pa.Array, pools: pa.Array, sizes: pa.Array) -> pa.Array:
    """Places in the pool of each row's first tracks by the digest of prefix and uri."""
    prefixes, sizes = np.array(prefixes.to_pylist(), object), sizes.to_numpy(zero_copy_only=False)
    counts, places = np.zeros(len(sizes), int), np.zeros((len(sizes), max(sizes, default=0)), np.int32)
    for uris, rows in _by_pool(pools):
        order = digest_order(*md5_halves(prefixes[rows], uris), uris)[:, :places.shape[1]]
        places[rows, :order.shape[1]] = order
        counts[rows] = np.minimum(sizes[rows], len(uris))
    return _lists(pa.array(places[np.arange(places.shape[1]) < counts[:, None]]), counts)


def _prefix(seed: int) -> Column:
    return F.concat(F.lit(f"{seed}:"), F.col("request_id").cast("string"), F.lit(":"))


def draw_places(requests: DataFrame, pools: DataFrame, keys: list[str], n: int | Column = R.DESIRED_COUNT,
                seed: int = R.SEED, how: str = "left") -> DataFrame:
    """Add ``places``: where in its pool each request's sample of up to ``n`` distinct tracks stands.

    Tracks are ordered by the MD5 digest of '<seed>:<request_id>:<uri>' (ties
    by uri) and the first ``n`` kept.  The order depends only on seed, request
    and uri, so retries and any partitioning give the same sample.

    Digests are made for many requests at once, which carry only the uris of
    their pool then.  Places are narrow: rows may still be moved before
    ``sample_at_places`` puts the tracks there.
    """
    uris = pools.select(*keys, F.to_json("pool.uri").alias("_uris"))
    size = n if isinstance(n, Column) else F.lit(n)
    return requests.join(uris, keys, how).withColumn(
        "places", _drawn_places(_prefix(seed), F.col("_uris"), size.cast("int"))).drop("_uris")


def sample_at_places(placed: DataFrame, pools: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join requests to their ``pool`` and replace ``places`` by the ``sample`` of its entries."""
    entries = F.transform("places", lambda i: F.get(F.col("pool"), i))
    return placed.join(pools, keys, how).withColumn(
        "sample", F.coalesce(entries, F.array().cast(pools.schema["pool"].dataType))).drop("places")


def sample_from_pool(requests: DataFrame, pools: DataFrame, keys: list[str], n: int | Column = R.DESIRED_COUNT,
                     seed: int = R.SEED, how: str = "left") -> DataFrame:
    """Join requests to their ``pool`` and add the reproducible ``sample`` that ``draw_places`` finds."""
    return sample_at_places(draw_places(requests, pools, keys, n, seed, how), pools, keys, how)


def audio_features(catalog: DataFrame) -> DataFrame:
    """Audio features per uri; of several tracks with one uri, those of the smallest track_id."""
    features = F.struct(*R.AUDIO_FEATURES)
    return catalog.groupBy("uri").agg(F.min_by(features, "track_id").alias("f")).select("uri", "f.*")


def featured_pools(deduped: DataFrame, features: DataFrame) -> DataFrame:
    """One row per pool: its distinct tracks with their audio features, as JSON text."""
    entry = F.struct("uri", *R.AUDIO_FEATURES)
    return deduped.join(features, "uri", "left").groupBy(*POOL).agg(F.to_json(F.collect_list(entry)).alias("pool"))


def _weighted_draw(prefixes: pa.Array, pools: pa.Array, n: int, *targets: pa.Array) -> pa.Array:
    prefixes = np.array(prefixes.to_pylist(), object)
    targets = [t.to_numpy(zero_copy_only=False).astype(float) for t in targets]
    counts, uris = np.zeros(len(prefixes), int), np.empty((len(prefixes), n), object)
    weights = np.zeros((len(prefixes), n))
    for pool, rows in _by_pool(pools):
        tracks = sorted(pool, key=lambda t: t["uri"])
        apart = np.zeros((len(rows), len(tracks)))
        for feature, target in zip(R.AUDIO_FEATURES, targets, strict=True):
            values = np.array([t.get(feature) for t in tracks], float)
            distance = np.abs(values - target[rows, None]) / (R.TEMPO_SPAN if feature == "tempo" else 1.0)
            apart += np.where(np.isnan(distance), 1.0, distance)
        weight = np.exp(-2 * apart)
        digits = md5_halves(prefixes[rows], [t["uri"] for t in tracks])[0] >> np.uint64(12)
        order = np.argsort(-np.log((digits + 0.5) / 2.0**52) / weight, kind="stable")[:, :n]
        uris[rows, :order.shape[1]] = np.array([t["uri"] for t in tracks], object)[order]
        weights[rows, :order.shape[1]] = np.take_along_axis(weight, order, 1)
        counts[rows] = order.shape[1]
    drawn = np.arange(n) < counts[:, None]
    return _lists(pa.StructArray.from_arrays([pa.array(uris[drawn], pa.string()), pa.array(weights[drawn])],
                                             ["uri", "weight"]), counts)


def weighted_sample(n: int = R.DESIRED_COUNT, seed: int = R.SEED, pool_col: str = "pool") -> Column:
    """Up to ``n`` tracks per request row, drawn without replacement; near ones are likelier.

    A track's weight falls with its distance from the row's audio targets.  Each
    track gets an exponential waiting time with its weight as rate, from the
    digest that also orders plain samples, and the first ``n`` to arrive are
    taken: the same as drawing one after the other by weight, yet fixed for
    every run.  Entries are structs of uri and weight, in this order.
    """
    @F.arrow_udf("array<struct<uri:string, weight:double>>")
    def draw(prefixes: pa.Array, pools: pa.Array, *targets: pa.Array) -> pa.Array:
        return _weighted_draw(prefixes, pools, n, *targets)

    return draw(_prefix(seed), F.col(pool_col), *R.AUDIO_FEATURES)
