"""Playlists that nobody asked for by a click: one per mood and market, and one per place that follows its weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skytune import rules as R
from skytune.functions import previews
from skytune.operators import mood as M
from skytune.operators import playlists as P
from skytune.operators import weather as W
from skytune.plans.catalog_jobs import current_catalog
from skytune.plans.playlist_jobs import profile_pool_sql, request_markets
from skytune.plans.weather_jobs import CLEAN_OBSERVATIONS_SQL, PROFILE_CTE
from skytune.session import materialize, table_path
from skytune.sources import sinks
from skytune.sources.tables import read_table

MOOD_TRACKS = 25


def draw(spark: SparkSession, wanted: DataFrame, catalog: DataFrame, n: int, seed: int = R.SEED) -> DataFrame:
    """Attach ``sample`` and ``track_count`` to rows with market, pool_genres and a ``request_id`` that seeds the draw."""
    pools = materialize(spark, P.build_pool_table(P.request_pools(wanted), catalog, n), "curated-pools")
    return P.sample_requests(wanted, pools, n, seed)


def mood_playlists(spark: SparkSession, base_dir: str, moods: Sequence[str] = tuple(R.MOOD_GENRES),
                   markets: Sequence[str] | None = None, desired_count: int = MOOD_TRACKS,
                   preview_count: int = R.PREVIEW_COUNT, minimum: int = R.MIN_TRACKS, seed: int = R.SEED) -> DataFrame:
    """A playlist with preview for each mood in every market, by default those of all requests.

    A mood that the mood table doesn't know gets the Neutral genres.  Where
    fewer than ``minimum`` tracks are found, a message stands for the playlist.
    """
    places = request_markets(spark, base_dir) if markets is None else \
        spark.createDataFrame([(m,) for m in dict.fromkeys(markets)], "market string")
    genres = {m: R.MOOD_GENRES.get(m, R.MOOD_GENRES[R.NEUTRAL]) for m in moods}
    choices = [F.struct(F.lit(m).alias("mood"), F.array(*map(F.lit, g)).alias("pool_genres")) for m, g in genres.items()]
    wanted = places.select("market", F.inline(F.array(*choices)))
    drawn = draw(spark, wanted.withColumn("request_id", F.concat_ws(":", "market", "mood")),
                 current_catalog(spark, base_dir), desired_count, seed)
    message = P.gate_status(F.col("track_count"), minimum)
    shown = F.transform(P.preview_of(F.col("sample"), preview_count), previews.encode_struct)
    return drawn.select("market", "mood", "track_count", F.when(message.isNull(), F.col("sample.uri")).alias("tracks"),
                        F.when(message.isNull(), shown).alias("preview"), message.alias("message"))


def mood_changes(profiles: DataFrame) -> DataFrame:
    """The readings at which a place's mood begins, with the next such time as ``valid_to``.

    Changes are found within each day first, so only a few rows a day are
    ordered over a place's whole history.
    """
    def changes(rows: DataFrame, *keys: str) -> DataFrame:
        before = F.lag("mood").over(Window.partitionBy(*keys).orderBy("local_ts"))
        return rows.withColumn("before", before).where("before IS NULL OR before != mood").drop("before")

    dated = profiles.withColumn("local_date", F.to_date("local_ts"))
    starts = changes(changes(dated, "location_id", "local_date"), "location_id")
    following = F.lead("local_ts").over(Window.partitionBy("location_id").orderBy("local_ts"))
    return starts.withColumn("valid_to", following).withColumnRenamed("local_ts", "valid_from")


def place_playlists(spark: SparkSession, base_dir: str) -> DataFrame:
    """One public playlist per place, replaced whenever the mood of its weather changes; written and read back.

    Days with readings are written anew, which changes nothing where the readings are the same.
    """
    clean = W.clean_observations(read_table(spark, base_dir, "observations"))
    profiles = M.mood_profile(W.with_offline_default(clean)).where("NOT is_offline")
    countries = read_table(spark, base_dir, "locations").groupBy("location_id").agg(F.min("country").alias("market"))
    starts = mood_changes(profiles.select("location_id", "local_ts", "mood", F.col("genres").alias("pool_genres")))
    wanted = materialize(spark, starts.join(countries, "location_id", "left").fillna(R.DEFAULT_MARKET, ["market"]).withColumn(
        "request_id", F.concat_ws(":", "location_id", F.date_format("valid_from", "yyyy-MM-dd'T'HH:mm:ss"))), "mood-changes")
    rows = draw(spark, wanted.hint("rebalance", "local_date"), current_catalog(spark, base_dir), R.DESIRED_COUNT).select(
        "location_id", "valid_from", "valid_to", "mood", "track_count",
        F.when(F.col("track_count") >= R.MIN_TRACKS, F.col("sample.uri")).alias("tracks"), "local_date")
    path = table_path(spark, "place_playlists", base_dir)
    days = clean.select("location_id", F.to_date("local_ts").alias("local_date")).distinct()
    sinks.replace_by_key(spark, rows, days, path, "location_id", "local_date", gathered=True)
    return sinks.read_written(spark, path).where("location_id IS NOT NULL").drop("local_date")


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------

MOODS_SQL = ", ".join(f"('{mood}', {genres})" for mood, genres in R.MOOD_GENRES.items())

MOOD_PLAYLISTS_SQL = f"""WITH profile AS (
  SELECT market, mood, genres, market || ':' || mood AS request_id
  FROM (SELECT DISTINCT coalesce(market, 'AT') AS market FROM requests), (VALUES {MOODS_SQL}) t(mood, genres)),
{profile_pool_sql(MOOD_TRACKS)},
shown AS (
  SELECT s.*, CASE WHEN len(c.artists) > 0 THEN c.artists[1] END AS artist, c.title,
         CASE WHEN len(c.images) > 0 THEN c.images[-1] ELSE '' END AS image_url
  FROM sample s JOIN cat c USING (uri)),
lists AS (
  SELECT request_id, count(*) AS n, list(uri ORDER BY position) AS tracks,
         CASE WHEN bool_or(artist IS NULL) FILTER (WHERE position <= 6) THEN ['System|Preview Unavailable|']
              ELSE list(coalesce(artist, 'None') || '|' || coalesce(title, 'None') || '|' || coalesce(image_url, 'None')
                        ORDER BY position) FILTER (WHERE position <= 6) END AS preview
  FROM shown GROUP BY request_id)
SELECT market, mood, CAST(coalesce(n, 0) AS INTEGER) AS track_count, CASE WHEN n >= 5 THEN tracks END AS tracks,
       CASE WHEN n >= 5 THEN preview END AS preview,
       CASE WHEN coalesce(n, 0) < 5 THEN 'Not enough tracks (' || coalesce(n, 0) || ').' END AS message
FROM profile LEFT JOIN lists USING (request_id)
"""

PLACE_PLAYLISTS_SQL = "WITH " + PROFILE_CTE.replace(
    "obs AS (SELECT DISTINCT * FROM observations)", f"obs AS ({CLEAN_OBSERVATIONS_SQL.strip()})").replace(
    "profile AS (", "reading_profile AS (") + f""",
marked AS (SELECT *, lag(mood) OVER (PARTITION BY location_id ORDER BY local_ts) AS before
           FROM reading_profile WHERE NOT is_offline),
profile AS (
  SELECT m.location_id, m.local_ts AS valid_from, m.mood, m.genres, coalesce(l.country, 'AT') AS market,
         lead(m.local_ts) OVER (PARTITION BY m.location_id ORDER BY m.local_ts) AS valid_to,
         m.location_id || ':' || strftime(m.local_ts, '%Y-%m-%dT%H:%M:%S') AS request_id
  FROM marked m LEFT JOIN (SELECT location_id, min(country) AS country FROM locations GROUP BY ALL) l USING (location_id)
  WHERE before IS NULL OR before != mood),
{profile_pool_sql()},
lists AS (SELECT request_id, count(*) AS n, list(uri ORDER BY position) AS tracks FROM sample GROUP BY request_id)
SELECT location_id, valid_from, valid_to, mood, CAST(coalesce(n, 0) AS INTEGER) AS track_count,
       CASE WHEN n >= 5 THEN tracks END AS tracks
FROM profile LEFT JOIN lists USING (request_id)
"""
