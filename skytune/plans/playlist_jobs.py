"""Named jobs of the playlist service: pools, samples, playlists, state and reports.

Under the mood-table genre source every profile label has two words and
never matches a one-word mood-table key, so every pool resolves to the
Neutral genres.  Jobs that do not read forecasts therefore build the
per-market Neutral pools directly; the end-to-end jobs resolve each request's
genres through its profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skytune import rules as R
from skytune.functions.arrays import explode_positions
from skytune.operators import candidates as C
from skytune.operators import playlists as P
from skytune.operators import state as ST
from skytune.operators.weather import generate_requests
from skytune.plans.catalog_jobs import CURRENT_CATALOG_CTE, USERS_CTE, current_catalog, decode_rows, owners
from skytune.plans.forecast_jobs import CONDITIONS_CTE
from skytune.plans.weather_jobs import profile_sql
from skytune.session import materialize, table_path
from skytune.sources import sinks
from skytune.sources.tables import read_table

NEUTRAL_GENRES = R.MOOD_GENRES[R.NEUTRAL]


def _lit_genres(names):
    return F.array(*[F.lit(g) for g in names])


def _requests(spark, base_dir):
    return read_table(spark, base_dir, "requests")


def request_markets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct markets of all requests (null read as AT)."""
    return (_requests(spark, base_dir)
            .select(F.coalesce(F.col("market"), F.lit(R.DEFAULT_MARKET)).alias("market")).distinct())


def neutral_pools(spark: SparkSession, base_dir: str) -> DataFrame:
    """One [chill, ambient] pool per market among distinct generate requests."""
    gen = generate_requests(_requests(spark, base_dir))
    return gen.select("market").distinct().withColumn("pool_genres", _lit_genres(NEUTRAL_GENRES))


def genre_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 50 current tracks per (market, genre) for every rule genre and request market."""
    markets = request_markets(spark, base_dir)
    wanted = markets.select("market", F.explode(_lit_genres(R.all_genres())).alias("genre"))
    tracks = C.market_genre_tracks(current_catalog(spark, base_dir), markets, wanted)
    return C.genre_top(tracks, wanted)


def any_genre_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 50 current tracks per market matching any genre of each mood-table list."""
    markets = request_markets(spark, base_dir)
    lists = F.array(*[_lit_genres(g) for g in R.MOOD_GENRES.values()])
    pools = markets.select("market", F.explode(lists).alias("pool_genres"))
    tracks = C.market_genre_tracks(current_catalog(spark, base_dir), markets)
    top = C.any_genre_top(tracks, pools)
    return top.select("market", C.pool_name(F.col("pool_genres")).alias("pool"), "position", "track_id", "uri")


def plan_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct searches of a request batch: one per pool genre, one OR query per pool."""
    pools = neutral_pools(spark, base_dir)
    terms = F.transform("pool_genres", lambda g: F.format_string('genre:"%s"', g))
    per_genre = pools.select(F.explode(terms).alias("query"), "market", F.lit("genre").alias("kind"))
    combined = pools.select(F.array_join(terms, " OR ").alias("query"), "market", F.lit("any").alias("kind"))
    return per_genre.unionByName(combined).dropDuplicates(["query", "market"])


def _neutral_candidates(spark, base_dir):
    return P.pool_candidates(neutral_pools(spark, base_dir), current_catalog(spark, base_dir))


def top_up_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered candidates of each market's Neutral pool, topped up when short."""
    return _neutral_candidates(spark, base_dir).select("market", "stage", "genre_pos", "position", "uri")


def dedupe_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tracks of each market's Neutral pool at their first occurrence."""
    return C.dedupe_candidates(_neutral_candidates(spark, base_dir)).select("market", "pool_position", "uri")


def pool_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market pool: hit counts, whether the top-up ran, pool size, playlist size, acceptance."""
    cands = _neutral_candidates(spark, base_dir)
    pools = neutral_pools(spark, base_dir)
    hits = cands.groupBy("market").agg(
        F.count(F.when(F.col("stage") == 0, 1)).alias("primary_hits"),
        F.count(F.when(F.col("stage") == 1, 1)).alias("any_hits"),
        F.count_distinct("uri").alias("pool_size"))
    out = pools.select("market").join(hits, "market", "left").fillna(0, ["primary_hits", "any_hits", "pool_size"])
    size = F.least(F.lit(R.DESIRED_COUNT), F.col("pool_size"))
    return out.select(
        "market", F.col("primary_hits").cast("int").alias("primary_hits"),
        (F.col("primary_hits") < R.DESIRED_COUNT).alias("topped_up"),
        F.col("any_hits").cast("int").alias("any_hits"), F.col("pool_size").cast("int").alias("pool_size"),
        size.cast("int").alias("playlist_size"), (size >= R.MIN_TRACKS).alias("accepted"))


def _neutral_samples(spark, base_dir, shown=None):
    gen = generate_requests(_requests(spark, base_dir)).withColumn("pool_genres", _lit_genres(NEUTRAL_GENRES))
    store = lambda df: materialize(spark, df, "pools")
    pool_table = store(P.build_pool_table(neutral_pools(spark, base_dir), current_catalog(spark, base_dir), store=store))
    return P.sample_requests(gen.select("request_id", "session_id", *C.POOL), pool_table, shown=shown)


def sample_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded sample of up to 20 distinct tracks per generate request."""
    s = _neutral_samples(spark, base_dir).withColumn("sampled_count", F.col("track_count"))
    return P.sample_rows(s)


def weighted_sample_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded draw of up to 20 tracks per generate request; those near its weather's audio targets are likelier."""
    catalog = current_catalog(spark, base_dir)
    tracks = C.dedupe_candidates(P.pool_candidates(neutral_pools(spark, base_dir), catalog))
    pools = materialize(spark, C.featured_pools(tracks, C.audio_features(catalog)), "featured-pools")
    asked = P.profiled_requests(_requests(spark, base_dir), read_table(spark, base_dir, "hourly_payloads"))
    rows = explode_positions(asked.join(pools, C.POOL), C.weighted_sample(), ["request_id"])
    return rows.select("request_id", (F.col("p") + 1).cast("int").alias("position"), "e.uri", "e.weight")


def gate_min_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or reject each generate request by its sampled track count."""
    s = _neutral_samples(spark, base_dir)
    return s.select("request_id", "track_count", (F.col("track_count") >= R.MIN_TRACKS).alias("accepted"),
                    P.gate_status(F.col("track_count")).alias("message"))


def preview_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preview rows (or the sentinel) of each request whose sample passes the minimum."""
    s = _neutral_samples(spark, base_dir, shown=R.PREVIEW_COUNT).withColumn("sampled_count", F.col("track_count"))
    return P.preview_rows(s)


# --- end to end --------------------------------------------------------------

def results(spark: SparkSession, base_dir: str, genre_source: str = "mood_table", requests: DataFrame | None = None,
            **options) -> DataFrame:
    """Wide results of every distinct generate request (lazy).

    ``options`` are those of ``operators.playlists.playlist_results``: seed,
    n (tracks in a playlist), minimum (tracks it needs) and arrange.
    """
    return P.playlist_results(_requests(spark, base_dir) if requests is None else requests,
                              read_table(spark, base_dir, "hourly_payloads"),
                              current_catalog(spark, base_dir), owners(spark, base_dir), genre_source,
                              materialize_pools=lambda df: materialize(spark, df, "pools"), **options)


def by_date(judged: DataFrame) -> DataFrame:
    """Bring requests together by local date, as their results are written, while they have no samples yet."""
    return judged.hint("rebalance", "local_date")


def write_results(spark: SparkSession, base_dir: str, res: DataFrame, name: str) -> DataFrame:
    """Write results, playlist headers and items; return this run's results.

    Results are computed once; headers and items are derived from what was
    written.  The tables are partitioned by the request's local date, and rows
    are written where they are: ``by_date`` should have gathered the requests.
    What the tables have for these requests is replaced, so a rerun changes
    nothing and a request that fails now loses its playlist; those of other
    requests stay.
    """
    base = table_path(spark, name, base_dir)
    keep = P.RESULT_COLUMNS + ["local_date", "market", "condition", "description", "owner_id", "sample",
                               "sampled_count"]
    written = materialize(spark, res.select(*keep), "results")
    asked = written.select("request_id", "local_date")
    sinks.replace_by_key(spark, written, asked, f"{base}/results", "request_id", "local_date", gathered=True)
    playlists = asked.withColumnRenamed("request_id", "playlist_id")
    sinks.replace_by_key(spark, P.playlist_header(written, extra=["local_date"]), playlists, f"{base}/playlists",
                         "playlist_id", "local_date", gathered=True)
    sinks.replace_by_key(spark, P.playlist_items(written), playlists, f"{base}/playlist_items", "playlist_id",
                         "local_date", gathered=True)
    return written


def written_table(spark: SparkSession, base_dir: str, name: str, part: str) -> DataFrame:
    """Rows of a table of ``write_results``: results, playlists or playlist_items."""
    key = "request_id" if part == "results" else "playlist_id"
    return sinks.read_written(spark, f"{table_path(spark, name, base_dir)}/{part}").where(F.col(key).isNotNull())


def generate_playlists(spark: SparkSession, base_dir: str, **options) -> DataFrame:
    """End-to-end playlist job (mood-table genres); writes results, playlists and items."""
    res = results(spark, base_dir, arrange=by_date, **options)
    return write_results(spark, base_dir, res, "playlists_mood_table").select(*P.RESULT_COLUMNS)


def generate_playlists_profile_genres(spark: SparkSession, base_dir: str, **options) -> DataFrame:
    """End-to-end playlist job where pools search the profile's own seed genres."""
    res = results(spark, base_dir, "profile", arrange=by_date, **options)
    return write_results(spark, base_dir, res, "playlists_profile").select(*P.RESULT_COLUMNS)


def playlist_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header of every created playlist."""
    return P.playlist_header(results(spark, base_dir))


def write_playlists(spark: SparkSession, base_dir: str, requests: DataFrame | None = None, **options) -> DataFrame:
    """Persist created playlists (headers and ordered items) and return all items, read back.

    With ``requests`` only these are served; playlists written earlier stay.
    """
    res = results(spark, base_dir, requests=requests, arrange=by_date, **options)
    write_results(spark, base_dir, res, "playlists_mood_table")
    return written_table(spark, base_dir, "playlists_mood_table", "playlist_items").select(
        "playlist_id", "position", "uri")


def playlist_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily outcome counts per market and status."""
    res = results(spark, base_dir)
    return res.groupBy("local_date", "market", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("is_offline"), 1)).alias("offline"))


def _created_items(spark, base_dir):
    return P.playlist_items(results(spark, base_dir))


def track_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of created playlists containing each track, and how often it opens one.

    A sample holds distinct tracks, so a track is at most once per playlist and
    a plain count (partially aggregated per map task) counts playlists.
    """
    items = _created_items(spark, base_dir)
    return items.groupBy("uri").agg(
        F.count(F.lit(1)).alias("playlists"),
        F.count(F.when(F.col("position") == 1, 1)).alias("first_position_1"))


def approx_top_tracks(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` tracks in most created playlists.

    Counts are exact: the key space is the catalog, so a partially aggregated
    count per uri is small and cheap, and the top-k is a bounded
    take-ordered step.  Exact counts meet any approximation tolerance.
    """
    items = _created_items(spark, base_dir)
    counts = items.groupBy("uri").agg(F.count(F.lit(1)).cast("double").alias("playlists_estimate"))
    return counts.orderBy(F.col("playlists_estimate").desc(), F.col("uri")).limit(k)


def approx_distinct_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sessions asking for playlists per place and local day.

    Computed exactly with two partially aggregated stages (distinct
    (place, day, session) keys, then a count), which spreads a busy place over
    its sessions instead of one task; exact values meet the tolerance.
    """
    gen = generate_requests(_requests(spark, base_dir)).withColumn("local_date", F.to_date("local_ts"))
    keys = gen.select("location_id", "local_date", "session_id").distinct()
    return keys.groupBy("location_id", "local_date").agg(F.count(F.lit(1)).cast("double").alias("sessions_estimate"))


def session_playlist_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local day and market: sessions active, and how many generated, created, previewed and reset.

    Requests and created playlists are unioned into one set of per-session
    flags and aggregated twice (per session, then per day and market), both
    partially aggregated, so a very busy session is reduced map-side.
    """
    req = _requests(spark, base_dir).distinct().select(
        F.to_date("local_ts").alias("local_date"),
        F.coalesce(F.col("market"), F.lit(R.DEFAULT_MARKET)).alias("market"), "session_id", "action",
        F.lit(False).alias("created"))
    made = (results(spark, base_dir).filter(F.col("status") == R.STATUS_CREATED)
            .select("local_date", "market", "session_id", F.lit(None).cast("string").alias("action"),
                    F.lit(True).alias("created")))
    flags = req.unionByName(made).groupBy("local_date", "market", "session_id").agg(
        F.max(F.col("action").isNotNull()).alias("active"),
        F.max(F.col("action") == "generate").alias("generated"),
        F.max("created").alias("created"),
        F.max(F.col("action") == "preview").alias("previewed"),
        F.max(F.col("action") == "reset").alias("was_reset"))
    return flags.groupBy("local_date", "market").agg(
        F.count(F.when(F.col("active"), 1)).alias("sessions"),
        F.count(F.when(F.col("generated"), 1)).alias("generated"),
        F.count(F.when(F.col("created"), 1)).alias("created"),
        F.count(F.when(F.col("previewed"), 1)).alias("previewed"),
        F.count(F.when(F.col("was_reset"), 1)).alias("reset"))


# --- session state -------------------------------------------------------------

def playlist_novelty(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tracks of each created playlist its session never had, and how many repeat its last playlist."""
    def numbered(judged: DataFrame) -> DataFrame:
        created = judged.where(F.col("status") == R.STATUS_CREATED)
        return P.number_playlists(created.withColumn("playlist_id", F.col("request_id")))

    return P.track_novelty(results(spark, base_dir, arrange=numbered).withColumn("uris", F.col("sample.uri")))


def latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest weather description, mood and preview per session.

    The newest generate or reset request of each session decides, so only
    these are served; it is found on three narrow columns.
    """
    requests = _requests(spark, base_dir).where(F.col("action").isin("generate", "reset"))
    newest = requests.groupBy("session_id").agg(F.max(F.struct("local_ts", "request_id")).alias("last"))
    deciding = requests.join(newest.select(F.col("last.request_id").alias("request_id")).distinct(), "request_id",
                             "left_semi").select(requests.columns)
    resets = deciding.where("action = 'reset'").distinct()
    return ST.latest_state(ST.state_events(results(spark, base_dir, requests=deciding), resets))


def preview_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track tiles decoded from each session's latest preview."""
    state = latest_state(spark, base_dir)
    rows = explode_positions(state, F.col("preview"), ["session_id"], "p", "s")
    return decode_rows(rows, "session_id")


def serve_preview_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer each preview click with the tiles of the session's state at that click.

    A click whose state has no preview (no earlier request, a reset, a failed
    generate) gets one 'Generate first!' row; otherwise its decodable tiles.
    """
    clicks = (_requests(spark, base_dir).filter(F.col("action") == "preview").distinct()
              .select("request_id", "session_id", "local_ts"))
    # The request that decides a click's state is found on narrow columns; only such requests are served.
    requests = _requests(spark, base_dir).where(F.col("action").isin("generate", "reset"))
    changes = requests.select("session_id", "request_id", "local_ts", F.col("request_id").alias("preview"))
    decided = materialize(spark, ST.state_at_clicks(changes.distinct(), clicks)
                          .withColumnRenamed("preview", "deciding_id"), "clicks")
    deciding = requests.join(decided.select(F.col("deciding_id").alias("request_id")).distinct(), "request_id",
                             "left_semi").select(requests.columns)
    shown = (results(spark, base_dir, requests=deciding).where(F.col("status") == R.STATUS_CREATED)
             .select(F.col("request_id").alias("deciding_id"), "preview"))
    at_click = decided.join(shown, "deciding_id", "left").select("request_id", "preview")
    rows = explode_positions(at_click, F.col("preview"), ["request_id"], "p", "s")
    tiles = decode_rows(rows, "request_id").withColumn("message", F.lit(None).cast("string"))
    empty = F.coalesce(F.size("preview"), F.lit(0)) <= 0
    notice = at_click.filter(empty).select(
        "request_id", F.lit(None).cast("int").alias("position"),
        *[F.lit(None).cast("string").alias(c) for c in ("artist", "title", "image_url")],
        F.lit("Generate first!").alias("message"))
    return tiles.unionByName(notice)


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------

def _genre_list_sql(names) -> str:
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


GENRE_CANDIDATES_SQL = f"""WITH {CURRENT_CATALOG_CTE},
mk AS (SELECT DISTINCT coalesce(market, 'AT') AS market FROM requests),
tm AS (SELECT track_id, uri, popularity, genres, unnest(list_distinct(markets)) AS market FROM cat),
tg AS (SELECT track_id, uri, popularity, market, unnest(list_distinct(genres)) AS genre FROM tm)
SELECT market, genre, CAST(position AS INTEGER) AS position, track_id, uri FROM (
  SELECT tg.*, row_number() OVER (PARTITION BY market, genre
                                  ORDER BY popularity DESC NULLS LAST, track_id) AS position
  FROM tg WHERE market IN (SELECT market FROM mk)
    AND list_contains({_genre_list_sql(R.all_genres())}, genre))
WHERE position <= {R.PER_SEARCH_LIMIT}
"""

PLAN_SEARCHES_SQL = """
WITH mk AS (SELECT DISTINCT coalesce(market, 'AT') AS market FROM requests WHERE action = 'generate')
SELECT 'genre:"chill"' AS query, market, 'genre' AS kind FROM mk
UNION ALL SELECT 'genre:"ambient"', market, 'genre' FROM mk
UNION ALL SELECT 'genre:"chill" OR genre:"ambient"', market, 'any' FROM mk
"""

POOL_CTE = f"""{CURRENT_CATALOG_CTE},
mk AS (SELECT DISTINCT coalesce(market, 'AT') AS market FROM requests WHERE action = 'generate'),
pg AS (SELECT * FROM (VALUES ('chill', 1), ('ambient', 2)) t(genre, genre_pos)),
tm AS (SELECT track_id, uri, popularity, genres, unnest(list_distinct(markets)) AS market FROM cat),
tg AS (SELECT track_id, uri, popularity, market, genres, unnest(list_distinct(genres)) AS genre FROM tm
       WHERE market IN (SELECT market FROM mk)),
stage0 AS (
  SELECT market, 0 AS stage, genre_pos, position, track_id, uri FROM (
    SELECT tg.*, pg.genre_pos, row_number() OVER (PARTITION BY market, tg.genre
                                     ORDER BY popularity DESC NULLS LAST, track_id) AS position
    FROM tg JOIN pg USING (genre))
  WHERE position <= {R.PER_SEARCH_LIMIT}),
short AS (SELECT market FROM mk LEFT JOIN (SELECT market, count(*) AS n FROM stage0 GROUP BY market) c
          USING (market) WHERE coalesce(n, 0) < {R.DESIRED_COUNT}),
anyg AS (SELECT DISTINCT market, track_id, uri, popularity FROM tg
         WHERE genre IN ('chill', 'ambient') AND market IN (SELECT market FROM short)),
stage1 AS (
  SELECT market, 1 AS stage, 0 AS genre_pos, position, track_id, uri FROM (
    SELECT anyg.*, row_number() OVER (PARTITION BY market ORDER BY popularity DESC NULLS LAST, track_id)
           AS position FROM anyg)
  WHERE position <= {R.PER_SEARCH_LIMIT}),
cands AS (SELECT * FROM stage0 UNION ALL SELECT * FROM stage1),
firsts AS (SELECT market, uri, min((stage, genre_pos, position)) AS o FROM cands GROUP BY market, uri),
pool AS (SELECT market, uri, CAST(row_number() OVER (PARTITION BY market ORDER BY o) AS INTEGER) AS pool_position
         FROM firsts),
gen_market AS (SELECT DISTINCT request_id, coalesce(market, 'AT') AS market FROM requests
               WHERE action = 'generate'),
sample AS (
  SELECT request_id, CAST(position AS INTEGER) AS position, uri FROM (
    SELECT g.request_id, pool.uri,
           row_number() OVER (PARTITION BY g.request_id
                              ORDER BY md5('{R.SEED}:' || CAST(g.request_id AS VARCHAR) || ':' || pool.uri),
                                       pool.uri) AS position
    FROM gen_market g JOIN pool USING (market))
  WHERE position <= {R.DESIRED_COUNT})"""

TOP_UP_CANDIDATES_SQL = f"""WITH {POOL_CTE}
SELECT market, stage, genre_pos, CAST(position AS INTEGER) AS position, uri FROM cands
"""

DEDUPE_CANDIDATES_SQL = f"""WITH {POOL_CTE}
SELECT market, pool_position, uri FROM pool
"""

POOL_OUTCOMES_SQL = f"""WITH {POOL_CTE},
h AS (SELECT market, count(*) FILTER (WHERE stage = 0) AS p, count(*) FILTER (WHERE stage = 1) AS a
      FROM cands GROUP BY market),
s AS (SELECT market, count(*) AS n FROM pool GROUP BY market)
SELECT market, CAST(coalesce(p, 0) AS INTEGER) AS primary_hits, coalesce(p, 0) < {R.DESIRED_COUNT} AS topped_up,
       CAST(coalesce(a, 0) AS INTEGER) AS any_hits, CAST(coalesce(n, 0) AS INTEGER) AS pool_size,
       CAST(least({R.DESIRED_COUNT}, coalesce(n, 0)) AS INTEGER) AS playlist_size,
       least({R.DESIRED_COUNT}, coalesce(n, 0)) >= {R.MIN_TRACKS} AS accepted
FROM mk LEFT JOIN h USING (market) LEFT JOIN s USING (market)
"""

SAMPLE_TRACKS_SQL = f"""WITH {POOL_CTE}
SELECT request_id, position, uri FROM sample
"""

GATE_MIN_TRACKS_SQL = f"""WITH {POOL_CTE},
n AS (SELECT request_id, count(*) AS c FROM sample GROUP BY request_id)
SELECT request_id, CAST(coalesce(c, 0) AS INTEGER) AS track_count, coalesce(c, 0) >= {R.MIN_TRACKS} AS accepted,
       CASE WHEN coalesce(c, 0) < {R.MIN_TRACKS}
            THEN 'Not enough tracks (' || CAST(coalesce(c, 0) AS VARCHAR) || ').' END AS message
FROM (SELECT DISTINCT request_id FROM gen_market) LEFT JOIN n USING (request_id)
"""

APPROX_DISTINCT_SESSIONS_SQL = """
SELECT location_id, CAST(local_ts AS DATE) AS local_date,
       CAST(count(DISTINCT session_id) AS DOUBLE) AS sessions_estimate
FROM (SELECT DISTINCT * FROM requests WHERE action = 'generate')
GROUP BY ALL
"""

PROFILED_CTE = f"""{CONDITIONS_CTE},
described AS (
  SELECT c.*, CASE WHEN is_offline THEN 'Offline Mode'
                   ELSE condition || ' | ' || printf('%.1f', temperature) || '°C | Wind '
                        || printf('%.1f', wind_speed) || ' km/h' END AS description,
         coalesce(r.market, 'AT') AS market
  FROM conditions c JOIN (SELECT DISTINCT request_id, market FROM requests) r USING (request_id)),
{profile_sql("described")}"""


def results_sql(pools: str) -> str:
    """Result CTEs over profiled requests, given CTEs defining ``cat`` and ``sample``."""
    return f"""{PROFILED_CTE},
{pools},
{USERS_CTE},
owners AS (SELECT session_id, owner_id FROM read_users
           QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY fetched_at DESC, response_id DESC) = 1),
counted AS (SELECT request_id, count(*) AS n FROM sample GROUP BY request_id),
shown AS (
  SELECT s.request_id, s.position, s.uri,
         CASE WHEN len(c.artists) > 0 THEN c.artists[1] END AS artist, c.title,
         CASE WHEN len(c.images) > 0 THEN c.images[-1] ELSE '' END AS image_url
  FROM sample s JOIN cat c USING (uri) WHERE s.position <= {R.PREVIEW_COUNT}),
previews AS (
  SELECT request_id,
         CASE WHEN bool_or(artist IS NULL) THEN ['System|Preview Unavailable|']
              ELSE list(artist || '|' || title || '|' || image_url ORDER BY position) END AS preview
  FROM shown GROUP BY request_id),
results AS (
  SELECT p.request_id, p.session_id, p.local_ts, CAST(p.local_ts AS DATE) AS local_date, p.market, p.condition,
         p.description, p.mood, p.is_offline, p.valence, p.energy, p.tempo, p.genres, o.owner_id,
         CAST(coalesce(k.n, 0) AS INTEGER) AS n, v.preview AS sample_preview,
         CASE WHEN coalesce(k.n, 0) < {R.MIN_TRACKS}
              THEN 'Not enough tracks (' || CAST(coalesce(k.n, 0) AS VARCHAR) || ').'
              WHEN o.owner_id IS NULL THEN 'Creation Error' ELSE 'Playlist Created!' END AS status
  FROM profile p LEFT JOIN owners o USING (session_id) LEFT JOIN counted k USING (request_id)
       LEFT JOIN previews v USING (request_id))"""


def profile_pool_sql(desired: int = R.DESIRED_COUNT) -> str:
    """CTEs ``cat`` to ``sample``: up to ``desired`` tracks per row of ``profile`` (request_id, market, genres)."""
    return f"""{CURRENT_CATALOG_CTE},
plists AS (SELECT DISTINCT market, genres AS pool_genres FROM profile),
pg AS (SELECT market, pool_genres, CAST(i AS INTEGER) AS genre_pos, pool_genres[i] AS genre
       FROM (SELECT *, unnest(range(1, len(pool_genres) + 1)) AS i FROM plists)),
tm AS (SELECT track_id, uri, popularity, genres, unnest(list_distinct(markets)) AS market FROM cat),
tg AS (SELECT track_id, uri, popularity, market, unnest(list_distinct(genres)) AS genre FROM tm
       WHERE market IN (SELECT market FROM plists)),
gtop AS (
  SELECT * FROM (
    SELECT market, genre, track_id, uri,
           row_number() OVER (PARTITION BY market, genre ORDER BY popularity DESC NULLS LAST, track_id) AS position
    FROM tg WHERE (market, genre) IN (SELECT market, genre FROM pg))
  WHERE position <= {R.PER_SEARCH_LIMIT}),
stage0 AS (SELECT pg.market, pg.pool_genres, 0 AS stage, pg.genre_pos, g.position, g.uri
           FROM pg JOIN gtop g USING (market, genre)),
short AS (SELECT p.market, p.pool_genres FROM plists p
          LEFT JOIN (SELECT market, pool_genres, count(*) AS n FROM stage0 GROUP BY ALL) c USING (market, pool_genres)
          WHERE coalesce(n, 0) < {desired}),
anyg AS (SELECT DISTINCT s.market, s.pool_genres, tm.track_id, tm.uri, tm.popularity
         FROM short s JOIN tm ON tm.market = s.market AND list_has_any(tm.genres, s.pool_genres)),
stage1 AS (
  SELECT market, pool_genres, 1 AS stage, 0 AS genre_pos, position, uri FROM (
    SELECT *, row_number() OVER (PARTITION BY market, pool_genres ORDER BY popularity DESC NULLS LAST, track_id)
           AS position FROM anyg)
  WHERE position <= {R.PER_SEARCH_LIMIT}),
cands AS (SELECT * FROM stage0 UNION ALL SELECT * FROM stage1),
firsts AS (SELECT market, pool_genres, uri, min((stage, genre_pos, position)) AS o FROM cands GROUP BY ALL),
pool AS (SELECT market, pool_genres, uri,
                row_number() OVER (PARTITION BY market, pool_genres ORDER BY o) AS pool_position FROM firsts),
sample AS (
  SELECT request_id, CAST(position AS INTEGER) AS position, uri FROM (
    SELECT p.request_id, pool.uri,
           row_number() OVER (PARTITION BY p.request_id
                              ORDER BY md5('{R.SEED}:' || CAST(p.request_id AS VARCHAR) || ':' || pool.uri),
                                       pool.uri) AS position
    FROM profile p JOIN pool ON pool.market = p.market AND pool.pool_genres = p.genres)
  WHERE position <= {desired})"""


RESULTS_CTE = results_sql(POOL_CTE)
PROFILE_RESULTS_CTE = results_sql(profile_pool_sql())

RESULT_SELECT = """
SELECT request_id, session_id, status, mood, is_offline,
       CASE WHEN status = 'Playlist Created!' THEN valence END AS valence,
       CASE WHEN status = 'Playlist Created!' THEN energy END AS energy,
       CASE WHEN status = 'Playlist Created!' THEN CAST(trunc(tempo) AS INTEGER) END AS tempo_int,
       CASE WHEN status = 'Playlist Created!' THEN genres[1:3] END AS genres,
       CASE WHEN status = 'Playlist Created!' THEN n END AS track_count,
       CASE WHEN status = 'Playlist Created!' THEN sample_preview END AS preview
FROM results
"""

GENERATE_PLAYLISTS_SQL = f"WITH {RESULTS_CTE}" + RESULT_SELECT

GENERATE_PLAYLISTS_PROFILE_GENRES_SQL = f"WITH {PROFILE_RESULTS_CTE}" + RESULT_SELECT

PLAYLIST_HEADER_SQL = f"""WITH {RESULTS_CTE}
SELECT request_id AS playlist_id, owner_id, 'City Mix: ' || condition || ' (AT)' AS name,
       'Weather: ' || description || ' | Mood: ' || mood AS description, true AS public
FROM results WHERE status = 'Playlist Created!'
"""

WRITE_PLAYLISTS_SQL = f"""WITH {RESULTS_CTE}
SELECT s.request_id AS playlist_id, s.position, s.uri
FROM sample s JOIN results r USING (request_id) WHERE r.status = 'Playlist Created!'
"""

PLAYLIST_STATUS_SUMMARY_SQL = f"""WITH {RESULTS_CTE}
SELECT local_date, market, status, count(*) AS requests, count(*) FILTER (WHERE is_offline) AS offline
FROM results GROUP BY ALL
"""

TRACK_EXPOSURE_SQL = f"""WITH {RESULTS_CTE}
SELECT s.uri, count(DISTINCT s.request_id) AS playlists, count(*) FILTER (WHERE s.position = 1) AS first_position_1
FROM sample s JOIN results r USING (request_id) WHERE r.status = 'Playlist Created!' GROUP BY s.uri
"""

PLAYLIST_NOVELTY_SQL = f"""WITH {RESULTS_CTE},
numbered AS (SELECT request_id, session_id,
                    row_number() OVER (PARTITION BY session_id ORDER BY local_ts, request_id) AS number
             FROM results WHERE status = 'Playlist Created!'),
tracks AS (SELECT n.*, s.uri FROM numbered n JOIN sample s USING (request_id))
SELECT request_id AS playlist_id, session_id, number, count(*) AS track_count,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tracks e WHERE e.session_id = t.session_id
                                          AND e.uri = t.uri AND e.number < t.number)) AS new_tracks,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tracks e WHERE e.session_id = t.session_id
                                      AND e.uri = t.uri AND e.number = t.number - 1)) AS repeated_from_previous
FROM tracks t GROUP BY ALL
"""

PREVIEW_TRACKS_SQL = f"""WITH {RESULTS_CTE}
SELECT request_id, position, artist, title, image_url FROM (
  SELECT request_id, CAST(1 AS INTEGER) AS position, 'System' AS artist, 'Preview Unavailable' AS title,
         '' AS image_url
  FROM shown GROUP BY request_id HAVING bool_or(artist IS NULL)
  UNION ALL
  SELECT request_id, CAST(position AS INTEGER), artist, title, image_url FROM shown
  WHERE request_id IN (SELECT request_id FROM shown GROUP BY request_id HAVING NOT bool_or(artist IS NULL)))
WHERE request_id IN (SELECT request_id FROM counted WHERE n >= {R.MIN_TRACKS})
"""

LATEST_STATE_CTE = f"""{RESULTS_CTE},
events AS (
  SELECT session_id, request_id, local_ts, description AS weather_description,
         CASE WHEN status = 'Playlist Created!' THEN mood END AS mood,
         CASE WHEN status = 'Playlist Created!' THEN sample_preview END AS preview
  FROM results
  UNION ALL
  SELECT DISTINCT session_id, request_id, local_ts, NULL, NULL, NULL FROM requests WHERE action = 'reset'),
state AS (
  SELECT session_id, request_id AS last_request_id, weather_description, mood, preview FROM events
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY local_ts DESC, request_id DESC) = 1)"""

LATEST_STATE_SQL = f"""WITH {LATEST_STATE_CTE}
SELECT session_id, last_request_id, weather_description, mood, preview FROM state
"""

PREVIEW_PANEL_SQL = f"""WITH {LATEST_STATE_CTE},
entries AS (SELECT session_id, CAST(i AS INTEGER) AS position, string_split(preview[i], '|') AS p
            FROM (SELECT session_id, preview, unnest(range(1, len(preview) + 1)) AS i FROM state
                  WHERE preview IS NOT NULL))
SELECT session_id, position, p[1] AS artist, p[2] AS title, p[3] AS image_url FROM entries WHERE len(p) = 3
"""

SERVE_PREVIEW_REQUESTS_SQL = f"""WITH {LATEST_STATE_CTE},
clicks AS (SELECT DISTINCT request_id, session_id, local_ts FROM requests WHERE action = 'preview'),
at_click AS (
  SELECT c.request_id, e.preview FROM clicks c LEFT JOIN events e
    ON e.session_id = c.session_id AND (e.local_ts < c.local_ts OR (e.local_ts = c.local_ts AND e.request_id < c.request_id))
  QUALIFY row_number() OVER (PARTITION BY c.request_id ORDER BY e.local_ts DESC NULLS LAST, e.request_id DESC) = 1),
entries AS (SELECT request_id, CAST(i AS INTEGER) AS position, string_split(preview[i], '|') AS p
            FROM (SELECT request_id, preview, unnest(range(1, len(preview) + 1)) AS i FROM at_click
                  WHERE preview IS NOT NULL)),
tiles AS (SELECT request_id, position, p[1] AS artist, p[2] AS title, p[3] AS image_url, NULL AS message
          FROM entries WHERE len(p) = 3)
SELECT * FROM tiles
UNION ALL
SELECT request_id, NULL, NULL, NULL, NULL, 'Generate first!' FROM at_click WHERE coalesce(len(preview), 0) = 0
"""

ANY_GENRE_CANDIDATES_SQL = f"""WITH {CURRENT_CATALOG_CTE},
mk AS (SELECT DISTINCT coalesce(market, 'AT') AS market FROM requests),
lists AS (SELECT * FROM (VALUES {", ".join("(" + _genre_list_sql(g) + ")" for g in R.MOOD_GENRES.values())})
          t(pool_genres)),
tm AS (SELECT track_id, uri, popularity, genres, unnest(list_distinct(markets)) AS market FROM cat),
matches AS (SELECT DISTINCT tm.market, array_to_string(l.pool_genres, ',') AS pool, tm.track_id, tm.uri, tm.popularity
            FROM tm JOIN lists l ON list_has_any(tm.genres, l.pool_genres)
            WHERE tm.market IN (SELECT market FROM mk))
SELECT market, pool, CAST(position AS INTEGER) AS position, track_id, uri FROM (
  SELECT *, row_number() OVER (PARTITION BY market, pool ORDER BY popularity DESC NULLS LAST, track_id) AS position
  FROM matches)
WHERE position <= {R.PER_SEARCH_LIMIT}
"""

APPROX_TOP_TRACKS_SQL = f"""WITH {RESULTS_CTE}
SELECT s.uri, CAST(count(*) AS DOUBLE) AS playlists_estimate
FROM sample s JOIN results r USING (request_id) WHERE r.status = 'Playlist Created!'
GROUP BY s.uri ORDER BY count(*) DESC, s.uri LIMIT 100
"""

STREAM_PLAYLISTS_SQL = f"""WITH {RESULTS_CTE}
SELECT request_id, session_id, 'generate' AS action, status, mood, is_offline,
       CASE WHEN status = 'Playlist Created!' THEN n END AS track_count,
       CASE WHEN status = 'Playlist Created!' THEN sample_preview END AS preview
FROM results
UNION ALL
SELECT DISTINCT request_id, session_id, action, NULL, NULL, NULL, NULL, NULL FROM requests WHERE action = 'reset'
"""

STREAM_GENERATE_ACTIVITY_SQL = """
SELECT location_id, date_trunc('hour', local_ts) AS window_start, count(DISTINCT request_id) AS generates,
       count(DISTINCT session_id) AS sessions
FROM requests WHERE action = 'generate' GROUP BY ALL
"""

SESSION_PLAYLIST_FUNNEL_SQL = f"""WITH {RESULTS_CTE},
req AS (SELECT DISTINCT request_id, session_id, CAST(local_ts AS DATE) AS local_date,
               coalesce(market, 'AT') AS market, action FROM requests),
session_flags AS (
  SELECT local_date, market, session_id, bool_or(action = 'generate') AS generated,
         bool_or(action = 'preview') AS previewed, bool_or(action = 'reset') AS was_reset
  FROM req GROUP BY ALL),
created_sessions AS (SELECT DISTINCT local_date, market, session_id FROM results WHERE status = 'Playlist Created!')
SELECT local_date, market, count(*) AS sessions, count(*) FILTER (WHERE generated) AS generated,
       count(*) FILTER (WHERE m.session_id IS NOT NULL) AS created, count(*) FILTER (WHERE previewed) AS previewed,
       count(*) FILTER (WHERE was_reset) AS reset
FROM session_flags f LEFT JOIN created_sessions m USING (local_date, market, session_id)
GROUP BY local_date, market
"""

WEIGHTED_SAMPLE_TRACKS_SQL = f"""WITH {PROFILED_CTE},
{POOL_CTE},
features AS (SELECT * FROM cat QUALIFY row_number() OVER (PARTITION BY uri ORDER BY track_id) = 1),
near AS (
  SELECT p.request_id, o.uri, md5('{R.SEED}:' || CAST(p.request_id AS VARCHAR) || ':' || o.uri) AS digest,
         exp(-2 * (coalesce(abs(f.valence - p.valence), 1) + coalesce(abs(f.energy - p.energy), 1)
                   + coalesce(abs(f.acousticness - p.acousticness), 1) + coalesce(abs(f.tempo - p.tempo) / 100, 1)))
           AS weight
  FROM profile p JOIN pool o USING (market) LEFT JOIN features f USING (uri)),
waits AS (SELECT *, -ln((CAST('0x' || digest[1:13] AS BIGINT) + 0.5) / 4503599627370496) / weight AS wait FROM near)
SELECT request_id, CAST(row_number() OVER w AS INTEGER) AS position, uri, weight FROM waits
WINDOW w AS (PARTITION BY request_id ORDER BY wait, uri) QUALIFY position <= {R.DESIRED_COUNT}
"""
