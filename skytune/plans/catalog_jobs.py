"""Named jobs over the catalog feed, request feed and recorded service responses."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from skytune.functions import previews
from skytune.functions.arrays import explode_positions
from skytune.session import table_path
from skytune.sources import catalog as CAT
from skytune.sources import requests as RQ
from skytune.sources import responses as RS
from skytune.sources import sinks
from skytune.sources.tables import read_table


def current_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current catalog merged from the whole change feed (lazy, nothing written)."""
    return CAT.merge_track_catalog(read_table(spark, base_dir, "track_catalog"))


def merge_track_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the change feed into the stored catalog state and return the current catalog.

    The state (latest version per track, removals kept as tombstones) is
    written as a new version next to the previous one.
    """
    path = table_path(spark, "track_catalog_state", base_dir)
    state = CAT.merge_state(read_table(spark, base_dir, "track_catalog"), sinks.read_latest_version(spark, path))
    return CAT.current_catalog(sinks.write_next_version(spark, state, path))


def genre_market_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tracks per (genre, market), with and without artist and image."""
    cat = current_catalog(spark, base_dir)
    rows = cat.select(F.explode(F.array_distinct("genres")).alias("genre"), "markets", "artists", "images")
    rows = rows.select("genre", F.explode(F.array_distinct("markets")).alias("market"), "artists", "images")
    return rows.groupBy("genre", "market").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count(F.when(F.size("artists") > 0, 1)).alias("with_artist"),
        F.count(F.when(F.size("images") > 0, 1)).alias("with_image"))


def ingest_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the request feed once per request_id, partitioned by local_date; re-runs add nothing."""
    path = table_path(spark, "requests", base_dir)
    feed = RQ.clean_requests(read_table(spark, base_dir, "requests"))
    sinks.append_new(spark, feed, path, "request_id", "local_date")
    return sinks.read_written(spark, path).select(*RQ.REQUEST_COLUMNS)


def read_search_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered hit rows of every usable recorded search."""
    return RS.read_search_hits(read_table(spark, base_dir, "search_responses"))


def read_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per entry of every usable track-detail response."""
    return RS.read_tracks(read_table(spark, base_dir, "track_responses"))


def read_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner id and display name of every profile lookup."""
    return RS.read_users(read_table(spark, base_dir, "user_responses"))


def _land(spark: SparkSession, base_dir: str, parsed: DataFrame, rows: DataFrame, report: DataFrame,
          name: str) -> DataFrame:
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base = table_path(spark, name, base_dir)
        rows.write.mode("overwrite").parquet(f"{base}/rows")
        parsed.filter(F.col("status") != "ok").select(
            "response_id", "fetched_at", "status", "body").write.mode("overwrite").parquet(f"{base}/quarantine")
        report.write.mode("overwrite").parquet(f"{base}/report")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{base}/report")


def ingest_search_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate recorded searches, land their hits, quarantine failed and corrupt ones."""
    parsed = RS.parse_search(read_table(spark, base_dir, "search_responses"))
    return _land(spark, base_dir, parsed, RS.search_hits(parsed), RS.search_report(parsed), "search_responses")


def ingest_track_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate recorded track lookups, land their entries, quarantine failed and corrupt ones."""
    parsed = RS.parse_tracks(read_table(spark, base_dir, "track_responses"))
    return _land(spark, base_dir, parsed, RS.track_entries(parsed), RS.tracks_report(parsed), "track_responses")


def owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """The owner dimension, computed lazily."""
    return RS.user_dimension(read_table(spark, base_dir, "user_responses"))


def user_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session, owner id and display name from its latest profile lookup (written, replacing)."""
    path = table_path(spark, "user_dimension", base_dir)
    owners(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def encode_previews(spark: SparkSession, base_dir: str) -> DataFrame:
    """'artist|title|image_url' of every non-null track entry, at its position."""
    parsed = RS.parse_tracks(read_table(spark, base_dir, "track_responses"))
    rows = explode_positions(parsed, F.when(F.col("status") == "ok", F.col("tracks")), ["response_id"], "p", "t")
    rows = rows.filter(F.col("t").isNotNull())
    return rows.select("response_id", (F.col("p") + 1).cast("int").alias("position"),
                       previews.encode_struct(RS.entry_details(F.col("t"))).alias("encoded"))


def decode_previews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tiles decoded from each response's list of encoded previews; malformed entries dropped."""
    parsed = RS.parse_tracks(read_table(spark, base_dir, "track_responses"))
    encoded = F.transform(F.filter("tracks", lambda t: t.isNotNull()),
                          lambda t: previews.encode_struct(RS.entry_details(t)))
    rows = explode_positions(parsed, F.when(F.col("status") == "ok", encoded), ["response_id"], "p", "s")
    return decode_rows(rows, "response_id")


def decode_rows(rows: DataFrame, key: str) -> DataFrame:
    """Rows (key, p 0-based, s encoded) -> tiles of the entries with exactly three parts."""
    parts = rows.select(key, (F.col("p") + 1).cast("int").alias("position"),
                        previews.split_parts(F.col("s")).alias("parts"))
    parts = parts.filter(F.size("parts") == 3)
    return parts.select(key, "position", F.col("parts")[0].alias("artist"), F.col("parts")[1].alias("title"),
                        F.col("parts")[2].alias("image_url"))


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------

CURRENT_CATALOG_CTE = """
current_catalog AS (
  SELECT track_id, uri, title, artists, images, genres, markets, popularity, valence, energy, tempo,
         acousticness, duration_ms, updated_at, removed
  FROM (SELECT DISTINCT * FROM track_catalog)
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC) = 1),
cat AS (SELECT * EXCLUDE (removed) FROM current_catalog WHERE NOT removed)"""

MERGE_TRACK_CATALOG_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT * FROM cat
"""

GENRE_MARKET_COVERAGE_SQL = f"""WITH {CURRENT_CATALOG_CTE},
g AS (SELECT track_id, artists, images, markets, unnest(list_distinct(genres)) AS genre FROM cat),
gm AS (SELECT track_id, artists, images, genre, unnest(list_distinct(markets)) AS market FROM g)
SELECT genre, market, count(*) AS tracks, count(*) FILTER (WHERE len(artists) > 0) AS with_artist,
       count(*) FILTER (WHERE len(images) > 0) AS with_image
FROM gm GROUP BY genre, market
"""

INGEST_REQUESTS_SQL = """
SELECT DISTINCT request_id, session_id, location_id, local_ts, received_at, action, market, client,
       CAST(local_ts AS DATE) AS local_date
FROM requests
"""

USERS_CTE = """
user_parsed AS (SELECT response_id, session_id, fetched_at, TRY_CAST(body AS JSON) AS j FROM user_responses),
user_rows AS (
  SELECT response_id, session_id, fetched_at, coalesce(json_type(j), '') <> 'OBJECT' AS failed,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS body
  FROM user_parsed),
read_users AS (
  SELECT response_id, session_id, fetched_at,
         CASE WHEN failed THEN NULL ELSE json_extract_string(body, '$.id') END AS owner_id,
         CASE WHEN failed THEN 'Guest'
              WHEN json_exists(body, '$.display_name') THEN json_extract_string(body, '$.display_name')
              ELSE 'Music Lover' END AS display_name
  FROM user_rows)"""

READ_USERS_SQL = f"""WITH {USERS_CTE}
SELECT response_id, session_id, fetched_at, owner_id, display_name FROM read_users
"""

USER_DIMENSION_SQL = f"""WITH {USERS_CTE}
SELECT session_id, owner_id, display_name FROM read_users
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""

SEARCH_CTE = """
s_parsed AS (SELECT response_id, query, market, fetched_at, body, TRY_CAST(body AS JSON) AS j FROM search_responses),
s_shaped AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.tracks')) = 'OBJECT'
                  AND json_type(json_extract(j, '$.tracks.items')) = 'ARRAY'
                 THEN json_extract(j, '$.tracks.items') END AS items
  FROM s_parsed),
s_status AS (
  SELECT *, CASE WHEN body IS NULL THEN 'failed' WHEN items IS NULL THEN 'corrupt' ELSE 'ok' END AS status
  FROM s_shaped),
s_elems AS (
  SELECT response_id, query, market, fetched_at, i, json_extract(items, '$[' || i || ']') AS item
  FROM (SELECT *, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS i FROM s_status WHERE status = 'ok')),
s_cut AS (
  SELECT *, min(CASE WHEN json_type(item) = 'NULL' THEN i END) OVER (PARTITION BY response_id) AS first_null
  FROM s_elems),
hits AS (
  SELECT response_id, query, market, fetched_at,
         CAST(row_number() OVER (PARTITION BY response_id ORDER BY i) AS INTEGER) AS position,
         json_extract_string(item, '$.uri') AS uri
  FROM s_cut
  WHERE (first_null IS NULL OR i < first_null) AND coalesce(json_extract_string(item, '$.uri'), '') <> '')"""

READ_SEARCH_HITS_SQL = f"""WITH {SEARCH_CTE}
SELECT response_id, query, market, fetched_at, position, uri FROM hits
"""

INGEST_SEARCH_RESPONSES_SQL = f"""WITH {SEARCH_CTE}
SELECT s.response_id, s.query, s.market, s.status, CAST(coalesce(h.n, 0) AS INTEGER) AS hit_count
FROM s_status s LEFT JOIN (SELECT response_id, count(*) AS n FROM hits GROUP BY response_id) h USING (response_id)
"""

TRACKS_CTE = """
t_parsed AS (SELECT response_id, fetched_at, body, TRY_CAST(body AS JSON) AS j FROM track_responses),
t_shaped AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.tracks')) = 'ARRAY'
                 THEN json_extract(j, '$.tracks') END AS tr
  FROM t_parsed),
t_status AS (SELECT *, CASE WHEN body IS NULL THEN 'failed' WHEN tr IS NULL THEN 'corrupt' ELSE 'ok' END AS status
           FROM t_shaped),
t_entries AS (
  SELECT response_id, fetched_at, i, json_extract(tr, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(tr) AS BIGINT))) AS i FROM t_status WHERE status = 'ok')),
t_parts AS (
  SELECT *, json_type(e) = 'NULL' AS is_null, json_extract(e, '$.artists') AS artists,
         json_extract(e, '$.album.images') AS images
  FROM t_entries),
t_details AS (
  SELECT response_id, fetched_at, CAST(i + 1 AS INTEGER) AS position, is_null,
         json_extract_string(e, '$.uri') AS uri, json_extract_string(e, '$.name') AS title,
         CASE WHEN json_type(artists) = 'ARRAY' AND json_array_length(artists) > 0
              THEN json_extract_string(artists, '$[0].name') END AS artist,
         CASE WHEN is_null THEN NULL
              WHEN json_type(images) = 'ARRAY' AND json_array_length(images) > 0
              THEN json_extract_string(images, '$[' || (json_array_length(images) - 1) || '].url')
              ELSE '' END AS image_url,
         NOT is_null AND json_type(artists) = 'ARRAY' AND json_array_length(artists) > 0 AS valid
  FROM t_parts),
t_encoded AS (
  SELECT response_id, position,
         coalesce(artist, 'None') || '|' || coalesce(title, 'None') || '|' || coalesce(image_url, 'None') AS encoded
  FROM t_details WHERE NOT is_null)"""

READ_TRACKS_SQL = f"""WITH {TRACKS_CTE}
SELECT response_id, fetched_at, position, uri, artist, title, image_url, valid FROM t_details
"""

INGEST_TRACK_RESPONSES_SQL = f"""WITH {TRACKS_CTE}
SELECT s.response_id, s.status, CAST(coalesce(c.n, 0) AS INTEGER) AS track_entries,
       CAST(coalesce(c.z, 0) AS INTEGER) AS null_entries
FROM t_status s LEFT JOIN (SELECT response_id, count(*) FILTER (WHERE NOT is_null) AS n,
                                count(*) FILTER (WHERE is_null) AS z FROM t_details GROUP BY response_id) c
USING (response_id)
"""

ENCODE_PREVIEWS_SQL = f"""WITH {TRACKS_CTE}
SELECT response_id, position, encoded FROM t_encoded
"""

DECODE_PREVIEWS_SQL = f"""WITH {TRACKS_CTE},
listed AS (SELECT response_id, CAST(row_number() OVER (PARTITION BY response_id ORDER BY position) AS INTEGER)
                  AS position, string_split(encoded, '|') AS p FROM t_encoded)
SELECT response_id, position, p[1] AS artist, p[2] AS title, p[3] AS image_url FROM listed WHERE len(p) = 3
"""

STREAM_CATALOG_MERGE_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT track_id, uri, title, popularity, markets, updated_at FROM cat
"""
