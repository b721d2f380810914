"""Named jobs over clicks and recorded searches: visits, active sessions, related tracks and stale hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skytune.operators import visits as V
from skytune.plans.catalog_jobs import CURRENT_CATALOG_CTE, SEARCH_CTE
from skytune.session import table_path
from skytune.sources import catalog as CAT
from skytune.sources import responses as RS
from skytune.sources import sinks
from skytune.sources.tables import read_table

SKETCH_BITS = 14            # exact up to 16,384 sessions; the standard error is 0.8% beyond
SPANS = (7, 28)


def session_visits(spark: SparkSession, base_dir: str, gap_seconds: int = V.GAP_SECONDS) -> DataFrame:
    """Visits of every session: clicks that follow each other within the gap."""
    return V.session_visits(read_table(spark, base_dir, "requests"), gap_seconds)


def add_to_daily_sketches(spark: SparkSession, requests: DataFrame, path: str) -> None:
    """Add requests to the stored sketches of sessions per place and local date.

    Only the dates that the requests have are read and written.  A session that
    a sketch already holds changes nothing, so copies and repeated runs are harmless.
    """
    new = requests.groupBy("location_id", F.to_date("local_ts").alias("local_date")).agg(
        F.theta_sketch_agg("session_id", SKETCH_BITS).alias("sessions"))
    if sinks.exists(spark, f"{path}-schema"):
        dates = new.select("local_date").distinct()
        new = new.unionByName(sinks.read_written(spark, path).join(dates, "local_date", "left_semi"))
    merged = new.groupBy("location_id", "local_date").agg(F.theta_union_agg("sessions", SKETCH_BITS).alias("sessions"))
    sinks.overwrite_partitions(merged, path, ["local_date"])


def active_sessions(sketches: DataFrame) -> DataFrame:
    """Distinct sessions over the 7 and 28 days up to each place's active days, from daily sketches alone."""
    day = F.date_diff("local_date", F.lit("1970-01-01").cast("date"))
    place = Window.partitionBy("location_id").orderBy(day)     # one small row per place and day
    return sketches.select("location_id", "local_date", *[
        F.theta_sketch_estimate(F.theta_union_agg("sessions", SKETCH_BITS).over(place.rangeBetween(1 - days, 0)))
        .cast("double").alias(f"sessions_{days}d") for days in SPANS])


def rolling_distinct_sessions(spark: SparkSession, base_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Sessions active at each place over the last 7 and 28 days.

    ``requests`` are those that came in since the last run (default: the whole
    feed); earlier ones are known from the stored sketches.
    """
    path = table_path(spark, "daily_session_sketches", base_dir)
    add_to_daily_sketches(spark, read_table(spark, base_dir, "requests") if requests is None else requests, path)
    return active_sessions(sinks.read_written(spark, path))


def similar_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of tracks that recorded searches return together, and how alike they are in this.

    A response holds at most a page of tracks, so its pairs are made in its own
    row; counting them starts before the shuffle, and the pairs of a frequent
    track are spread by their other track.
    """
    parsed = RS.parse_search(read_table(spark, base_dir, "search_responses"))
    held = parsed.select(F.array_sort(F.array_distinct("items")).alias("uris")).where(F.size("uris") > 0)
    others = F.transform("uris", lambda a, i: F.transform(
        F.slice("uris", i + 2, F.size("uris")), lambda b: F.struct(a.alias("uri_a"), b.alias("uri_b"))))
    pairs = held.select(F.inline(F.flatten(others))).groupBy("uri_a", "uri_b").agg(F.count("*").alias("together"))
    single = held.select(F.explode("uris").alias("uri")).groupBy("uri").agg(F.count("*").alias("n"))
    both = (pairs.join(single.select(F.col("uri").alias("uri_a"), F.col("n").alias("n_a")), "uri_a")
            .join(single.select(F.col("uri").alias("uri_b"), F.col("n").alias("n_b")), "uri_b"))
    return both.select("uri_a", "uri_b", "together",
                       (F.col("together") / F.sqrt((F.col("n_a") * F.col("n_b")).cast("double"))).alias("similarity"))


def reconcile_search_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """What has become of the tracks that recorded searches found: playable, elsewhere, removed or unknown."""
    hits = RS.read_search_hits(read_table(spark, base_dir, "search_responses")).groupBy("market", "uri").agg(
        F.count("*").alias("hits"), F.max("fetched_at").alias("last_seen"))
    feed = read_table(spark, base_dir, "track_catalog")
    current = CAT.merge_track_catalog(feed).groupBy("uri").agg(F.flatten(F.collect_set("markets")).alias("markets"))
    found = hits.join(current, "uri", "left").join(feed.select("uri", F.lit(True).alias("known")).distinct(), "uri", "left")
    state = (F.when(F.array_contains("markets", F.col("market")), "playable")
             .when(F.col("markets").isNotNull(), "other market").when(F.col("known"), "removed").otherwise("unknown"))
    return found.select("market", "uri", state.alias("state"), "hits", "last_seen")


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------

SESSION_VISITS_SQL = """
WITH clicks AS (SELECT DISTINCT request_id, session_id, local_ts, action FROM requests),
marked AS (SELECT *, coalesce(local_ts - lag(local_ts) OVER w > INTERVAL 30 MINUTE, true) AS starts
           FROM clicks WINDOW w AS (PARTITION BY session_id ORDER BY local_ts, request_id)),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY session_id ORDER BY local_ts, request_id) AS visit
             FROM marked)
SELECT session_id, min(local_ts) AS visit_start, max(local_ts) AS visit_end, count(*) AS clicks,
       count(*) FILTER (WHERE action = 'generate') AS generates
FROM numbered GROUP BY session_id, visit
"""

ROLLING_DISTINCT_SESSIONS_SQL = """
WITH days AS (SELECT DISTINCT location_id, session_id, CAST(local_ts AS DATE) AS local_date FROM requests)
SELECT d.location_id, d.local_date, CAST(count(DISTINCT e.session_id) FILTER (WHERE e.local_date > d.local_date - 7) AS DOUBLE)
         AS sessions_7d, CAST(count(DISTINCT e.session_id) AS DOUBLE) AS sessions_28d
FROM (SELECT DISTINCT location_id, local_date FROM days) d
JOIN days e ON e.location_id = d.location_id AND e.local_date BETWEEN d.local_date - 27 AND d.local_date
GROUP BY ALL
"""

SIMILAR_TRACKS_SQL = f"""WITH {SEARCH_CTE},
held AS (SELECT DISTINCT response_id, uri FROM hits),
n AS (SELECT uri, count(*) AS n FROM held GROUP BY uri),
pairs AS (SELECT a.uri AS uri_a, b.uri AS uri_b, count(*) AS together
          FROM held a JOIN held b ON a.response_id = b.response_id AND a.uri < b.uri GROUP BY ALL)
SELECT uri_a, uri_b, together, together / sqrt(a.n * b.n) AS similarity
FROM pairs JOIN n a ON a.uri = uri_a JOIN n b ON b.uri = uri_b
"""

RECONCILE_SEARCH_HITS_SQL = f"""WITH {SEARCH_CTE},
{CURRENT_CATALOG_CTE},
found AS (SELECT market, uri, count(*) AS hits, max(fetched_at) AS last_seen FROM hits GROUP BY ALL)
SELECT market, uri, CASE WHEN EXISTS (SELECT 1 FROM cat c WHERE c.uri = f.uri AND list_contains(c.markets, f.market))
                         THEN 'playable' WHEN uri IN (SELECT uri FROM cat) THEN 'other market'
                         WHEN uri IN (SELECT uri FROM track_catalog) THEN 'removed' ELSE 'unknown' END AS state,
       hits, last_seen
FROM found f
"""
