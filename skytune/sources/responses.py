"""Recorded music-service responses: search hits, track details, user profiles.

Each body is parsed once with a fixed schema.  A null body is a failed call;
a body that does not parse into the expected shape is corrupt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skytune import rules as R
from skytune.functions.arrays import explode_positions
from skytune.functions.json import parse_json
from skytune.schemas import SEARCH_BODY, TRACKS_BODY, USER_BODY


def _status(body_col: str, shape_ok) -> F.Column:
    return (F.when(F.col(body_col).isNull(), F.lit("failed"))
            .when(~F.coalesce(shape_ok, F.lit(False)), F.lit("corrupt"))
            .otherwise(F.lit("ok")))


# --- search responses -------------------------------------------------------

def parse_search(responses: DataFrame) -> DataFrame:
    """Add ``status`` and ``items`` (the kept uris in rank order).

    Items are walked in order up to the first JSON null item; of those before
    it, items with a missing, null or empty uri are dropped.
    """
    items = parse_json(F.col("body"), SEARCH_BODY)["tracks"]["items"]
    df = responses.withColumn("_items", items)
    first_null = F.array_min(F.filter(
        F.transform("_items", lambda x, i: F.when(x.isNull(), i)), lambda i: i.isNotNull()))
    upto = F.when(first_null.isNull(), F.col("_items")).otherwise(F.slice("_items", 1, first_null))
    kept = F.filter(F.transform(upto, lambda x: x["uri"]), lambda u: u.isNotNull() & (u != ""))
    return (df.withColumn("status", _status("body", F.col("_items").isNotNull()))
              .withColumn("items", F.when(F.col("status") == "ok", kept))
              .drop("_items"))


def search_hits(parsed: DataFrame) -> DataFrame:
    """One row per kept item, with its 1-based position among kept items."""
    rows = explode_positions(parsed, F.when(F.col("status") == "ok", F.col("items")),
                             ["response_id", "query", "market", "fetched_at"], "pos", "uri")
    return rows.select("response_id", "query", "market", "fetched_at",
                       (F.col("pos") + 1).cast("int").alias("position"), "uri")


def read_search_hits(responses: DataFrame) -> DataFrame:
    """Flatten recorded search responses into ordered hit rows."""
    return search_hits(parse_search(responses))


def search_report(parsed: DataFrame) -> DataFrame:
    """Per response: status and number of usable hits."""
    return parsed.select("response_id", "query", "market", "status",
                         F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("hit_count"))


# --- track-detail responses -------------------------------------------------

def parse_tracks(responses: DataFrame) -> DataFrame:
    """Add ``status`` and ``tracks`` (entries, null entries kept)."""
    df = responses.withColumn("tracks", parse_json(F.col("body"), TRACKS_BODY)["tracks"])
    return df.withColumn("status", _status("body", F.col("tracks").isNotNull()))


def entry_details(t: F.Column) -> F.Column:
    """Preview details of one non-null track entry: first artist, title, last image.

    The image is '' when album is null or has no images; the artist is null
    when artists is missing or empty.
    """
    images = t["album"]["images"]
    n_artists = F.coalesce(F.size(t["artists"]), F.lit(0))
    image = F.when(F.coalesce(F.size(images), F.lit(0)) > 0, F.try_element_at(images, F.lit(-1))["url"]).otherwise(F.lit(""))
    return F.struct(F.when(n_artists > 0, F.try_element_at(t["artists"], F.lit(1))["name"]).alias("artist"),
                    t["name"].alias("title"), image.alias("image_url"))


def track_entries(parsed: DataFrame) -> DataFrame:
    """One row per entry: uri, title, first artist, smallest (last) image, validity.

    Null entries keep their position with null details and ``valid`` false.
    """
    rows = explode_positions(parsed, F.when(F.col("status") == "ok", F.col("tracks")),
                             ["response_id", "fetched_at"], "pos", "t")
    t = F.col("t")
    d = entry_details(t)
    n_artists = F.coalesce(F.size(t["artists"]), F.lit(0))
    return rows.select(
        "response_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"),
        t["uri"].alias("uri"), d["artist"].alias("artist"), t["name"].alias("title"),
        F.when(t.isNotNull(), d["image_url"]).alias("image_url"),
        (t.isNotNull() & (n_artists > 0)).alias("valid"))


def read_tracks(responses: DataFrame) -> DataFrame:
    """Flatten recorded track-detail responses."""
    return track_entries(parse_tracks(responses))


def tracks_report(parsed: DataFrame) -> DataFrame:
    """Per response: status and counts of non-null and null entries."""
    ok = F.col("status") == "ok"
    nulls = F.size(F.filter("tracks", lambda x: x.isNull()))
    return parsed.select(
        "response_id", "status",
        F.when(ok, F.size("tracks") - nulls).otherwise(F.lit(0)).cast("int").alias("track_entries"),
        F.when(ok, nulls).otherwise(F.lit(0)).cast("int").alias("null_entries"))


# --- profile lookups --------------------------------------------------------

def read_users(responses: DataFrame) -> DataFrame:
    """Owner id and display name per profile lookup, with the fallback names.

    Failed or corrupt call: ('Guest', null).  Otherwise owner_id = id and the
    display name as given, null when explicitly null, 'Music Lover' when the
    key is missing.
    """
    m = parse_json(F.col("body"), USER_BODY)
    df = responses.withColumn("_m", m)
    failed = F.col("_m").isNull()
    has_name = F.coalesce(F.map_contains_key("_m", F.lit("display_name")), F.lit(False))
    name = (F.when(failed, F.lit(R.GUEST_NAME))
            .when(has_name, F.col("_m")["display_name"])
            .otherwise(F.lit(R.DEFAULT_DISPLAY_NAME)))
    return df.select("response_id", "session_id", "fetched_at",
                     F.when(~failed, F.col("_m")["id"]).alias("owner_id"),
                     name.alias("display_name"))


def user_dimension(responses: DataFrame) -> DataFrame:
    """Per session, the latest lookup (by fetched_at, then response_id), failed or not.

    The small key columns are reduced first; only the winning body per session
    is then parsed.
    """
    best = F.max_by(F.struct("fetched_at", "response_id", "body"), F.struct("fetched_at", "response_id"))
    latest = (responses.groupBy("session_id").agg(best.alias("w"))
                       .select("session_id", F.col("w.response_id").alias("response_id"),
                               F.col("w.fetched_at").alias("fetched_at"), F.col("w.body").alias("body")))
    return read_users(latest).select("session_id", "owner_id", "display_name")
