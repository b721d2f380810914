"""Track catalog change feed: merge to the current catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

CURRENT_COLUMNS = ["track_id", "uri", "title", "artists", "images", "genres", "markets", "popularity",
                   "valence", "energy", "tempo", "acousticness", "duration_ms", "updated_at"]


def latest_versions(feed: DataFrame) -> DataFrame:
    """Latest version per track_id by updated_at, removals included.

    Versions of one track share updated_at only as exact copies, so the winner
    is well defined.  Partial aggregation drops older versions map-side.  Columns
    are picked one by one, so those that a job doesn't read are never shuffled.
    """
    return feed.groupBy("track_id").agg(
        *[F.max_by(c, "updated_at").alias(c) for c in feed.columns if c != "track_id"])


def merge_state(feed: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Merge a change feed into the stored catalog state.

    The state keeps the latest version of every track seen so far, removals
    included (as tombstones), so an older version arriving later never
    resurrects a removed track or overwrites a newer one.  Merging the same
    feed twice gives the same state.
    """
    versions = feed.select(*CURRENT_COLUMNS, "removed")
    if state is not None:
        versions = versions.unionByName(state.select(*CURRENT_COLUMNS, "removed"))
    return latest_versions(versions).select(*CURRENT_COLUMNS, "removed")


def current_catalog(state: DataFrame) -> DataFrame:
    """Tracks whose latest version is not a removal."""
    return state.filter(~F.col("removed")).select(*CURRENT_COLUMNS)


def merge_track_catalog(feed: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Upsert the change feed (into an optional stored state) and return the current catalog."""
    return current_catalog(merge_state(feed, state))
