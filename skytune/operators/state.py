"""Per-session state: the latest weather, mood and preview a user has seen.

A session's state is decided by its newest generate or reset request in
(local_ts, request_id) order, never by arrival order.  A reset clears all
three values; a generate that did not create a playlist keeps its weather and
clears mood and preview.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from skytune import rules as R

STATE_COLUMNS = ["session_id", "last_request_id", "weather_description", "mood", "preview"]


def state_events(results: DataFrame, resets: DataFrame) -> DataFrame:
    """State changes: one row per generate result and per reset request."""
    created = F.col("status") == R.STATUS_CREATED
    gen = results.select("session_id", "request_id", "local_ts",
                         F.col("description").alias("weather_description"),
                         F.when(created, F.col("mood")).alias("mood"),
                         F.when(created, F.col("preview")).alias("preview"))
    rst = resets.select("session_id", "request_id", "local_ts",
                        F.lit(None).cast("string").alias("weather_description"),
                        F.lit(None).cast("string").alias("mood"),
                        F.lit(None).cast("array<string>").alias("preview"))
    return gen.unionByName(rst)


def latest_state(events: DataFrame) -> DataFrame:
    """The newest event per session (a hash aggregate; partial per map task)."""
    value = F.struct(F.col("request_id").alias("last_request_id"), "weather_description", "mood", "preview")
    best = F.max_by(value, F.struct("local_ts", "request_id"))
    return events.groupBy("session_id").agg(best.alias("w")).select("session_id", "w.*")


def state_at_clicks(events: DataFrame, clicks: DataFrame) -> DataFrame:
    """For each click (request_id, session_id, local_ts), the session's state just before it.

    The as-of lookup is split so that no task holds a whole session:

    1. within each (session, local day), events and clicks are merged in
       (local_ts, request_id) order and a click takes the last event before it;
    2. a click with no earlier event that day takes the session's last event of
       an earlier day, found by carrying each day's last event forward over one
       row per (session, day).

    Returns request_id and preview (null without an earlier event).
    """
    ev_type = events.select(F.struct("local_ts", "request_id", "preview").alias("ev")).schema["ev"].dataType
    ev = events.select("session_id", "local_ts", "request_id", F.to_date("local_ts").alias("day"),
                       F.struct("local_ts", "request_id", "preview").alias("ev"), F.lit(False).alias("is_click"))
    ck = clicks.select("session_id", "local_ts", "request_id", F.to_date("local_ts").alias("day"),
                       F.lit(None).cast(ev_type).alias("ev"), F.lit(True).alias("is_click"))
    merged = ev.unionByName(ck)
    same_day = (Window.partitionBy("session_id", "day").orderBy("local_ts", "request_id")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = merged.withColumn("before", F.last("ev", ignorenulls=True).over(same_day))
    per_day = merged.groupBy("session_id", "day").agg(
        F.max_by(F.col("ev"), F.struct(F.col("ev.local_ts"), F.col("ev.request_id"))).alias("day_last"))
    earlier = (Window.partitionBy("session_id").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    per_day = per_day.withColumn("prev", F.last("day_last", ignorenulls=True).over(earlier)).select(
        "session_id", "day", "prev")
    at = merged.filter(F.col("is_click")).join(per_day, ["session_id", "day"], "left")
    state = F.coalesce(F.col("before"), F.col("prev"))
    return at.select("request_id", state["preview"].alias("preview"))
