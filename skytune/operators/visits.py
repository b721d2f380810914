"""Visits: a session's clicks, separated by inactivity.

Clicks are first grouped into the visits of one session and day.  Visits on
both sides of midnight are joined afterwards, over the few that a day has, so no
task orders a whole session and a day's visits can be stored and replaced alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

GAP_SECONDS = 1800
VISIT_COLUMNS = ["session_id", "visit_start", "visit_end", "clicks", "generates"]


def _join_near(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join rows of ``keys`` that begin at most the gap after the one before has ended."""
    order = Window.partitionBy(*keys).orderBy("visit_start", "visit_end")
    idle = F.timestamp_diff("MICROSECOND", F.lag("visit_end").over(order), F.col("visit_start"))
    starts = F.coalesce((idle > gap_seconds * 1_000_000).cast("long"), F.lit(1))
    numbered = parts.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(order))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
        F.sum("clicks").alias("clicks"), F.sum("generates").alias("generates")).drop("visit")


def day_visits(clicks: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Visits of each session and ``local_date`` from distinct clicks (session_id, local_ts, action)."""
    single = clicks.select("session_id", F.to_date("local_ts").alias("local_date"), F.col("local_ts").alias("visit_start"),
                           F.col("local_ts").alias("visit_end"), F.lit(1).cast("long").alias("clicks"),
                           F.coalesce(F.col("action") == "generate", F.lit(False)).cast("long").alias("generates"))
    return _join_near(single, ["session_id", "local_date"], gap_seconds)


def join_days(days: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Whole visits from those of single days."""
    return _join_near(days, ["session_id"], gap_seconds).select(*VISIT_COLUMNS)


def session_visits(requests: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Visits of every session; redelivered copies of a request count once."""
    clicks = requests.select("request_id", "session_id", "local_ts", "action").distinct()
    return join_days(day_visits(clicks, gap_seconds), gap_seconds)
