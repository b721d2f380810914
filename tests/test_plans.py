"""Physical plan shape of the lazy jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skytune.operators.weather import current_conditions, generate_requests
from skytune.plans import daily_jobs as dj
from skytune.plans import playlist_jobs as pj
from skytune.plans import weather_jobs as wj
from skytune.sources.catalog import merge_track_catalog
from skytune.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_on_both_sides_of_the_shuffle(spark, sf001):
    plan = plan_text(pj.genre_candidates(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(pj.plan_searches(spark, sf001))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,generate)]" in plan
    assert "ReadSchema: struct<action:string,market:string>" in plan


def test_mood_profile_shuffles_only_for_the_copy_dedupe(spark, sf001):
    plan = plan_text(wj.mood_profile(spark, sf001))
    assert plan.count("Exchange") == 1


def test_catalog_columns_that_no_one_reads_are_not_shuffled(spark, sf001):
    plan = plan_text(merge_track_catalog(read_table(spark, sf001, "track_catalog")).select("track_id", "uri"))
    assert "uri" in plan and "title" not in plan and "images" not in plan


def test_one_shuffle_takes_requests_to_their_copies_and_forecasts(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(current_conditions(*[read_table(spark, sf001, t) for t in ("requests", "hourly_payloads")]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joined, forecasts = plan.index("SortMergeJoin"), plan.index("issue_date")
    assert "SortMergeJoin" in plan and plan[joined:forecasts].count("REPARTITION_BY_COL") == 1
    assert plan.count("Exchange") == 3      # requests, the payloads of a place and day, and their hours


def test_pool_join_is_broadcast_after_materialising(spark, sf001):
    plan = plan_text(pj.sample_tracks(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def daily(spark, base_dir):
    requests = generate_requests(read_table(spark, base_dir, "requests")).withColumn("run_date", F.to_date("received_at"))
    tables = [read_table(spark, base_dir, name) for name in ("hourly_payloads", "track_catalog", "user_responses")]
    return dj.playlists_of_runs(requests, *tables, dt.date(2026, 2, 1), dt.date(2026, 3, 3))
