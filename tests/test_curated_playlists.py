"""Playlists per mood and per place: arguments, unknown moods and repeated runs."""

from __future__ import annotations

from compare import spark_rows
from skytune.plans import curated_jobs as uj


def test_other_moods_markets_and_counts(spark, sf001):
    rows = {(r.market, r.mood): r for r in uj.mood_playlists(
        spark, sf001, ["Calm", "No such mood"], ["AT", "nowhere"], desired_count=7, preview_count=2).collect()}
    assert len(rows) == 4 and len(rows["AT", "Calm"].tracks) == 7 and len(rows["AT", "Calm"].preview) <= 2
    assert tuple(rows["nowhere", "Calm"])[2:] == (0, None, None, "Not enough tracks (0).")
    neutral = {r.mood: r for r in uj.mood_playlists(spark, sf001, ["Neutral"], ["AT"], desired_count=1000).collect()}
    unknown = uj.mood_playlists(spark, sf001, ["No such mood"], ["AT"], desired_count=1000).first()
    assert set(unknown.tracks) == set(neutral["Neutral"].tracks)


def test_a_second_run_changes_no_place_playlist(spark, sf001):
    first = spark_rows(uj.place_playlists(spark, sf001))
    assert first and spark_rows(uj.place_playlists(spark, sf001)) == first
