"""Hand-worked cases of conditions, offline default, labels and mood profiles."""

from __future__ import annotations

import random

import pytest

from skytune.operators import mood as M
from skytune.operators import weather as W

OBS_SCHEMA = "obs_id bigint, weather_code int, hour int, temperature double, wind_speed double"


def profile(spark, rows):
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    out = W.describe_weather(M.mood_profile(W.with_offline_default(df)))
    return {r.obs_id: r for r in out.collect()}


# code, hour, temp, wind -> mood, valence, energy, tempo, acousticness
PROFILE_CASES = [
    (0, 8, 12.0, 10.0, "Clear Morning", 0.8, 0.3, 110.0, 0.2),        # plain case
    (0, 17, 25.0, 20.0, "Clear Day", 0.8, 0.7, 110.0, 0.2),           # wind of exactly 20 adds nothing
    (0, 18, 20.0, 5.0, "Clear Night", 0.8, 0.4, 110.0, 0.2),          # hour 18 falls between Day and Evening
    (0, 19, 5.0, 20.1, "Clear Evening", 0.8, 0.4, 110.05, 0.2),       # 5 degrees is not cold
    (3, 23, 4.9, 0.0, "Cloudy Night", 0.5, 0.4, 110.0, 0.7),          # just cold
    (61, 5, 8.0, 31.0, "Rain Morning", 0.3, 0.2, 125.5, 0.2),
    (82, 4, 8.0, 3.0, "Rain Night", 0.3, 0.3, 110.0, 0.2),            # last night hour
    (75, 20, -3.0, 40.0, "Snow Evening", 0.6, 0.3, 100.0, 0.7),       # snow sets 80, then wind adds
    (99, 22, 18.0, 60.0, "Thunderstorm Evening", 0.2, 0.9, 130.0, 0.2),
    (45, 12, 2.0, 1.0, "Neutral Day", 0.5, 0.7, 110.0, 0.7),          # fog code is unlisted
    (None, 11, 10.0, 1.0, "Neutral Morning", 0.5, 0.3, 110.0, 0.2),   # null code is not offline
    (0, 3, None, 9.0, "Neutral Day", 0.5, 0.7, 110.0, 0.2),           # offline replaces everything
]


def test_profiles_match_hand_worked_cases(spark):
    rows = [(i, c, h, t, w) for i, (c, h, t, w, *_) in enumerate(PROFILE_CASES)]
    got = profile(spark, rows)
    for i, (_, _, _, _, mood, valence, energy, tempo, acoustic) in enumerate(PROFILE_CASES):
        r = got[i]
        assert (r.mood, r.valence, r.energy, r.acousticness) == (mood, valence, energy, acoustic), i
        assert r.tempo == pytest.approx(tempo), i
        assert r.track_limit == 20


GENRES = {
    ("Clear", 8): ["acoustic", "folk", "singer-songwriter"], ("Clear", 13): ["pop", "disco", "summer"],
    ("Clear", 20): ["pop"], ("Clear", 2): ["tropical-house", "synth-pop"],
    ("Cloudy", 2): ["indie", "alternative", "lo-fi"], ("Rain", 9): ["blues", "soul", "r-n-b"],
    ("Rain", 23): ["jazz", "piano", "sleep"], ("Snow", 13): ["classical", "ambient", "christmas"],
    ("Thunderstorm", 20): ["rock", "metal", "soundtracks"], ("Neutral", 9): ["pop"],
    ("Neutral", 18): ["deep-house", "ambient", "minimal-techno"],
}
CODE = {"Clear": 0, "Cloudy": 2, "Rain": 63, "Snow": 71, "Thunderstorm": 95, "Neutral": 48}


def test_seed_genres_for_every_condition_and_day_part(spark):
    keys = list(GENRES)
    rows = [(i, CODE[c], h, 10.0, 5.0) for i, (c, h) in enumerate(keys)]
    got = profile(spark, rows)
    for i, key in enumerate(keys):
        assert got[i].genres == GENRES[key], key


def test_all_24_condition_day_part_pairs_have_targets_in_unit_range(spark):
    rows = []
    for c, code in CODE.items():
        for h in (8, 13, 20, 2):
            rows.append((len(rows), code, h, 10.0, 5.0))
    got = profile(spark, rows)
    assert len({(r.mood) for r in got.values()}) == 24
    for r in got.values():
        assert 0.0 <= r.valence <= 1.0 and 0.0 <= r.energy <= 1.0


def test_condition_codes(spark):
    codes = [0, 1, 2, 3, 51, 57, 67, 82, 71, 86, 95, 99, 4, 10, 45, 48, None]
    want = ["Clear", "Cloudy", "Cloudy", "Cloudy", "Rain", "Rain", "Rain", "Rain", "Snow", "Snow",
            "Thunderstorm", "Thunderstorm", "Neutral", "Neutral", "Neutral", "Neutral", "Neutral"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "obs_id bigint, weather_code int")
    got = {r.obs_id: r.condition for r in W.classify_condition(df).collect()}
    assert [got[i] for i in range(len(codes))] == want


def test_labels_round_half_even_from_binary_value(spark):
    rows = [(1, 61, 10, 0.25, 0.35), (2, 0, 10, 2.5, 31.0), (3, 0, 10, -0.4, 20.0), (4, 0, 10, -0.0, 5.0),
            (5, 0, 10, None, 5.0)]
    got = profile(spark, rows)
    assert got[1].description == "Rain | 0.2°C | Wind 0.3 km/h"
    assert got[1].wind_label == "Rain | 0.35 km/h"
    assert got[2].temp_label == "2°" and got[2].wind_label == "Clear | 31.0 km/h"
    assert got[3].temp_label == "-0°"
    assert got[4].description == "Clear | -0.0°C | Wind 5.0 km/h"
    assert (got[5].description, got[5].temp_label, got[5].wind_label) == ("Offline Mode", "15°", "Neutral | 10 km/h")
    assert got[5].hour == 12


def test_offline_default_ignores_the_code(spark):
    got = profile(spark, [(1, 95, 22, 3.0, None)])
    r = got[1]
    assert (r.condition, r.temperature, r.wind_speed, r.hour, r.is_offline) == ("Neutral", 15.0, 10.0, 12, True)


def test_mood_table_lookup_is_exact(spark):
    df = spark.createDataFrame([(1, "Calm"), (2, "calm"), (3, "Clear Day"), (4, None)], "obs_id bigint, mood string")
    got = {r.obs_id: r.search_genres for r in M.resolve_mood_genres(df).collect()}
    assert got[1] == ["acoustic", "jazz", "lo-fi"]
    assert got[2] == got[3] == got[4] == ["chill", "ambient"]


def test_profile_summary_truncates_tempo_and_keeps_three_genres(spark):
    df = spark.createDataFrame([(1, 125.5, ["a", "b", "c", "d"]), (2, 130.0, ["x"])],
                               "obs_id bigint, tempo double, genres array<string>")
    got = {r.obs_id: r for r in M.profile_summary(df).collect()}
    assert (got[1].tempo_int, got[1].summary_genres) == (125, ["a", "b", "c"])
    assert (got[2].tempo_int, got[2].summary_genres) == (130, ["x"])


def test_labels_agree_with_half_even_formatting_on_many_values(spark):
    rnd = random.Random(11)
    values = [round(rnd.uniform(-60, 60), rnd.choice([1, 2, 3])) for _ in range(4000)]
    values += [x / 100 for x in range(-1000, 1000, 5)] + [0.05, 0.15, 0.25, 0.35, 2.5, -2.5, -0.0, 0.45]
    df = spark.createDataFrame([(i, 0, 10, v, abs(v)) for i, v in enumerate(values)], OBS_SCHEMA)
    got = {r.obs_id: r for r in W.describe_weather(W.with_offline_default(df)).collect()}
    for i, v in enumerate(values):
        assert got[i].description == f"Clear | {v:.1f}°C | Wind {abs(v):.1f} km/h", v
        assert got[i].temp_label == f"{v:.0f}°", v
        assert got[i].wind_label == f"Clear | {abs(v)} km/h", v
