"""Named jobs over station readings: conditions, labels, profiles, daily mood mix.

Each job takes ``(spark, base_dir)``, reads the raw tables under ``base_dir``
with their fixed schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skytune.operators import mood as M
from skytune.operators import weather as W
from skytune.rules import CONDITION_CODES
from skytune.sources.tables import read_table


def _observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.distinct_observations(read_table(spark, base_dir, "observations"))


def _offline(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.with_offline_default(_observations(spark, base_dir))


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.mood_profile(_offline(spark, base_dir))


PROFILE_COLUMNS = ["obs_id", "location_id", "local_ts", "mood", "valence", "energy", "tempo",
                   "acousticness", "genres", "track_limit", "is_offline"]


def classify_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Condition of every distinct observation from its WMO code."""
    return W.classify_condition(_observations(spark, base_dir)).select("obs_id", "weather_code", "condition")


def day_part(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part of the day of every distinct observation, from its stored hour."""
    return M.day_part(_observations(spark, base_dir)).select("obs_id", "hour", "day_part")


def with_offline_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations with unusable readings replaced by the offline default."""
    return _offline(spark, base_dir).select("obs_id", "condition", "temperature", "wind_speed", "hour",
                                            "description", "is_offline")


def describe_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description, temperature label and wind label of every observation."""
    return W.describe_weather(_offline(spark, base_dir)).select("obs_id", "description", "temp_label",
                                                                "wind_label")


def audio_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base valence, energy and tempo of every observation."""
    return M.audio_targets(_offline(spark, base_dir)).select("obs_id", "condition", "day_part", "valence",
                                                            "energy", "base_tempo")


def seed_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered seed genres of every observation."""
    return M.seed_genres(_offline(spark, base_dir)).select("obs_id", "condition", "day_part", "genres")


def adjust_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wind-adjusted tempo and temperature-driven acousticness of every observation."""
    return M.adjust_targets(_offline(spark, base_dir)).select("obs_id", "tempo", "acousticness")


def mood_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full mood profile of every distinct observation."""
    return _profiles(spark, base_dir).select(*PROFILE_COLUMNS)


def profile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mood, valence, energy, integer tempo and first three genres per observation."""
    s = M.profile_summary(_profiles(spark, base_dir))
    return s.select("obs_id", "mood", "valence", "energy", "tempo_int", F.col("summary_genres").alias("genres"))


def resolve_mood_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genres the mood table gives each observation's mood label."""
    r = M.resolve_mood_genres(_profiles(spark, base_dir))
    return r.select("obs_id", "mood", F.col("search_genres").alias("genres"))


def clean_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current reading per place and hour."""
    return W.clean_observations(read_table(spark, base_dir, "observations")).select(
        "location_id", "local_ts", "obs_id", "hour", "weather_code", "temperature", "wind_speed",
        "received_at")


def mood_mix_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per place and local day, observed hours per mood (and how many were offline)."""
    clean = W.clean_observations(read_table(spark, base_dir, "observations"))
    prof = M.mood_profile(W.with_offline_default(clean))
    return (prof.groupBy("location_id", F.to_date("local_ts").alias("local_date"), "mood")
                .agg(F.count(F.lit(1)).alias("hours"),
                     F.count(F.when(F.col("is_offline"), 1)).alias("offline_hours")))


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------

def condition_sql(code: str) -> str:
    """SQL CASE expression classifying a weather-code column."""
    arms = " ".join(f"WHEN {code} IN ({', '.join(map(str, codes))}) THEN '{name}'"
                    for name, codes in CONDITION_CODES.items())
    return f"CASE {arms} ELSE 'Neutral' END"


def _list_sql(names) -> str:
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


OFFLINE_CTE = f"""
obs AS (SELECT DISTINCT * FROM observations),
flag AS (SELECT *, (temperature IS NULL OR wind_speed IS NULL) AS off FROM obs),
offline AS (
  SELECT obs_id, location_id, local_ts, weather_code, off AS is_offline,
         CASE WHEN off THEN 'Neutral' ELSE {condition_sql('weather_code')} END AS condition,
         CASE WHEN off THEN CAST(15.0 AS DOUBLE) ELSE temperature END AS temperature,
         CASE WHEN off THEN CAST(10.0 AS DOUBLE) ELSE wind_speed END AS wind_speed,
         CASE WHEN off THEN 12 ELSE hour END AS hour
  FROM flag),
described AS (
  SELECT *, CASE WHEN is_offline THEN 'Offline Mode'
                 ELSE condition || ' | ' || printf('%.1f', temperature) || '°C | Wind '
                      || printf('%.1f', wind_speed) || ' km/h' END AS description
  FROM offline)"""

def profile_sql(source: str) -> str:
    """CTEs deriving day part, targets, genres and mood from a CTE of observations."""
    return f"""
parts AS (
  SELECT *, CASE WHEN hour BETWEEN 5 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 17 THEN 'Day'
                 WHEN hour BETWEEN 19 AND 22 THEN 'Evening' ELSE 'Night' END AS day_part
  FROM {source}),
base AS (
  SELECT *,
    CASE day_part WHEN 'Morning' THEN 0.5 - 0.2 WHEN 'Day' THEN 0.5 + 0.2
                  WHEN 'Evening' THEN 0.5 - 0.1 ELSE 0.4 END AS e0,
    CASE day_part WHEN 'Evening' THEN 100 ELSE 110 END AS t0,
    CASE day_part WHEN 'Night' THEN {_list_sql(['deep-house', 'ambient', 'minimal-techno'])}
                  ELSE ['pop'] END AS g0
  FROM parts),
targets AS (
  SELECT *,
    CAST(CASE condition WHEN 'Clear' THEN 0.8 WHEN 'Cloudy' THEN 0.5 WHEN 'Rain' THEN 0.3
                        WHEN 'Snow' THEN 0.6 WHEN 'Thunderstorm' THEN 0.2 ELSE 0.5 END AS DOUBLE) AS valence,
    round(CAST(CASE condition WHEN 'Rain' THEN e0 - 0.1 WHEN 'Snow' THEN 0.3 WHEN 'Thunderstorm' THEN 0.9
                              ELSE e0 END AS DOUBLE), 10) AS energy,
    CAST(CASE condition WHEN 'Snow' THEN 80 ELSE t0 END AS DOUBLE) AS base_tempo,
    CASE condition
      WHEN 'Clear' THEN CASE day_part WHEN 'Morning' THEN ['acoustic', 'folk', 'singer-songwriter']
                                      WHEN 'Day' THEN ['pop', 'disco', 'summer']
                                      WHEN 'Night' THEN ['tropical-house', 'synth-pop'] ELSE g0 END
      WHEN 'Cloudy' THEN ['indie', 'alternative', 'lo-fi']
      WHEN 'Rain' THEN CASE day_part WHEN 'Night' THEN ['jazz', 'piano', 'sleep']
                                     ELSE ['blues', 'soul', 'r-n-b'] END
      WHEN 'Snow' THEN ['classical', 'ambient', 'christmas']
      WHEN 'Thunderstorm' THEN ['rock', 'metal', 'soundtracks']
      ELSE g0 END AS genres
  FROM base),
profile AS (
  SELECT *,
    CASE WHEN wind_speed > 20 THEN base_tempo + wind_speed * 0.5 ELSE base_tempo END AS tempo,
    CAST(CASE WHEN temperature < 5 THEN 0.7 ELSE 0.2 END AS DOUBLE) AS acousticness,
    condition || ' ' || day_part AS mood,
    20 AS track_limit
  FROM targets)"""


PROFILE_CTE = OFFLINE_CTE + "," + profile_sql("described")

CLASSIFY_CONDITION_SQL = f"""
SELECT DISTINCT obs_id, weather_code, {condition_sql('weather_code')} AS condition FROM observations
"""

DAY_PART_SQL = """
SELECT DISTINCT obs_id, hour,
  CASE WHEN hour BETWEEN 5 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 17 THEN 'Day'
       WHEN hour BETWEEN 19 AND 22 THEN 'Evening' ELSE 'Night' END AS day_part
FROM observations
"""

WITH_OFFLINE_DEFAULT_SQL = f"""WITH {OFFLINE_CTE}
SELECT obs_id, condition, temperature, wind_speed, hour, description, is_offline FROM described
"""

DESCRIBE_WEATHER_SQL = f"""WITH {OFFLINE_CTE}
SELECT obs_id, description, printf('%.0f', temperature) || '°' AS temp_label,
       condition || ' | ' || CASE WHEN is_offline THEN '10' ELSE CAST(wind_speed AS VARCHAR) END || ' km/h'
         AS wind_label
FROM described
"""

AUDIO_TARGETS_SQL = f"""WITH {PROFILE_CTE}
SELECT obs_id, condition, day_part, valence, energy, base_tempo FROM profile
"""

SEED_GENRES_SQL = f"""WITH {PROFILE_CTE}
SELECT obs_id, condition, day_part, genres FROM profile
"""

ADJUST_TARGETS_SQL = f"""WITH {PROFILE_CTE}
SELECT obs_id, tempo, acousticness FROM profile
"""

MOOD_PROFILE_SQL = f"""WITH {PROFILE_CTE}
SELECT obs_id, location_id, local_ts, mood, valence, energy, tempo, acousticness, genres, track_limit,
       is_offline
FROM profile
"""

PROFILE_SUMMARY_SQL = f"""WITH {PROFILE_CTE}
SELECT obs_id, mood, valence, energy, CAST(trunc(tempo) AS INTEGER) AS tempo_int, genres[1:3] AS genres
FROM profile
"""

RESOLVE_MOOD_GENRES_SQL = f"""WITH {PROFILE_CTE}
SELECT obs_id, mood,
  CASE mood WHEN 'Energize' THEN ['pop', 'dance', 'electronic'] WHEN 'Calm' THEN ['acoustic', 'jazz', 'lo-fi']
            WHEN 'Reflective' THEN ['indie', 'alternative'] WHEN 'Melancholy' THEN ['blues', 'sad', 'piano']
            WHEN 'Intense' THEN ['rock', 'metal', 'punk'] ELSE ['chill', 'ambient'] END AS genres
FROM profile
"""

CLEAN_OBSERVATIONS_SQL = """
SELECT location_id, local_ts, obs_id, hour, weather_code, temperature, wind_speed, received_at
FROM (SELECT DISTINCT * FROM observations)
QUALIFY row_number() OVER (PARTITION BY location_id, local_ts ORDER BY received_at DESC, obs_id DESC) = 1
"""

MOOD_MIX_BY_LOCATION_SQL = "WITH " + PROFILE_CTE.replace(
    "obs AS (SELECT DISTINCT * FROM observations)",
    "obs AS (" + CLEAN_OBSERVATIONS_SQL.strip() + ")") + """
SELECT location_id, CAST(local_ts AS DATE) AS local_date, mood, count(*) AS hours,
       count(*) FILTER (WHERE is_offline) AS offline_hours
FROM profile GROUP BY ALL
"""

STREAM_LATEST_CONDITIONS_SQL = "WITH " + PROFILE_CTE.replace(
    "obs AS (SELECT DISTINCT * FROM observations)",
    """obs AS (SELECT DISTINCT * FROM observations
           QUALIFY row_number() OVER (PARTITION BY location_id
                                      ORDER BY local_ts DESC, received_at DESC, obs_id DESC) = 1)""").replace(
    "  SELECT obs_id, location_id, local_ts, weather_code, off AS is_offline,",
    "  SELECT obs_id, location_id, local_ts, weather_code, off AS is_offline, temperature AS t_raw,\n"
    "         wind_speed AS w_raw,") + """
SELECT location_id, obs_id, local_ts, t_raw AS temperature, w_raw AS wind_speed, mood, is_offline FROM profile
"""
