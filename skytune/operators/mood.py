"""Mood profiles: day part, audio targets, seed genres and micro-adjustments.

All operators are narrow projections (no shuffle) over any DataFrame that has
the observation columns ``condition``, ``hour``, ``temperature``, ``wind_speed``
(and ``is_offline`` for the full profile), so they run the same way on station
readings, forecast slots and request observations, in batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from skytune import rules as R
from skytune.functions.conditions import day_part_of


def _genres(names: list[str]) -> Column:
    return F.array(*[F.lit(g) for g in names])


def _clean(x: Column) -> Column:
    # Sums like 0.5 - 0.2 - 0.1 land one ulp off the intended value; targets are
    # defined to one decimal, so round away the binary noise.
    return F.round(x, 10)


def _clamp(x: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))


def day_part(df: DataFrame) -> DataFrame:
    """Add ``day_part`` from ``hour``."""
    return df.withColumn("day_part", day_part_of(F.col("hour")))


def audio_targets(df: DataFrame) -> DataFrame:
    """Add ``valence``, ``energy`` and ``base_tempo`` from day part, then condition."""
    if "day_part" not in df.columns:
        df = day_part(df)
    part, cond = F.col("day_part"), F.col("condition")
    energy = (F.when(part == "Morning", F.lit(R.START_ENERGY - 0.2))
              .when(part == "Day", F.lit(R.START_ENERGY) + F.lit(0.2))
              .when(part == "Evening", F.lit(R.START_ENERGY) - F.lit(0.1))
              .otherwise(F.lit(0.4)))
    tempo = F.when(part == "Evening", F.lit(R.START_TEMPO - 10.0)).otherwise(F.lit(R.START_TEMPO))
    valence = (F.when(cond == "Clear", F.lit(0.8))
               .when(cond == "Cloudy", F.lit(0.5))
               .when(cond == "Rain", F.lit(0.3))
               .when(cond == "Snow", F.lit(0.6))
               .when(cond == "Thunderstorm", F.lit(0.2))
               .otherwise(F.lit(R.START_VALENCE)))
    energy = (F.when(cond == "Rain", energy - F.lit(0.1))
              .when(cond == "Snow", F.lit(0.3))
              .when(cond == "Thunderstorm", F.lit(0.9))
              .otherwise(energy))
    tempo = F.when(cond == "Snow", F.lit(80.0)).otherwise(tempo)
    return (df.withColumn("valence", _clean(_clamp(valence)))
              .withColumn("energy", _clean(_clamp(energy)))
              .withColumn("base_tempo", tempo.cast("double")))


def seed_genres(df: DataFrame) -> DataFrame:
    """Add the ordered ``genres`` list from condition and day part (at most five)."""
    if "day_part" not in df.columns:
        df = day_part(df)
    part, cond = F.col("day_part"), F.col("condition")
    by_part = F.when(part == "Night", _genres(R.NIGHT_GENRES)).otherwise(_genres(R.START_GENRES))
    clear = (F.when(part == "Morning", _genres(R.CLEAR_GENRES["Morning"]))
             .when(part == "Day", _genres(R.CLEAR_GENRES["Day"]))
             .when(part == "Night", _genres(R.CLEAR_GENRES["Night"]))
             .otherwise(by_part))
    rain = F.when(part == "Night", _genres(R.RAIN_NIGHT_GENRES)).otherwise(_genres(R.RAIN_GENRES))
    genres = (F.when(cond == "Clear", clear)
              .when(cond == "Cloudy", _genres(R.CLOUDY_GENRES))
              .when(cond == "Rain", rain)
              .when(cond == "Snow", _genres(R.SNOW_GENRES))
              .when(cond == "Thunderstorm", _genres(R.THUNDER_GENRES))
              .otherwise(by_part))
    return df.withColumn("genres", F.slice(genres, 1, R.MAX_SEED_GENRES))


def adjust_targets(df: DataFrame) -> DataFrame:
    """Add ``tempo`` (wind above 20 km/h adds half the wind) and ``acousticness``."""
    if "base_tempo" not in df.columns:
        df = audio_targets(df)
    wind, temp = F.col("wind_speed"), F.col("temperature")
    tempo = F.when(wind > R.WIND_THRESHOLD, F.col("base_tempo") + wind * 0.5).otherwise(F.col("base_tempo"))
    acoustic = F.when(temp < R.COLD_THRESHOLD, F.lit(R.COLD_ACOUSTICNESS)).otherwise(F.lit(R.WARM_ACOUSTICNESS))
    return df.withColumn("tempo", tempo).withColumn("acousticness", acoustic)


def mood_profile(df: DataFrame) -> DataFrame:
    """Full profile: mood label, targets, seed genres and the track limit.

    Expects observations after the offline default (see
    ``operators.weather.with_offline_default``): an offline row is always
    ``Neutral`` at hour 12 and so always ``Neutral Day``.
    """
    out = df.transform(day_part).transform(audio_targets).transform(seed_genres).transform(adjust_targets)
    return (out.withColumn("mood", F.concat_ws(" ", F.col("condition"), F.col("day_part")))
               .withColumn("track_limit", F.lit(R.TRACK_LIMIT)))


def profile_summary(df: DataFrame) -> DataFrame:
    """Add ``tempo_int`` (truncated toward zero) and ``summary_genres`` (first three)."""
    return (df.withColumn("tempo_int", F.col("tempo").cast("int"))
              .withColumn("summary_genres", F.slice(F.col("genres"), 1, 3)))


def mood_genres_map() -> Column:
    """The mood table as a constant map literal (folded into the plan, never joined)."""
    return F.create_map(*[x for mood, genres in R.MOOD_GENRES.items()
                          for x in (F.lit(mood), _genres(genres))])


def resolve_mood_genres(df: DataFrame, mood_col: str = "mood", out: str = "search_genres") -> DataFrame:
    """Exact, case-sensitive lookup of the mood label; a miss gets the Neutral genres."""
    looked_up = F.try_element_at(mood_genres_map(), F.col(mood_col))
    return df.withColumn(out, F.coalesce(looked_up, _genres(R.MOOD_GENRES[R.NEUTRAL])))
