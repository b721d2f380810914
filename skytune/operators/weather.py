"""Weather operators: conditions, offline default, labels, current conditions.

Observations are any rows with ``weather_code``, ``temperature``,
``wind_speed`` and ``hour``.  The per-row operators are projections; the only
shuffles are the deduplications and the lookup of each request's forecast
slot, which is keyed by (place, local date, hour) so that a busy place is
spread over its 24 hourly keys instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skytune import rules as R
from skytune.functions import labels
from skytune.functions.conditions import condition_of
from skytune.sources import forecasts


def distinct_observations(obs: DataFrame) -> DataFrame:
    """Redelivered copies share their obs_id and are whole-row copies: keep one.

    Deduplicated by key rather than by whole row: grouping on a double column
    would normalise -0.0 to 0.0 and change its label.
    """
    return obs.dropDuplicates(["obs_id"])


def classify_condition(obs: DataFrame) -> DataFrame:
    """Add ``condition`` from ``weather_code``."""
    return obs.withColumn("condition", condition_of(F.col("weather_code")))


def with_offline_default(obs: DataFrame) -> DataFrame:
    """Replace an unusable observation (null temperature or wind) as a whole.

    Unusable rows become the offline default: Neutral, 15.0 °C, wind 10.0,
    hour 12 and description 'Offline Mode'.  A null weather code alone is
    usable and classifies as Neutral.  Adds ``is_offline`` and ``description``.
    """
    df = obs.withColumn("is_offline", F.col("temperature").isNull() | F.col("wind_speed").isNull())
    off = F.col("is_offline")
    cond = F.when(off, F.lit(R.OFFLINE["condition"])).otherwise(condition_of(F.col("weather_code")))
    df = (df.withColumn("condition", cond)
            .withColumn("temperature", F.when(off, F.lit(R.OFFLINE["temperature"])).otherwise(F.col("temperature")))
            .withColumn("wind_speed", F.when(off, F.lit(R.OFFLINE["wind_speed"])).otherwise(F.col("wind_speed")))
            .withColumn("hour", F.when(off, F.lit(R.OFFLINE["hour"])).otherwise(F.col("hour"))))
    desc = F.when(off, F.lit(R.OFFLINE["description"])).otherwise(
        labels.weather_description(F.col("condition"), F.col("temperature"), F.col("wind_speed")))
    return df.withColumn("description", desc)


def describe_weather(obs: DataFrame) -> DataFrame:
    """Add ``temp_label`` and ``wind_label`` to rows of ``with_offline_default``."""
    return (obs.withColumn("temp_label", labels.temperature_label(F.col("temperature")))
               .withColumn("wind_label", labels.wind_label(F.col("condition"), F.col("wind_speed"),
                                                           F.col("is_offline"))))


def clean_observations(obs: DataFrame) -> DataFrame:
    """One current reading per (location_id, local_ts).

    The winner is the reading received last (ties: larger obs_id).  A hash
    aggregate with partial aggregation, so copies and superseded readings are
    dropped map-side before the shuffle.
    """
    cols = [c for c in obs.columns if c not in ("location_id", "local_ts")]
    best = F.max_by(F.struct(*cols), F.struct("received_at", "obs_id"))
    return (obs.groupBy("location_id", "local_ts").agg(best.alias("w"))
               .select("location_id", "local_ts", "w.*"))


def generate_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests whose action is exactly 'generate'; a null market reads as AT."""
    return (requests.filter(F.col("action") == "generate")
                    .distinct()
                    .withColumn("market", F.coalesce(F.col("market"), F.lit(R.DEFAULT_MARKET))))


def hour_arrays(hourly_payloads: DataFrame) -> DataFrame:
    """Each hourly payload's values for hours 0-23, so that bodies never cross the network."""
    return forecasts.parse_hourly(hourly_payloads).select(
        "location_id", "issue_date", "fetched_at", "payload_id",
        F.slice("temps", 1, 24).alias("temps"), F.slice("codes", 1, 24).alias("codes"),
        F.slice("winds", 1, 24).alias("winds"))


def hour_readings(arrays: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per hour of each row of ``hour_arrays``, with its reading where it is usable.

    Values are read by array index = hour (the time array is not read, nor need it be there).
    """
    h = F.col("h")
    keep = keep or []
    rows = arrays.select("location_id", "issue_date", "temps", "codes", "winds", *keep,
                         F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    def has(arr):
        return arr.isNotNull() & (F.size(arr) > h)

    temp, wind = F.get("temps", h), F.get("winds", h)
    usable = (has(F.col("temps")) & has(F.col("codes")) & has(F.col("winds"))
              & temp.isNotNull() & wind.isNotNull())
    usable = F.coalesce(usable, F.lit(False))
    return rows.select(
        "location_id", F.col("issue_date").alias("local_date"), h.cast("int").alias("h"), *keep,
        F.when(usable, temp).alias("f_temperature"),
        F.when(usable, F.get("codes", h).try_cast("int")).alias("f_weather_code"),
        F.when(usable, wind).alias("f_wind_speed"),
        usable.alias("f_usable"))


def forecast_hours(hourly_payloads: DataFrame) -> DataFrame:
    """Readings for hours 0-23 of each place-day from its latest hourly payload."""
    return hour_readings(forecasts.latest_payloads(hour_arrays(hourly_payloads)))


def current_conditions(requests: DataFrame, hourly_payloads: DataFrame) -> DataFrame:
    """Attach each generate request's observation from its place's hourly forecast.

    The payload is the latest fetch for (location_id, date of local_ts); the
    reading is at index = hour of local_ts.  Without a usable reading the
    request gets the offline default.  Keeps all request columns.

    Requests are shuffled once: copies meet where the forecast of their hour lies.
    """
    keys = ["location_id", "local_date", "h"]
    asked = generate_requests(with_local_hour(requests).repartition(*keys))
    return observe(asked.join(forecast_hours(hourly_payloads), keys, "left"))


def covering_forecasts(requests: DataFrame, hourly_payloads: DataFrame) -> DataFrame:
    """Add ``forecast``: the newest reading for the request's hour, of any issue date, fetched before it arrived.

    It is null where there is none.  Readings are gathered by place and hour,
    so each request meets one row that holds that hour's few forecasts.
    """
    slots = forecasts.hourly_slots(forecasts.parse_hourly(hourly_payloads)).filter(
        F.col("has_code") & F.col("temperature").isNotNull() & F.col("wind_speed").isNotNull())
    reading = F.struct("fetched_at", "payload_id", (-F.col("slot")).alias("order"), "issue_date", "temperature",
                       "wind_speed", "weather_code")
    by_hour = slots.groupBy("location_id", F.col("time").alias("slot_time")).agg(
        F.collect_set(reading).alias("readings"))
    hour = F.date_format(F.date_trunc("hour", "local_ts"), "yyyy-MM-dd'T'HH:mm")
    known = F.filter("readings", lambda r: r["fetched_at"] <= F.col("received_at"))
    return (requests.withColumn("slot_time", hour).join(by_hour, ["location_id", "slot_time"], "left")
            .withColumn("forecast", F.array_max(known)).drop("readings", "slot_time"))


def conditions_from_hours(gen: DataFrame, hours: DataFrame) -> DataFrame:
    """Attach observations from a ``forecast_hours`` table to distinct generate requests."""
    return observe(with_local_hour(gen).join(hours, ["location_id", "local_date", "h"], "left"))


def known_readings(hourly_payloads: DataFrame) -> DataFrame:
    """Usable readings for hours 0-23 of every payload, each with its payload_id and fetched_at."""
    rows = hour_readings(hour_arrays(hourly_payloads), ["payload_id", "fetched_at"])
    return rows.where("f_usable").drop("f_usable")


def await_readings(requests: DataFrame, readings: DataFrame, wait_seconds: int = 3600) -> DataFrame:
    """Answer distinct generate requests with a reading on hand, or the first that is fetched in time.

    ``readings`` are ``known_readings``.  The latest one fetched by the time a
    request arrived is taken at once, else the earliest fetched within
    ``wait_seconds`` after; without either the request is answered offline when
    the wait is over.  The few readings of one place and hour are gathered in a row.
    """
    keys = ["location_id", "local_date", "h"]
    reading = F.struct("fetched_at", "payload_id", "f_temperature", "f_weather_code", "f_wind_speed")
    by_hour = readings.groupBy(*keys).agg(F.collect_set(reading).alias("readings"))
    late = F.unix_micros("received_at") + F.lit(wait_seconds * 1_000_000)
    on_hand = F.array_max(F.filter("readings", lambda r: r["fetched_at"] <= F.col("received_at")))
    awaited = F.filter("readings", lambda r: (r["fetched_at"] > F.col("received_at")) & (F.unix_micros(r["fetched_at"]) <= late))
    first = F.array_min(F.transform("awaited", lambda r: r["fetched_at"]))
    joined = with_local_hour(requests).join(by_hour, keys, "left").withColumn("awaited", awaited)
    joined = joined.withColumn("used", F.coalesce(on_hand, F.array_max(F.filter("awaited", lambda r: r["fetched_at"] == first))))
    used = F.col("used")
    waited = (F.unix_micros(used["fetched_at"]) - F.unix_micros("received_at")) / F.lit(1e6)
    return observe(joined.select(
        *requests.columns, "local_date", "h", used["payload_id"].alias("payload_id"),
        F.when(used.isNull(), F.lit(float(wait_seconds))).otherwise(F.greatest(F.lit(0.0), waited)).alias("waited_seconds"),
        *[used[c].alias(c) for c in ("f_temperature", "f_weather_code", "f_wind_speed")],
        used.isNotNull().alias("f_usable")))


def with_local_hour(requests: DataFrame) -> DataFrame:
    """Add ``local_date`` and ``h``, by which ``hour_readings`` are looked up."""
    return requests.withColumn("local_date", F.to_date("local_ts")).withColumn("h", F.hour("local_ts"))


def observe(joined: DataFrame) -> DataFrame:
    """Turn the reading that a request was joined to into its observation, or the offline default."""
    usable = F.coalesce(F.col("f_usable"), F.lit(False))
    out = (joined.withColumn("is_offline", ~usable)
                 .withColumn("hour", F.when(usable, F.col("h")).otherwise(F.lit(R.OFFLINE["hour"])))
                 .withColumn("weather_code", F.when(usable, F.col("f_weather_code")))
                 .withColumn("temperature", F.when(usable, F.col("f_temperature"))
                             .otherwise(F.lit(R.OFFLINE["temperature"])))
                 .withColumn("wind_speed", F.when(usable, F.col("f_wind_speed"))
                             .otherwise(F.lit(R.OFFLINE["wind_speed"])))
                 .withColumn("condition", F.when(usable, condition_of(F.col("f_weather_code")))
                             .otherwise(F.lit(R.OFFLINE["condition"]))))
    desc = F.when(F.col("is_offline"), F.lit(R.OFFLINE["description"])).otherwise(
        labels.weather_description(F.col("condition"), F.col("temperature"), F.col("wind_speed")))
    out = out.withColumn("description", desc)
    return out.drop("h", "f_temperature", "f_weather_code", "f_wind_speed", "f_usable")


def hours_for_date(hourly_rows: DataFrame, prefix: str) -> DataFrame:
    """Keep slots whose time text starts with ``prefix`` (plain, case-sensitive)."""
    return hourly_rows.filter(F.col("time").startswith(F.lit(prefix)))


def forecast_horizon(daily_rows: DataFrame, days: int = 5, date_col: str = "date") -> DataFrame:
    """Keep the first ``days`` forecast days of each payload, counted from its issue date.

    For hourly rows pass ``date_col='time'``: the first ten characters are used.
    """
    text = F.substring(F.col(date_col), 1, 10) if date_col == "time" else F.col(date_col)
    return forecasts.keep_first_days(daily_rows, text, days)
