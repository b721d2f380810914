"""Landed forecast responses: validation and the columnar-to-row pivot.

A body is parsed once with a fixed schema that keeps its ``hourly`` / ``daily``
section as key -> raw JSON text.  From that single parse the readers know
which keys are present, which hold JSON ``null`` and the value arrays, which
are then parsed from their (much smaller) text.  No schema is inferred and no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from skytune.functions.arrays import explode_positions
from skytune.functions.conditions import condition_of
from skytune.functions.json import parse_json
from skytune.schemas import DAILY_BODY, HOURLY_BODY

HOURLY_CODE_KEYS = ("weather_code", "weathercode")   # preferred spelling first
DAILY_CODE_KEYS = ("weathercode", "weather_code")


def _array(section: Column, key: str, element: str) -> Column:
    return F.from_json(section[key], f"array<{element}>")


def _present(section: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(section, F.lit(key)), F.lit(False))


def _unusable(section: Column, key: str, parsed: Column) -> Column:
    """Key present but its value is JSON null (or not an array)."""
    return _present(section, key) & parsed.isNull()


def _code_key(section: Column, keys: tuple[str, str]) -> Column:
    first, second = keys
    return (F.when(_present(section, first), F.lit(first))
            .when(_present(section, second), F.lit(second)))


def _parse(payloads: DataFrame, section_name: str, body_schema: str, value_keys: tuple[str, str],
           code_keys: tuple[str, str]) -> DataFrame:
    """Add status, time, the two value arrays, code array and their flags."""
    sec = F.col("_sec")
    first_key, second_key = value_keys
    df = payloads.withColumn("_sec", parse_json(F.col("body"), body_schema)[section_name])
    df = (df.withColumn("time", _array(sec, "time", "string"))
            .withColumn("code_key", _code_key(sec, code_keys))
            .withColumn("v1", _array(sec, first_key, "double"))
            .withColumn("v2", _array(sec, second_key, "double"))
            .withColumn("codes", F.from_json(sec[F.col("code_key")], "array<double>")))
    status = (F.when(F.col("body").isNull(), F.lit("failed"))
              .when(F.col("time").isNull(), F.lit("corrupt"))
              .otherwise(F.lit("ok")))
    # Any of the value arrays holding JSON null empties the whole response.
    null_value = (_unusable(sec, first_key, F.col("v1")) | _unusable(sec, second_key, F.col("v2"))
                  | (F.col("code_key").isNotNull() & F.col("codes").isNull()))
    n = F.size("time")
    short = ((F.col("v1").isNull() | (F.size("v1") < n)) | (F.col("v2").isNull() | (F.size("v2") < n))
             | (F.col("codes").isNull() | (F.size("codes") < n)))
    df = (df.withColumn("status", status)
            .withColumn("null_value", F.when(F.col("status") == "ok", null_value))
            .withColumn("slot_count", F.when(F.col("status") == "ok", n))
            .withColumn("code_key", F.when(F.col("status") == "ok", F.col("code_key")))
            .withColumn("short", F.when(F.col("status") == "ok", short)))
    return df.drop("_sec")


def parse_hourly(payloads: DataFrame) -> DataFrame:
    """Hourly payloads with status and parsed arrays temps (v1), winds (v2), codes."""
    return (_parse(payloads, "hourly", HOURLY_BODY, ("temperature_2m", "wind_speed_10m"), HOURLY_CODE_KEYS)
            .withColumnRenamed("v1", "temps").withColumnRenamed("v2", "winds"))


def parse_daily(payloads: DataFrame) -> DataFrame:
    """Daily payloads with status and parsed arrays tmax (v1), tmin (v2), codes."""
    return (_parse(payloads, "daily", DAILY_BODY, ("temperature_2m_max", "temperature_2m_min"), DAILY_CODE_KEYS)
            .withColumnRenamed("v1", "tmax").withColumnRenamed("v2", "tmin"))


def _code_at(codes: Column, slot: Column) -> Column:
    return F.get(codes, slot).try_cast("int")


def _usable_time() -> Column:
    return F.when((F.col("status") == "ok") & ~F.col("null_value"), F.col("time"))


def hourly_slots(parsed: DataFrame) -> DataFrame:
    """Pivot parsed hourly payloads to one row per entry of ``time``."""
    keep = ["payload_id", "location_id", "issue_date", "fetched_at", "temps", "codes", "winds"]
    rows = explode_positions(parsed, _usable_time(), keep, "slot", "slot_time")
    return rows.select(
        "payload_id", "location_id", "issue_date", "fetched_at",
        F.col("slot").cast("int").alias("slot"), F.col("slot_time").alias("time"),
        F.get("temps", F.col("slot")).alias("temperature"),
        _code_at(F.col("codes"), F.col("slot")).alias("weather_code"),
        F.get("winds", F.col("slot")).alias("wind_speed"),
        F.coalesce(F.size("codes") > F.col("slot"), F.lit(False)).alias("has_code"))


def daily_slots(parsed: DataFrame) -> DataFrame:
    """Pivot parsed daily payloads to one row per day, with its condition."""
    keep = ["payload_id", "location_id", "issue_date", "fetched_at", "tmax", "tmin", "codes"]
    rows = explode_positions(parsed, _usable_time(), keep, "slot", "date")
    code = _code_at(F.col("codes"), F.col("slot"))
    return rows.select(
        "payload_id", "location_id", "issue_date", "fetched_at",
        F.col("slot").cast("int").alias("slot"), "date",
        F.get("tmax", F.col("slot")).alias("temp_max"),
        F.get("tmin", F.col("slot")).alias("temp_min"),
        code.alias("weather_code"), condition_of(code).alias("condition"))


HOURLY_COLUMNS = ["payload_id", "location_id", "issue_date", "slot", "time", "temperature",
                  "weather_code", "wind_speed"]
DAILY_COLUMNS = ["payload_id", "location_id", "issue_date", "slot", "date", "temp_max", "temp_min",
                 "weather_code", "condition"]


def read_hourly(payloads: DataFrame) -> DataFrame:
    """One row per time slot of every usable hourly payload (refetches included)."""
    return hourly_slots(parse_hourly(payloads)).select(*HOURLY_COLUMNS)


def read_daily(payloads: DataFrame) -> DataFrame:
    """One row per forecast day of every usable daily payload."""
    return daily_slots(parse_daily(payloads)).select(*DAILY_COLUMNS)


def payload_status(parsed: DataFrame, count_name: str = "slot_count") -> DataFrame:
    """Validation report per payload: status, entry count, code key spelling, short flag."""
    return parsed.select("payload_id", "location_id", "issue_date", "status",
                         F.col("slot_count").alias(count_name), "code_key", "short")


def latest_payloads(parsed: DataFrame) -> DataFrame:
    """The latest fetch per (location_id, issue_date); ties go to the larger payload_id.

    A hash aggregate with map-side combine, so only one winner per place-day
    and map task crosses the shuffle.
    """
    cols = [c for c in parsed.columns if c not in ("location_id", "issue_date")]
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "payload_id"))
    return (parsed.groupBy("location_id", "issue_date").agg(best.alias("w"))
                  .select("location_id", "issue_date", "w.*"))


def keep_first_days(df: DataFrame, date_text: Column, days: int) -> DataFrame:
    """Keep rows whose date text (yyyy-MM-dd) lies in [issue_date, issue_date + days - 1]."""
    d = F.try_to_date(date_text, "yyyy-MM-dd")
    return df.filter(d.isNotNull() & (d >= F.col("issue_date"))
                     & (d <= F.date_add(F.col("issue_date"), days - 1)))


def hourly_slot_array(parsed: DataFrame) -> Column:
    """All slots of a parsed hourly payload as an array of structs (null when unusable)."""
    usable = (F.col("status") == "ok") & ~F.col("null_value")
    slots = F.transform("time", lambda t, i: F.struct(
        i.alias("slot"), t.alias("time"), F.get("temps", i).alias("temperature"),
        _code_at(F.col("codes"), i).alias("weather_code"), F.get("winds", i).alias("wind_speed")))
    return F.when(usable, slots)


def daily_slot_array(parsed: DataFrame) -> Column:
    """All days of a parsed daily payload as an array of structs (null when unusable)."""
    usable = (F.col("status") == "ok") & ~F.col("null_value")
    slots = F.transform("time", lambda t, i: F.struct(
        i.alias("slot"), t.alias("date"), F.get("tmax", i).alias("temp_max"),
        F.get("tmin", i).alias("temp_min"), _code_at(F.col("codes"), i).alias("weather_code")))
    return F.when(usable, slots)


def latest_slots(parsed: DataFrame, slots: Column, keep) -> DataFrame:
    """Slot rows of the latest payload per place-day, filtered by ``keep(slot)``.

    The filter runs inside each payload's row before the shuffle that picks the
    latest fetch, so only the kept slots of each payload cross the network.  A
    latest payload that failed, is corrupt or has no kept slot gives no rows.
    """
    small = parsed.select("location_id", "issue_date", "fetched_at", "payload_id",
                          F.filter(slots, keep).alias("slots"))
    latest = latest_payloads(small)
    return latest.select("location_id", "issue_date", "payload_id", "fetched_at", F.inline("slots"))
