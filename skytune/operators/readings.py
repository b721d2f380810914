"""Station readings as a series: gaps filled on an hourly grid, and spells of one condition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from skytune.functions.conditions import condition_of

HOUR = "INTERVAL 1 HOUR"


def _hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def interpolated_readings(clean: DataFrame, max_gap_hours: int = 2) -> DataFrame:
    """Every whole hour of each place, with temperature and wind filled in over short gaps.

    ``clean`` has one reading per place and time.  A missing value lies on the
    straight line between the nearest values before and after it, if these are
    at most ``max_gap_hours`` apart.

    Each reading is handed to the few hours that it can help to fill, so a
    missing hour gathers its own neighbours and no task orders a place's history.
    """
    hour, ts = F.col("hour_ts"), F.col("local_ts")
    around = F.sequence(_hour(ts) - F.expr(f"INTERVAL {max_gap_hours} HOURS"),
                        _hour(ts) + F.expr(f"INTERVAL {max_gap_hours} HOURS"), F.expr(HOUR))
    near = clean.select("location_id", "local_ts", "temperature", "wind_speed", F.explode(around).alias("hour_ts"))
    neighbours = near.groupBy("location_id", "hour_ts").agg(*[
        edge(F.when(F.col(c).isNotNull() & side, F.struct("local_ts", F.col(c).alias("value")))).alias(f"{c}_{name}")
        for c in ("temperature", "wind_speed")
        for name, edge, side in (("before", F.max, ts <= hour), ("after", F.min, ts >= hour))])
    spans = clean.groupBy("location_id").agg(F.min("local_ts").alias("first"), F.max("local_ts").alias("last"))
    start = F.when(_hour(F.col("first")) == F.col("first"), F.col("first")).otherwise(
        _hour(F.col("first")) + F.expr(HOUR))
    grid = spans.withColumn("start", start).where(F.col("start") <= F.col("last")).select(
        "location_id", F.explode(F.sequence("start", "last", F.expr(HOUR))).alias("hour_ts"))

    def value(c: str) -> Column:
        before, after = F.col(f"{c}_before"), F.col(f"{c}_after")
        width = _seconds(before["local_ts"], after["local_ts"])
        share = _seconds(before["local_ts"], hour) / width
        line = before["value"] + (after["value"] - before["value"]) * share
        return F.when(before["local_ts"] == hour, before["value"]).when(
            width <= max_gap_hours * 3600, line)

    def filled(c: str) -> Column:
        return value(c).isNotNull() & (F.col(f"{c}_before")["local_ts"] != hour)

    return grid.join(neighbours, ["location_id", "hour_ts"], "left").select(
        "location_id", hour.alias("local_ts"), value("temperature").alias("temperature"),
        value("wind_speed").alias("wind_speed"), F.coalesce(filled("temperature"), F.lit(False)).alias("temperature_filled"),
        F.coalesce(filled("wind_speed"), F.lit(False)).alias("wind_filled"))


def weather_spells(clean: DataFrame) -> DataFrame:
    """Unbroken runs of readings with one condition, each at most an hour after the one before.

    Runs are first found within each place and day.  Those that touch across
    midnight are then joined, over the few runs that a day has.
    """
    place = ["location_id"]
    rows = clean.select("location_id", "local_ts", condition_of(F.col("weather_code")).alias("condition"),
                        F.to_date("local_ts").alias("day"))
    in_day = Window.partitionBy(*place, "day").orderBy("local_ts")

    def goes_on(previous_end: Column, previous_condition: Column, start: Column) -> Column:
        near = start <= previous_end + F.expr(HOUR)
        return F.coalesce(near & (previous_condition == F.col("condition")), F.lit(False))

    def run_number(df: DataFrame, window, start: str, end: str) -> DataFrame:
        starts = ~goes_on(F.lag(end).over(window), F.lag("condition").over(window), F.col(start))
        return df.withColumn("starts", starts.cast("long")).withColumn("run", F.sum("starts").over(window))

    runs = run_number(rows, in_day, "local_ts", "local_ts").groupBy(*place, "day", "run", "condition").agg(
        F.min("local_ts").alias("spell_start"), F.max("local_ts").alias("spell_end"), F.count("*").alias("readings"))
    spells = run_number(runs.drop("run"), Window.partitionBy(*place).orderBy("spell_start"), "spell_start", "spell_end")
    return spells.groupBy(*place, "run", "condition").agg(
        F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"),
        F.sum("readings").alias("readings")).select(*place, "spell_start", "spell_end", "condition", "readings")
