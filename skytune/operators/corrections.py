"""How far forecasts miss: corrections learned from each place's past, and bands of the usual error.

Forecast slots are compared with station readings by place and hour.  A
*lead day* is the number of days from a forecast's issue to the hour it is for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from skytune.sources import forecasts as FC

MIN_PAIRS = 24
SKETCH_SIZE = 2048          # keeps quantile ranks within 0.2 percentage points
EXACT = "decimal(10,3)"     # temperatures are summed as decimals, so the order of rows doesn't matter
SUMS = ["pairs", "x", "y", "xx", "xy"]
SERIES = ["location_id", "lead_day"]


def temperature_slots(hourly_payloads: DataFrame) -> DataFrame:
    """Slots with a temperature and a readable time, from the latest payload of each place and issue day."""
    parsed = FC.parse_hourly(hourly_payloads)
    rows = FC.latest_slots(parsed, FC.hourly_slot_array(parsed), lambda s: s["temperature"].isNotNull()
                           & s["time"].rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d$"))
    time = F.try_to_timestamp("time", F.lit("yyyy-MM-dd'T'HH:mm")).cast("timestamp_ntz")
    return rows.withColumn("local_ts", time).where(F.col("local_ts").isNotNull()).select(
        "location_id", "issue_date", "fetched_at", "slot", "local_ts", "temperature",
        F.date_diff(F.to_date("local_ts"), "issue_date").alias("lead_day"))


def first_readings(observations: DataFrame) -> DataFrame:
    """The temperature first received for each place and hour, and when that was."""
    first = F.min(F.struct("received_at", "obs_id", "temperature"))
    return observations.where(F.col("temperature").isNotNull()).groupBy("location_id", "local_ts").agg(
        first.alias("r")).select("location_id", "local_ts", "r.received_at", F.col("r.temperature").alias("observed"))


def past_sums(compared: DataFrame) -> DataFrame:
    """Sums over what each forecast could learn from: earlier issues whose readings had arrived by its fetch.

    Readings are added up in order of arrival, once per place and lead day.
    Those that had arrived but belong to the same or a later issue are then
    taken off again; only the few issue days up to the fetch can have any.
    """
    x, y = F.col("temperature").cast(EXACT), F.col("observed").cast(EXACT)
    one = F.lit(1).cast("decimal(7,0)")
    pairs = compared.where(F.col("observed").isNotNull()).select(
        *SERIES, "issue_date", F.col("received_at").alias("at"), F.lit(1).alias("is_pair"),
        *[v.alias(name) for name, v in zip(SUMS, (one, x, y, x * x, x * y))])
    issues = compared.select(*SERIES, "issue_date", F.col("fetched_at").alias("at")).distinct()
    in_order = pairs.unionByName(issues.withColumn("is_pair", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy(*SERIES).orderBy("at", "is_pair").rowsBetween(Window.unboundedPreceding, 0)
    arrived = in_order.select(*SERIES, "issue_date", "at", "is_pair", *[F.sum(c).over(so_far).alias(c) for c in SUMS])

    last_issue = F.date_add(F.to_date("at"), 1)   # a place's date can be a day ahead of UTC
    recent = issues.where(F.col("issue_date") <= last_issue).select(
        *SERIES, "issue_date", "at", F.explode(F.sequence("issue_date", last_issue)).alias("other_issue"))
    others = pairs.select(*SERIES, F.col("issue_date").alias("other_issue"), F.col("at").alias("other_at"), *SUMS)
    too_new = recent.join(others, [*SERIES, "other_issue"]).where(F.col("other_at") < F.col("at")).groupBy(
        *SERIES, "issue_date").agg(*[F.sum(c).alias(f"new_{c}") for c in SUMS])
    return arrived.where(F.col("is_pair") == 0).join(too_new, [*SERIES, "issue_date"], "left").select(
        *SERIES, "issue_date", *[(F.coalesce(c, F.lit(0)) - F.coalesce(f"new_{c}", F.lit(0))).alias(c) for c in SUMS])


def corrected_forecasts(compared: DataFrame) -> DataFrame:
    """Correct temperatures by the straight line that best led from earlier forecasts to what was then read.

    ``compared`` are ``temperature_slots`` left-joined to ``first_readings``.
    Too few pairs, or a single temperature in all of them, leave a forecast as it is.
    """
    n, x, y, xx, xy = (F.col(c) for c in SUMS)
    width = (n * xx - x * x).cast("double")
    slope = (n * xy - x * y).cast("double") / width
    line = y.cast("double") / n + slope * (F.col("temperature") - x.cast("double") / n)
    usable = (n >= MIN_PAIRS) & (width > 0)
    return compared.join(past_sums(compared), [*SERIES, "issue_date"]).select(
        "location_id", "issue_date", "slot", "lead_day", "temperature", "observed", n.cast("long").alias("pairs"),
        F.when(usable, line).otherwise(F.col("temperature")).alias("corrected"))


def correction_report(corrected: DataFrame) -> DataFrame:
    """Mean absolute error per lead day before and after correction, over forecasts with a reading."""
    def error(c: str):
        return F.avg(F.abs(F.col(c) - F.col("observed")).cast("decimal(20,9)")).cast("double")

    return corrected.where(F.col("observed").isNotNull()).groupBy("lead_day").agg(
        F.count("*").alias("hours"), error("temperature").alias("error_before"), error("corrected").alias("error_after"))


def error_sketches(slots: DataFrame, clean: DataFrame) -> DataFrame:
    """Per place, lead day and issue day: number of errors and a small sketch of them (forecast minus reading)."""
    readings = clean.where(F.col("temperature").isNotNull()).select(
        "location_id", "local_ts", F.col("temperature").alias("observed"))
    return slots.join(readings, ["location_id", "local_ts"]).groupBy(*SERIES, "issue_date").agg(
        F.count("*").alias("hours"),
        F.kll_sketch_agg_double(F.col("temperature") - F.col("observed"), SKETCH_SIZE).alias("errors"))


def error_bands(sketches: DataFrame) -> DataFrame:
    """Number of errors and their 10th, 50th and 90th percentile per place and lead day, from sketches alone."""
    merged = sketches.groupBy(*SERIES).agg(F.sum("hours").alias("hours"),
                                           F.kll_merge_agg_double("errors", SKETCH_SIZE).alias("errors"))
    return merged.select(*SERIES, "hours", *[
        F.kll_sketch_get_quantile_double("errors", F.lit(q / 100)).alias(f"error_p{q}") for q in (10, 50, 90)])
