"""Named jobs over readings and forecasts as time series, each with reference SQL where it can state the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from skytune.operators import corrections as K
from skytune.operators import readings as RD
from skytune.operators import weather as W
from skytune.plans.forecast_jobs import HOURLY_CTE, LATEST_SQL
from skytune.plans.weather_jobs import CLEAN_OBSERVATIONS_SQL, condition_sql
from skytune.session import materialize, table_path
from skytune.sources import sinks
from skytune.sources.tables import read_table


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.clean_observations(read_table(spark, base_dir, "observations"))


def interpolated_readings(spark: SparkSession, base_dir: str, max_gap_hours: int = 2) -> DataFrame:
    """A complete hourly series per station, short gaps filled from both sides."""
    return RD.interpolated_readings(_clean(spark, base_dir), max_gap_hours)


def weather_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken runs of hours with the same condition at each station."""
    return RD.weather_spells(_clean(spark, base_dir))


def corrected_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly temperature forecasts, corrected by how earlier ones for as many days ahead turned out."""
    slots = K.temperature_slots(read_table(spark, base_dir, "hourly_payloads"))
    readings = K.first_readings(read_table(spark, base_dir, "observations"))
    compared = materialize(spark, slots.join(readings, ["location_id", "local_ts"], "left"), "compared-forecasts")
    return K.corrected_forecasts(compared)


def forecast_correction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the correction brings, by days ahead."""
    return K.correction_report(corrected_forecasts(spark, base_dir))


def forecast_error_bands(spark: SparkSession, base_dir: str, first: dt.date | None = None,
                         last: dt.date | None = None) -> DataFrame:
    """Range in which temperature forecasts usually miss, per place and days ahead.

    Sketches of each issue day's errors are stored first; ``first`` and
    ``last`` choose the issue days that the answer covers.
    """
    path = table_path(spark, "forecast_error_sketches", base_dir)
    slots = K.temperature_slots(read_table(spark, base_dir, "hourly_payloads"))
    sinks.overwrite_partitions(K.error_sketches(slots, _clean(spark, base_dir)), path, ["issue_date"])
    return error_bands_of(sinks.read_written(spark, path), first, last)


def error_bands_of(sketches: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Error bands over a span of issue days, read from stored sketches."""
    if first:
        sketches = sketches.where(F.col("issue_date") >= F.lit(first))
    if last:
        sketches = sketches.where(F.col("issue_date") <= F.lit(last))
    return K.error_bands(sketches)


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------

CLEAN_CTE = f"clean AS ({CLEAN_OBSERVATIONS_SQL})"


def _neighbours_sql(column: str, name: str) -> str:
    return f"""
{name}_known AS (SELECT location_id, local_ts, {column} AS v FROM clean WHERE {column} IS NOT NULL),
{name}_before AS (SELECT g.location_id, g.hour_ts, k.local_ts AS ts, k.v FROM grid g
                  ASOF LEFT JOIN {name}_known k ON k.location_id = g.location_id AND k.local_ts <= g.hour_ts),
{name}_after AS (SELECT g.location_id, g.hour_ts, k.local_ts AS ts, k.v FROM grid g
                 ASOF LEFT JOIN {name}_known k ON k.location_id = g.location_id AND k.local_ts >= g.hour_ts),
{name} AS (
  SELECT location_id, hour_ts, CASE WHEN b.ts = hour_ts THEN b.v WHEN a.ts - b.ts <= INTERVAL 2 HOUR
         THEN b.v + (a.v - b.v) * epoch(hour_ts - b.ts) / epoch(a.ts - b.ts) END AS v,
         coalesce(b.ts <> hour_ts AND a.ts - b.ts <= INTERVAL 2 HOUR, false) AS filled
  FROM {name}_before b JOIN {name}_after a USING (location_id, hour_ts))"""


INTERPOLATED_READINGS_SQL = f"""WITH {CLEAN_CTE},
spans AS (SELECT location_id, min(local_ts) AS a, max(local_ts) AS b FROM clean GROUP BY location_id),
grid AS (SELECT location_id, unnest(generate_series(
                  CASE WHEN date_trunc('hour', a) = a THEN a ELSE date_trunc('hour', a) + INTERVAL 1 HOUR END,
                  b, INTERVAL 1 HOUR)) AS hour_ts FROM spans),
{_neighbours_sql("temperature", "temp")},
{_neighbours_sql("wind_speed", "wind")}
SELECT location_id, hour_ts AS local_ts, t.v AS temperature, w.v AS wind_speed, t.filled AS temperature_filled,
       w.filled AS wind_filled
FROM temp t JOIN wind w USING (location_id, hour_ts)
"""

WEATHER_SPELLS_SQL = f"""WITH {CLEAN_CTE},
known AS (SELECT location_id, local_ts, {condition_sql('weather_code')} AS condition FROM clean),
marked AS (SELECT *, coalesce(lag(condition) OVER w = condition AND local_ts - lag(local_ts) OVER w <= INTERVAL 1 HOUR,
                              false) AS goes_on
           FROM known WINDOW w AS (PARTITION BY location_id ORDER BY local_ts)),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY location_id ORDER BY local_ts) AS spell
             FROM marked)
SELECT location_id, min(local_ts) AS spell_start, max(local_ts) AS spell_end, condition, count(*) AS readings
FROM numbered GROUP BY location_id, spell, condition
"""

CORRECTED_CTE = f"""{HOURLY_CTE},
latest AS ({LATEST_SQL.format(table="hourly_payloads")}),
slot AS (
  SELECT h.*, TRY_CAST(strptime(time, '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS local_ts
  FROM hourly h WHERE payload_id IN (SELECT payload_id FROM latest) AND temperature IS NOT NULL
    AND regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')),
reading AS (SELECT * FROM observations WHERE temperature IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY location_id, local_ts ORDER BY received_at, obs_id) = 1),
compared AS (
  SELECT s.location_id, s.issue_date, s.slot, s.fetched_at, s.temperature, r.temperature AS observed, r.received_at,
         date_diff('day', s.issue_date, CAST(s.local_ts AS DATE)) AS lead_day
  FROM slot s LEFT JOIN reading r USING (location_id, local_ts)),
issue AS (SELECT DISTINCT location_id, lead_day, issue_date, fetched_at FROM compared),
learned AS (
  SELECT i.location_id, i.lead_day, i.issue_date, count(p.observed) AS pairs,
         count(DISTINCT p.temperature) AS different, regr_slope(p.observed, p.temperature) AS slope,
         regr_intercept(p.observed, p.temperature) AS base
  FROM issue i LEFT JOIN compared p ON p.location_id = i.location_id AND p.lead_day = i.lead_day
    AND p.issue_date < i.issue_date AND p.received_at < i.fetched_at
  GROUP BY ALL),
corrected AS (
  SELECT location_id, issue_date, slot, CAST(lead_day AS INTEGER) AS lead_day, temperature, observed, pairs,
         CASE WHEN pairs >= 24 AND different > 1 THEN base + slope * temperature ELSE temperature END AS corrected
  FROM compared JOIN learned USING (location_id, lead_day, issue_date))"""

CORRECTED_FORECASTS_SQL = f"WITH {CORRECTED_CTE} SELECT * FROM corrected"

FORECAST_CORRECTION_REPORT_SQL = f"""WITH {CORRECTED_CTE}
SELECT lead_day, count(*) AS hours, avg(abs(temperature - observed)) AS error_before,
       avg(abs(corrected - observed)) AS error_after
FROM corrected WHERE observed IS NOT NULL GROUP BY lead_day
"""
