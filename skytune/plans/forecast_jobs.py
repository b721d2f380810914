"""Named jobs over landed forecast responses and forecast clicks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from skytune.functions import labels
from skytune.functions.conditions import condition_of
from skytune.operators import mood as M
from skytune.operators import weather as W
from skytune.plans.weather_jobs import condition_sql, profile_sql
from skytune.session import table_path
from skytune.sources import forecasts as FC
from skytune.sources.tables import read_table


def _hourly(spark, base_dir):
    return read_table(spark, base_dir, "hourly_payloads")


def _daily(spark, base_dir):
    return read_table(spark, base_dir, "daily_payloads")


def read_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per time slot of every usable hourly payload."""
    return FC.read_hourly(_hourly(spark, base_dir))


def read_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per forecast day of every usable daily payload, with its condition."""
    return FC.read_daily(_daily(spark, base_dir))


def hours_for_date(spark: SparkSession, base_dir: str, prefix: str = "2026-02-14") -> DataFrame:
    """Hourly slots whose time text starts with ``prefix``."""
    return W.hours_for_date(read_hourly(spark, base_dir), prefix)


def forecast_horizon(spark: SparkSession, base_dir: str, days: int = 5) -> DataFrame:
    """Daily rows within the first ``days`` days of their payload."""
    return W.forecast_horizon(read_daily(spark, base_dir), days)


def _report_labels(df: DataFrame) -> DataFrame:
    return (df.withColumn("date_label", labels.date_label(F.col("date")))
              .withColumn("temp_label", labels.forecast_temps(F.col("temp_max"), F.col("temp_min"))))


def forecast_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday date label and max/min label of every daily row."""
    return _report_labels(read_daily(spark, base_dir)).select("payload_id", "slot", "date_label", "temp_label")


def _horizon_keep(days: int, text_of):
    def keep(s):
        d = F.try_to_date(text_of(s), "yyyy-MM-dd")
        return d.isNotNull() & (d >= F.col("issue_date")) & (d <= F.date_add(F.col("issue_date"), days - 1))
    return keep


def latest_daily_rows(daily_payloads: DataFrame, days: int = 5) -> DataFrame:
    """Rows of the latest daily payload per place-day within the horizon, classified."""
    parsed = FC.parse_daily(daily_payloads)
    rows = FC.latest_slots(parsed, FC.daily_slot_array(parsed), _horizon_keep(days, lambda s: s["date"]))
    return rows.withColumn("condition", condition_of(F.col("weather_code")))


def five_day_forecast(spark: SparkSession, base_dir: str, days: int = 5) -> DataFrame:
    """Five-day report per place and issue day from its latest daily payload."""
    rows = _report_labels(latest_daily_rows(_daily(spark, base_dir), days))
    return rows.select("location_id", "issue_date", "slot", "date", "condition", "date_label", "temp_label")


def hourly_forecast_day(spark: SparkSession, base_dir: str, prefix: str = "2026-02-14",
                        days: int = 5) -> DataFrame:
    """Every place's latest hourly slots, within five days, whose time starts with ``prefix``."""
    parsed = FC.parse_hourly(_hourly(spark, base_dir))
    horizon = _horizon_keep(days, lambda s: F.substring(s["time"], 1, 10))

    def keep(s):
        return horizon(s) & s["time"].startswith(F.lit(prefix))

    rows = FC.latest_slots(parsed, FC.hourly_slot_array(parsed), keep)
    return rows.select("location_id", "issue_date", "slot", "time", "temperature", "weather_code",
                       "wind_speed")


def daily_condition_calendar(spark: SparkSession, base_dir: str, days: int = 5) -> DataFrame:
    """Per place and day, the condition from the freshest forecast covering that day."""
    rows = latest_daily_rows(_daily(spark, base_dir), days).withColumn(
        "day", F.to_date(F.col("date"), "yyyy-MM-dd"))
    best = F.max_by(F.struct("issue_date", "condition", "temp_max", "temp_min", "weather_code"),
                    F.col("issue_date"))
    return (rows.groupBy("location_id", F.col("day").alias("date")).agg(best.alias("w"))
                .select("location_id", "date", "w.issue_date", "w.condition", "w.temp_max", "w.temp_min",
                        "w.weather_code"))


def hourly_mood_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mood profile of every forecast hour of each place's issue day."""
    parsed = FC.parse_hourly(_hourly(spark, base_dir))

    def keep(s):
        return s["time"].startswith(F.date_format(F.col("issue_date"), "yyyy-MM-dd"))

    rows = FC.latest_slots(parsed, FC.hourly_slot_array(parsed), keep)
    rows = rows.withColumn("hour", F.substring(F.col("time"), 12, 2).try_cast("int"))
    prof = M.mood_profile(W.with_offline_default(rows))
    return prof.select("location_id", "issue_date", "slot", "hour", "mood", "valence", "energy", "tempo",
                       "acousticness", "genres", "is_offline")


def _ingest(spark: SparkSession, base_dir: str, parsed: DataFrame, slots: DataFrame, name: str,
            count_name: str) -> DataFrame:
    """Write parsed slot rows (by issue_date), quarantine and status; return the status table."""
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base = table_path(spark, name, base_dir)
        (slots.write.mode("overwrite").partitionBy("issue_date").parquet(f"{base}/slots"))
        quarantine = parsed.filter(F.col("status") != "ok").select(
            "payload_id", "location_id", "issue_date", "fetched_at", "status", "body")
        quarantine.write.mode("overwrite").partitionBy("issue_date").parquet(f"{base}/quarantine")
        FC.payload_status(parsed, count_name).write.mode("overwrite").parquet(f"{base}/status")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{base}/status")


def ingest_hourly_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate hourly payloads, land usable ones as slot rows and quarantine the rest."""
    parsed = FC.parse_hourly(_hourly(spark, base_dir))
    return _ingest(spark, base_dir, parsed, FC.hourly_slots(parsed).select(*FC.HOURLY_COLUMNS),
                   "hourly_payloads", "slot_count")


def ingest_daily_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate daily payloads, land usable ones as day rows and quarantine the rest."""
    parsed = FC.parse_daily(_daily(spark, base_dir))
    return _ingest(spark, base_dir, parsed, FC.daily_slots(parsed).select(*FC.DAILY_COLUMNS),
                   "daily_payloads", "day_count")


def payload_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and issue day: payload counts by status, short and missing-code counts."""
    hourly = FC.payload_status(FC.parse_hourly(_hourly(spark, base_dir))).withColumn("source", F.lit("hourly"))
    daily = FC.payload_status(FC.parse_daily(_daily(spark, base_dir))).withColumn("source", F.lit("daily"))
    both = hourly.unionByName(daily)
    ok = F.col("status") == "ok"
    return both.groupBy("source", "issue_date").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count(F.when(ok, 1)).alias("ok"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "corrupt", 1)).alias("corrupt"),
        F.count(F.when(ok & F.col("short"), 1)).alias("short"),
        F.count(F.when(ok & F.col("code_key").isNull(), 1)).alias("missing_code"))


def current_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each generate request's observation from its place's hourly forecast, or offline."""
    cc = W.current_conditions(read_table(spark, base_dir, "requests"), _hourly(spark, base_dir))
    return cc.select("request_id", "session_id", "location_id", "hour", "weather_code", "temperature",
                     "wind_speed", "condition", "is_offline")


def recover_offline_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """For requests served offline: the newest forecast then on hand for their hour, and the mood it gives.

    A request without such a forecast keeps the offline mood.
    """
    hourly = _hourly(spark, base_dir)
    offline = W.current_conditions(read_table(spark, base_dir, "requests"), hourly).filter("is_offline")
    found = W.covering_forecasts(offline, hourly).withColumn("recovered", F.col("forecast").isNotNull())
    reading = {"condition": condition_of(F.col("forecast.weather_code")), "hour": F.hour("local_ts"),
               "temperature": F.col("forecast.temperature"), "wind_speed": F.col("forecast.wind_speed")}
    observed = found.withColumns({c: F.when(F.col("recovered"), v).otherwise(F.col(c)) for c, v in reading.items()})
    return M.mood_profile(observed).select("request_id", "recovered", "forecast.payload_id", "forecast.issue_date",
                                           "forecast.temperature", "forecast.wind_speed", "mood")


def offline_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per place and local day, generate requests and how many fell back to offline."""
    cc = W.current_conditions(read_table(spark, base_dir, "requests"), _hourly(spark, base_dir))
    agg = cc.groupBy("location_id", "local_date").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("is_offline"), 1)).alias("offline"))
    return agg.withColumn("offline_share", F.col("offline") / F.col("requests"))


def serve_forecast_requests(spark: SparkSession, base_dir: str, days: int = 5) -> DataFrame:
    """Answer each forecast click with its place's five-day forecast of that local day."""
    clicks = (read_table(spark, base_dir, "requests").filter(F.col("action") == "forecast")
              .distinct()
              .select("request_id", "location_id", F.to_date("local_ts").alias("issue_date")))
    report = _report_labels(latest_daily_rows(_daily(spark, base_dir), days)).select(
        "location_id", "issue_date", "slot", "date_label", "condition", "temp_label")
    j = clicks.join(report, ["location_id", "issue_date"], "left")
    return j.select("request_id", "slot", "date_label", "condition", "temp_label",
                    F.when(F.col("slot").isNull(), F.lit("Forecast unavailable")).alias("message"))



def forecast_error(forecast_rows: DataFrame, readings: DataFrame) -> DataFrame:
    """Per place and lead day, how the forecast slots compare with the readings of the same hour.

    ``forecast_rows`` are slot rows (location_id, issue_date, time, temperature,
    weather_code, wind_speed) and ``readings`` one current reading per place
    and hour (``clean_observations``).  The join key is (place, local hour),
    which spreads every place over its hours.
    """
    slots = forecast_rows.select(
        "location_id", "issue_date",
        F.try_to_timestamp(F.col("time"), F.lit("yyyy-MM-dd'T'HH:mm")).cast("timestamp_ntz").alias("local_ts"),
        F.col("temperature").alias("f_temp"), F.col("wind_speed").alias("f_wind"),
        condition_of(F.col("weather_code")).alias("f_cond"))
    obs = readings.select("location_id", "local_ts", F.col("temperature").alias("o_temp"),
                          F.col("wind_speed").alias("o_wind"), condition_of(F.col("weather_code")).alias("o_cond"))
    pairs = slots.filter(F.col("local_ts").isNotNull()).join(obs, ["location_id", "local_ts"])
    pairs = pairs.withColumn("lead_days", F.datediff(F.to_date("local_ts"), F.col("issue_date")))
    def exact_mean_abs(a, b):
        # Summed as decimals, so the mean does not depend on the order rows are added in.
        return F.avg(F.abs(a - b).cast("decimal(38,10)")).cast("double")

    return pairs.groupBy("location_id", "lead_days").agg(
        F.count(F.lit(1)).alias("hours"),
        exact_mean_abs(F.col("f_temp"), F.col("o_temp")).alias("temperature_mae"),
        exact_mean_abs(F.col("f_wind"), F.col("o_wind")).alias("wind_mae"),
        F.avg((F.col("f_cond") == F.col("o_cond")).cast("double")).alias("condition_match"))


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast quality per place and lead day: latest hourly forecasts against later station readings."""
    parsed = FC.parse_hourly(_hourly(spark, base_dir))
    rows = FC.latest_slots(parsed, FC.hourly_slot_array(parsed), lambda s: s["time"].isNotNull())
    readings = W.clean_observations(read_table(spark, base_dir, "observations"))
    return forecast_error(rows, readings)


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------

def payload_sql(table: str, section: str, first: str, second: str, code_keys: tuple[str, str]) -> str:
    """CTEs parsing one landed forecast table: status, arrays, flags, then one row per slot (``slots``)."""
    k1, k2 = code_keys
    return f"""
parsed AS (SELECT payload_id, location_id, issue_date, fetched_at, body, TRY_CAST(body AS JSON) AS j FROM {table}),
sec AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.{section}')) = 'OBJECT'
                       THEN json_extract(j, '$.{section}') END AS d FROM parsed),
keyed AS (
  SELECT *, CASE WHEN json_type(json_extract(d, '$.time')) = 'ARRAY' THEN json_extract(d, '$.time') END AS t,
         CASE WHEN json_exists(d, '$.{k1}') THEN '{k1}' WHEN json_exists(d, '$.{k2}') THEN '{k2}' END AS ck
  FROM sec),
arrays AS (
  SELECT *, json_extract(d, '$.{first}') AS v1, json_extract(d, '$.{second}') AS v2,
         json_extract(d, '$.' || ck) AS cd,
         CASE WHEN body IS NULL THEN 'failed' WHEN t IS NULL THEN 'corrupt' ELSE 'ok' END AS status
  FROM keyed),
flags AS (
  SELECT *,
    (json_exists(d, '$.{first}') AND coalesce(json_type(v1), '') <> 'ARRAY')
    OR (json_exists(d, '$.{second}') AND coalesce(json_type(v2), '') <> 'ARRAY')
    OR (ck IS NOT NULL AND coalesce(json_type(cd), '') <> 'ARRAY') AS null_value,
    CAST(json_array_length(t) AS INTEGER) AS n,
    coalesce(json_type(v1), '') <> 'ARRAY' OR json_array_length(v1) < json_array_length(t)
    OR coalesce(json_type(v2), '') <> 'ARRAY' OR json_array_length(v2) < json_array_length(t)
    OR coalesce(json_type(cd), '') <> 'ARRAY' OR json_array_length(cd) < json_array_length(t) AS short
  FROM arrays),
payload_status AS (
  SELECT payload_id, location_id, issue_date, status,
         CASE WHEN status = 'ok' THEN n END AS n, CASE WHEN status = 'ok' THEN ck END AS code_key,
         CASE WHEN status = 'ok' THEN short END AS short
  FROM flags),
slots AS (
  SELECT payload_id, location_id, issue_date, fetched_at, CAST(i AS INTEGER) AS slot,
         json_extract_string(t, '$[' || i || ']') AS time,
         TRY_CAST(json_extract_string(v1, '$[' || i || ']') AS DOUBLE) AS v1,
         TRY_CAST(json_extract_string(v2, '$[' || i || ']') AS DOUBLE) AS v2,
         CAST(trunc(TRY_CAST(json_extract_string(cd, '$[' || i || ']') AS DOUBLE)) AS INTEGER) AS weather_code
  FROM (SELECT *, unnest(range(CAST(json_array_length(t) AS BIGINT))) AS i FROM flags
        WHERE status = 'ok' AND NOT null_value))"""


LATEST_SQL = """
  SELECT payload_id FROM {table}
  QUALIFY row_number() OVER (PARTITION BY location_id, issue_date ORDER BY fetched_at DESC, payload_id DESC) = 1"""

HOURLY_CTE = payload_sql("hourly_payloads", "hourly", "temperature_2m", "wind_speed_10m",
                         ("weather_code", "weathercode")) + """,
hourly AS (SELECT payload_id, location_id, issue_date, fetched_at, slot, time, v1 AS temperature, weather_code,
                  v2 AS wind_speed FROM slots)"""

DAILY_CTE = payload_sql("daily_payloads", "daily", "temperature_2m_max", "temperature_2m_min",
                        ("weathercode", "weather_code")) + f""",
classified AS (SELECT payload_id, location_id, issue_date, fetched_at, slot, time AS date, v1 AS temp_max,
                      v2 AS temp_min, weather_code, {condition_sql('weather_code')} AS condition FROM slots)"""

TEMP_LABEL_SQL = """CASE WHEN temp_max IS NULL OR temp_max = 0 THEN '0' ELSE printf('%.0f', temp_max) END || '° / '
         || CASE WHEN temp_min IS NULL OR temp_min = 0 THEN '0' ELSE printf('%.0f', temp_min) END || '°'"""

DATE_LABEL_SQL = "coalesce(strftime(TRY_CAST(strptime(date, '%Y-%m-%d') AS DATE), '%a %d %b'), date)"

READ_DAILY_SQL = f"""WITH {DAILY_CTE}
SELECT payload_id, location_id, issue_date, slot, date, temp_max, temp_min, weather_code, condition FROM classified
"""

FIVE_DAY_CTE = DAILY_CTE + f""",
latest AS ({LATEST_SQL.format(table="daily_payloads")}),
five AS (
  SELECT c.*, TRY_CAST(strptime(date, '%Y-%m-%d') AS DATE) AS d FROM classified c
  WHERE payload_id IN (SELECT payload_id FROM latest)),
five_kept AS (SELECT * FROM five WHERE d IS NOT NULL AND d BETWEEN issue_date AND issue_date + INTERVAL 4 DAY)"""

FIVE_DAY_FORECAST_SQL = f"""WITH {FIVE_DAY_CTE}
SELECT location_id, issue_date, slot, date, condition, {DATE_LABEL_SQL} AS date_label, {TEMP_LABEL_SQL} AS temp_label
FROM five_kept
"""

READ_HOURLY_SQL = f"""WITH {HOURLY_CTE}
SELECT payload_id, location_id, issue_date, slot, time, temperature, weather_code, wind_speed FROM hourly
"""

HOURS_FOR_DATE_SQL = f"""WITH {HOURLY_CTE}
SELECT payload_id, location_id, issue_date, slot, time, temperature, weather_code, wind_speed FROM hourly
WHERE starts_with(time, '2026-02-14')
"""

FORECAST_HORIZON_SQL = f"""WITH {DAILY_CTE}
SELECT payload_id, location_id, issue_date, slot, date, temp_max, temp_min, weather_code, condition
FROM classified
WHERE TRY_CAST(strptime(date, '%Y-%m-%d') AS DATE) BETWEEN issue_date AND issue_date + INTERVAL 4 DAY
"""

FORECAST_REPORT_SQL = f"""WITH {DAILY_CTE}
SELECT payload_id, slot, {DATE_LABEL_SQL} AS date_label, {TEMP_LABEL_SQL} AS temp_label FROM classified
"""

DAILY_CONDITION_CALENDAR_SQL = f"""WITH {FIVE_DAY_CTE}
SELECT location_id, d AS date, issue_date, condition, temp_max, temp_min, weather_code FROM five_kept
QUALIFY row_number() OVER (PARTITION BY location_id, d ORDER BY issue_date DESC) = 1
"""

HOURLY_FORECAST_DAY_SQL = f"""WITH {HOURLY_CTE},
latest AS ({LATEST_SQL.format(table="hourly_payloads")})
SELECT location_id, issue_date, slot, time, temperature, weather_code, wind_speed FROM hourly
WHERE payload_id IN (SELECT payload_id FROM latest) AND starts_with(time, '2026-02-14')
  AND TRY_CAST(strptime(substr(time, 1, 10), '%Y-%m-%d') AS DATE) BETWEEN issue_date AND issue_date + INTERVAL 4 DAY
"""

SERVE_FORECAST_REQUESTS_SQL = f"""WITH {FIVE_DAY_CTE},
clicks AS (SELECT DISTINCT request_id, location_id, CAST(local_ts AS DATE) AS issue_date FROM requests
           WHERE action = 'forecast'),
report AS (SELECT location_id, issue_date, slot, {DATE_LABEL_SQL} AS date_label, condition,
                  {TEMP_LABEL_SQL} AS temp_label FROM five_kept)
SELECT request_id, slot, date_label, condition, temp_label,
       CASE WHEN slot IS NULL THEN 'Forecast unavailable' END AS message
FROM clicks LEFT JOIN report USING (location_id, issue_date)
"""

INGEST_HOURLY_PAYLOADS_SQL = "WITH " + payload_sql("hourly_payloads", "hourly", "temperature_2m", "wind_speed_10m",
                                                   ("weather_code", "weathercode")) + """
SELECT payload_id, location_id, issue_date, status, n AS slot_count, code_key, short FROM payload_status
"""

INGEST_DAILY_PAYLOADS_SQL = "WITH " + payload_sql("daily_payloads", "daily", "temperature_2m_max",
                                                  "temperature_2m_min", ("weathercode", "weather_code")) + """
SELECT payload_id, location_id, issue_date, status, n AS day_count, code_key, short FROM payload_status
"""

PAYLOAD_HEALTH_SQL = f"""
WITH h AS ({INGEST_HOURLY_PAYLOADS_SQL.replace("WITH ", "WITH ", 1)}),
d AS ({INGEST_DAILY_PAYLOADS_SQL}),
both_sources AS (SELECT 'hourly' AS source, issue_date, status, short, code_key FROM h
                 UNION ALL SELECT 'daily', issue_date, status, short, code_key FROM d)
SELECT source, issue_date, count(*) AS payloads, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'corrupt') AS corrupt,
       count(*) FILTER (WHERE status = 'ok' AND short) AS short,
       count(*) FILTER (WHERE status = 'ok' AND code_key IS NULL) AS missing_code
FROM both_sources GROUP BY source, issue_date
"""

CONDITIONS_CTE = payload_sql("hourly_payloads", "hourly", "temperature_2m", "wind_speed_10m",
                             ("weather_code", "weathercode")) + f""",
latest AS (SELECT * FROM flags
           QUALIFY row_number() OVER (PARTITION BY location_id, issue_date
                                      ORDER BY fetched_at DESC, payload_id DESC) = 1),
gen AS (SELECT DISTINCT request_id, session_id, location_id, local_ts FROM requests WHERE action = 'generate'),
joined AS (
  SELECT g.request_id, g.session_id, g.location_id, g.local_ts, hour(g.local_ts) AS h, l.v1, l.v2, l.cd
  FROM gen g LEFT JOIN latest l ON l.location_id = g.location_id AND l.issue_date = CAST(g.local_ts AS DATE)),
read AS (
  SELECT *, TRY_CAST(json_extract_string(v1, '$[' || h || ']') AS DOUBLE) AS t,
         TRY_CAST(json_extract_string(v2, '$[' || h || ']') AS DOUBLE) AS w,
         CAST(trunc(TRY_CAST(json_extract_string(cd, '$[' || h || ']') AS DOUBLE)) AS INTEGER) AS c
  FROM joined),
judged AS (
  SELECT *, coalesce(json_type(v1) = 'ARRAY' AND json_array_length(v1) > h
                     AND json_type(v2) = 'ARRAY' AND json_array_length(v2) > h
                     AND json_type(cd) = 'ARRAY' AND json_array_length(cd) > h
                     AND t IS NOT NULL AND w IS NOT NULL, false) AS usable
  FROM read),
conditions AS (
  SELECT request_id, session_id, location_id, local_ts,
         CASE WHEN usable THEN h ELSE 12 END AS hour, CASE WHEN usable THEN c END AS weather_code,
         CASE WHEN usable THEN t ELSE CAST(15.0 AS DOUBLE) END AS temperature,
         CASE WHEN usable THEN w ELSE CAST(10.0 AS DOUBLE) END AS wind_speed,
         CASE WHEN usable THEN {condition_sql('c')} ELSE 'Neutral' END AS condition,
         NOT usable AS is_offline
  FROM judged)"""

CURRENT_CONDITIONS_SQL = f"""WITH {CONDITIONS_CTE}
SELECT request_id, session_id, location_id, hour, weather_code, temperature, wind_speed, condition, is_offline
FROM conditions
"""

RECOVER_OFFLINE_REQUESTS_SQL = f"""WITH {CONDITIONS_CTE},
missed AS (SELECT c.request_id, c.location_id, c.local_ts, r.received_at
           FROM conditions c JOIN (SELECT DISTINCT request_id, received_at FROM requests) r USING (request_id)
           WHERE is_offline),
covering AS (
  SELECT m.request_id, s.payload_id, s.issue_date, s.v1, s.v2, s.weather_code
  FROM missed m JOIN slots s ON s.location_id = m.location_id AND s.fetched_at <= m.received_at
                            AND s.time = strftime(m.local_ts, '%Y-%m-%dT%H:00')
  JOIN (SELECT DISTINCT payload_id, json_array_length(cd) AS codes FROM flags) f
    ON f.payload_id = s.payload_id AND f.codes > s.slot
  WHERE s.v1 IS NOT NULL AND s.v2 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.request_id ORDER BY s.fetched_at DESC, s.payload_id DESC, s.slot) = 1),
observed AS (
  SELECT m.request_id, c.payload_id, c.issue_date, c.v1 AS temperature, c.v2 AS wind_speed,
         CASE WHEN c.payload_id IS NULL THEN 12 ELSE hour(m.local_ts) END AS hour,
         CASE WHEN c.payload_id IS NULL THEN 'Neutral' ELSE {condition_sql('c.weather_code')} END AS condition
  FROM missed m LEFT JOIN covering c USING (request_id)),
{profile_sql("observed")}
SELECT request_id, payload_id IS NOT NULL AS recovered, payload_id, issue_date, temperature, wind_speed, mood
FROM profile
"""

OFFLINE_RATE_SQL = f"""WITH {CONDITIONS_CTE}
SELECT location_id, CAST(local_ts AS DATE) AS local_date, count(*) AS requests,
       count(*) FILTER (WHERE is_offline) AS offline,
       CAST(count(*) FILTER (WHERE is_offline) AS DOUBLE) / count(*) AS offline_share
FROM conditions GROUP BY ALL
"""

HOURLY_MOOD_GRID_SQL = "WITH " + HOURLY_CTE + f""",
latest AS ({LATEST_SQL.format(table="hourly_payloads")}),
grid AS (
  SELECT location_id, issue_date, slot, TRY_CAST(substr(time, 12, 2) AS INTEGER) AS clock_hour, temperature,
         wind_speed, weather_code, (temperature IS NULL OR wind_speed IS NULL) AS is_offline
  FROM hourly
  WHERE payload_id IN (SELECT payload_id FROM latest) AND starts_with(time, strftime(issue_date, '%Y-%m-%d'))),
observed AS (
  SELECT location_id, issue_date, slot, is_offline, weather_code,
         CASE WHEN is_offline THEN 'Neutral' ELSE {condition_sql('weather_code')} END AS condition,
         CASE WHEN is_offline THEN 12 ELSE clock_hour END AS hour,
         CASE WHEN is_offline THEN CAST(15.0 AS DOUBLE) ELSE temperature END AS temperature,
         CASE WHEN is_offline THEN CAST(10.0 AS DOUBLE) ELSE wind_speed END AS wind_speed
  FROM grid),
{profile_sql("observed")}
SELECT location_id, issue_date, slot, hour, mood, valence, energy, tempo, acousticness, genres, is_offline
FROM profile
"""

FORECAST_ACCURACY_SQL = "WITH " + HOURLY_CTE + f""",
latest AS ({LATEST_SQL.format(table="hourly_payloads")}),
f AS (SELECT location_id, issue_date, TRY_CAST(strptime(time, '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS local_ts,
             temperature AS f_temp, wind_speed AS f_wind, {condition_sql('weather_code')} AS f_cond
      FROM hourly WHERE payload_id IN (SELECT payload_id FROM latest)),
o AS (SELECT location_id, local_ts, temperature AS o_temp, wind_speed AS o_wind,
             {condition_sql('weather_code')} AS o_cond
      FROM (SELECT DISTINCT * FROM observations)
      QUALIFY row_number() OVER (PARTITION BY location_id, local_ts ORDER BY received_at DESC, obs_id DESC) = 1)
SELECT location_id, CAST(date_diff('day', issue_date, CAST(f.local_ts AS DATE)) AS INTEGER) AS lead_days,
       count(*) AS hours,
       CAST(avg(CAST(abs(f_temp - o_temp) AS DECIMAL(38, 10))) AS DOUBLE) AS temperature_mae,
       CAST(avg(CAST(abs(f_wind - o_wind) AS DECIMAL(38, 10))) AS DOUBLE) AS wind_mae,
       avg(CAST(f_cond = o_cond AS DOUBLE)) AS condition_match
FROM f JOIN o USING (location_id, local_ts) GROUP BY ALL
"""

AWAIT_FORECASTS_SQL = f"""WITH {payload_sql("hourly_payloads", "hourly", "temperature_2m", "wind_speed_10m",
                                              ("weather_code", "weathercode"))},
asked AS (SELECT DISTINCT request_id, location_id, local_ts, received_at, hour(local_ts) AS h FROM requests
          WHERE action = 'generate'),
offered AS (
  SELECT a.request_id, a.received_at, p.payload_id, p.fetched_at,
         TRY_CAST(json_extract_string(v1, '$[' || h || ']') AS DOUBLE) AS t,
         TRY_CAST(json_extract_string(v2, '$[' || h || ']') AS DOUBLE) AS w,
         CAST(trunc(TRY_CAST(json_extract_string(cd, '$[' || h || ']') AS DOUBLE)) AS INTEGER) AS code
  FROM asked a JOIN flags p ON p.location_id = a.location_id AND p.issue_date = CAST(a.local_ts AS DATE)
  WHERE json_type(v1) = 'ARRAY' AND json_array_length(v1) > h AND json_type(v2) = 'ARRAY'
    AND json_array_length(v2) > h AND json_type(cd) = 'ARRAY' AND json_array_length(cd) > h
    AND p.fetched_at <= a.received_at + INTERVAL 1 HOUR),
served AS (
  SELECT * FROM offered WHERE t IS NOT NULL AND w IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at > received_at,
    CASE WHEN fetched_at <= received_at THEN -epoch_us(fetched_at) ELSE epoch_us(fetched_at) END, payload_id DESC) = 1)
SELECT request_id, payload_id,
       CASE WHEN payload_id IS NULL THEN 3600.0 ELSE greatest(0, (epoch_us(s.fetched_at) - epoch_us(s.received_at)) / 1e6) END
         AS waited_seconds,
       CASE WHEN payload_id IS NULL THEN 'Neutral' ELSE {condition_sql('code')} END AS condition,
       coalesce(t, 15.0) AS temperature, coalesce(w, 10.0) AS wind_speed, payload_id IS NULL AS is_offline
FROM asked LEFT JOIN served s USING (request_id)
"""
