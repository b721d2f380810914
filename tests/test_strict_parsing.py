"""Bodies that are almost JSON, forecasts without times, and wind texts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skytune.functions.labels import shortest
from skytune.operators.weather import current_conditions
from skytune.sources import forecasts, responses

PAYLOAD = "payload_id bigint, location_id bigint, issue_date date, fetched_at timestamp, body string"
NOW = dt.datetime(2026, 2, 3, 9)
HOURLY = '{"hourly": {"time": ["2026-02-03T00:00"], "temperature_2m": [1.5], "weather_code": [3], "wind_speed_10m": [4.0]}}'
DAILY = '{"daily": {"time": ["2026-02-03"], "temperature_2m_max": [1.5], "temperature_2m_min": [0.5], "weathercode": [3]}}'
SEARCH = '{"tracks": {"items": [{"uri": "u1"}]}}'
TRACKS = '{"tracks": [{"uri": "u1", "name": "n", "artists": [{"name": "a"}]}]}'
USER = '{"id": "me", "display_name": "Me"}'


def broken(body):
    """The body itself, then made-up damage: text behind it, single quotes, a number that isn't JSON."""
    return [body, body + " trailing", body + body, body.replace('"', "'"), body.replace("{", '{"x": NaN, ', 1)]


@pytest.mark.parametrize(("parse", "body"), [(forecasts.parse_hourly, HOURLY), (forecasts.parse_daily, DAILY)])
def test_forecasts_must_be_valid_json(spark, parse, body):
    rows = [(i, 1, NOW.date(), NOW, b) for i, b in enumerate(broken(body))]
    got = parse(spark.createDataFrame(rows, PAYLOAD)).orderBy("payload_id").select("status").collect()
    assert [r.status for r in got] == ["ok"] + ["corrupt"] * 4


def test_responses_must_be_valid_json(spark):
    def frame(body):
        rows = [(i, i, "q", "AT", NOW, b) for i, b in enumerate(broken(body))]
        return spark.createDataFrame(
            rows, "response_id bigint, session_id bigint, query string, market string, fetched_at timestamp, body string")

    assert [r.response_id for r in responses.read_search_hits(frame(SEARCH)).collect()] == [0]
    assert [r.response_id for r in responses.read_tracks(frame(TRACKS)).collect()] == [0]
    names = [r.display_name for r in responses.read_users(frame(USER)).orderBy("response_id").collect()]
    assert names == ["Me"] + ["Guest"] * 4


def test_conditions_need_no_time_array(spark):
    body = '{"hourly": {"temperature_2m": [1.5, 2.5], "weather_code": [0, 0], "wind_speed_10m": [4.0, 5.0]}}'
    payloads = spark.createDataFrame([(1, 7, NOW.date(), NOW, body)], PAYLOAD)
    requests = spark.createDataFrame([(1, 2, 7, dt.datetime(2026, 2, 3, 1, 30), NOW, "generate", None, "web")],
                                     "request_id bigint, session_id bigint, location_id bigint, local_ts timestamp_ntz, "
                                     "received_at timestamp, action string, market string, client string")
    row = current_conditions(requests, payloads).first()
    assert (row.temperature, row.wind_speed, row.is_offline) == (2.5, 5.0, False)


def test_wind_prints_without_powers_of_ten(spark):
    cases = {0.0005: "0.0005", 12345678.0: "12345678.0", 10000000.0: "10000000.0", 20.0: "20.0", 0.35: "0.35", -0.0: "-0.0"}
    got = spark.createDataFrame([(x,) for x in cases], "x double").select(shortest(F.col("x"))).collect()
    assert [r[0] for r in got] == list(cases.values())
