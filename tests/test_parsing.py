"""Landed responses: ragged, null, missing and corrupt parts of the JSON bodies."""

from __future__ import annotations

import datetime as dt
import json

from skytune.operators import weather as W
from skytune.plans.forecast_jobs import forecast_error
from skytune.sources import forecasts as FC
from skytune.sources import responses as RS

PAYLOAD_SCHEMA = "payload_id bigint, location_id bigint, issue_date date, fetched_at timestamp, body string"
T0 = dt.datetime(2026, 2, 1, 6, 0)
D0 = dt.date(2026, 2, 1)


def payloads(spark, bodies, location=1, day=D0):
    rows = [(i, location, day, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def hourly(times, **arrays):
    return json.dumps({"hourly": {"time": times, **arrays}})


def test_hourly_rows_pad_short_arrays_and_cut_long_ones(spark):
    body = hourly(["t0", "t1"], temperature_2m=[1.0, 2.0, 3.0], weather_code=[3.0], wind_speed_10m=[5.0, None])
    rows = FC.read_hourly(payloads(spark, [body])).orderBy("slot").collect()
    assert [(r.slot, r.time, r.temperature, r.weather_code, r.wind_speed) for r in rows] == [
        (0, "t0", 1.0, 3, 5.0), (1, "t1", 2.0, None, None)]


def test_hourly_missing_array_pads_but_json_null_empties(spark):
    missing = hourly(["t0"], temperature_2m=[1.0], wind_speed_10m=[2.0])
    null_codes = hourly(["t0"], temperature_2m=[1.0], weathercode=None, wind_speed_10m=[2.0])
    other_spelling = hourly(["t0"], temperature_2m=[1.0], weathercode=[61], wind_speed_10m=[2.0])
    rows = {r.payload_id: r for r in FC.read_hourly(payloads(spark, [missing, null_codes, other_spelling])).collect()}
    assert rows[0].weather_code is None
    assert 1 not in rows
    assert rows[2].weather_code == 61


def test_hourly_status_of_failed_corrupt_and_short(spark):
    bodies = [None, "<html>502</html>", '{"hourly":{"time":["a"', "[1, 2]", "{}",
              hourly(["a", "b"], temperature_2m=[1.0], weather_code=[0, 0], wind_speed_10m=[1, 1]),
              hourly(["a"], temperature_2m=[1.0], wind_speed_10m=[1.0])]
    st = {r.payload_id: r for r in FC.payload_status(FC.parse_hourly(payloads(spark, bodies))).collect()}
    assert [st[i].status for i in range(5)] == ["failed", "corrupt", "corrupt", "corrupt", "corrupt"]
    assert (st[5].status, st[5].slot_count, st[5].code_key, st[5].short) == ("ok", 2, "weather_code", True)
    assert (st[6].code_key, st[6].short) == (None, True)
    assert st[0].slot_count is None and st[0].short is None


def test_daily_rows_classify_and_prefer_weathercode(spark):
    body = json.dumps({"daily": {"time": ["2026-02-05", "2026-02-06", "junk"], "temperature_2m_max": [2.5, 3.0],
                                 "temperature_2m_min": [-0.4, 1.0, 2.0], "weathercode": [61, None, 95],
                                 "weather_code": [0, 0, 0]}})
    no_code = json.dumps({"daily": {"time": ["a", "b", "c"], "temperature_2m_max": [1, 2],
                                    "temperature_2m_min": [1, 2, 3]}})
    null_code = json.dumps({"daily": {"time": ["a"], "temperature_2m_max": [1], "temperature_2m_min": [1],
                                      "weathercode": None}})
    rows = FC.read_daily(payloads(spark, [body, no_code, null_code])).collect()
    by = {(r.payload_id, r.slot): r for r in rows}
    assert [by[(0, i)].condition for i in range(3)] == ["Rain", "Neutral", "Thunderstorm"]
    assert by[(0, 2)].temp_max is None
    assert [by[(1, i)].condition for i in range(3)] == ["Neutral"] * 3 and by[(1, 2)].temp_max is None
    assert not [r for r in rows if r.payload_id == 2]


def test_current_conditions_reads_index_of_local_hour_from_latest_fetch(spark):
    temps = [float(h) for h in range(24)]
    first = hourly([f"t{h}" for h in range(24)], temperature_2m=temps, weather_code=[0] * 24,
                   wind_speed_10m=[30.0] * 24)
    later = hourly([f"t{h}" for h in range(24)], temperature_2m=[t + 100 for t in temps],
                   weather_code=[61] * 23 + [None], wind_speed_10m=[1.0] * 24)
    short = hourly(["t0"], temperature_2m=[1.0], weather_code=[0], wind_speed_10m=[1.0])
    pl = payloads(spark, [first, later]).unionByName(payloads(spark, [short], location=2))
    req = spark.createDataFrame([
        (1, 10, 1, dt.datetime(2026, 2, 1, 7, 30), "generate", None),
        (1, 10, 1, dt.datetime(2026, 2, 1, 7, 30), "generate", None),     # redelivered copy
        (2, 10, 1, dt.datetime(2026, 2, 1, 23, 5), "generate", "LI"),     # null code: usable, Neutral
        (3, 11, 2, dt.datetime(2026, 2, 1, 3, 0), "generate", "AT"),      # array has no index 3
        (4, 11, 3, dt.datetime(2026, 2, 1, 3, 0), "generate", "AT"),      # no payload
        (5, 11, 1, dt.datetime(2026, 2, 1, 3, 0), "reset", "AT"),
    ], "request_id bigint, session_id bigint, location_id bigint, local_ts timestamp_ntz, action string, market string")
    got = {r.request_id: r for r in W.current_conditions(req, pl).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert (got[1].temperature, got[1].condition, got[1].hour, got[1].market) == (107.0, "Rain", 7, "AT")
    assert (got[2].weather_code, got[2].condition, got[2].is_offline) == (None, "Neutral", False)
    for i in (3, 4):
        assert (got[i].is_offline, got[i].hour, got[i].temperature, got[i].wind_speed) == (True, 12, 15.0, 10.0)
        assert got[i].weather_code is None


def test_hours_for_date_is_a_plain_prefix(spark):
    df = spark.createDataFrame([("2026-02-14T01:00",), ("2026-02-15T00:00",), (" 2026-02-14",)], "time string")
    assert W.hours_for_date(df, "2026-02-14").count() == 1
    assert W.hours_for_date(df, "2026-02").count() == 2
    assert W.hours_for_date(df, "").count() == 3


def test_forecast_horizon_keeps_first_days(spark):
    df = spark.createDataFrame([(D0, "2026-02-01"), (D0, "2026-02-05"), (D0, "2026-02-06"), (D0, "junk")],
                               "issue_date date, date string")
    assert [r.date for r in W.forecast_horizon(df, 5).collect()] == ["2026-02-01", "2026-02-05"]


SEARCH_SCHEMA = "response_id bigint, query string, market string, fetched_at timestamp, body string"


def test_search_hits_stop_at_first_null_item_and_drop_empty_uris(spark):
    body = '{"tracks":{"items":[{"uri":"a"},{},{"uri":""},{"uri":"b"},null,{"uri":"c"}]}}'
    rows = [(1, "q", "AT", T0, body), (2, "q", "AT", T0, None), (3, "q", "AT", T0, '{"tracks":{}}'),
            (4, "q", "AT", T0, '{"tracks":{"items":[{"uri":"x"},{"uri":"x"}]}}')]
    parsed = RS.parse_search(spark.createDataFrame(rows, SEARCH_SCHEMA))
    hits = sorted((r.response_id, r.position, r.uri) for r in RS.search_hits(parsed).collect())
    assert hits == [(1, 1, "a"), (1, 2, "b"), (4, 1, "x"), (4, 2, "x")]
    report = {r.response_id: (r.status, r.hit_count) for r in RS.search_report(parsed).collect()}
    assert report == {1: ("ok", 2), 2: ("failed", 0), 3: ("corrupt", 0), 4: ("ok", 2)}


def test_track_entries_first_artist_last_image(spark):
    body = json.dumps({"tracks": [
        {"uri": "u1", "name": "A|x", "artists": [{"name": "P"}, {"name": "Q"}],
         "album": {"images": [{"url": "large"}, {"url": "small"}]}},
        None,
        {"uri": "u3", "name": "T", "artists": [], "album": None},
        {"uri": "u4", "name": "T4", "artists": [{"name": "R"}], "album": {"images": []}}]})
    rows = [(1, T0, body), (2, T0, None), (3, T0, "nope")]
    df = spark.createDataFrame(rows, "response_id bigint, fetched_at timestamp, body string")
    got = {r.position: r for r in RS.read_tracks(df).collect()}
    assert (got[1].artist, got[1].title, got[1].image_url, got[1].valid) == ("P", "A|x", "small", True)
    assert (got[2].uri, got[2].artist, got[2].image_url, got[2].valid) == (None, None, None, False)
    assert (got[3].artist, got[3].image_url, got[3].valid) == (None, "", False)
    assert (got[4].image_url, got[4].valid) == ("", True)
    report = {r.response_id: r for r in RS.tracks_report(RS.parse_tracks(df)).collect()}
    assert (report[1].status, report[1].track_entries, report[1].null_entries) == ("ok", 3, 1)
    assert (report[2].status, report[3].status) == ("failed", "corrupt")


def test_users_fallback_names_and_latest_lookup(spark):
    # Invented profile lookups, made up for this test.
    rows = [(1, 10, T0, '{"id":"u1"}'), (2, 11, T0, '{"id":"u2","display_name":null}'),
            (3, 12, T0, None), (4, 13, T0, '{"id":"u4","display_name":"  Ana "}'),
            (5, 13, T0 + dt.timedelta(hours=1), None)]
    df = spark.createDataFrame(rows, "response_id bigint, session_id bigint, fetched_at timestamp, body string")
    users = {r.response_id: (r.owner_id, r.display_name) for r in RS.read_users(df).collect()}
    assert users == {1: ("u1", "Music Lover"), 2: ("u2", None), 3: (None, "Guest"), 4: ("u4", "  Ana "),
                     5: (None, "Guest")}
    dim = {r.session_id: (r.owner_id, r.display_name) for r in RS.user_dimension(df).collect()}
    assert dim[13] == (None, "Guest")


def test_payload_latest_fetch_wins_ties_by_larger_id(spark):
    rows = [(1, 1, D0, T0, "a"), (2, 1, D0, T0, "b"), (3, 1, D0, T0 - dt.timedelta(hours=1), "c")]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    assert [r.payload_id for r in FC.latest_payloads(df).select("payload_id").collect()] == [2]


def test_forecast_error_against_readings(spark):
    slots = spark.createDataFrame([
        (1, D0, "2026-02-01T10:00", 5.0, 0, 10.0), (1, D0, "2026-02-02T10:00", 7.0, 61, 20.0),
        (1, D0, "2026-02-02T11:00", 1.0, 0, 1.0), (1, D0, "junk", 1.0, 0, 1.0)],
        "location_id bigint, issue_date date, time string, temperature double, weather_code int, wind_speed double")
    readings = spark.createDataFrame([
        (1, dt.datetime(2026, 2, 1, 10), 4.0, 1, 12.0), (1, dt.datetime(2026, 2, 2, 10), 7.5, 63, 18.0)],
        "location_id bigint, local_ts timestamp_ntz, temperature double, weather_code int, wind_speed double")
    got = {r.lead_days: r for r in forecast_error(slots, readings).collect()}
    assert (got[0].hours, got[0].temperature_mae, got[0].wind_mae, got[0].condition_match) == (1, 1.0, 2.0, 0.0)
    assert (got[1].hours, got[1].temperature_mae, got[1].wind_mae, got[1].condition_match) == (1, 0.5, 2.0, 1.0)
