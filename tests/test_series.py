"""Series jobs: error bands against sorted errors, filled gaps and spells on hand-made readings."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from skytune.operators import corrections, readings
from skytune.plans import series_jobs as sj
from skytune.session import table_path
from skytune.sources import sinks

T0 = dt.datetime(2026, 2, 1, 22)
SCHEMA = "location_id long, local_ts timestamp_ntz, weather_code int, temperature double, wind_speed double"


def at(hours):
    return T0 + dt.timedelta(hours=hours)


@pytest.fixture()
def clean(spark):
    rows = [(1, at(0), 0, 1.0, 5.0), (1, at(1), 0, None, 6.0), (1, at(2), 0, 3.0, None), (1, at(2.5), 3, 10.0, None),
            (1, at(4), 3, 4.0, 1.0), (1, at(8), 3, 8.0, 9.0), (2, at(0.5), None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_short_gaps_are_filled_from_both_sides(clean):
    got = {(r.location_id, r.local_ts): r for r in readings.interpolated_readings(clean).collect()}
    assert sorted(got) == [(1, at(h)) for h in range(9)]
    assert [got[1, at(h)].temperature for h in range(9)] == [1, 2, 3, 8, 4, None, None, None, 8]
    assert [got[1, at(h)].wind_speed for h in range(5)] == [5, 6, None, None, 1]
    assert [h for h in range(9) if got[1, at(h)].temperature_filled] == [1, 3]


def test_spells_cross_midnight_and_end_at_gaps(clean):
    got = sorted(map(tuple, readings.weather_spells(clean).where("location_id = 1").collect()))
    names = [s[3] for s in got]
    assert [(s[1], s[2], s[4]) for s in got] == [(at(0), at(2), 3), (at(2.5), at(2.5), 1), (at(4), at(4), 1), (at(8), at(8), 1)]
    assert names[1] == names[2] == names[3] != names[0]


def test_error_bands_hold_their_ranks(spark, sf01):
    slots = corrections.temperature_slots(sj.read_table(spark, sf01, "hourly_payloads"))
    clean = {(r.location_id, r.local_ts): r.temperature for r in sj._clean(spark, sf01).collect()}
    errors = defaultdict(list)
    for r in slots.collect():
        if clean.get((r.location_id, r.local_ts)) is not None:
            errors[r.location_id, r.lead_day].append((r.temperature - clean[r.location_id, r.local_ts], r.issue_date))
    got = sj.forecast_error_bands(spark, sf01).collect()
    stored = sinks.read_written(spark, table_path(spark, "forecast_error_sketches", sf01))
    middle = dt.date(2026, 2, 10)
    late = sj.error_bands_of(stored, first=middle).collect()
    for rows, first in ((got, dt.date(2026, 1, 1)), (late, middle)):
        want = {k: v for k, w in errors.items() if (v := [e for e, day in w if day >= first])}
        assert {(r.location_id, r.lead_day): r.hours for r in rows} == {k: len(v) for k, v in want.items()}
        for r in rows:
            own = want[r.location_id, r.lead_day]
            for q, value in ((0.1, r.error_p10), (0.5, r.error_p50), (0.9, r.error_p90)):
                assert sum(e < value for e in own) <= (q + 0.01) * len(own)
                assert sum(e <= value for e in own) >= (q - 0.01) * len(own)
