"""The daily summary against a brute-force computation on random trips."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators import demand
from farebox.sources.layouts import HIGH_VOLUME, trip_days

SCHEMA = ("request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, "
          "dropoff_datetime timestamp_ntz, trip_miles double, source_file string")
BASE = dt.datetime(2019, 2, 27, 20, 0)

# Times within a few days around a month end, so trips cross midnight and months.
times = st.one_of(st.none(), st.integers(0, 4 * 24 * 60).map(lambda m: BASE + dt.timedelta(minutes=m)))
miles = st.one_of(st.none(), st.just(float("nan")), st.integers(0, 40).map(lambda q: q / 4))
trips = st.lists(st.tuples(times, times, times, miles), max_size=40)


def brute_force(rows):
    pickups, requests, drops, mile_values = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(list)
    for req, pick, drop, m in rows:
        if pick is not None:
            pickups[pick.date()] += 1
            if m is not None:
                mile_values[pick.date()].append(m)
        if req is not None:
            requests[req.date()] += 1
        if drop is not None:
            drops[drop.date()] += 1
    out = {}
    for day, n in pickups.items():
        ms = mile_values.get(day)
        avg = None if not ms else (math.nan if any(math.isnan(x) for x in ms) else sum(ms) / len(ms))
        out[day] = (day.strftime("%A"), day.isoweekday() % 7 + 1, n, requests.get(day), drops.get(day), avg)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trips)
def test_daily_summary_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(*r, "HighVolume/2019/f.parquet") for r in rows], SCHEMA)
    got = {r.pickup: (r.week, r.week_number, r.trip_count, r.request_count, r.drop_count, r.average_miles)
           for r in demand.daily_summary(trip_days(df, HIGH_VOLUME)).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    for day, g in got.items():
        w = want[day]
        assert g[:5] == w[:5]
        if w[5] is None or g[5] is None:
            assert g[5] is w[5] is None
        elif math.isnan(w[5]):
            assert math.isnan(g[5])
        else:
            assert math.isclose(g[5], w[5], rel_tol=1e-12)
