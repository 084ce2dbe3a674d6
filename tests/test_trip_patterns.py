"""Jobs that find patterns in trips, by hand on made-up trips and by their promises on the given tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.plans import anomalies, flow, pooling, quotes, travel_times
from farebox.plans.zones import ZONED
from farebox.sources.layouts import GREEN, HIGH_VOLUME, LAYOUTS
from farebox.sources.tables import read_table
from farebox.streaming import silence, zone_board
from tests.conftest import data_dir
from tests.made_up import made_up

DAY = dt.datetime(2024, 3, 5)


def trip(pickup, zone=1, to=2, **more) -> dict:
    return {"pickup_datetime": pickup, "PULocationID": zone, "DOLocationID": to, "source_file": "HighVolume/2024/x_2024-03.parquet", **more}


def test_chains_of_shareable_trips(spark, scratch_dir):
    at = lambda minutes: DAY + dt.timedelta(minutes=minutes)
    # Three in a chain over midnight, a gap just over ten minutes, a pair exactly ten apart, and a repeated row.
    rows = [trip(at(-9)), trip(at(-1)), trip(at(5)), trip(at(16)), trip(at(26)), trip(at(26)), trip(at(0), 2, 1), trip(None)]
    rows += [trip(at(2000), 3, 3, trip_miles=float(i)) for i in range(5)]
    made_up(spark, scratch_dir, HIGH_VOLUME, rows)
    assert sorted(map(tuple, pooling.shareable_trips(spark, scratch_dir).collect())) == [(1, 2, 5, 2), (2, 1, 1, 0), (3, 3, 5, 2)]
    wider = pooling.shareable_trips(spark, scratch_dir, dt.timedelta(minutes=11)).where("pickup_zone = 1").first()
    assert tuple(wider) == (1, 2, 5, 2)
    narrow = pooling.shareable_trips(spark, scratch_dir, dt.timedelta(minutes=7)).where("pickup_zone = 1").first()
    assert tuple(narrow) == (1, 2, 5, 1)


def test_board_follows_arriving_trips(spark, scratch_dir):
    out, hour = os.path.join(scratch_dir, "out"), dt.timedelta(hours=1)
    first = [trip(DAY + dt.timedelta(minutes=14, seconds=59)), trip(dt.datetime(2037, 1, 1)), trip(None)]
    made_up(spark, scratch_dir, HIGH_VOLUME, first)
    board = {(r.zone, r.window_start): (r.pickups, r.late_pickups) for r in zone_board.live_zone_board(spark, scratch_dir, out).collect()}
    quarters = [DAY - i * hour / 4 for i in range(4)]
    assert {k: v for k, v in board.items() if k[1].year == 2024} == {(1, q): (1, 0) for q in quarters} and len(board) == 8
    # More trips arrive after a stop: one in the same quarter, one from before its file's month.
    made_up(spark, scratch_dir, HIGH_VOLUME, [trip(DAY), trip(dt.datetime(2024, 2, 29, 23, 59))])
    for _ in range(2):  # a run without new trips changes nothing
        board = {(r.zone, r.window_start): (r.pickups, r.late_pickups) for r in zone_board.live_zone_board(spark, scratch_dir, out).collect()}
        assert [board[1, q] for q in quarters] == [(2, 0)] * 4 and board[1, dt.datetime(2024, 2, 29, 23, 45)] == (0, 1)
        assert sum(map(sum, board.values())) == 4 * 4


def test_silences_whatever_the_order_of_arrival(spark, scratch_dir):
    day = lambda n, **x: dt.datetime(2024, 3, 1) + dt.timedelta(days=n, **x)
    fhv = next(x for x in LAYOUTS if x.table == "fhv_trips")
    ride = lambda base, pickup: {"Dispatching_base_num": base, "Pickup_datetime": pickup, "source_file": "For-HireVehicle/2024/f_2024-03.parquet"}
    out = os.path.join(scratch_dir, "out")
    made_up(spark, scratch_dir, fhv, [ride("B1", day(0)), ride("b1 ", day(14)), ride("B2", day(7, microseconds=1)), ride("B1", dt.datetime(2037, 1, 1))])
    got = lambda: sorted(map(tuple, silence.silent_bases(spark, scratch_dir, out).collect()), key=str)
    assert got() == [("B1", day(0), day(0), day(14), 1)]
    # A trip between the two, exactly a week from each, joins the periods; B3 has been silent for long enough.
    made_up(spark, scratch_dir, fhv, [ride("B1", day(7)), ride("B3", day(6)), ride("B3", day(6)), ride("B2", day(14))])
    assert got() == [("B3", day(6), day(6), None, 2)]
    assert got() == [("B3", day(6), day(6), None, 2)]


def test_unusual_days(spark, scratch_dir):
    for layout in (*LAYOUTS, GREEN):
        made_up(spark, scratch_dir, layout, [])
    # Two trips every Tuesday of March and April but one, which has fourteen; a stray one in 2037.
    times = [DAY + dt.timedelta(weeks=w, hours=h) for w in range(8) for h in range(14 if w == 3 else 2)] + [dt.datetime(2037, 3, 3)]
    made_up(spark, scratch_dir, HIGH_VOLUME, [trip(t) for t in times] + [trip(None) | {"source_file": "HighVolume/2024/x_2024-04.parquet"}])
    days = {r.day: tuple(r)[2:] for r in anomalies.demand_anomalies(spark, scratch_dir).collect()}
    assert len(days) == 61 and days[dt.date(2024, 3, 26)] == (14, 2.0, 1.0, True)
    assert days[dt.date(2024, 3, 5)] == (2, 2.0, 1.0, False) and days[dt.date(2024, 3, 6)] == (0, 0.0, 1.0, False)
    assert [d for d, x in days.items() if x[3]] == [dt.date(2024, 3, 26)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flow_matches_solved_equations(spark, scale):
    trips = defaultdict(int)
    for layout in ZONED:
        for a, b in read_table(spark, data_dir(scale), layout.table).select("PULocationID", "DOLocationID").collect():
            if a is not None and b is not None:
                trips[a, b] += 1
    zones = sorted({z for pair in trips for z in pair})
    place, moves = {z: i for i, z in enumerate(zones)}, np.zeros((len(zones), len(zones)))
    for (a, b), n in trips.items():
        moves[place[b], place[a]] += n
    out, into = moves.sum(axis=0), moves.sum(axis=1)
    chances = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(zones))
    # From a zone that no trip leaves, every zone is as likely.
    matrix = chances * np.where(out > 0, flow.FOLLOW, 1) + np.where(out > 0, (1 - flow.FOLLOW) / len(zones), 0)
    system = np.vstack([matrix - np.eye(len(zones)), np.ones(len(zones))])
    scores = np.linalg.lstsq(system, np.append(np.zeros(len(zones)), 1), rcond=None)[0]
    got = {r.zone: r for r in flow.zone_flow_rank(spark, data_dir(scale)).collect()}
    assert sorted(got) == zones and sum(r.score for r in got.values()) == pytest.approx(1)
    assert [got[z].score for z in zones] == pytest.approx(list(scores), abs=1e-10)
    assert [(got[z].trips_out, got[z].trips_in) for z in zones] == list(zip(out.astype(int).tolist(), into.astype(int).tolist()))


def test_stored_summaries_answer_every_period(spark, scratch_dir):
    root, durations = data_dir("sf0.1"), defaultdict(list)
    for layout in ZONED:
        zone_1 = read_table(spark, root, layout.table).where("PULocationID in (7, 161)")
        for zone, a, b in zone_1.select("PULocationID", layout.pickup, layout.dropoff).collect():
            if a and b and b > a:
                seconds = (b - a).total_seconds()
                for key in (("month", a.month), ("quarter", (a.month + 2) // 3 * 3 - 2), ("year", 1)):
                    durations[zone, key[0], dt.date(a.year, key[1], 1)].append(seconds)
    travel_times.write_sketches(spark, root, os.path.join(scratch_dir, "sketches"))
    rows = travel_times.read_periods(spark, os.path.join(scratch_dir, "sketches")).where("pickup_zone in (7, 161)").collect()
    assert {tuple(r)[:3]: r.trip_count for r in rows} == {k: len(v) for k, v in durations.items()}
    for r in rows:
        known = np.array(durations[tuple(r)[:3]])
        assert r.median_seconds <= r.slow_seconds
        for q, value in ((0.5, r.median_seconds), (0.9, r.slow_seconds)):
            assert (known <= value).mean() >= q - 0.02 and (known < value).mean() <= q + 0.02


def test_quotes_are_good_and_know_only_the_past(spark, scratch_dir):
    trips = read_table(spark, data_dir("sf0.1"), "hv_trips")
    start = dt.datetime(2024, 12, 1)
    rows = quotes.fare_estimates(spark, data_dir("sf0.1")).collect()
    assert len(rows) == trips.where(F.col("pickup_datetime") >= F.lit(start)).count()
    assert all(r.estimate == r.estimate and abs(r.estimate) < float("inf") for r in rows)
    known = [(r.base_passenger_fare, r.estimate) for r in rows if r.base_passenger_fare is not None and r.base_passenger_fare == r.base_passenger_fare]
    median = trips.where((F.col("pickup_datetime") < F.lit(start)) & ~F.isnan("base_passenger_fare")).agg(F.median("base_passenger_fare")).first()[0]
    # Quotes promise to be a fifth better than always naming the median fare.
    assert sum(abs(f - e) for f, e in known) <= 0.8 * sum(abs(f - median) for f, _ in known)
    later = F.col("pickup_datetime") >= F.lit(start)
    changed = trips.withColumns({"base_passenger_fare": F.when(later, F.lit(1e6)).otherwise(F.col("base_passenger_fare")),
                                 "dropoff_datetime": F.when(later, None).otherwise(F.col("dropoff_datetime"))})
    changed.write.parquet(os.path.join(scratch_dir, "hv_trips.parquet"))
    key = lambda r: (r.pickup_datetime, r.PULocationID, r.DOLocationID, str(r.trip_miles), r.estimate)
    assert sorted(map(key, rows)) == sorted(map(key, quotes.fare_estimates(spark, scratch_dir).collect()))
