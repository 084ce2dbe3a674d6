"""Jobs over a handful of made-up trips, with every expected row written out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from farebox.plans.catalog import JOBS
from farebox.sources.layouts import FOR_HIRE, GREEN, HIGH_VOLUME, YELLOW, YELLOW_LEGACY
from tests.made_up import made_up

TUESDAY, WEDNESDAY, SUNDAY = dt.date(2024, 3, 5), dt.date(2024, 3, 6), dt.date(2009, 2, 1)
MARCH = dt.date(2024, 3, 1)


def at(day: dt.date, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour, minute))


@pytest.fixture(scope="module")
def root(spark):
    """Three high-volume trips, one yellow one, two old yellow ones (one undated) and two for-hire ones."""
    folder = tempfile.mkdtemp(prefix="farebox-small-")
    hv = {"PULocationID": 1, "DOLocationID": 2, "source_file": "HighVolume/2024/h_2024-03.parquet"}
    made_up(spark, folder, HIGH_VOLUME, [
        hv | {"hvfhs_license_num": "HV0031", "request_datetime": at(TUESDAY, 9, 50), "pickup_datetime": at(TUESDAY, 10),
              "dropoff_datetime": at(TUESDAY, 10, 30), "trip_miles": 2.0, "base_passenger_fare": 10.0, "driver_pay": 7.0,
              "shared_request_flag": "Y", "shared_match_flag": "N", "wav_request_flag": "Y"},
        hv | {"hvfhs_license_num": "HV0031", "request_datetime": at(TUESDAY, 10, 40), "pickup_datetime": at(TUESDAY, 11),
              "dropoff_datetime": at(TUESDAY, 11, 10), "trip_miles": 4.0, "base_passenger_fare": 20.0, "wav_request_flag": "N"},
        hv | {"hvfhs_license_num": "HV0032", "request_datetime": at(WEDNESDAY, 12, 5), "pickup_datetime": at(WEDNESDAY, 12),
              "dropoff_datetime": at(WEDNESDAY, 12, 20)}])
    made_up(spark, folder, YELLOW, [{
        "tpep_pickup_datetime": at(TUESDAY, 23, 50), "tpep_dropoff_datetime": at(WEDNESDAY, 0, 30), "trip_distance": 3.0,
        "PULocationID": 1, "DOLocationID": 2, "source_file": "YellowTaxi/2024/y_2024-03.parquet"}])
    made_up(spark, folder, YELLOW_LEGACY, [
        {"vendor_name": "MTR", "Trip_Pickup_DateTime": "2009-02-01 10:00:00", "source_file": "YellowTaxi/2009/y_2009-02.parquet"},
        {"vendor_name": "MTR", "Trip_Pickup_DateTime": "junk", "source_file": "YellowTaxi/2009/y_2009-02.parquet"}])
    hire = {"source_file": "For-HireVehicle/2024/f_2024-03.parquet", "PULocationID": 1}
    made_up(spark, folder, FOR_HIRE, [
        hire | {"Dispatching_base_num": "b1 ", "Pickup_datetime": at(TUESDAY, 8), "SR_Flag": 1},
        hire | {"Dispatching_base_num": "B1", "Pickup_datetime": at(TUESDAY, 9)}])
    made_up(spark, folder, GREEN, [])
    return folder


TUE, WED, SUN = ("Tuesday", 3, TUESDAY), ("Wednesday", 4, WEDNESDAY), ("Sunday", 1, SUNDAY)
EXPECTED = {
    "service_daily_summary": [
        ("HighVolume", *TUE, 2, 2, 2, 3.0), ("HighVolume", *WED, 1, 1, 1, None), ("YellowTaxi", *TUE, 1, None, None, 3.0),
        ("YellowTaxi", *SUN, 1, None, None, None), ("For-HireVehicle", *TUE, 2, None, None, None)],
    "service_weekday_profile": [
        ("YellowTaxi", "Sunday", 0, None, 1.0), ("YellowTaxi", "Tuesday", 2, 3.0, 1.0), ("HighVolume", "Tuesday", 2, 3.0, 2.0),
        ("HighVolume", "Wednesday", 3, None, 1.0), ("For-HireVehicle", "Tuesday", 2, None, 2.0)],
    "weekday_profile_by_year": [(2024, "Tuesday", 2, 3.0, 2.0), (2024, "Wednesday", 3, None, 1.0)],
    "zone_daily_pickups": [(TUESDAY, 1, 2, 3.0), (WEDNESDAY, 1, 1, None)],
    "base_daily_trips": [("B1", TUESDAY, 2, 1)],
    "company_monthly_report": [("HV0031", MARCH, 2, 1, 0, 1, 900.0, 600.0, 30.0, 7.0), ("HV0032", MARCH, 1, 0, 0, 0, None, None, 0.0, 0.0)],
    "zone_market_share": [(MARCH, 1, "HighVolume", 3, 0.5), (MARCH, 1, "YellowTaxi", 1, 1 / 6), (MARCH, 1, "For-HireVehicle", 2, 1 / 3)],
    "zone_travel_times": [(1, 2, 4, 1200.0, 2400.0)],
    "calendar_preview": [(None, None, 1), (2, 1, 1)],
    "pickup_calendar_by_year": [(2009, None, None, 1), (2009, 2, 1, 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_by_hand(spark, root, name):
    assert sorted(map(tuple, JOBS[name](spark, root).collect()), key=str) == sorted(EXPECTED[name], key=str)


def test_null_counts_by_hand(spark, root):
    rows = [r for r in JOBS["yellow_null_profile_by_year"](spark, root).collect() if r.row_count]
    counts = {(r.source_year, r.column_name): (r.null_count, r.row_count) for r in rows}
    filled = {(2024, c) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "PULocationID", "DOLocationID")}
    filled |= {(2009, "vendor_name"), (2009, "Trip_Pickup_DateTime")}
    assert {k for k, (nulls, _) in counts.items() if not nulls} == filled
    assert {(k[0], v) for k, v in counts.items() if k not in filled} == {(2024, (1, 1)), (2009, (2, 2))}
