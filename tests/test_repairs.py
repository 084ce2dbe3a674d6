"""Odd input that must not lose rows or fail: broken pages, empty tables, stray types."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from farebox.functions.dates import text_timestamp
from farebox.functions.html_links import scan_page
from farebox.operators.normalize import convert
from farebox.plans import demand, fares
from farebox.plans.catalog import JOBS
from farebox.sources.layouts import FOR_HIRE, trip_days
from farebox.streaming import upsert
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField
from tests.conftest import data_dir

SECTION = "<div class='faq-answers' id='faq2020'>"


@pytest.mark.parametrize("html", [
    f"{SECTION}<![foo[ x ]]><a href=x>", f"{SECTION}<![if !IE]><a href=x>", f"{SECTION}</p></span><a href=x>",
    f"{SECTION}<div/></div><a href=x href=y>", f"<div class='faq-answers' id='faq99999999999'></div>{SECTION}<a href=x>"])
def test_links_survive_broken_markup(html):
    assert [(a[2], a[3]) for a in scan_page(html).anchors] == [("x", [2020])]


def test_any_text_can_be_scanned():
    rng = random.Random(1)
    parts = ["<", ">", "<!", "<![", "]]>", "<!--", "--", "<?", "</", "div", "a ", "href=", "'", '"', "&#", "&", "x", "\n", "[", "<!DOCTYPE"]
    for _ in range(20_000):
        scan_page("".join(rng.choices(parts, k=12)))


def test_every_job_runs_over_empty_tables(spark, scratch_dir):
    for name in os.listdir(data_dir("sf0.001")):
        table = spark.read.parquet(os.path.join(data_dir("sf0.001"), name))
        if name.endswith(("trips.parquet", "files.parquet", "listing_pages.parquet")):
            table.limit(0).write.parquet(os.path.join(scratch_dir, name))
    for name in ("yellow_normalize", "legacy_date_quarantine", "normalized_null_counts", "fare_daily_summary", "daily_summary_by_year"):
        assert JOBS[name](spark, scratch_dir).count() == 0, name
    state = os.path.join(scratch_dir, "state")
    upsert.merge_batch(spark, spark.read.parquet(os.path.join(scratch_dir, "hv_trips.parquet")), state, 0)
    assert upsert.read_daily_by_year(spark, state).count() == 0


def test_times_and_codes(spark):
    row = spark.createDataFrame([("2009-01-04 02:52:00\n", 1.0, 1.5)], "t string, a double, b double").select(
        text_timestamp("t"), *(convert(F.col(c), DoubleType(), StructField("x", StringType())) for c in "ab")).first()
    assert tuple(row) == (None, "1", "1.5")


def test_days_of_instants_ignore_the_session_zone(spark):
    trips = spark.sql("select timestamp '2020-01-01 23:30:00Z' Pickup_datetime, timestamp '2020-01-02 00:30:00Z' "
                      "DropOff_datetime, 'For-HireVehicle/2020/x' source_file")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = trip_days(trips, FOR_HIRE).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.pickup_day, row.dropoff_day) == (dt.date(2020, 1, 1), dt.date(2020, 1, 2))


def test_daily_fares_by_hand(spark, scratch_dir):
    # Made-up amounts.
    day, nan = dt.datetime(2020, 5, 1, 8), float("nan")
    tables = {
        "hv_trips": ("pickup_datetime timestamp_ntz, base_passenger_fare double, tips double, tolls double",
                     [(day, 10.0, 1.0, None), (day, -4.0, 2.0, 0.5), (None, None, None, None)]),
        "yellow_trips": ("tpep_pickup_datetime timestamp_ntz, fare_amount double, tip_amount double, tolls_amount double",
                         [(day, 5.0, 0.0, 0.0)]),
        "yellow_legacy_trips": ("Trip_Pickup_DateTime string, Fare_Amt double, Tip_Amt double, Tolls_Amt double",
                                [("2020-05-01T", 7.0, 1.0, 1.0), ("junk", 3.0, 0.0, 0.0)]),
        "green_trips": ("lpep_pickup_datetime timestamp_ntz, fare_amount double, tip_amount double, tolls_amount double",
                        [(day, nan, 0.0, 0.0)])}
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    got = sorted((str(tuple(r)) for r in fares.fare_daily_summary(spark, scratch_dir).collect()))
    d = repr(day.date())
    assert got == sorted([
        f"('HighVolume', {d}, 2, 10.0, 1, -4.0, 3.0, 0.5)", "('HighVolume', None, 1, 0.0, 0, 0.0, 0.0, 0.0)",
        f"('YellowTaxi', {d}, 2, 12.0, 0, 0.0, 1.0, 1.0)", "('YellowTaxi', None, 1, 3.0, 0, 0.0, 0.0, 0.0)",
        f"('GreenTaxi', {d}, 1, nan, 0, 0.0, 0.0, 0.0)"])


@pytest.mark.parametrize("service", ["HighVolume", "YellowTaxi", "GreenTaxi", "For-HireVehicle"])
def test_any_service_is_summarised_from_a_lake(spark, scratch_dir, service):
    # Made-up trips: two on one day of 2010, one on a day of 2020.
    names = {"HighVolume": ("pickup_datetime", "dropoff_datetime", "trip_miles"),
             "YellowTaxi": ("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance"),
             "GreenTaxi": ("lpep_pickup_datetime", "lpep_dropoff_datetime", "trip_distance"),
             "For-HireVehicle": ("Pickup_datetime", "DropOff_datetime", "unused")}[service]
    for year, days in ((2010, [3, 3]), (2020, [4])):
        rows = [(dt.datetime(year, 1, d, 9), dt.datetime(year, 1, d, 10), 2.0) for d in days]
        columns, kinds = names, ("timestamp_ntz", "timestamp_ntz", "double")
        if service == "YellowTaxi" and year == 2010:
            columns, kinds = ("Trip_Pickup_DateTime", "Trip_Dropoff_DateTime", "Trip_Distance"), ("string", "string", "double")
            rows = [(str(a), str(b), c) for a, b, c in rows]
        schema = ", ".join(f"{c} {k}" for c, k in zip((*columns, "request_datetime"), (*kinds, "timestamp_ntz")))
        spark.createDataFrame([(*r, None) for r in rows], schema).coalesce(1).write.parquet(
            os.path.join(scratch_dir, "lake", service, str(year)))
    got = demand.daily_summary_by_year_from_lake(spark, os.path.join(scratch_dir, "lake"),
                                                 os.path.join(scratch_dir, "out"), service).collect()
    miles = None if service == "For-HireVehicle" else 2.0
    assert sorted((r.source_year, r.pickup, r.trip_count, r.drop_count, r.average_miles) for r in got) == [
        (2010, dt.date(2010, 1, 3), 2, 2, miles), (2020, dt.date(2020, 1, 4), 1, 1, miles)]
