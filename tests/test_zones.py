"""The demand forecast's promises, and the peak of made-up trips by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import fleet, unified, zones
from farebox.sources.layouts import GREEN, LAYOUTS
from farebox.sources.tables import read_table
from tests.conftest import data_dir

START, HORIZON = dt.datetime(2024, 12, 1), dt.timedelta(days=28)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_weeks(spark, scale):
    rows = {(r.zone, r.hour): r for r in zones.zone_demand_forecast(spark, data_dir(scale)).collect()}
    trips = read_table(spark, data_dir(scale), "hv_trips").select("PULocationID", "pickup_datetime").collect()
    earlier = dict.fromkeys(rows, 0)
    for zone, time in trips:
        if time and START - HORIZON <= time < START:
            earlier[zone, time.replace(minute=0, second=0, microsecond=0) + HORIZON] += 1
    assert len(rows) == len({t[0] for t in trips}) * 28 * 24
    assert sum(r.actual for r in rows.values()) == sum(bool(t and START <= t < START + HORIZON) for _, t in trips)
    assert all(r.forecast >= 0 for r in rows.values())
    total = sum(earlier.values())
    assert total / 2 <= sum(r.forecast for r in rows.values()) <= total * 2
    error = sum((r.forecast - r.actual) ** 2 for r in rows.values())
    assert error <= 0.8 * sum((earlier[k] - r.actual) ** 2 for k, r in rows.items())


def test_forecast_ignores_later_trips(spark, scratch_dir):
    trips = read_table(spark, data_dir("sf0.001"), "hv_trips")
    later = trips.withColumn("pickup_datetime", F.when(F.col("pickup_datetime") < F.lit(START), F.col("pickup_datetime")))
    later.write.parquet(os.path.join(scratch_dir, "hv_trips.parquet"))
    a, b = (sorted((r.zone, r.hour, round(r.forecast, 9)) for r in zones.zone_demand_forecast(spark, d).collect())
            for d in (data_dir("sf0.001"), scratch_dir))
    assert a == b


def test_peak_by_hand(spark, scratch_dir):
    for layout in (*LAYOUTS, GREEN):
        table = read_table(spark, data_dir("sf0.001"), layout.table).limit(0)
        if layout is GREEN:
            # Made-up trips: two overlap on the 1st, one of them runs until midnight of the 4th.
            times = [("2020-01-01 10:00", "2020-01-01 11:00"), ("2020-01-01 10:30", "2020-01-04 00:00"),
                     ("2020-01-01 11:00", "2020-01-01 11:30"), ("2020-01-02 09:00", "2020-01-02 09:00")]
            table = spark.createDataFrame(times, "a string, b string").select(
                F.col("a").cast("timestamp_ntz").alias(GREEN.pickup), F.col("b").cast("timestamp_ntz").alias(GREEN.dropoff),
                F.lit("GreenTaxi/2020/x").alias("source_file"))
        table.write.parquet(os.path.join(scratch_dir, f"{layout.table}.parquet"))
    day = dt.datetime(2020, 1, 1)
    assert sorted(tuple(r) for r in fleet.peak_active_trips(spark, scratch_dir).collect()) == [
        ("GreenTaxi", day.date(), 2, day.replace(hour=10, minute=30)),
        ("GreenTaxi", dt.date(2020, 1, 2), 1, dt.datetime(2020, 1, 2)),
        ("GreenTaxi", dt.date(2020, 1, 3), 1, dt.datetime(2020, 1, 3))]


def test_clean_and_quarantined_trips_are_the_distinct_rows(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    clean = unified.unified_trips(spark, data_dir("odd"), out).count()
    tables = [x.table for x in (*LAYOUTS, GREEN)]
    quarantined = sum(spark.read.parquet(os.path.join(out, "quarantined", t)).count() for t in tables)
    assert clean + quarantined == sum(read_table(spark, data_dir("odd"), t).distinct().count() for t in tables)
