"""Small goldens for the daily summary and its rollups, built from six trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import demand, profiling, rollups
from farebox.sources.layouts import HIGH_VOLUME, pickup_times, trip_days

SCHEMA = ("request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, "
          "dropoff_datetime timestamp_ntz, trip_miles double, source_file string")


def t(day, hh, mm):
    return dt.datetime(2019, 2, day, hh, mm)


# Six trips in February 2019: midnight crossings, a null request, null miles,
# and a trip with a request but no pickup or drop-off.
SIX_TRIPS = [
    (t(1, 23, 50), t(1, 23, 55), t(2, 0, 10), 2.0),
    (t(1, 9, 0), t(1, 9, 5), t(1, 9, 15), 4.0),
    (t(1, 23, 58), t(2, 0, 3), t(2, 0, 20), None),
    (None, t(3, 23, 50), t(4, 0, 5), 1.0),
    (t(8, 10, 0), t(8, 10, 5), t(8, 10, 30), 9.0),
    (t(8, 11, 0), None, None, 50.0),
]


@pytest.fixture()
def days(spark):
    rows = [(*r, "HighVolume/2019/fhvhv_tripdata_2019-02.parquet") for r in SIX_TRIPS]
    return trip_days(spark.createDataFrame(rows, SCHEMA), HIGH_VOLUME)


def test_daily_summary_golden(days):
    got = sorted((tuple(r) for r in demand.daily_summary(days).collect()), key=lambda r: r[2])
    assert got == [
        ("Friday", 6, dt.date(2019, 2, 1), 2, 3, 1, 3.0),
        ("Saturday", 7, dt.date(2019, 2, 2), 1, None, 2, None),
        ("Sunday", 1, dt.date(2019, 2, 3), 1, None, None, 1.0),
        ("Friday", 6, dt.date(2019, 2, 8), 1, 2, 1, 9.0),
    ]


def test_join_form_equals_single_pass(days):
    single = demand.daily_summary(days).drop("week", "week_number")
    joined = demand.join_daily_metrics(days)
    assert single.exceptAll(joined).count() == 0
    assert joined.exceptAll(single).count() == 0


def test_null_day_group_of_miles_and_count(days):
    rows = {r.pickup: r for r in demand.daily_miles_and_count(days).collect()}
    assert rows[None].pickup_total == 0
    assert rows[None].average_miles == 50.0
    avg = {r.pickup: r.average_miles for r in demand.daily_average_miles(days).collect()}
    assert avg[None] == 50.0 and avg[dt.date(2019, 2, 2)] is None


def test_weekday_means_are_unweighted(days):
    daily = demand.daily_summary(days)
    miles = {r.week: r.average_miles for r in rollups.weekday_average_miles(daily).collect()}
    trips = {r.week: r.trip_count for r in rollups.weekday_average_trips(daily).collect()}
    assert miles["Friday"] == pytest.approx(6.0)
    assert trips["Friday"] == pytest.approx(1.5)
    dow = {r.week: r.sort_dow for r in rollups.weekday_profile(daily).collect()}
    assert dow == {"Friday": 5, "Saturday": 6, "Sunday": 0}


def test_yearly_totals_count_pickups_only(days):
    daily = demand.daily_summary(days, ["source_year"])
    assert [tuple(r) for r in rollups.yearly_trip_totals(daily).collect()] == [(2019, 2019, 5)]


def test_event_counts_sum_to_non_null_times(days):
    counts = {r.event: r.total for r in demand.daily_event_counts(days)
              .groupBy("event").agg(F.sum("count").alias("total")).collect()}
    assert counts == {"pickup": 5, "request": 5, "dropoff": 5}


def test_null_counts_one_per_column(spark):
    df = spark.createDataFrame([(*r, "x") for r in SIX_TRIPS], SCHEMA)
    row = profiling.null_counts(df, exclude=["source_file"]).collect()[0].asDict()
    assert row == {"request_datetime": 1, "pickup_datetime": 1, "dropoff_datetime": 1,
                   "trip_miles": 1}


def test_null_counts_zero_on_empty_input_and_odd_names(spark):
    df = spark.createDataFrame([], "`a.b` string, `c d` double")
    row = profiling.null_counts(df).collect()[0]
    assert tuple(row) == (0, 0) and row.__fields__ == ["a.b", "c d"]


def test_nan_and_text_null_are_values(spark):
    df = spark.createDataFrame([("null", float("nan")), ("", None), (" ", 1.0)], "s string, x double")
    assert tuple(profiling.null_counts(df).collect()[0]) == (0, 1)


def test_nan_mile_makes_the_day_nan(spark):
    rows = [(t(1, 9, 0), t(1, 9, 5), t(1, 9, 15), float("nan"), "HighVolume/2019/f.parquet"),
            (t(1, 9, 0), t(1, 9, 5), t(1, 9, 15), 1.0, "HighVolume/2019/f.parquet")]
    days = trip_days(spark.createDataFrame(rows, SCHEMA), HIGH_VOLUME)
    (row,) = demand.daily_summary(days).collect()
    assert row.average_miles != row.average_miles


def test_summary_ignores_session_time_zone_and_partitioning(spark, days):
    base = sorted(tuple(r) for r in demand.daily_summary(days).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        shifted = sorted(tuple(r) for r in demand.daily_summary(days.repartition(3)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == base


def test_hourly_profile_counts_empty_hours_as_zero(spark):
    rows = [(*r, "HighVolume/2019/fhvhv_tripdata_2019-02.parquet") for r in SIX_TRIPS]
    times = pickup_times(spark.createDataFrame(rows, SCHEMA), HIGH_VOLUME)
    got = {(r.week, r.hour): r.trip_count for r in demand.hourly_profile(times).collect()}
    assert len(got) == 3 * 24
    # Two Fridays with pickups: 1 February at 09:05 and 23:55, 8 February at 10:05.
    assert got[("Friday", 9)] == 0.5 and got[("Friday", 10)] == 0.5 and got[("Friday", 23)] == 0.5
    assert got[("Friday", 0)] == 0.0
    assert got[("Saturday", 0)] == 1.0
