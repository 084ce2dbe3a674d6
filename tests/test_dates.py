"""Strict parsing of text dates and times, with ANSI mode on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions import dates, paths

# Pickup texts made up for the test, most of them deliberately malformed.
TEXTS = ["2009-01-04 02:52:00", "2009-01-04T02:52:00", "null", "", "junk", "#N/A", "2009",
         "0000-00-00 00:00:00", "2009-02-30 00:00:00", "2010-13-01 10:00:00",
         "2009-01-04 24:00:00", "2009-1-04 02:52:00", " 2009-01-04 02:52:00", None]


def test_ansi_is_on(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_text_day_and_timestamp(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = {r.t: (r.d, r.ts) for r in df.select(
        "t", dates.text_day("t").alias("d"), dates.text_timestamp("t").alias("ts")).collect()}
    day = dt.date(2009, 1, 4)
    assert got["2009-01-04 02:52:00"] == (day, dt.datetime(2009, 1, 4, 2, 52))
    assert got["2009-01-04T02:52:00"] == (day, dt.datetime(2009, 1, 4, 2, 52))
    # The date part is fine, the time is not.
    assert got["2009-01-04 24:00:00"] == (day, None)
    for bad in ["null", "", "junk", "#N/A", "2009", "0000-00-00 00:00:00", "2009-02-30 00:00:00",
                "2010-13-01 10:00:00", "2009-1-04 02:52:00", " 2009-01-04 02:52:00", None]:
        assert got[bad] == (None, None), bad


def test_weekday_labels(spark):
    df = spark.createDataFrame([(dt.date(2019, 2, 3),), (dt.date(2019, 2, 9),)], "d date")
    rows = df.select(dates.weekday_name("d"), dates.weekday_number("d"),
                     dates.weekday_ordinal("d")).collect()
    assert [tuple(r) for r in rows] == [("Sunday", 1, 0), ("Saturday", 7, 6)]


def test_month_of_file(spark):
    df = spark.createDataFrame([("HighVolume/2019/fhvhv_tripdata_2019-02.parquet",),
                                ("YellowTaxi/2009/yellow_tripdata_2009-13.parquet",),
                                ("odd/name.parquet",)], "p string")
    got = [r[0] for r in df.select(dates.month_of_file("p")).collect()]
    assert got == [dt.date(2019, 2, 1), None, None]


def test_path_segments(spark):
    df = spark.createDataFrame([("YellowTaxi/2015/yellow_tripdata_2015-03.parquet",),
                                ("short",)], "p string")
    got = [tuple(r) for r in df.select(paths.service_of("p"), paths.source_year_of("p"),
                                       paths.file_name("p")).collect()]
    assert got == [("YellowTaxi", 2015, "yellow_tripdata_2015-03.parquet"), ("short", None, "short")]


def test_link_naming(spark):
    df = spark.createDataFrame([
        ("High Volume For-Hire Vehicle Trip Records", "https://h.example/trip-data/a_2019-01.parquet?download=1"),
        ("For-Hire Vehicle Trip Records", "/trip-data/b.parquet"),
    ], "title string, href string")
    got = [tuple(r) for r in df.select(paths.service_folder_name("title"),
                                       paths.url_file_name("href")).collect()]
    assert got == [("HighVolume", "a_2019-01.parquet?download=1"), ("For-HireVehicle", None)]
    assert df.select(F.lit(1)).count() == 2


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2019, 2, 28),), (None,)], "d date")
    parts = dates.date_parts("d")
    rows = [tuple(r) for r in df.select(parts["year"], parts["month"], parts["day"]).collect()]
    assert rows == [(2019, 2, 28), (None, None, None)]


def test_wall_clock_ignores_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = []
        for zone in ("UTC", "Asia/Seoul", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.sql("SELECT TIMESTAMP_LTZ'2019-02-01 09:05:18 UTC' AS t")
            got.append(tuple(df.select(dates.wall_clock("t"),
                                       dates.wall_clock("t", "America/New_York")).collect()[0]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert set(got) == {(dt.datetime(2019, 2, 1, 9, 5, 18), dt.datetime(2019, 2, 1, 4, 5, 18))}
