"""Laws that tie the jobs together, checked over whole tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox.functions.dates import text_day
from farebox.operators import validation
from farebox.plans import demand, lake, profiles, yellow
from farebox.sources.layouts import LAYOUTS
from farebox.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def total(df, col):
    return df.agg(F.sum(col)).collect()[0][0] or 0


def test_trip_counts_sum_to_pickups(spark, root):
    hv = read_table(spark, root, "hv_trips")
    pickups = hv.where(F.col("pickup_datetime").isNotNull()).count()
    assert total(demand.daily_summary(spark, root), "trip_count") == pickups
    assert total(demand.yearly_trip_totals(spark, root), "trip") == pickups
    events = {r.event: r.n for r in demand.daily_event_counts(spark, root)
              .groupBy("event").agg(F.sum("count").alias("n")).collect()}
    assert events == {"pickup": pickups,
                      "request": hv.where(F.col("request_datetime").isNotNull()).count(),
                      "dropoff": hv.where(F.col("dropoff_datetime").isNotNull()).count()}


def test_calendars_sum_to_rows(spark, root):
    assert total(profiles.month_day_counts(spark, root), "count") == read_table(
        spark, root, "hv_trips").count()
    legacy = read_table(spark, root, "yellow_legacy_trips")
    assert total(profiles.legacy_pickup_calendar(spark, root), "count") == legacy.count()
    assert total(profiles.valid_month_days(spark, root), "count") == legacy.where(
        text_day("Trip_Pickup_DateTime").isNotNull()).count()


def test_row_totals_agree(spark, root):
    rows = sum(read_table(spark, root, lay.table).count() for lay in LAYOUTS)
    assert lake.total_row_count(spark, root).collect()[0].total_rows == rows
    assert total(lake.file_row_counts(spark, root), "row_count") == rows
    assert total(lake.service_row_counts(spark, root), "row_count") == rows
    assert total(lake.service_yearly_totals(spark, root), "row_count") == rows


def test_out_of_month_counts_never_exceed_rows(spark, root):
    bad = lake.out_of_month_rows(spark, root).where(
        F.col("null_pickup") + F.col("before_month") + F.col("after_month") > F.col("row_count"))
    assert bad.count() == 0


def test_null_counts_never_exceed_rows(spark, root):
    assert yellow.normalized_null_counts(spark, root).where("null_count > row_count").count() == 0
    assert profiles.lake_null_profile(spark, root).where("null_count > row_count").count() == 0


def test_quarantine_split_keeps_every_row(spark, root, tmp_path):
    out = os.path.join(str(tmp_path), "split")
    quarantined = yellow.legacy_date_quarantine(spark, root, out_dir=out)
    clean = validation.read_clean(spark, out)
    legacy = read_table(spark, root, "yellow_legacy_trips")
    assert clean.count() + quarantined.count() == legacy.count()
    assert clean.where(F.col("pickup_datetime").isNull()).count() == 0
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {
        "missing", "unparsable"}


def test_per_year_summary_written_once_per_year(spark, root, tmp_path):
    out = os.path.join(str(tmp_path), "by_year")
    first = demand.daily_summary_by_year(spark, root, out_dir=out).count()
    again = demand.daily_summary_by_year(spark, root, out_dir=out).count()
    assert first == again == demand.daily_summary_by_year_frame(spark, root).count()
    for folder in os.listdir(out):
        if folder.startswith("source_year="):
            assert len([f for f in os.listdir(os.path.join(out, folder)) if f.endswith(".csv")]) == 1


def test_service_year_csvs_one_file_per_folder(spark, root, tmp_path):
    out = os.path.join(str(tmp_path), "by_service_year")
    result = demand.daily_summary_by_service_year(spark, root, out_dir=out)
    folders = {(r.service, r.source_year) for r in result.select("service", "source_year").distinct().collect()}
    for service, year in folders:
        folder = os.path.join(out, f"service={service}", f"source_year={year}")
        files = [f for f in os.listdir(folder) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(folder, files[0])) as fh:
            assert fh.readline().strip() == ("week,week_number,pickup,trip_count,request_count,"
                                             "drop_count,average_miles")


def test_wide_null_profile_csv_header(spark, root, tmp_path):
    out = os.path.join(str(tmp_path), "nulls")
    back = profiles.write_null_profile(spark, root, out_dir=out)
    stored = [c for c in read_table(spark, root, "yellow_trips").columns if c != "source_file"]
    assert back.columns == ["source_year", *stored]
    folder = sorted(f for f in os.listdir(out) if f.startswith("source_year="))[0]
    csv = [f for f in os.listdir(os.path.join(out, folder)) if f.endswith(".csv")][0]
    with open(os.path.join(out, folder, csv)) as fh:
        assert fh.readline().strip().split(",") == stored


def test_preview_rows_are_input_rows(spark, root):
    hv = read_table(spark, root, "hv_trips")
    for n in (0, 3, 10):
        preview = profiles.preview_rows(spark, root, n)
        assert preview.columns == hv.columns and preview.count() == min(n, hv.count())
        assert preview.exceptAll(hv).count() == 0
