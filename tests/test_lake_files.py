"""Round trips through real folders: the lake reader, the listing, summary CSVs, drift."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from farebox.operators import demand, inventory, normalize
from farebox.sources import lake, summary_csv
from farebox.sources.layouts import HIGH_VOLUME, trip_days

HV = ("request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, "
      "dropoff_datetime timestamp_ntz, trip_miles double")


def write_file(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path + ".dir")
    part = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
    os.replace(os.path.join(path + ".dir", part), path)


def build_lake(spark, root):
    """A small lake of made-up trips: a December file with a New Year drop-off and a stray
    2008 pickup, a January file, and an empty February file."""
    os.makedirs(f"{root}/HighVolume/2019")
    os.makedirs(f"{root}/HighVolume/2020")
    ts = dt.datetime
    write_file(spark, [(None, ts(2019, 12, 31, 23, 50), ts(2020, 1, 1, 0, 10), 2.0),
                       (None, ts(2008, 5, 1, 10, 0), ts(2008, 5, 1, 10, 20), 1.0)], HV,
               f"{root}/HighVolume/2019/fhvhv_tripdata_2019-12.parquet")
    write_file(spark, [(ts(2020, 1, 1, 7, 55), ts(2020, 1, 1, 8, 0), ts(2020, 1, 1, 8, 30), 4.0)], HV,
               f"{root}/HighVolume/2020/fhvhv_tripdata_2020-01.parquet")
    write_file(spark, [], HV, f"{root}/HighVolume/2020/fhvhv_tripdata_2020-02.parquet")


def test_read_lake_and_listing(spark, scratch_dir):
    build_lake(spark, scratch_dir)
    every = lake.read_lake(spark, scratch_dir, "HighVolume")
    assert sorted(r.source_file for r in every.collect()) == [
        "HighVolume/2019/fhvhv_tripdata_2019-12.parquet",
        "HighVolume/2019/fhvhv_tripdata_2019-12.parquet",
        "HighVolume/2020/fhvhv_tripdata_2020-01.parquet"]
    one = lake.read_lake(spark, scratch_dir, "HighVolume", 2019)
    assert {r.source_year for r in one.collect()} == {2019} and one.count() == 2
    listing = lake.list_lake_files(spark, scratch_dir)
    assert listing.count() == 3
    per_file = inventory.rows_per_file(every)
    counts = {r.path: r.row_count for r in inventory.file_row_counts(listing, per_file).collect()}
    assert counts["HighVolume/2020/fhvhv_tripdata_2020-02.parquet"] == 0
    assert sum(counts.values()) == 3


def test_folders_named_by_key_and_value(spark, scratch_dir):
    build_lake(spark, f"{scratch_dir}/plain")
    plain = lake.read_lake(spark, f"{scratch_dir}/plain", "HighVolume")
    (plain.drop("source_file").withColumn("service", F.lit("HighVolume"))
     .write.partitionBy("service", "source_year").parquet(f"{scratch_dir}/keyed"))
    keyed = lake.read_lake(spark, f"{scratch_dir}/keyed", "HighVolume")
    assert keyed.drop("source_file").exceptAll(plain.drop("source_file")).count() == 0 and keyed.count() == 3
    assert lake.read_lake(spark, f"{scratch_dir}/keyed", "HighVolume", 2019).count() == 2
    rows = lake.lake_file_rows(spark, f"{scratch_dir}/keyed").collect()
    assert {r.source_file.rsplit("/", 1)[0] for r in rows} == {"HighVolume/2019", "HighVolume/2020"}


def test_year_folders_stay_apart(spark, scratch_dir):
    build_lake(spark, scratch_dir)
    days = trip_days(lake.read_lake(spark, scratch_dir, "HighVolume"), HIGH_VOLUME)
    by_year = {(r.source_year, r.pickup): r for r in demand.daily_summary(days, ["source_year"]).collect()}
    # The December file's 1 January drop-off stays in 2019, which has no 1 January pickup.
    assert (2019, dt.date(2020, 1, 1)) not in by_year
    assert by_year[(2020, dt.date(2020, 1, 1))].drop_count == 1
    assert by_year[(2019, dt.date(2008, 5, 1))].trip_count == 1


def test_summary_csv_round_trip_and_rerun(spark, scratch_dir):
    build_lake(spark, scratch_dir)
    days = trip_days(lake.read_lake(spark, scratch_dir, "HighVolume"), HIGH_VOLUME)
    frame = demand.daily_summary(days, ["source_year"])
    out = os.path.join(scratch_dir, "summary")
    summary_csv.write_summary_csv(frame, out)
    summary_csv.write_summary_csv(frame, out)
    for year in ("2019", "2020"):
        files = [f for f in os.listdir(f"{out}/source_year={year}") if f.endswith(".csv")]
        assert len(files) == 1
        lines = open(f"{out}/source_year={year}/{files[0]}").read().splitlines()
        assert lines[0] == "week,week_number,pickup,trip_count,request_count,drop_count,average_miles"
        assert lines[1:] == sorted(lines[1:], key=lambda s: s.split(",")[2])
        if year == "2019":
            assert all(",," in line for line in lines[1:])
    back = summary_csv.read_summary_csv(spark, out).drop("summary_file")
    assert back.exceptAll(frame).count() == 0 and frame.exceptAll(back).count() == 0


def test_total_rows_without_reading_columns(spark, scratch_dir):
    build_lake(spark, scratch_dir)
    every = lake.read_lake(spark, scratch_dir, "HighVolume")
    assert inventory.total_row_count([every, every.limit(0)]).collect()[0].total_rows == 3
    empty = spark.createDataFrame([], "x int")
    assert inventory.total_row_count([empty]).collect()[0].total_rows == 0


def test_normalize_handles_drift(spark):
    current = spark.createDataFrame(
        [(2, 1.7, float("nan"), 7.5, "YellowTaxi/2015/y.parquet")],
        "VendorID bigint, passenger_count double, trip_distance double, AIRPORT_FEE double, source_file string")
    legacy = spark.createDataFrame(
        [("CMT", " Credit ", 3, "2009-01-04T02:52:00", "YellowTaxi/2009/y.parquet"),
         ("VTS", "Bitcoin", None, "2009-02-30 00:00:00", "YellowTaxi/2009/y.parquet")],
        "vendor_name string, Payment_Type string, Passenger_Count bigint, "
        "Trip_Pickup_DateTime string, source_file string")
    rows = (normalize.normalize_trips(current).unionByName(normalize.normalize_trips(legacy))
            .orderBy("source_year", "vendor_id").collect())
    assert [r.vendor_id for r in rows] == ["CMT", "VTS", "2"]
    assert rows[2].passenger_count == 1 and rows[2].airport_fee == 7.5
    assert rows[2].trip_distance != rows[2].trip_distance
    assert rows[0].payment_type == 1 and rows[1].payment_type is None
    assert rows[0].pickup_datetime == dt.datetime(2009, 1, 4, 2, 52)
    assert rows[1].pickup_datetime is None
    assert list(rows[0].asDict())[:2] == ["vendor_id", "pickup_datetime"]
    assert len(rows[0]) == 21 and rows[0].congestion_surcharge is None


def test_out_of_month_and_gaps(spark):
    files = spark.createDataFrame([("HighVolume/2019/f_2019-02.parquet",)], "path string")
    ts = dt.datetime
    trips = spark.createDataFrame(
        [(ts(2019, 2, d, 9, 0), "HighVolume/2019/f_2019-02.parquet") for d in range(2, 29)]
        + [(ts(2019, 1, 30, 9, 0), "HighVolume/2019/f_2019-02.parquet"),
           (ts(2019, 3, 1, 0, 5), "HighVolume/2019/f_2019-02.parquet"),
           (None, "HighVolume/2019/f_2019-02.parquet")],
        "pickup_datetime timestamp_ntz, source_file string")
    days = trips.select("source_file", F.to_date("pickup_datetime").alias("pickup_day"))
    (row,) = inventory.out_of_month_rows(files, days).collect()
    assert tuple(row) == ("HighVolume/2019/f_2019-02.parquet", 30, 1, 1, 1)
    gaps = [r.missing_day for r in inventory.pickup_day_gaps(files, days).collect()]
    assert gaps == [dt.date(2019, 2, 1)]


def test_lake_rows_across_conflicting_layouts(spark, scratch_dir):
    build_lake(spark, scratch_dir)
    os.makedirs(f"{scratch_dir}/YellowTaxi/2009")
    # Same column, different physical types: a plain read of both files would fail.
    write_file(spark, [(1,), (2,)], "passenger_count bigint",
               f"{scratch_dir}/YellowTaxi/2009/yellow_tripdata_2009-01.parquet")
    write_file(spark, [(1.5,)], "passenger_count double",
               f"{scratch_dir}/YellowTaxi/2009/yellow_tripdata_2009-02.parquet")
    counts = {r.source_file: r.rows for r in lake.lake_file_rows(spark, scratch_dir).collect()}
    assert counts == {
        "HighVolume/2019/fhvhv_tripdata_2019-12.parquet": 2,
        "HighVolume/2020/fhvhv_tripdata_2020-01.parquet": 1,
        "YellowTaxi/2009/yellow_tripdata_2009-01.parquet": 2,
        "YellowTaxi/2009/yellow_tripdata_2009-02.parquet": 1,
    }
    listing = lake.list_lake_files(spark, scratch_dir)
    rows = lake.lake_file_rows(spark, scratch_dir)
    per_service = {r.service: (r.file_count, r.row_count)
                   for r in inventory.service_row_counts(listing, rows).collect()}
    assert per_service == {"HighVolume": (3, 3), "YellowTaxi": (2, 3)}


def test_mixed_layouts_read_per_layout(spark, scratch_dir):
    from farebox.sources import layout_groups

    os.makedirs(f"{scratch_dir}/YellowTaxi/2009")
    os.makedirs(f"{scratch_dir}/YellowTaxi/2015")
    write_file(spark, [("VTS", "2009-01-04 02:52:00", 2, "Cash")],
               "vendor_name string, Trip_Pickup_DateTime string, Passenger_Count bigint, "
               "Payment_Type string", f"{scratch_dir}/YellowTaxi/2009/yellow_tripdata_2009-01.parquet")
    # One folder, two physical types for passenger_count, and the fee in two spellings.
    write_file(spark, [(1, 3, 2.5)], "VendorID bigint, passenger_count bigint, airport_fee double",
               f"{scratch_dir}/YellowTaxi/2015/yellow_tripdata_2015-01.parquet")
    write_file(spark, [(2, 4.9, 1.25)], "VendorID bigint, passenger_count double, Airport_fee double",
               f"{scratch_dir}/YellowTaxi/2015/yellow_tripdata_2015-02.parquet")
    assert layout_groups.file_layouts(spark, scratch_dir, "YellowTaxi").select("layout").distinct().count() == 3
    rows = layout_groups.read_normalized(spark, scratch_dir, "YellowTaxi").orderBy("vendor_id").collect()
    assert [(r.vendor_id, r.passenger_count, r.airport_fee, r.payment_type, r.source_year) for r in rows] == [
        ("1", 3, 2.5, None, 2015), ("2", 4, 1.25, None, 2015), ("VTS", 2, None, 2, 2009)]
    assert rows[2].pickup_datetime == dt.datetime(2009, 1, 4, 2, 52)


def test_year_folder_of_the_older_layout(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/2019")
    ts = dt.datetime
    for month in (1, 2):
        write_file(spark, [(None, ts(2019, month, 3, 9, 0), ts(2019, month, 3, 9, 30), 1.0)], HV,
                   f"{scratch_dir}/2019/fhvhv_tripdata_2019-0{month}.parquet")
    df = lake.read_year_folder(spark, f"{scratch_dir}/2019")
    assert df.count() == 2 and "trip_miles" in df.columns


def test_columns_added_later_are_kept(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/HighVolume/2021")
    os.makedirs(f"{scratch_dir}/HighVolume/2022")
    ts = dt.datetime
    write_file(spark, [(None, ts(2021, 5, 1, 9, 0), ts(2021, 5, 1, 9, 30), 1.0)], HV,
               f"{scratch_dir}/HighVolume/2021/fhvhv_tripdata_2021-05.parquet")
    write_file(spark, [(None, ts(2022, 5, 1, 9, 0), ts(2022, 5, 1, 9, 30), 1.0, 2.5)],
               HV + ", airport_fee double",
               f"{scratch_dir}/HighVolume/2022/fhvhv_tripdata_2022-05.parquet")
    fees = {r.source_year: r.airport_fee for r in lake.read_lake(spark, scratch_dir, "HighVolume").collect()}
    assert fees == {2021: None, 2022: 2.5}


def test_per_year_summary_from_a_lake_directory(spark, scratch_dir):
    from farebox.plans import demand as demand_jobs

    build_lake(spark, scratch_dir)
    out = os.path.join(scratch_dir, "reports")
    got = demand_jobs.daily_summary_by_year_from_lake(spark, scratch_dir, out)
    days = trip_days(lake.read_lake(spark, scratch_dir, "HighVolume"), HIGH_VOLUME)
    want = demand.daily_summary(days, ["source_year"])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert sorted(f for f in os.listdir(out) if f.startswith("source_year=")) == [
        "source_year=2019", "source_year=2020"]


def test_accounting_from_a_lake_directory(spark, scratch_dir):
    from farebox.plans import lake as lake_jobs

    build_lake(spark, scratch_dir)
    os.makedirs(f"{scratch_dir}/YellowTaxi/2009")
    write_file(spark, [(1.5,), (2.0,)], "passenger_count double",
               f"{scratch_dir}/YellowTaxi/2009/yellow_tripdata_2009-01.parquet")
    files = {r.path: r.row_count for r in lake_jobs.file_row_counts_from_lake(spark, scratch_dir).collect()}
    assert files["HighVolume/2020/fhvhv_tripdata_2020-02.parquet"] == 0 and sum(files.values()) == 5
    services = {r.service: (r.file_count, r.row_count)
                for r in lake_jobs.service_row_counts_from_lake(spark, scratch_dir).collect()}
    assert services == {"HighVolume": (3, 3), "YellowTaxi": (1, 2)}
    assert lake_jobs.total_row_count_from_lake(spark, scratch_dir).collect()[0].total_rows == 5


def test_listing_columns(spark, scratch_dir):
    build_lake(spark, scratch_dir)
    listing = lake.list_lake_files(spark, scratch_dir)
    assert [(f.name, f.dataType.simpleString()) for f in listing.schema.fields] == [
        ("path", "string"), ("length", "bigint"), ("modified_at", "timestamp_ntz")]
    assert all(r.length > 0 for r in listing.collect())
