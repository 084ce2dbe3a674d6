"""The streaming summary across restarts and late rows; the upsert across re-deliveries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from farebox.operators import demand
from farebox.sources.layouts import HIGH_VOLUME, trip_days
from farebox.sources.tables import read_table
from farebox.streaming import daily_stream, upsert
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def same(a, b):
    """Same rows; means may differ in their last bits, since sums run in another order."""
    assert_same_rows(a, b.columns, [tuple(r) for r in b.collect()])
    return True


def test_stream_resumes_and_takes_late_rows(spark, scratch_dir):
    trips = read_table(spark, data_dir("sf0.01"), HIGH_VOLUME.table)
    files = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    # Later months land first; the earliest months arrive after a restart, as late files.
    halves = [files[len(files) // 2:], files[:len(files) // 2]]
    for i, part in enumerate(halves):
        trips.where(F.col("source_file").isin(part)).write.mode("append").parquet(landing)
        q = daily_stream.start_daily_summary_stream(spark, landing, trips.schema, out, ckpt,
                                                     max_files_per_trigger=2)
        q.awaitTermination()
        seen = trips.where(F.col("source_file").isin([f for h in halves[:i + 1] for f in h]))
        assert same(daily_stream.read_daily_table(spark, out),
                    demand.daily_summary(trip_days(seen, HIGH_VOLUME)))
    # A third run with nothing new changes nothing.
    daily_stream.start_daily_summary_stream(spark, landing, trips.schema, out, ckpt).awaitTermination()
    assert same(daily_stream.read_daily_table(spark, out),
                demand.daily_summary(trip_days(trips, HIGH_VOLUME)))


def test_late_row_updates_its_day(spark, scratch_dir):
    schema = "request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, " \
             "dropoff_datetime timestamp_ntz, trip_miles double, source_file string"
    ts = dt.datetime
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    first = [(ts(2019, 3, 1, 9, 0), ts(2019, 3, 1, 9, 5), ts(2019, 3, 1, 9, 20), 2.0, "HighVolume/2019/a.parquet")]
    late = [(ts(2019, 2, 28, 23, 0), ts(2019, 3, 1, 0, 1), ts(2019, 3, 1, 0, 9), 4.0, "HighVolume/2019/b.parquet")]
    for rows in (first, late):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        daily_stream.start_daily_summary_stream(
            spark, landing, spark.createDataFrame([], schema).schema, out, ckpt).awaitTermination()
    (row,) = daily_stream.read_daily_table(spark, out).collect()
    assert (row.pickup, row.trip_count, row.request_count, row.average_miles) == (
        dt.date(2019, 3, 1), 2, 1, 3.0)


def test_upsert_replaces_redelivered_files(spark, scratch_dir):
    trips = read_table(spark, data_dir("sf0.01"), HIGH_VOLUME.table)
    files = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    batches = [files[1::3], files[0::3], files[2::3]]
    state = os.path.join(scratch_dir, "state")
    expected_all = demand.daily_summary(trip_days(trips, HIGH_VOLUME), ["source_year"])
    for i, chunk in enumerate(batches):
        assert upsert.merge_batch(spark, trips.where(F.col("source_file").isin(chunk)), state, i)
        seen = trips.where(F.col("source_file").isin([f for b in batches[:i + 1] for f in b]))
        assert same(upsert.read_daily_by_year(spark, state),
                    demand.daily_summary(trip_days(seen, HIGH_VOLUME), ["source_year"]))
    # The same files again under a new id replace their contribution; an old id is skipped.
    assert upsert.merge_batch(spark, trips.where(F.col("source_file").isin(batches[0])), state, 3)
    assert not upsert.merge_batch(spark, trips.where(F.col("source_file").isin(batches[1])), state, 1)
    assert [upsert.is_committed(spark, state, i) for i in range(5)] == [True] * 4 + [False]
    assert same(upsert.read_daily_by_year(spark, state), expected_all)


def test_stream_job_reads_a_table_kept_as_part_files(spark, scratch_dir):
    trips = read_table(spark, data_dir("sf0.01"), HIGH_VOLUME.table)
    root = os.path.join(scratch_dir, "tables")
    trips.repartition(3).write.parquet(os.path.join(root, "hv_trips.parquet"))
    got = daily_stream.daily_summary_stream(spark, root, out_dir=os.path.join(scratch_dir, "out"))
    want = demand.daily_summary(trip_days(trips, HIGH_VOLUME))
    # Part files are summed in another order than one file, so means agree to rounding.
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])
