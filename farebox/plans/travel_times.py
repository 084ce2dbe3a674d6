"""Travel times of any period from stored summaries, without rereading trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.dates import month_of, seconds_between
from farebox.plans.workspace import job_dir
from farebox.plans.zones import ZONED
from farebox.sources.tables import read_trips

SIZE = 400  # of a sketch: shares are then right to about 0.7 %, however many months are merged
SKETCHES = "pickup_zone long, month date, trip_count long, sketch binary"
PERIODS = ("month", "quarter", "year")


def write_sketches(spark: SparkSession, root: str, path: str) -> None:
    """Store one summary of travel times per pickup zone and month.

    Trips without a pickup zone, with an unknown time or without a positive duration are left out.
    """
    trips = reduce(DataFrame.unionByName, [
        read_trips(spark, root, x).select(F.col("PULocationID").alias("pickup_zone"), month_of(x.pickup).alias("month"),
                                          seconds_between(x.pickup, x.dropoff).alias("seconds")) for x in ZONED])
    (trips.where("seconds > 0 and pickup_zone is not null").groupBy("pickup_zone", "month")
     .agg(F.count("*").alias("trip_count"), F.kll_sketch_agg_double("seconds", F.lit(SIZE)).alias("sketch"))
     .write.parquet(path))


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    """Typical and slow travel times per zone and month, quarter and year, from the stored summaries alone."""
    starts = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in PERIODS))
    merged = (spark.read.schema(SKETCHES).parquet(path).withColumn("x", F.explode(starts))
              .groupBy("pickup_zone", "x.period", "x.period_start")
              .agg(F.sum("trip_count").alias("trip_count"), F.kll_merge_agg_double("sketch", F.lit(SIZE)).alias("sketch")))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select("pickup_zone", "period", "period_start", "trip_count",
                         quantile(0.5).alias("median_seconds"), quantile(0.9).alias("slow_seconds"))


def travel_time_sketches(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the summaries of all trips, and answer every period from them."""
    path = f"{out_dir or job_dir(spark, 'travel_time_sketches')}/sketches"
    write_sketches(spark, root, path)
    return read_periods(spark, path)
