"""Fleets: monthly reports of the high-volume companies and the peak of trips under way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.dates import day_of, month_of, seconds_between
from farebox.functions.paths import service_of
from farebox.sources.layouts import GREEN, HIGH_VOLUME, LAYOUTS
from farebox.sources.tables import read_trips


def company_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Trips, shared and wheelchair rides, waiting times, fares and driver pay per company and month.

    Trips without a pickup time are left out. Waiting times are medians in seconds
    over the trips requested no later than their pickup.
    """
    wait = seconds_between("request_datetime", "pickup_datetime")
    wheelchair = F.col("wav_request_flag") == "Y"

    def median(seconds: Column) -> Column:
        return F.percentile(F.when(seconds >= 0, seconds), 0.5)

    def total(amount: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0.0))

    return (read_trips(spark, root, HIGH_VOLUME).where("pickup_datetime is not null")
            .groupBy("hvfhs_license_num", month_of("pickup_datetime").alias("month"))
            .agg(F.count("*").alias("trip_count"),
                 F.count_if(F.col("shared_request_flag") == "Y").alias("shared_requests"),
                 F.count_if(F.col("shared_match_flag") == "Y").alias("shared_matches"),
                 F.count_if(wheelchair).alias("wheelchair_requests"),
                 median(wait).alias("median_wait"), median(F.when(wheelchair, wait)).alias("median_wheelchair_wait"),
                 total("base_passenger_fare").alias("fare_total"), total("driver_pay").alias("driver_pay_total")))


def peak_active_trips(spark: SparkSession, root: str) -> DataFrame:
    """The most trips under way at one moment of each day, per service, and the first such moment.

    A trip is under way from its pickup until just before its drop-off. Trips with
    an unknown time, or without a positive duration, are left out. Each day is
    counted on its own: trips from the day before enter it at midnight.
    """
    trips = reduce(DataFrame.unionByName, [
        read_trips(spark, root, x).select(service_of("source_file").alias("service"),
                                                x.time(x.pickup).alias("pickup"), x.time(x.dropoff).alias("dropoff"))
        for x in (*LAYOUTS, GREEN)]).where("dropoff > pickup")
    last = day_of(F.col("dropoff") - F.expr("interval 1 microsecond"))
    starts = F.transform(F.sequence(day_of("pickup"), last), lambda day: F.struct(
        F.greatest("pickup", day.cast("timestamp_ntz")).alias("time"), F.lit(1).alias("change")))
    end = F.array(F.struct(F.col("dropoff").alias("time"), F.lit(-1).alias("change")))
    # A drop-off at midnight ends no trip of the new day.
    changes = (trips.select("service", F.explode(F.concat(starts, end)).alias("x")).select("service", "x.*")
               .withColumn("day", day_of("time")).where("change > 0 or time > cast(day as timestamp_ntz)")
               .groupBy("service", "day", "time").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("service", "day").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.withColumn("active", F.sum("change").over(so_far)).groupBy("service", "day")
            .agg(F.min(F.struct((-F.col("active")).alias("rank"), "time")).alias("peak"))
            .select("service", "day", (-F.col("peak.rank")).alias("peak_trips"), F.col("peak.time").alias("peak_time")))
