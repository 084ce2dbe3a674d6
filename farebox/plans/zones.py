"""Taxi zones: market shares, travel times and an hourly demand forecast."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.dates import day_of, month_of, seconds_between
from farebox.plans.workspace import job_dir
from farebox.sources.layouts import FOR_HIRE, GREEN, HIGH_VOLUME, YELLOW
from farebox.sources.tables import read_trips

# Layouts that name the zones of a trip; old yellow files hold coordinates instead.
ZONED = (HIGH_VOLUME, YELLOW, FOR_HIRE, GREEN)
HISTORY = dt.timedelta(days=364)  # whole weeks that the forecast learns from
POOLED_TRIPS = 1000               # trips of all zones that steady each zone's weekly pattern


def zone_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Trips of each service per month and pickup zone, and their share of all services' trips there.

    Trips without a pickup time or zone are left out.
    """
    trips = reduce(DataFrame.unionByName, [
        read_trips(spark, root, x).select(month_of(x.pickup).alias("month"), F.col("PULocationID").alias("zone"),
                                                F.lit(x.service).alias("service")) for x in ZONED])
    counts = (trips.where("month is not null and zone is not null")
              .groupBy("month", "zone", "service").agg(F.count("*").alias("trip_count")))
    everyone = F.sum("trip_count").over(Window.partitionBy("month", "zone"))
    return counts.withColumn("share", F.col("trip_count") / everyone)


def zone_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Trips, median and 90th-percentile duration for every pair of pickup and drop-off zone.

    Both durations are exact and those of real trips. Trips with an unknown time or
    zone, or without a positive duration, are left out. Equal durations are counted
    before the ranking, so a busy pair costs a row per duration rather than per trip.
    """
    trips = reduce(DataFrame.unionByName, [
        read_trips(spark, root, x).select(
            F.col("PULocationID").alias("pickup_zone"), F.col("DOLocationID").alias("dropoff_zone"),
            seconds_between(x.pickup, x.dropoff).alias("seconds")) for x in ZONED])
    pair = ("pickup_zone", "dropoff_zone")
    durations = (trips.where("seconds > 0 and pickup_zone is not null and dropoff_zone is not null")
                 .groupBy(*pair, "seconds").agg(F.count("*").alias("trips")))
    whole = Window.partitionBy(*pair)
    ranked = durations.withColumns({
        "up_to": F.sum("trips").over(whole.orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0)),
        "total": F.sum("trips").over(whole)})

    def reached(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("seconds")))

    return ranked.groupBy(*pair).agg(F.sum("trips").alias("trip_count"), reached(50).alias("median_seconds"),
                                     reached(90).alias("slow_seconds"))


def zone_demand_forecast(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2024, 12, 1),
                         horizon: dt.timedelta = dt.timedelta(days=28)) -> DataFrame:
    """Forecast and actual high-volume pickups per zone for each hour from ``start``, a full hour.

    The forecast takes the level of demand from the equally long period before
    ``start``, each zone's part in it from the year before, and the pattern of the
    week from the zone's own trips, steadied by that of all zones.
    """
    # Zones by hours: a small table, read several times below.
    folder = job_dir(spark, "hourly_zone_pickups")
    hour = day_of(HIGH_VOLUME.pickup).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(HIGH_VOLUME.pickup))
    (read_trips(spark, root, HIGH_VOLUME).where("PULocationID is not null")
     .groupBy(F.col("PULocationID").alias("zone"), hour.alias("hour"))
     .agg(F.count("*").alias("pickups")).write.parquet(folder))
    counts = spark.read.schema("zone long, hour timestamp_ntz, pickups long").parquet(folder)

    def at(time: dt.datetime) -> Column:
        return F.lit(time.isoformat(" ")).cast("timestamp_ntz")

    week_hour = F.dayofweek("hour") * 24 + F.hour("hour")
    past = counts.where((F.col("hour") < at(start)) & (F.col("hour") >= at(start - HISTORY)))
    # A row for each hour of the week, whatever the number of trips.
    recently = F.when(F.col("hour") >= at(start - horizon), F.col("pickups"))
    pattern = {r.week_hour: (r.recent or 0, r.year) for r in past.groupBy(week_hour.alias("week_hour")).agg(
        F.sum(recently).alias("recent"), F.sum("pickups").alias("year")).collect()}
    weekly = sum(recent for recent, _ in pattern.values()) / (horizon / dt.timedelta(weeks=1))
    year = sum(n for _, n in pattern.values()) or 1
    usual = F.create_map(*[F.lit(x) for hour, (_, n) in pattern.items() for x in (hour, n / year)], F.lit(-1), F.lit(0.0))

    # A zone's counts of the past by hour of the week, and those of the hours to forecast.
    last = horizon - dt.timedelta(hours=1)
    known = F.col("hour").between(at(start - HISTORY), at(start - dt.timedelta(hours=1)))
    wanted = F.col("hour").between(at(start), at(start + last))
    hours = F.sequence(at(start), at(start + last), F.expr("interval 1 hour"))
    # Trips without a pickup time add their zone, but belong to no hour.
    zones = counts.groupBy("zone", F.coalesce(week_hour, F.lit(-1)).alias("week_hour")).agg(
        F.coalesce(F.sum(F.when(known, F.col("pickups"))), F.lit(0)).alias("in_cell"),
        F.map_from_entries(F.collect_list(F.when(wanted, F.struct("hour", "pickups")))).alias("actual"))
    zones = zones.groupBy("zone").agg(
        F.sum("in_cell").alias("in_zone"), F.map_from_entries(F.collect_list(F.struct("week_hour", "in_cell"))).alias("cells"),
        F.map_from_entries(F.flatten(F.collect_list(F.map_entries("actual")))).alias("actual"))
    cell = lambda values, key, none: F.coalesce(F.try_element_at(values, key), none)
    part = ((cell(F.col("cells"), week_hour, F.lit(0)) + POOLED_TRIPS * cell(usual, week_hour, F.lit(0.0)))
            / (F.col("in_zone") + POOLED_TRIPS))
    return (zones.select("*", F.explode(hours).alias("hour"))
            .select("zone", "hour", (weekly * F.col("in_zone") / year * part).alias("forecast"),
                    cell(F.col("actual"), F.col("hour"), F.lit(0)).cast("long").alias("actual")))
