"""The potential of ride pooling: trips that could have shared a car."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.dates import day_of
from farebox.sources.layouts import HIGH_VOLUME
from farebox.sources.tables import read_trips

WAIT = dt.timedelta(minutes=10)
PAIR = ("pickup_zone", "dropoff_zone")


def _chains(spans: DataFrame, keys: tuple[str, ...], wait: dt.timedelta) -> DataFrame:
    """Join spans of time that follow one another within ``wait``: ``first`` and ``last`` pickup, and ``trips``."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    before = F.lag("last").over(in_order)
    begins = F.when(before.isNull() | (F.col("first") - before > F.lit(wait)), F.col("first"))
    return (spans.withColumn("begins", begins).withColumn("chain", F.max("begins").over(in_order)).groupBy(*keys, "chain")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")))


def shareable_trips(spark: SparkSession, root: str, wait: dt.timedelta = WAIT) -> DataFrame:
    """Per pair of zones: the trips, and the most cars that could each have carried two of them.

    Two trips can share a car when their pickups are at most ``wait`` apart. Trips that
    follow one another at such distances form a chain. Neighbours in it can always ride
    together, and nobody can across chains, so a chain of n trips fills n // 2 cars and no
    search for partners is needed. Chains are found day by day and then joined over
    midnight, so a busy pair of zones spreads over many tasks. Repeated rows are one trip.
    """
    trips = read_trips(spark, root, HIGH_VOLUME).distinct().where(F.col(HIGH_VOLUME.pickup).isNotNull())
    moments = trips.groupBy(F.col("PULocationID").alias(PAIR[0]), F.col("DOLocationID").alias(PAIR[1]),
                            F.col(HIGH_VOLUME.pickup).alias("first")).agg(F.count("*").alias("trips"))
    moments = moments.withColumns({"last": F.col("first"), "day": day_of("first")})
    return (_chains(_chains(moments, (*PAIR, "day"), wait), PAIR, wait).groupBy(*PAIR)
            .agg(F.sum("trips").alias("trip_count"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_cars")))
