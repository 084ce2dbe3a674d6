"""Daily revenue per service: fares, tips and tolls, with negative fares counted apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.layouts import GREEN, HIGH_VOLUME, YELLOW, YELLOW_LEGACY
from farebox.sources.tables import read_trips

# Fare, tip and toll columns of each layout.
AMOUNTS = {
    HIGH_VOLUME: ("base_passenger_fare", "tips", "tolls"),
    YELLOW: ("fare_amount", "tip_amount", "tolls_amount"),
    YELLOW_LEGACY: ("Fare_Amt", "Tip_Amt", "Tolls_Amt"),
    GREEN: ("fare_amount", "tip_amount", "tolls_amount"),
}


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0.0))


def fare_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, fares, tips and tolls per service and pickup day, a null day included.

    ``fare_total`` leaves out negative fares, mostly refunds and corrections, which
    have a count and a total of their own. Missing amounts are skipped; a day
    without any amount has total 0. NaN is no negative fare and makes its total NaN.
    """
    parts = []
    for layout, (fare, tip, toll) in AMOUNTS.items():
        trips = read_trips(spark, root, layout)
        parts.append(trips.select(F.lit(layout.service).alias("service"), layout.day(layout.pickup).alias("pickup"),
                                  F.col(fare).alias("fare"), F.col(tip).alias("tip"), F.col(toll).alias("toll")))
    negative = F.col("fare") < 0
    return (reduce(DataFrame.unionByName, parts).groupBy("service", "pickup")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 _total(F.when(~negative, F.col("fare"))).alias("fare_total"),
                 F.count_if(negative).alias("negative_fare_count"),
                 _total(F.when(negative, F.col("fare"))).alias("negative_fare_total"),
                 _total(F.col("tip")).alias("tip_total"), _total(F.col("toll")).alias("toll_total")))
