"""Fare quotes: what a trip will cost, from what earlier trips of its length cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.layouts import HIGH_VOLUME
from farebox.sources.tables import read_trips

STEPS = 4       # classes of length while the distance doubles
ENOUGH = 20     # trips that make a class trustworthy; one with fewer borrows from all shorter ones
ACCURACY = 1000


def fare_estimates(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2024, 12, 1)) -> DataFrame:
    """High-volume trips from ``start`` on, with the fare that could have been quoted before they began.

    The quote is the median fare of the earlier trips in the same class of length, and
    the median of all of them where the distance is unknown. Medians ignore refunds and
    typing errors. There is a class for every fraction of a doubling, so their number
    doesn't grow with the trips. Fares that are missing or NaN teach nothing; without any
    earlier fare the quote is 0.
    """
    trips, first = read_trips(spark, root, HIGH_VOLUME), F.lit(start.isoformat(" ")).cast("timestamp_ntz")
    pickup, fare, miles = F.col(HIGH_VOLUME.pickup), F.col("base_passenger_fare"), F.col(HIGH_VOLUME.miles)
    known = miles.isNotNull() & ~F.isnan(miles) & (miles >= 0) & (miles < float("inf"))
    length = F.when(known, F.floor(F.log2(miles + 1) * STEPS)).otherwise(-1).cast("int")

    usable = (pickup < first) & fare.isNotNull() & ~F.isnan(fare) & (F.abs(fare) < float("inf"))
    learned = trips.where(usable).select(length.alias("length"), fare.alias("fare"))
    # A row for each class, and one for all trips.
    classes = learned.rollup("length").agg(F.count("*").alias("trips"), F.percentile_approx("fare", 0.5, ACCURACY).alias("median")).collect()
    usual = next((r.median for r in classes if r.length is None), None) or 0.0
    medians, last = [], usual
    found = {r.length: r for r in classes if r.length is not None and r.length >= 0 and r.trips >= ENOUGH}
    for step in range(max(found, default=-1) + 1):
        last = found[step].median if step in found else last
        medians.append(float(last))
    quotes = F.array(*map(F.lit, medians or [float(usual)]))
    estimate = F.when(length < 0, F.lit(float(usual))).otherwise(F.get(quotes, F.least(length, F.lit(max(len(medians) - 1, 0)))))
    return trips.where(pickup >= first).select(HIGH_VOLUME.pickup, "PULocationID", "DOLocationID", HIGH_VOLUME.miles,
                                               "base_passenger_fare", estimate.alias("estimate"))
