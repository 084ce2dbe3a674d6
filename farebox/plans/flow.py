"""Which zones matter most in the flow of trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.workspace import stored
from farebox.plans.zones import ZONED
from farebox.sources.tables import read_trips

FOLLOW = 0.85      # chance that a car takes another trip from where it is, rather than turning up anywhere
PRECISION = 1e-12  # change of all scores together at which they count as settled


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """The share of time that a car spends in each zone if it keeps taking trips at random.

    Trips are counted per pair of zones first. Every round then moves the scores along
    the pairs; only as many rounds are needed as it takes to forget where the car began.
    Trips without both zones are left out.
    """
    trips = reduce(DataFrame.unionByName, [
        read_trips(spark, root, x).select(F.col("PULocationID").alias("start"), F.col("DOLocationID").alias("end")) for x in ZONED])
    pairs = stored(trips.where("start is not null and end is not null").groupBy("start", "end").agg(F.count("*").alias("trips")), "zone-pairs")
    ends = F.explode(F.array(F.struct(F.col("start").alias("zone"), F.col("trips").alias("out"), F.lit(0).alias("in")),
                             F.struct(F.col("end").alias("zone"), F.lit(0).alias("out"), F.col("trips").alias("in"))))
    zones = stored(pairs.select(ends.alias("x")).groupBy("x.zone").agg(
        F.sum("x.out").alias("trips_out"), F.sum("x.in").alias("trips_in")), "zones")
    n = zones.count()
    moves = stored(pairs.join(zones, F.col("start") == F.col("zone")).select("start", "end", (F.col("trips") / F.col("trips_out")).alias("chance")), "zone-moves")

    scores, change = zones.withColumn("score", F.lit(1 / max(n, 1))), 1.0 if n else 0.0
    while change > PRECISION:
        arriving = (moves.join(scores, F.col("start") == F.col("zone")).groupBy("end")
                    .agg(F.sum(F.col("score") * F.col("chance")).alias("arriving")))
        moved = stored(scores.join(arriving, F.col("zone") == F.col("end"), "left").select(
            "zone", "trips_out", "trips_in", F.col("score").alias("before"), F.coalesce("arriving", F.lit(0.0)).alias("found")), "zone-scores")
        # Whoever takes no trip turns up anywhere, also from zones that no trip leaves.
        anywhere = (1 - FOLLOW * moved.agg(F.sum("found")).first()[0]) / n
        scores = moved.withColumn("score", FOLLOW * F.col("found") + anywhere)
        change = scores.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
    return scores.select("zone", "score", "trips_out", "trips_in")
