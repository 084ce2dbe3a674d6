"""Where pickups cluster, from recorded coordinates."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.layouts import YELLOW_LEGACY
from farebox.sources.tables import read_trips

WEST, SOUTH = -74.25, 40.5  # corner of the grid, in degrees
CELLS = 256                 # cells to a degree
SIDE = CELLS // 2           # cells on each side: half a degree


def legacy_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """A hot-spot score (Getis-Ord) for every cell of the city grid: how far a cell and its neighbours exceed the average.

    Pickups are counted per cell; each count then goes to the up to nine cells around
    it, so neighbours need no join. Trips without coordinates on the grid are left out.
    """
    trips = read_trips(spark, root, YELLOW_LEGACY).select(
        F.floor((F.col("Start_Lon") - WEST) * CELLS).alias("x"), F.floor((F.col("Start_Lat") - SOUTH) * CELLS).alias("y"),
        F.isnan("Start_Lon").alias("no_lon"), F.isnan("Start_Lat").alias("no_lat"))
    on_grid = F.col("x").between(0, SIDE - 1) & F.col("y").between(0, SIDE - 1)
    counts = trips.where(on_grid & ~F.col("no_lon") & ~F.col("no_lat")).groupBy("x", "y").agg(F.count("*").alias("pickups"))

    grid = spark.range(SIDE * SIDE).select(F.floor(F.col("id") / SIDE).alias("x"), (F.col("id") % SIDE).alias("y"), F.lit(0).alias("pickups"))
    cells = grid.union(counts).groupBy("x", "y").agg(F.sum("pickups").alias("pickups"))
    step = F.array(*map(F.lit, (-1, 0, 1)))
    around = (cells.withColumn("dx", F.explode(step)).withColumn("dy", F.explode(step))
              .groupBy((F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"))
              .agg(F.sum(F.when((F.col("dx") == 0) & (F.col("dy") == 0), F.col("pickups"))).alias("pickups"),
                   F.sum("pickups").alias("nearby"), F.count("*").alias("k")).where(on_grid))

    n = SIDE * SIDE
    total, squares = counts.agg(F.coalesce(F.sum("pickups"), F.lit(0)), F.coalesce(F.sum(F.col("pickups") * F.col("pickups")), F.lit(0))).first()
    mean, spread = total / n, sqrt(max(0, n * squares - total * total)) / n
    usual = F.sqrt((n * F.col("k") - F.col("k") * F.col("k")) / (n - 1))
    score = (F.col("nearby") - F.col("k") * mean) / (spread * usual) if spread else F.lit(None).cast("double")
    return around.select((F.col("x") / CELLS + WEST).alias("lon"), (F.col("y") / CELLS + SOUTH).alias("lat"), "pickups", score.alias("score"))
