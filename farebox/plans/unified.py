"""One clean trip table for all services and layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.paths import service_of, source_year_of
from farebox.plans.fares import AMOUNTS
from farebox.plans.workspace import job_dir
from farebox.sources.layouts import GREEN, LAYOUTS, TripLayout
from farebox.sources.tables import read_trips

SCHEMA = ("service string, source_year int, pickup timestamp_ntz, dropoff timestamp_ntz, pickup_zone long, "
          "dropoff_zone long, miles double, fare double, tip double, tolls double, source_file string")


def fault(layout: TripLayout) -> Column:
    """Why a trip can't be used; null for a good one."""
    pickup, dropoff = layout.time(layout.pickup), layout.time(layout.dropoff)
    return F.when(pickup.isNull(), "unknown pickup").when(dropoff < pickup, "drop-off before pickup")


def common_columns(trips: DataFrame, layout: TripLayout) -> DataFrame:
    """Trips of one layout in the columns of ``SCHEMA``; what the layout lacks is null."""
    def value(name: str | None, kind: str) -> Column:
        return F.col(name).cast(kind) if name in trips.columns else F.lit(None).cast(kind)

    fare, tip, tolls = AMOUNTS.get(layout, (None, None, None))
    return trips.select(
        service_of("source_file").alias("service"), source_year_of("source_file").alias("source_year"),
        layout.time(layout.pickup).alias("pickup"), layout.time(layout.dropoff).alias("dropoff"),
        value("PULocationID", "long").alias("pickup_zone"), value("DOLocationID", "long").alias("dropoff_zone"),
        value(layout.miles, "double").alias("miles"), value(fare, "double").alias("fare"),
        value(tip, "double").alias("tip"), value(tolls, "double").alias("tolls"), "source_file")


def unified_trips(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean trips of all tables as one table, quarantine the others, and return the clean ones.

    Rows that agree in every stored column are one trip. Clean trips go to
    ``clean`` below ``out_dir``, by service and year folder; the others go to a
    folder per table below ``quarantined``, columns unchanged, with a ``reason``.
    """
    out, clean = out_dir or job_dir(spark, "unified_trips"), []
    for layout in (*LAYOUTS, GREEN):
        trips, reason = read_trips(spark, root, layout), fault(layout)
        clean.append(common_columns(trips.where(reason.isNull()).distinct(), layout))
        (trips.where(reason.isNotNull()).distinct().withColumn("reason", reason)
         .write.parquet(f"{out}/quarantined/{layout.table}"))
    # Rebalancing gathers small folders into few files and splits large ones.
    (reduce(DataFrame.unionByName, clean).hint("rebalance", F.col("service"), F.col("source_year"))
     .write.partitionBy("service", "source_year").parquet(f"{out}/clean"))
    table = spark.read.schema(SCHEMA).parquet(f"{out}/clean")
    return table.select(*clean[0].columns)
