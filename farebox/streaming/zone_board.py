"""A live board of demand: high-volume pickups per zone over sliding hours.

The stream counts trips per zone and quarter of an hour; the hours, which overlap, are
put together from four quarters each when the board is read. So a trip changes one row
of the state, not four. Trips may arrive in any order, however old or far ahead: no
watermark drops them, and the state grows with zones and time, not with trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.dates import month_of_file
from farebox.plans.workspace import job_dir
from farebox.sources.layouts import HIGH_VOLUME, wall_clock_times
from farebox.streaming.feeds import latest_updates, process_arrived, table_stream

QUARTERS = 4  # in an hour


def quarter_counts(trips: DataFrame) -> DataFrame:
    """Pickups per ``zone`` and ``quarter`` of an hour: those on time, and late ones.

    A trip is late when it was picked up before the month that its file is named for.
    """
    pickup = F.col(HIGH_VOLUME.pickup)
    late = F.coalesce(pickup < month_of_file("source_file").cast("timestamp_ntz"), F.lit(False))
    return (wall_clock_times(trips).where(pickup.isNotNull())
            .groupBy(F.col("PULocationID").alias("zone"), F.window(pickup, "15 minutes").alias("time"))
            .agg(F.count_if(~late).alias("pickups"), F.count_if(late).alias("late_pickups"))
            .select("zone", F.col("time.start").alias("quarter"), "pickups", "late_pickups"))


def hourly_board(quarters: DataFrame) -> DataFrame:
    """Counts for every hour that begins with a quarter and has a pickup."""
    starts = F.transform(F.sequence(F.lit(0), F.lit(QUARTERS - 1)),
                         lambda i: F.col("quarter") - F.make_dt_interval(mins=i * 60 / QUARTERS))
    return (quarters.withColumn("window_start", F.explode(starts)).groupBy("zone", "window_start")
            .agg(F.sum("pickups").alias("pickups"), F.sum("late_pickups").alias("late_pickups")))


def live_zone_board(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The board after all high-volume trips that have arrived below ``root``."""
    out = out_dir or job_dir(spark, "live_zone_board")
    process_arrived(quarter_counts(table_stream(spark, root, HIGH_VOLUME.table)), out, "update")
    return hourly_board(latest_updates(spark, out, ["zone", "quarter"]))
