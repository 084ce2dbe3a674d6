"""For-hire bases that fall silent, found while trips arrive.

The stream keeps the working periods of every base: session windows that a trip joins
when it lies within the limit of another one. A late trip may join two periods or begin
an old one, so the order of arrival doesn't matter. A period that has ended is a
silence: as soon as other bases have driven on for longer than the limit, not only when
work resumes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.dates import month_of_file
from farebox.operators.segments import base_code
from farebox.plans.workspace import job_dir
from farebox.sources.layouts import FOR_HIRE, wall_clock_times
from farebox.streaming.feeds import latest_batch, process_arrived, table_stream

LIMIT = dt.timedelta(days=7)


def working_periods(trips: DataFrame, limit: dt.timedelta = LIMIT) -> DataFrame:
    """Unbroken periods of each base: ``base``, ``active_since``, ``last_pickup`` and ``trip_count``.

    Only trips picked up in the month that their file is named for, or in the month
    before, count; a stray date would begin or end silences years away.
    """
    pickup, month = F.col(FOR_HIRE.pickup), month_of_file("source_file")
    timely = (pickup >= F.add_months(month, -1).cast("timestamp_ntz")) & (pickup < F.add_months(month, 1).cast("timestamp_ntz"))
    gap = f"{limit // dt.timedelta(microseconds=1)} microseconds"
    return (wall_clock_times(trips).where(timely)
            .groupBy(base_code("Dispatching_base_num").alias("base"), F.session_window(pickup, gap))
            .agg(F.min(pickup).alias("active_since"), F.max(pickup).alias("last_pickup"), F.count("*").alias("trip_count"))
            .drop("session_window"))


def silences(periods: DataFrame, limit: dt.timedelta = LIMIT) -> DataFrame:
    """The periods that ended: a later one follows, or other bases have driven on for longer than ``limit``."""
    resumed = F.lead("active_since").over(Window.partitionBy("base").orderBy("active_since"))
    latest = periods.agg(F.max("last_pickup")).first()[0]
    return (periods.select("base", "active_since", "last_pickup", resumed.alias("resumed"), "trip_count")
            .where(F.col("resumed").isNotNull() | (F.col("last_pickup") < F.lit(latest).cast("timestamp_ntz") - F.lit(limit))))


def silent_bases(spark: SparkSession, root: str, out_dir: str | None = None, limit: dt.timedelta = LIMIT) -> DataFrame:
    """The silences known after all for-hire trips that have arrived below ``root``."""
    out = out_dir or job_dir(spark, "silent_bases")
    process_arrived(working_periods(table_stream(spark, root, FOR_HIRE.table), limit), out, "complete")
    return silences(latest_batch(spark, out), limit)
