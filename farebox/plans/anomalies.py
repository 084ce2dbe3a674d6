"""Days on which demand breaks its usual weekly pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.dates import month_of_file
from farebox.functions.paths import service_of
from farebox.operators.inventory import file_day_counts
from farebox.sources.layouts import GREEN, LAYOUTS
from farebox.sources.tables import read_trip_days

WEEKS = 4       # compared before and after a day
UNUSUAL = 5.0   # spreads from the expected count


def _median(values: Column) -> Column:
    """The middle value, or the mean of the two middle ones."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = lambda i: F.get(ordered, F.floor(i).cast("int")).cast("double")
    return (middle((n - 1) / 2) + middle(n / 2)) / 2


def demand_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Trips per service and day beside those expected from the same weekday in the weeks around it.

    Medians keep neighbouring storms and holidays from bending the expectation. Every
    day from the service's first to its last file counts, so missing data show as well.
    """
    month, counted = month_of_file("source_file"), F.when(F.col("pickup_day").isNotNull(), F.struct("pickup_day", "rows"))
    # One row per service, with as many counts as it has days.
    services = (file_day_counts(read_trip_days(spark, root, (*LAYOUTS, GREEN)))
                .groupBy(service_of("source_file").alias("service"), "pickup_day")
                .agg(F.sum("rows").alias("rows"), F.min(month).alias("first"), F.max(month).alias("last")).groupBy("service")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.map_from_entries(F.collect_list(counted)).alias("counts")))
    days = (services.select("service", "counts", F.explode(F.sequence("first", F.last_day("last"))).alias("day"))
            .select("service", "day", F.coalesce(F.try_element_at("counts", "day"), F.lit(0)).alias("trip_count")))

    same_weekday = Window.partitionBy("service", F.dayofweek("day")).orderBy("day")
    around = F.concat(F.collect_list("trip_count").over(same_weekday.rowsBetween(-WEEKS, -1)),
                      F.collect_list("trip_count").over(same_weekday.rowsBetween(1, WEEKS)))
    spread = _median(F.transform("around", lambda n: F.abs(n - F.col("expected"))))
    return (days.withColumn("around", around).withColumn("expected", _median(F.col("around")))
            .withColumn("spread", F.greatest(F.coalesce(spread, F.lit(1.0)), F.lit(1.0)))
            .select("service", "day", "trip_count", "expected", "spread",
                    F.coalesce(F.abs(F.col("trip_count") - F.col("expected")) > UNUSUAL * F.col("spread"), F.lit(False)).alias("unusual")))
