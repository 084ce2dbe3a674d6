"""Daily demand split by pickup zone or by dispatching base.

Both keys are skewed: one pickup zone holds about a tenth of high-volume rows
and a few bases dominate for-hire trips. The aggregations are partial before
the shuffle, so a hot key costs one row per task and day in the exchange and
never gathers its trips in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import day_of


def zone_daily_pickups(trips: DataFrame, zone: str = "PULocationID",
                       pickup: str = "pickup_datetime", miles: str = "trip_miles") -> DataFrame:
    """Pickups and mean miles per pickup day and pickup zone; rows without a pickup are left out."""
    day = day_of(pickup)
    return (trips.where(F.col(pickup).isNotNull())
            .groupBy(day.alias("pickup"), F.col(zone).alias(zone))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.avg(miles).alias("average_miles")))


def base_code(base: str) -> Column:
    """A base code as the licensing body writes it: trimmed and upper-cased."""
    return F.upper(F.trim(F.col(base)))


def base_daily_trips(trips: DataFrame, base: str = "Dispatching_base_num",
                     pickup: str = "Pickup_datetime", shared: str = "SR_Flag") -> DataFrame:
    """Trips and shared trips per dispatching base and pickup day, base codes normalised."""
    return (trips.where(F.col(pickup).isNotNull())
            .groupBy(base_code(base).alias("base"), day_of(pickup).alias("pickup"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.count_if(F.col(shared) == 1).alias("shared_trips")))
