"""Weekday profiles and yearly totals rolled up from daily summaries.

Daily summaries hold at most one row per day, so these rollups are cheap; they
average the daily rows as they are, without weighting by trips or filling in
days that had no pickups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekday_profile(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per weekday (and keys): mean of the daily mean miles and mean daily trips.

    ``average_miles`` skips null daily means and is NaN if any is NaN;
    ``trip_count`` is the mean daily pickup count as a double. ``sort_dow`` runs
    0 (Sunday) to 6 (Saturday).
    """
    return (daily.groupBy(*keys, "week", (F.col("week_number") - 1).alias("sort_dow"))
            .agg(F.avg("average_miles").alias("average_miles"),
                 F.avg("trip_count").cast("double").alias("trip_count")))


def weekday_average_miles(daily: DataFrame) -> DataFrame:
    """Unweighted mean of the daily mean miles per weekday."""
    return weekday_profile(daily).select("week", "average_miles", "sort_dow")


def weekday_average_trips(daily: DataFrame) -> DataFrame:
    """Mean daily pickups per weekday, over the days that have pickups."""
    return weekday_profile(daily).select("week", "trip_count", "sort_dow")


def sort_by_weekday(profile: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Order a weekday profile Sunday to Saturday."""
    return profile.orderBy(*keys, "sort_dow")


def yearly_trip_totals(daily_by_year: DataFrame) -> DataFrame:
    """Trips per year folder, labelled with the calendar year of its earliest pickup day.

    A stray early pickup therefore relabels the folder's year, which is why
    ``source_year`` is returned beside it.
    """
    return (daily_by_year.groupBy("source_year")
            .agg(F.year(F.min("pickup")).alias("year"),
                 F.sum("trip_count").alias("trip")))


def file_trip_totals(summary_files: DataFrame) -> DataFrame:
    """Trips per summary file read back from CSV, labelled by the year of its first day.

    Files are written in day order, so the first data row is the earliest
    pickup day. One row per file, keyed by its folder year.
    """
    return (summary_files.groupBy("summary_file", "source_year")
            .agg(F.year(F.min("pickup")).alias("year"),
                 F.sum("trip_count").alias("trip"))
            .select("source_year", "year", "trip"))
