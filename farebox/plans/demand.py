"""Daily demand jobs over a folder of trip tables.

Each job is a function of ``(spark, root)``, ``root`` being the folder that
holds the tables (``hv_trips.parquet`` and so on). High-volume jobs read
``hv_trips``; the ``service_*`` jobs read all four trip tables and label their
rows HighVolume, YellowTaxi (both yellow layouts) or For-HireVehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import demand, rollups, segments
from farebox.plans.workspace import job_dir
from farebox.sources.lake import read_lake
from farebox.sources.layouts import EVENT_SCHEMA, FOR_HIRE, HIGH_VOLUME, LAYOUTS, event_days, pickup_times, trip_days
from farebox.sources.summary_csv import read_summary_csv, write_summary_csv
from farebox.sources.tables import read_table, read_trip_days

BY_YEAR = ("source_year",)
BY_SERVICE = ("service",)
BY_SERVICE_YEAR = ("service", "source_year")


def high_volume_days(spark: SparkSession, root: str) -> DataFrame:
    """High-volume trips of every file, in the day-key shape."""
    return trip_days(read_table(spark, root, HIGH_VOLUME.table), HIGH_VOLUME)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup day of all high-volume files pooled: trips, requests, drop-offs, miles, weekday."""
    return demand.daily_summary(high_volume_days(spark, root))


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """High-volume rows per event (pickup, request, drop-off) and calendar day."""
    return demand.daily_event_counts(high_volume_days(spark, root))


def daily_average_miles(spark: SparkSession, root: str) -> DataFrame:
    """Mean high-volume miles per pickup day, with a group for missing pickups."""
    return demand.daily_average_miles(high_volume_days(spark, root))


def daily_miles_and_count(spark: SparkSession, root: str) -> DataFrame:
    """High-volume pickups and mean miles per pickup day; the null day counts 0 pickups."""
    return demand.daily_miles_and_count(high_volume_days(spark, root))


def join_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily high-volume pickups joined with that day's requests, drop-offs and mean miles."""
    return demand.daily_summary(high_volume_days(spark, root)).select(
        "pickup", "trip_count", "request_count", "drop_count", "average_miles")


def daily_summary_by_year_frame(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary of each high-volume year folder on its own, not yet written."""
    return demand.daily_summary(high_volume_days(spark, root), BY_YEAR)


def write_daily_summary_by_year(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write one day-ordered CSV per high-volume year folder and read the files back."""
    write_summary_csv(daily_summary_by_year_frame(spark, root), out_dir, BY_YEAR)
    return read_summary_csv(spark, out_dir, BY_YEAR)


def daily_summary_by_year(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-year daily summaries, written as CSV (one file per year) and returned as written."""
    out = out_dir or job_dir(spark, "daily_summary_by_year")
    return write_daily_summary_by_year(spark, root, out).drop("summary_file")


def lake_days(spark: SparkSession, lake_root: str, service: str = "*") -> DataFrame:
    """Trips of one service of a lake directory, or of all, in the day-key shape.

    The files are read with the event columns of every layout; those that a file
    lacks are null in its rows, so folders may mix layouts.
    """
    return event_days(read_lake(spark, lake_root, service, schema=EVENT_SCHEMA))


def lake_daily_summary(spark: SparkSession, lake_root: str) -> DataFrame:
    """The daily summary of every service and year folder of a lake directory, each on its own."""
    return demand.daily_summary(lake_days(spark, lake_root), BY_SERVICE_YEAR)


def daily_summary_by_year_from_lake(spark: SparkSession, lake_root: str, out_dir: str,
                                    service: str = HIGH_VOLUME.service) -> DataFrame:
    """The per-year summary of one service read straight from a lake directory.

    Every year folder of ``{lake_root}/{service}`` is read (footers merged) and
    summarised alone; one day-ordered CSV per year goes to ``out_dir``.
    """
    days = lake_days(spark, lake_root, service)
    write_summary_csv(demand.daily_summary(days, BY_YEAR), out_dir, BY_YEAR)
    return read_summary_csv(spark, out_dir, BY_YEAR).drop("summary_file")


def scan_summary_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-year summary CSVs, then read every file back with its folder year."""
    out = out_dir or job_dir(spark, "scan_summary_csv")
    return write_daily_summary_by_year(spark, root, out).drop("summary_file")


def yearly_trip_totals(spark: SparkSession, root: str) -> DataFrame:
    """Trips per high-volume year folder, labelled with the year of its earliest pickup day."""
    return rollups.yearly_trip_totals(daily_summary_by_year_frame(spark, root))


def yearly_trip_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Yearly totals read back from the written summary CSVs, one row per file."""
    out = out_dir or job_dir(spark, "yearly_trip_report")
    return rollups.file_trip_totals(write_daily_summary_by_year(spark, root, out))


def weekday_average_miles(spark: SparkSession, root: str) -> DataFrame:
    """Per weekday, the unweighted mean of daily mean high-volume miles."""
    return rollups.weekday_average_miles(daily_summary(spark, root))


def weekday_average_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per weekday, the mean daily high-volume pickups over days with pickups."""
    return rollups.weekday_average_trips(daily_summary(spark, root))


def weekday_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekday profile of high-volume demand, ordered Sunday to Saturday."""
    profile = rollups.weekday_profile(daily_summary(spark, root))
    return rollups.sort_by_weekday(profile).select("week", "sort_dow", "average_miles",
                                                   "trip_count")


def weekday_profile_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Weekday profile of each high-volume year folder."""
    profile = rollups.weekday_profile(daily_summary_by_year_frame(spark, root), BY_YEAR)
    return profile.select("source_year", "week", "sort_dow", "average_miles", "trip_count")


def service_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary of every service in one result, one row per service and day."""
    return demand.daily_summary(read_trip_days(spark, root), BY_SERVICE)


def service_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Weekday profile of every service."""
    profile = rollups.weekday_profile(service_daily_summary(spark, root), BY_SERVICE)
    return profile.select("service", "week", "sort_dow", "average_miles", "trip_count")


def daily_summary_by_service_year(spark: SparkSession, root: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Each service's year folders summarised alone, written one CSV per folder, read back."""
    out = out_dir or job_dir(spark, "daily_summary_by_service_year")
    frame = demand.daily_summary(read_trip_days(spark, root), BY_SERVICE_YEAR)
    write_summary_csv(frame, out, BY_SERVICE_YEAR)
    return read_summary_csv(spark, out, BY_SERVICE_YEAR).drop("summary_file")


def zone_daily_pickups(spark: SparkSession, root: str) -> DataFrame:
    """High-volume pickups and mean miles per pickup day and pickup zone."""
    return segments.zone_daily_pickups(read_table(spark, root, HIGH_VOLUME.table))


def base_daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips and shared trips per dispatching base and pickup day."""
    return segments.base_daily_trips(read_table(spark, root, FOR_HIRE.table))


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean pickups per hour of day and weekday for every service."""
    parts = [pickup_times(read_table(spark, root, lay.table), lay) for lay in LAYOUTS]
    times = parts[0]
    for p in parts[1:]:
        times = times.unionByName(p)
    return demand.hourly_profile(times)
