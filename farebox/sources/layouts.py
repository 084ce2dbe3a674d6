"""Stored layouts of the trip tables and their projection onto common day keys.

Each service stores its event times under different names, and the 2009-2010
yellow layout stores them as text. ``trip_days`` projects any layout onto one
narrow shape, so a single operator can summarise every service:

    service, source_file, source_year, pickup_day, request_day, dropoff_day, miles

Only the columns a layout needs are selected, so Parquet scans read just those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from farebox.functions.dates import day_of, text_day, text_timestamp, wall_clock
from farebox.functions.nulls import quoted
from farebox.functions.paths import service_of, source_year_of


@dataclass(frozen=True)
class TripLayout:
    """Where one stored layout keeps the columns the reports need."""

    table: str
    service: str
    pickup: str
    dropoff: str
    request: str | None = None
    miles: str | None = None
    text_times: bool = False

    def day(self, name: str | None) -> Column:
        if name is None:
            return F.lit(None).cast("date")
        return text_day(name) if self.text_times else day_of(name)

    def time(self, name: str) -> Column:
        return text_timestamp(name) if self.text_times else F.col(name)


# The stored layouts: table name, service folder, pickup, drop-off, request and miles columns.
HIGH_VOLUME = TripLayout("hv_trips", "HighVolume", "pickup_datetime", "dropoff_datetime",
                         request="request_datetime", miles="trip_miles")
YELLOW = TripLayout("yellow_trips", "YellowTaxi", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                    miles="trip_distance")
YELLOW_LEGACY = TripLayout("yellow_legacy_trips", "YellowTaxi", "Trip_Pickup_DateTime",
                           "Trip_Dropoff_DateTime", miles="Trip_Distance", text_times=True)
GREEN = TripLayout("green_trips", "GreenTaxi", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                   miles="trip_distance")
FOR_HIRE = TripLayout("fhv_trips", "For-HireVehicle", "Pickup_datetime", "DropOff_datetime")

# The services of the daily reports.
LAYOUTS: tuple[TripLayout, ...] = (HIGH_VOLUME, YELLOW, YELLOW_LEGACY, FOR_HIRE)


def wall_clock_times(df: DataFrame) -> DataFrame:
    """Instants as UTC wall-clock times, so no day depends on the session's time zone."""
    instants = [f.name for f in df.schema if isinstance(f.dataType, TimestampType)]
    return df.withColumns({c: wall_clock(quoted(c)) for c in instants}) if instants else df


def trip_days(df: DataFrame, layout: TripLayout) -> DataFrame:
    """Project trips of one layout onto the common day-key shape."""
    df = wall_clock_times(df)
    miles = F.col(layout.miles).cast("double") if layout.miles else F.lit(None).cast("double")
    return df.select(
        F.lit(layout.service).alias("service"),
        F.col("source_file"),
        source_year_of("source_file").alias("source_year"),
        layout.day(layout.pickup).alias("pickup_day"),
        layout.day(layout.request).alias("request_day"),
        layout.day(layout.dropoff).alias("dropoff_day"),
        miles.alias("miles"),
    )


# Event columns of all layouts; upper and lower case don't matter when Parquet files are read.
EVENT_SCHEMA = (
    "pickup_datetime timestamp_ntz, tpep_pickup_datetime timestamp_ntz, lpep_pickup_datetime timestamp_ntz, "
    "Trip_Pickup_DateTime string, dropoff_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "lpep_dropoff_datetime timestamp_ntz, Trip_Dropoff_DateTime string, request_datetime timestamp_ntz, "
    "trip_miles double, trip_distance double")


def event_days(df: DataFrame) -> DataFrame:
    """Trips read with ``EVENT_SCHEMA``, of any layout, in the shape of ``trip_days``."""
    def day(event: str) -> Column:
        return F.coalesce(*(day_of(f"{kind}{event}_datetime") for kind in ("", "tpep_", "lpep_")),
                          text_day(f"Trip_{event}_DateTime"))

    return df.select(service_of("source_file").alias("service"), "source_file", "source_year",
                     day("pickup").alias("pickup_day"), day_of("request_datetime").alias("request_day"),
                     day("dropoff").alias("dropoff_day"), F.coalesce("trip_miles", "trip_distance").alias("miles"))


def pickup_times(df: DataFrame, layout: TripLayout) -> DataFrame:
    """Trips of one layout as ``service, source_file, pickup_time`` (wall-clock timestamps).

    Text times count only when they are a real date and time.
    """
    df = wall_clock_times(df)
    return df.select(F.lit(layout.service).alias("service"), F.col("source_file"),
                     layout.time(layout.pickup).alias("pickup_time"))
