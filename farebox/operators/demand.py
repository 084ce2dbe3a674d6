"""Daily demand: trips started, requested and finished per calendar day.

Every operator here takes trips in the day-key shape of
``farebox.sources.layouts.trip_days`` (``pickup_day``, ``request_day``,
``dropoff_day``, ``miles`` plus any grouping keys) and returns a small table
keyed by day.

``daily_summary`` is the one-scan plan: each trip becomes up to three
``(event, day)`` rows, null days are dropped, and one aggregation counts every
event on its own day. The partial aggregation runs before the shuffle, so what
crosses the network is one row per task and day however many trips fall on a
day. ``join_daily_metrics`` computes the same numbers as separate aggregates
joined onto the pickup days; it is kept as an independent cross-check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import weekday_name, weekday_number, weekday_ordinal

# Event kinds of a trip, their names, and the day-key column each is counted on.
PICKUP, REQUEST, DROPOFF = 0, 1, 2
EVENT_NAMES = {PICKUP: "pickup", REQUEST: "request", DROPOFF: "dropoff"}
EVENT_DAYS = {PICKUP: "pickup_day", REQUEST: "request_day", DROPOFF: "dropoff_day"}

SUMMARY_COLUMNS = ["week", "week_number", "pickup", "trip_count", "request_count",
                   "drop_count", "average_miles"]


def _event(kind: int, day: str, miles: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(day).alias("day"), miles.alias("miles"))


def trip_events(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per trip event that has a day: ``keys..., kind, day, miles``.

    Miles ride on the pickup event only, so an average over ``miles`` is the
    mean over pickups.
    """
    no_miles = F.lit(None).cast("double")
    events = F.inline(F.array(*[
        _event(kind, day, F.col("miles") if kind == PICKUP else no_miles)
        for kind, day in EVENT_DAYS.items()]))
    return days.select(*keys, events).where(F.col("day").isNotNull())


def _zero_to_null(c: str) -> Column:
    return F.nullif(F.col(c), F.lit(0)).alias(c)


def daily_summary(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per day with at least one pickup: pickups, requests, drop-offs, mean miles, weekday.

    Each event counts on its own day, so a request or drop-off counts even when
    its trip has no pickup; request and drop-off counts of a day without any are
    null, not 0. Days that have requests or drop-offs but no pickup are left
    out. ``average_miles`` is the mean of the non-null miles of the day's
    pickups (NaN if any is NaN). Extra ``keys`` summarise each group alone.
    """
    kind = F.col("kind")
    daily = (trip_events(days, keys)
             .groupBy(*keys, "day")
             .agg(F.count_if(kind == PICKUP).alias("trip_count"),
                  F.count_if(kind == REQUEST).alias("request_count"),
                  F.count_if(kind == DROPOFF).alias("drop_count"),
                  F.avg("miles").alias("average_miles"))
             .where(F.col("trip_count") > 0))
    return daily.select(
        *keys,
        weekday_name("day").alias("week"),
        weekday_number("day").alias("week_number"),
        F.col("day").alias("pickup"),
        F.col("trip_count"),
        _zero_to_null("request_count"),
        _zero_to_null("drop_count"),
        F.col("average_miles"),
    )


def daily_event_counts(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per event and calendar day: ``keys..., event, day, count``.

    A trip with a null time is left out of that event only, so each event's
    counts sum to its non-null times.
    """
    names = F.create_map(*[x for k, n in EVENT_NAMES.items() for x in (F.lit(k), F.lit(n))])
    return (trip_events(days, keys)
            .groupBy(*keys, "kind", "day").count()
            .select(*keys, names[F.col("kind")].alias("event"), "day", "count"))


def daily_counts(days: DataFrame, day_column: str, name: str,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Rows per non-null day of one day key, under ``pickup`` as the join key."""
    return (days.select(*keys, F.col(day_column).alias("pickup"))
            .where(F.col("pickup").isNotNull())
            .groupBy(*keys, "pickup")
            .agg(F.count(F.lit(1)).alias(name)))


def daily_average_miles(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean miles per pickup day, with a null-day group for trips without a pickup."""
    return (days.groupBy(*keys, F.col("pickup_day").alias("pickup"))
            .agg(F.avg("miles").alias("average_miles")))


def daily_miles_and_count(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pickups and mean miles per pickup day; the null-day group has ``pickup_total`` 0."""
    return (days.groupBy(*keys, F.col("pickup_day").alias("pickup"))
            .agg(F.count("pickup_day").alias("pickup_total"),
                 F.avg("miles").alias("average_miles")))


def join_daily_metrics(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pickup days left-joined with that day's request, drop-off and mileage aggregates.

    Each side holds one row per day, so adaptive execution broadcasts it once
    its measured size allows and falls back to a shuffle join otherwise.
    """
    on = [*keys, "pickup"]
    out = daily_counts(days, "pickup_day", "trip_count", keys)
    for side in (daily_counts(days, "request_day", "request_count", keys),
                 daily_counts(days, "dropoff_day", "drop_count", keys),
                 daily_average_miles(days, keys)):
        out = out.join(side, on=on, how="left")
    return out.select(*keys, "pickup", "trip_count", "request_count", "drop_count",
                      "average_miles")


def hourly_profile(times: DataFrame, keys: Sequence[str] = ("service",)) -> DataFrame:
    """Mean pickups per hour of day for each weekday: ``keys..., week, sort_dow, hour, trip_count``.

    The mean runs over the days of that weekday with at least one pickup (per
    keys); an hour without pickups on such a day counts as 0, so every weekday
    present has all 24 hours. Each pickup day becomes one row of 24 hour counts
    (partially aggregated before the shuffle), each weekday one row of day
    count and hour sums, which is then unpivoted: one scan, two small
    shuffles, no join.
    """
    ts = F.col("pickup_time")
    hours = range(24)
    per_day = (times.where(ts.isNotNull())
               .select(*keys, F.to_date(ts).alias("day"), F.hour(ts).alias("hour"))
               .groupBy(*keys, "day")
               .agg(*[F.count_if(F.col("hour") == h).alias(f"h{h}") for h in hours]))
    per_weekday = (per_day
                   .groupBy(*keys, weekday_name("day").alias("week"),
                            weekday_ordinal("day").alias("sort_dow"))
                   .agg(F.count(F.lit(1)).alias("days"),
                        *[F.sum(f"h{h}").alias(f"h{h}") for h in hours]))
    cells = F.inline(F.array(*[
        F.struct(F.lit(h).alias("hour"),
                 (F.col(f"h{h}") / F.col("days")).cast("double").alias("trip_count"))
        for h in hours]))
    return per_weekday.select(*keys, "week", "sort_dow", cells)
