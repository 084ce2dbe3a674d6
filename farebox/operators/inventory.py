"""Lake accounting: rows per file, per service and per year folder, and file validation.

All of these start by grouping trip rows by their file (and, where the day
matters, by pickup day). That aggregation is combined map-side, so its output
has one row per file (and day) however large or skewed the files are; every later step
(parsing the month a file is named for, joining the file listing, expanding
calendars) runs on that small table rather than on trip rows. The file listing
``lake_files(path, ...)`` drives the joins, so files without rows report zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import month_of_file
from farebox.functions.paths import service_of, source_year_of


def file_day_counts(days: DataFrame) -> DataFrame:
    """Trip rows per ``(source_file, pickup_day)``; null pickup days form their own group."""
    return (days.groupBy("source_file", "pickup_day")
            .agg(F.count(F.lit(1)).alias("rows")))


def rows_per_file(days: DataFrame) -> DataFrame:
    """Trip rows per ``source_file``: ``source_file, rows``."""
    return days.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def file_row_counts(lake_files: DataFrame, per_file: DataFrame) -> DataFrame:
    """Rows held by each listed file, zero for files without rows.

    ``per_file`` is ``source_file, rows``, from ``rows_per_file`` over trip
    tables or from ``farebox.sources.lake.lake_file_rows`` over a lake directory.
    """
    return (lake_files.select("path")
            .join(per_file, F.col("path") == F.col("source_file"), "left")
            .select("path", F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count")))


def service_row_counts(lake_files: DataFrame, per_file: DataFrame) -> DataFrame:
    """Files and rows per service that has files.

    Rows count toward the service named by their own ``source_file``, so the
    row counts add up to all trip rows even for a file missing from the listing.
    """
    files = (lake_files.groupBy(service_of("path").alias("service"))
             .agg(F.count(F.lit(1)).alias("file_count")))
    rows = (per_file.groupBy(service_of("source_file").alias("service"))
            .agg(F.sum("rows").alias("row_count")))
    return (files.join(rows, "service", "left")
            .select("service", "file_count",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def total_row_count(frames: list[DataFrame]) -> DataFrame:
    """Rows of all the given tables together; 0 when all are empty.

    Each table is projected to a constant, so the scans read row counts and no
    column data.
    """
    ones = [f.select(F.lit(1).alias("one")) for f in frames]
    stacked = ones[0]
    for f in ones[1:]:
        stacked = stacked.unionByName(f)
    return stacked.agg(F.count(F.lit(1)).alias("total_rows"))


def service_yearly_totals(lake_files: DataFrame, days: DataFrame) -> DataFrame:
    """Rows and trips with a pickup per listed (service, year folder); zeros for empty folders."""
    folders = lake_files.select(service_of("path").alias("service"),
                                source_year_of("path").alias("source_year")).distinct()
    per_file = (days.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("rows"), F.count("pickup_day").alias("trips")))
    per_folder = (per_file
                  .groupBy(service_of("source_file").alias("service"),
                           source_year_of("source_file").alias("source_year"))
                  .agg(F.sum("rows").alias("row_count"), F.sum("trips").alias("trip_count")))
    return (folders.join(per_folder, ["service", "source_year"], "left")
            .select("service", "source_year",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count")))


def out_of_month_rows(lake_files: DataFrame, days: DataFrame) -> DataFrame:
    """Per listed file: rows, and those whose pickup day is missing, before or after its month.

    The month comes from the file's ``_yyyy-mm.parquet`` suffix. Files without
    rows give zeros.
    """
    counts = file_day_counts(days)
    start = month_of_file("source_file")
    day = F.col("pickup_day")
    rows = F.col("rows")
    per_file = (counts
                .withColumn("month_start", start)
                .groupBy("source_file")
                .agg(F.sum(rows).alias("row_count"),
                     F.sum(F.when(day.isNull(), rows)).alias("null_pickup"),
                     F.sum(F.when(day < F.col("month_start"), rows)).alias("before_month"),
                     F.sum(F.when(day > F.last_day("month_start"), rows)).alias("after_month")))
    measures = ["row_count", "null_pickup", "before_month", "after_month"]
    return (lake_files.select("path")
            .join(per_file, F.col("path") == F.col("source_file"), "left")
            .select("path", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures]))


def pickup_day_gaps(lake_files: DataFrame, days: DataFrame) -> DataFrame:
    """Days of each listed file's month on which its service's year folder has no pickup.

    The calendar has one row per listed file and day of its month; pickups
    count only for their own (service, year folder).
    """
    start = month_of_file("path")
    calendar = (lake_files
                .select(service_of("path").alias("service"),
                        source_year_of("path").alias("source_year"),
                        start.alias("month_start"))
                .where(F.col("month_start").isNotNull())
                .select("service", "source_year",
                        F.explode(F.sequence("month_start", F.last_day("month_start")))
                        .alias("missing_day"))
                .distinct())
    present = (file_day_counts(days)
               .where(F.col("pickup_day").isNotNull())
               .select(service_of("source_file").alias("service"),
                       source_year_of("source_file").alias("source_year"),
                       F.col("pickup_day").alias("missing_day"))
               .distinct())
    return calendar.join(present, ["service", "source_year", "missing_day"], "left_anti")
