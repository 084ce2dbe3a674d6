"""A persistent per-year daily summary kept current as whole monthly files arrive.

Files may arrive in any order, and a file may be delivered again. The state is
a table of per-file partial aggregates: for every file, event and day, the row
count and the sum and count of miles. It is partitioned by year folder and
file, and each batch overwrites exactly the partitions of the files it
carries, so a re-delivered file replaces its earlier contribution instead of
adding to it. The daily table is then recomputed for the year folders the
batch touched, from all their files' partial aggregates, and those year
partitions are overwritten.

Partial aggregates are tiny next to the trips (one row per file, event and
day), so refreshing a year reads little. A batch is logged as committed only
after both writes; rerunning a batch is harmless, and ``is_committed``
tells a restarted feeder what to skip.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.dates import weekday_name, weekday_number
from farebox.operators import demand
from farebox.sources.layouts import HIGH_VOLUME, trip_days

KEYS = ("source_year",)
DAILY = ("week string, week_number int, pickup date, trip_count long, request_count long, drop_count long, "
         "average_miles double, source_year int")
# Folder Spark writes for a null partition value.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def file_contributions(trips: DataFrame) -> DataFrame:
    """Per file, year folder, event and day: rows, and the sum and count of pickup miles."""
    events = demand.trip_events(trip_days(trips, HIGH_VOLUME), ["source_file", "source_year"])
    return (events.groupBy("source_year", "source_file", "kind", "day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("miles").alias("miles_sum"),
                 F.count("miles").alias("miles_n")))


def summarize_contributions(contributions: DataFrame) -> DataFrame:
    """The per-year daily summary from per-file partial aggregates."""
    kind, rows = F.col("kind"), F.col("rows")
    daily = (contributions.groupBy(*KEYS, "day")
             .agg(F.sum(F.when(kind == demand.PICKUP, rows)).alias("trip_count"),
                  F.sum(F.when(kind == demand.REQUEST, rows)).alias("request_count"),
                  F.sum(F.when(kind == demand.DROPOFF, rows)).alias("drop_count"),
                  F.sum("miles_sum").alias("miles_sum"),
                  F.sum("miles_n").alias("miles_n"))
             .where(F.col("trip_count").isNotNull()))
    return daily.select(
        *KEYS,
        weekday_name("day").alias("week"),
        weekday_number("day").alias("week_number"),
        F.col("day").alias("pickup"),
        "trip_count", "request_count", "drop_count",
        F.when(F.col("miles_n") > 0, F.col("miles_sum") / F.col("miles_n"))
         .cast("double").alias("average_miles"),
    )


def _paths(state_dir: str) -> tuple[str, str, str]:
    base = state_dir.rstrip("/")
    return f"{base}/contributions", f"{base}/daily", f"{base}/batches"


def is_committed(spark: SparkSession, state_dir: str, batch_id: int) -> bool:
    """Whether the batch's merge has completed."""
    try:
        log = spark.read.parquet(_paths(state_dir)[2])
    except AnalysisException:
        return False
    return not log.where(F.col("batch_id") == batch_id).isEmpty()


def merge_batch(spark: SparkSession, trips: DataFrame, state_dir: str, batch_id: int) -> bool:
    """Merge one batch of whole files into the state and daily tables.

    Returns False, doing nothing, when ``batch_id`` is already committed.
    """
    return merge_contributions(spark, file_contributions(trips), state_dir, batch_id)


def merge_contributions(spark: SparkSession, contributions: DataFrame, state_dir: str, batch_id: int) -> bool:
    """As ``merge_batch``, from the per-file partial aggregates of ``file_contributions``."""
    contrib_dir, daily_dir, log_dir = _paths(state_dir)
    if is_committed(spark, state_dir, batch_id):
        return False
    # The batch's partial aggregates are small: gather each file's rows in one task so each
    # partition gets one file, and keep them in memory for the two uses below (recomputed
    # from the batch if an executor holding them is lost).
    contributions = contributions.repartition("source_year", "source_file").cache()
    try:
        (contributions.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_year", "source_file").parquet(contrib_dir))
        years = [r[0] for r in contributions.select("source_year").distinct().collect()]
    finally:
        contributions.unpersist()
    if years:
        # List and read only the touched year folders of the state table.
        folders = [f"{contrib_dir}/source_year={_NULL_FOLDER if y is None else y}"
                   for y in sorted(years, key=lambda y: (y is None, y or 0))]
        touched = spark.read.option("basePath", contrib_dir).parquet(*folders)
        (summarize_contributions(touched).repartition(*KEYS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*KEYS).parquet(daily_dir))
    (spark.range(1).select(F.lit(batch_id).alias("batch_id"))
     .write.mode("append").parquet(log_dir))
    return True


def read_daily_by_year(spark: SparkSession, state_dir: str) -> DataFrame:
    """The persistent per-year daily summary; empty before the first file has arrived."""
    try:
        daily = spark.read.schema(DAILY).parquet(_paths(state_dir)[1])
    except AnalysisException:
        daily = spark.createDataFrame([], DAILY)
    return daily.select(*KEYS, *demand.SUMMARY_COLUMNS)
