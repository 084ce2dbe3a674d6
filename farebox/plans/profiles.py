"""Scans, previews, null profiles and calendar coverage over a folder of trip tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.dates import day_of, text_day
from farebox.operators import profiling
from farebox.plans.workspace import job_dir
from farebox.sources.lake import select_folder, with_source_year
from farebox.sources.layouts import HIGH_VOLUME, LAYOUTS, YELLOW, YELLOW_LEGACY
from farebox.sources.summary_csv import write_csv_per_folder
from farebox.sources.tables import read_table

# Year folders of the two yellow layouts: 2009-2010 legacy text times, 2011-2024 current.
LEGACY_YEARS = range(2009, 2011)
CURRENT_YEARS = range(2011, 2025)


def _hv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HIGH_VOLUME.table)


def _legacy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, YELLOW_LEGACY.table)


def scan_service(spark: SparkSession, root: str) -> DataFrame:
    """Every high-volume row of every year folder, with the folder year from its file path."""
    return with_source_year(_hv(spark, root))


def scan_year(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """All high-volume rows stored in one year folder, whatever their timestamps."""
    return select_folder(_hv(spark, root), year)


def scan_service_year(spark: SparkSession, root: str, year: int = 2015) -> DataFrame:
    """All yellow rows stored in the folder YellowTaxi/{year}, in that folder's layout."""
    return select_folder(read_table(spark, root, YELLOW.table), year, service=YELLOW.service)


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A quick look at up to ``n`` high-volume rows."""
    return profiling.preview_rows(_hv(spark, root), n)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: the null count of every high-volume column."""
    return profiling.null_counts(_hv(spark, root))


def month_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """High-volume rows per month and day of pickup, years pooled, null pickups in one bucket."""
    return profiling.month_day_counts(_hv(spark, root), day_of("pickup_datetime"))


def _legacy_calendar(spark: SparkSession, root: str, by_year: bool = False) -> DataFrame:
    df = _legacy(spark, root)
    keys: tuple[str, ...] = ()
    if by_year:
        df, keys = with_source_year(df), ("source_year",)
    return profiling.month_day_counts(df, text_day("Trip_Pickup_DateTime"), keys)


def legacy_pickup_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Legacy yellow rows per month and day of pickup; unusable texts in one bucket, first."""
    return profiling.sort_by_month_day(_legacy_calendar(spark, root))


def valid_month_days(spark: SparkSession, root: str) -> DataFrame:
    """Legacy yellow rows per month and day of pickup, unusable texts left out."""
    return profiling.valid_month_days(_legacy_calendar(spark, root))


def calendar_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the legacy calendar in month and day order, null bucket first."""
    return legacy_pickup_calendar(spark, root).limit(n)


def pickup_calendar_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Legacy yellow rows per year folder, month and day of pickup, with a bucket per folder."""
    return _legacy_calendar(spark, root, by_year=True).select("source_year", "month", "day",
                                                               "count")


def guarded_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month and day of each legacy pickup text, null where it is not a date."""
    return profiling.guarded_date_parts(_legacy(spark, root), "Trip_Pickup_DateTime",
                                        text_day("Trip_Pickup_DateTime"))


def lake_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls of every stored column of every trip table per year folder, in long form."""
    parts = []
    for layout in LAYOUTS:
        df = with_source_year(read_table(spark, root, layout.table))
        long = profiling.null_profile_long(df, ["source_year"], exclude=["source_file"])
        parts.append(long.select(F.lit(layout.table).alias("table_name"), "source_year",
                                 "column_name", "null_count", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def _yearly_profile_grid(spark: SparkSession, df: DataFrame, years: range) -> DataFrame:
    """Null profile of one layout over its expected year folders, zeros for empty ones."""
    columns = [c for c in df.columns if c != "source_file"]
    long = profiling.null_profile_long(with_source_year(df), ["source_year"],
                                       exclude=["source_file"])
    grid = spark.range(years.start, years.stop).select(
        F.col("id").cast("int").alias("source_year"),
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return (grid.join(long, ["source_year", "column_name"], "full_outer")
            .select("source_year", "column_name",
                    F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def yellow_null_profile_frame(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per yellow year folder and stored column, each year in its own layout."""
    return (_yearly_profile_grid(spark, _legacy(spark, root), LEGACY_YEARS)
            .unionByName(_yearly_profile_grid(spark, read_table(spark, root, YELLOW.table),
                                              CURRENT_YEARS)))


def yellow_null_profile_by_year(spark: SparkSession, root: str,
                                out_dir: str | None = None) -> DataFrame:
    """Yellow null profile per year folder, written as one CSV per year and read back."""
    out = out_dir or job_dir(spark, "yellow_null_profile_by_year")
    frame = yellow_null_profile_frame(spark, root)
    write_csv_per_folder(frame, out, ["source_year"], ["column_name"])
    schema = "column_name string, null_count bigint, row_count bigint, source_year int"
    back = spark.read.schema(schema).option("header", "true").csv(out)
    return back.select("source_year", "column_name", "null_count", "row_count")


def write_null_profile(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Null counts of every current-layout yellow column, one wide row per year folder.

    Saved as one CSV per year (header row included) and returned as read back.
    """
    out = out_dir or job_dir(spark, "write_null_profile")
    df = with_source_year(read_table(spark, root, YELLOW.table))
    wide = profiling.null_counts_by(df, ["source_year"], exclude=["source_file"])
    columns = [c for c in wide.columns if c != "source_year"]
    write_csv_per_folder(wide, out, ["source_year"])
    schema = ", ".join([f"`{c}` bigint" for c in columns] + ["source_year int"])
    back = spark.read.schema(schema).option("header", "true").csv(out)
    return back.select("source_year", *[F.col(f"`{c}`") for c in columns])
