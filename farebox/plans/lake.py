"""Lake accounting jobs: file listing, row totals, folder totals and file validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import inventory
from farebox.sources.lake import file_inventory as inventory_of
from farebox.sources.lake import lake_file_rows, list_lake_files
from farebox.sources.layouts import LAYOUTS
from farebox.sources.tables import read_table, read_trip_days


def _lake_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_files")


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The lake's files per service and year folder, in folder order."""
    return inventory_of(_lake_files(spark, root))


def file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows held by each listed file, zero for files without rows."""
    per_file = inventory.rows_per_file(read_trip_days(spark, root))
    return inventory.file_row_counts(_lake_files(spark, root), per_file)


def service_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files and trip rows per service, across all files and layouts."""
    per_file = inventory.rows_per_file(read_trip_days(spark, root))
    return inventory.service_row_counts(_lake_files(spark, root), per_file)


def total_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows of the whole lake, all services and layouts together."""
    return inventory.total_row_count([read_table(spark, root, lay.table) for lay in LAYOUTS])


def service_yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and trips with a pickup per service and year folder, zeros for empty folders."""
    return inventory.service_yearly_totals(_lake_files(spark, root), read_trip_days(spark, root))


def out_of_month_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per listed file: rows with a missing pickup, or one before or after the file's month."""
    return inventory.out_of_month_rows(_lake_files(spark, root), read_trip_days(spark, root))


def pickup_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days of the listed months on which a service's year folder has no pickup."""
    return inventory.pickup_day_gaps(_lake_files(spark, root), read_trip_days(spark, root))


def file_row_counts_from_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows of every data file of a lake directory, zero for empty files.

    The listing opens no file; the row count reads no column, so files of
    every layout are counted in one job, and an unreadable file fails it.
    """
    return inventory.file_row_counts(list_lake_files(spark, lake_root),
                                     lake_file_rows(spark, lake_root))


def service_row_counts_from_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """Files and rows per service of a lake directory, whatever the files' layouts."""
    return inventory.service_row_counts(list_lake_files(spark, lake_root),
                                        lake_file_rows(spark, lake_root))


def total_row_count_from_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows of all data files of a lake directory: ``total_rows``, 0 for an empty lake."""
    rows = lake_file_rows(spark, lake_root)
    return rows.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"))
