"""Readers for the named tables of a data folder.

A data folder holds one Parquet dataset per table, ``{root}/{name}.parquet``,
as produced by a catalog export. Trip tables pool many monthly files of the
lake and keep each row's file as ``source_file``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.layouts import LAYOUTS, TripLayout, trip_days, wall_clock_times


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, with the schema stored in its Parquet footers."""
    return spark.read.parquet(table_path(root, name))


def read_trips(spark: SparkSession, root: str, layout: TripLayout) -> DataFrame:
    """The trips of one layout, all columns, with every time as wall-clock time."""
    return wall_clock_times(read_table(spark, root, layout.table))


def read_trip_days(spark: SparkSession, root: str,
                   layouts: tuple[TripLayout, ...] = LAYOUTS) -> DataFrame:
    """All trip tables of a folder projected onto the common day-key shape and stacked."""
    parts = [trip_days(read_table(spark, root, lay.table), lay) for lay in layouts]
    return reduce(DataFrame.unionByName, parts)
