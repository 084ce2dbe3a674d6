"""Completeness and calendar-coverage profiles of trip tables.

Null counts are one aggregation over the scan, partially aggregated per task;
NaN, blanks and the text "null" are values, not nulls. Counts are 0, never
null, on empty input. Column names are quoted, so names with dots or spaces
work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.dates import date_parts
from farebox.functions.nulls import quoted


def _profiled(df: DataFrame, columns: Sequence[str] | None, exclude: Sequence[str]) -> list[str]:
    names = list(columns) if columns is not None else df.columns
    return [c for c in names if c not in set(exclude)]


def _null_count(name: str) -> Column:
    return F.count_if(quoted(name).isNull())


def null_counts(df: DataFrame, columns: Sequence[str] | None = None,
                exclude: Sequence[str] = ()) -> DataFrame:
    """One row holding each column's null count under the column's exact name."""
    names = _profiled(df, columns, exclude)
    return df.agg(*[_null_count(c).alias(c) for c in names])


def null_counts_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
                   exclude: Sequence[str] = ()) -> DataFrame:
    """One wide row per group of ``keys``: each column's null count under its exact name."""
    names = _profiled(df, columns, [*keys, *exclude])
    return df.groupBy(*keys).agg(*[_null_count(c).alias(c) for c in names])


def null_profile_long(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
                      exclude: Sequence[str] = ()) -> DataFrame:
    """Per group and column: ``keys..., column_name, null_count, row_count``.

    Computed as one wide aggregation, then unpivoted; the wide result has one
    row per group, so the unpivot works on a handful of rows.
    """
    names = _profiled(df, columns, [*keys, *exclude])
    wide = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[_null_count(c).alias(f"__n{i}") for i, c in enumerate(names)])
    cells = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
        for i, c in enumerate(names)]))
    return wide.select(*keys, cells, F.col("__rows").alias("row_count"))


def month_day_counts(df: DataFrame, day: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per (month, day of month) of a day key, years pooled.

    Rows whose day is null form one group with month and day null.
    """
    return (df.select(*keys, F.month(day).alias("month"), F.dayofmonth(day).alias("day"))
            .groupBy(*keys, "month", "day").count())


def valid_month_days(calendar: DataFrame) -> DataFrame:
    """A month-day calendar without its null bucket."""
    return calendar.where(F.col("month").isNotNull())


def sort_by_month_day(calendar: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Order a calendar by month, then day, the null bucket first."""
    return calendar.orderBy(*keys, F.asc_nulls_first("month"), F.asc_nulls_first("day"))


def guarded_date_parts(df: DataFrame, text_column: str, day: Column) -> DataFrame:
    """The text column beside the year, month and day of its date, null when not a date."""
    parts = date_parts(day)
    return df.select(quoted(text_column).alias(text_column),
                     *[parts[p].alias(p) for p in ("year", "month", "day")])


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """At most ``n`` unchanged rows, in no promised order."""
    return df.limit(n)
