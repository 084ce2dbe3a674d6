"""Keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from farebox.plans.workspace import stored


def numbered(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` stored with a number of its own for every row, in a further column."""
    return stored(df.withColumn(column, F.monotonically_increasing_id()), name)
