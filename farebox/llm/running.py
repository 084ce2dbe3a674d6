"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from farebox.llm.store import stored


def running_totals(rows: DataFrame, group: str, order: list[str], amount: str, total: str) -> DataFrame:
    """``rows`` with the sum of ``amount`` over the group's rows up to each one, itself included.

    Rows are dealt out by ranges of ``group`` and ``order``. Each range sums its own
    rows and starts from what the ranges before it hold, so no task ever has a whole
    large group. Rows that tie in ``order`` come in any order. ``part`` and
    ``before`` are names of helper columns.
    """
    placed = stored(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(group, "part").agg(F.sum(amount).alias("inside")).select(
        group, "part", F.coalesce(F.sum("inside").over(earlier), F.lit(0)).alias("before"))
    here = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (placed.join(parts, [group, "part"])
            .withColumn(total, F.col("before") + F.sum(amount).over(here)).drop("part", "before"))
