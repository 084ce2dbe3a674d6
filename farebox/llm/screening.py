"""Telling rows that may have a partner from rows that surely have none, before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

MOST_BITS = 1 << 29  # of the filter that is sent to every task: 64 MB
BITS_A_MEMBER = 16


def screened(rows: DataFrame, key: str, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` may be among those of ``members``, and the others.

    Keys are 64-bit hashes. Each member sets one bit of a filter of bounded size, which
    every task gets. The more members share it, the more rows pass without a partner;
    none is ever kept from its own. ``bucket`` and ``bits`` are names of helper columns.
    """
    size = min(MOST_BITS, 1 << (BITS_A_MEMBER * members.count()).bit_length())
    bit = F.pmod(F.col(key), F.lit(size)) + 1
    marks = members.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(marks), "bucket", "left")
    held: Column = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return tuple(marked.where(test).select(*rows.columns) for test in (held, ~held))
