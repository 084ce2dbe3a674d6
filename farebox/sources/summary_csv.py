"""The CSV sink and source for daily summary files.

Summaries are written one file per folder (``source_year=2019/part-....csv``,
or ``service=.../source_year=...`` for several services), with a header row,
rows ordered by day and nulls as empty fields. Writing replaces only the
folders present in the new result, so a rerun for one year never appends to
it and leaves the other years alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Columns of a daily summary file, in the order they are written.
SUMMARY_FIELDS = [
    StructField("week", StringType()),
    StructField("week_number", IntegerType()),
    StructField("pickup", DateType()),
    StructField("trip_count", LongType()),
    StructField("request_count", LongType()),
    StructField("drop_count", LongType()),
    StructField("average_miles", DoubleType()),
]

_KEY_TYPES = {"source_year": IntegerType(), "service": StringType()}


def write_csv_per_folder(df: DataFrame, path: str, partition_by: Sequence[str],
                         order_by: Sequence[str] = ()) -> None:
    """Write one CSV file with a header per folder of ``partition_by``, rows ordered.

    Each folder's rows go to one task, so use this for results with a bounded
    number of rows per folder (summaries and profiles, not trips). Rewriting
    replaces only the folders present in ``df``.
    """
    keys = list(partition_by)
    (df.repartition(*keys)
       .sortWithinPartitions(*keys, *order_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("header", "true")
       .partitionBy(*keys)
       .csv(path))


def write_summary_csv(df: DataFrame, path: str,
                      partition_by: Sequence[str] = ("source_year",),
                      order_by: Sequence[str] = ("pickup",)) -> None:
    """Write one day-ordered summary CSV per folder of ``partition_by``.

    Columns are written in the summary file order whatever the input's order;
    a daily summary has at most a few hundred rows per folder.
    """
    columns = [*partition_by, *[f.name for f in SUMMARY_FIELDS]]
    write_csv_per_folder(df.select(*columns), path, partition_by, order_by)


def summary_schema(partition_by: Sequence[str] = ("source_year",)) -> StructType:
    keys = [StructField(k, _KEY_TYPES.get(k, StringType())) for k in partition_by]
    return StructType(SUMMARY_FIELDS + keys)


def read_summary_csv(spark: SparkSession, path: str,
                     partition_by: Sequence[str] = ("source_year",)) -> DataFrame:
    """Read summary CSV files back with their header and a fixed schema.

    Folder keys come from the folder names; ``summary_file`` keeps each row's
    file of origin. Header lines are not rows and empty fields read as null.
    """
    df = (spark.read.schema(summary_schema(partition_by))
          .option("header", "true")
          .csv(path))
    return df.select(*partition_by, *[f.name for f in SUMMARY_FIELDS],
                     F.col("_metadata.file_path").alias("summary_file"))
