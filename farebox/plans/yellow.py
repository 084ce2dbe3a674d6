"""Yellow taxi jobs: one normalised table over both layouts, its completeness, and
the quarantine of legacy rows whose pickup text is not a usable time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import normalize, profiling, validation
from farebox.plans.workspace import job_dir
from farebox.sources.layouts import YELLOW, YELLOW_LEGACY
from farebox.sources.tables import read_table


def normalized_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Both yellow layouts in the declared schema with their folder year, stacked."""
    current = normalize.normalize_trips(read_table(spark, root, YELLOW.table))
    legacy = normalize.normalize_trips(read_table(spark, root, YELLOW_LEGACY.table))
    return current.unionByName(legacy)


def write_normalized(df: DataFrame, out_dir: str) -> None:
    """Write the normalised table as Parquet partitioned by folder year.

    Rows are not shuffled before writing: each task writes the years it holds,
    so one very large year is spread over many tasks instead of one.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_year").parquet(out_dir))


def yellow_normalize(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Normalise both yellow layouts, write the table by folder year, and return it as written."""
    out = out_dir or job_dir(spark, "yellow_normalize")
    table = normalized_yellow(spark, root)
    write_normalized(table, out)
    return spark.read.schema(table.schema).parquet(out)


def normalized_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per normalised column and yellow year folder, both layouts on one schema."""
    return profiling.null_profile_long(normalized_yellow(spark, root), ["source_year"])


def legacy_date_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split legacy yellow rows on their pickup text; write both sides, return the quarantined.

    Clean rows keep every column and gain ``pickup_datetime``, a typed
    timestamp. Quarantined rows keep every column unchanged and gain ``reason``.
    """
    out = out_dir or job_dir(spark, "legacy_date_quarantine")
    df = read_table(spark, root, YELLOW_LEGACY.table)
    split = validation.classify_text_times(df, "Trip_Pickup_DateTime", "pickup_datetime")
    validation.write_split(split, out)
    return validation.read_quarantined(spark, out, df.columns, split.schema)
