"""Row validation: split trips with usable times from quarantined ones.

The split is computed once per row and written in one pass, partitioned by
outcome, so the clean and quarantine tables come from a single scan. Each is
its own folder (``outcome=clean``, ``outcome=quarantined``) that can be read
alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions.dates import text_timestamp
from farebox.functions.nulls import quoted

CLEAN, QUARANTINED = "clean", "quarantined"


def classify_text_times(df: DataFrame, text_column: str, typed_column: str) -> DataFrame:
    """Add the typed time, an ``outcome`` and a quarantine ``reason`` for a text time column.

    A row is clean when the text reads as a real yyyy-MM-dd HH:mm:ss (space or
    T). Otherwise the reason is "missing" for a null and "unparsable" for
    anything else.
    """
    text = quoted(text_column)
    typed = text_timestamp(text)
    return df.select(
        "*",
        typed.alias(typed_column),
        F.when(typed.isNotNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINED)).alias("outcome"),
        F.when(typed.isNotNull(), F.lit(None).cast("string"))
         .when(text.isNull(), F.lit("missing"))
         .otherwise(F.lit("unparsable")).alias("reason"),
    )


def write_split(classified: DataFrame, out_dir: str) -> None:
    """Write both outcomes in one pass, one folder per outcome."""
    (classified.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("outcome").parquet(out_dir))


def read_clean(spark: SparkSession, out_dir: str, schema: StructType | None = None) -> DataFrame:
    """Clean rows with their typed time; without any rows stored, ``schema`` must name the columns."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return (reader.parquet(out_dir).where(F.col("outcome") == CLEAN)
            .drop("outcome", "reason"))


def read_quarantined(spark: SparkSession, out_dir: str, columns: list[str], schema: StructType) -> DataFrame:
    """Quarantined rows, every stored column unchanged, with their reason."""
    df = spark.read.schema(schema).parquet(out_dir).where(F.col("outcome") == QUARANTINED)
    return df.select(*[quoted(c) for c in columns], "reason")
