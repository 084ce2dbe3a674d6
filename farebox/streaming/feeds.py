"""Trip tables as streams, and results that each micro-batch brings up to date.

A result is kept as one folder per micro-batch, ``{out}/table/batch_id=N``. A batch
that is repeated after a stop replaces its own folder, so nothing is lost or counted
twice. Progress and state live in ``{out}/checkpoint``: the same call with the same
``out`` goes on where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import read_table, table_path

BYTES_PER_BATCH = 4 * 1024 ** 3  # input of a micro-batch, about


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether a table path is one file rather than a folder of part files."""
    listed = (spark.read.format("binaryFile").load(path)
              .select("path").limit(2).collect())
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    return len(listed) == 1 and listed[0].path.rstrip("/").endswith("/" + leaf)


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of a data folder as a stream of its files."""
    path = table_path(root, name)
    reader = spark.readStream.schema(read_table(spark, root, name).schema).option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # A file stream reads folders: a table kept as one file is read from its folder by name.
    if is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def process_arrived(result: DataFrame, out: str, mode: str) -> None:
    """Bring the table below ``out`` up to date with all files that have arrived.

    ``result`` is a streaming aggregation; ``mode`` is ``update`` if each batch brings
    the rows that changed, ``complete`` if it brings them all.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/table/batch_id={batch_id}")

    (result.writeStream.outputMode(mode).option("checkpointLocation", f"{out}/checkpoint")
     .foreachBatch(write).trigger(availableNow=True).start().awaitTermination())


def latest_updates(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The latest row for each key of a table kept in ``update`` mode."""
    rows = spark.read.parquet(f"{out}/table")
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest")).select(*keys, "latest.*")


def latest_batch(spark: SparkSession, out: str) -> DataFrame:
    """The rows of the last batch of a table kept in ``complete`` mode."""
    rows = spark.read.parquet(f"{out}/table")
    return rows.where(F.col("batch_id") == rows.agg(F.max("batch_id")).first()[0]).drop("batch_id")
