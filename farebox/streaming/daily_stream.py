"""The high-volume daily summary kept current over trip files arriving as a stream.

The stream reads Parquet files as they land, projects them onto day keys and
runs the same ``daily_summary`` operator as the batch job, as a streaming
aggregation in update mode: each micro-batch emits only the days whose counts
changed, late rows included. There is no watermark, because a late row may
belong to any earlier day; the state holds one row per calendar day, so it
grows with the calendar, not with the data.

Progress and state live in the checkpoint folder, so a stopped query resumes
where it left off without losing or repeating input. Each micro-batch's
changed days are written to ``{table}/batch_id=N``; a replayed batch rewrites
its own folder with the same rows, so the table stays exact. Readers take, for
every day, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farebox.operators import demand
from farebox.plans.workspace import job_dir
from farebox.sources.layouts import HIGH_VOLUME, trip_days
from farebox.sources.tables import read_table, table_path
from farebox.streaming.feeds import is_single_file


def daily_summary_updates(trips: DataFrame) -> DataFrame:
    """Daily summary rows of a (streaming) high-volume trip DataFrame."""
    return demand.daily_summary(trip_days(trips, HIGH_VOLUME))


def _batch_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
    return write


def start_daily_summary_stream(spark: SparkSession, source: str, schema: StructType,
                               table_dir: str, checkpoint_dir: str, *,
                               file_glob: str | None = None,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Start the streaming daily summary over Parquet files arriving under ``source``.

    ``available_now`` processes what has arrived and stops; otherwise the query
    keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = daily_summary_updates(reader.parquet(source))
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_batch_writer(table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current daily summary: for every day, its row from the latest batch."""
    rows = spark.read.parquet(table_dir)
    cols = demand.SUMMARY_COLUMNS
    latest = F.max_by(F.struct(*[c for c in cols if c != "pickup"]), F.col("batch_id"))
    return (rows.groupBy("pickup").agg(latest.alias("r"))
            .select(*[F.col("pickup") if c == "pickup" else F.col(f"r.{c}") for c in cols]))


def daily_summary_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_files_per_trigger: int = 64) -> DataFrame:
    """Run the streaming summary over the high-volume trip files of a folder, return the table.

    The folder's ``hv_trips`` table (one file, or a folder of part files) is
    the stream source, at most
    ``max_files_per_trigger`` per micro-batch (about five years of monthly
    files at the default); the result, once all input is processed, equals the
    batch daily summary.
    """
    out = out_dir or job_dir(spark, "daily_summary_stream")
    schema = read_table(spark, root, HIGH_VOLUME.table).schema
    name = f"{HIGH_VOLUME.table}.parquet"
    path = table_path(root, HIGH_VOLUME.table)
    # A file stream reads folders: a table kept as one file is read from its folder by name.
    source, glob = (root, name) if is_single_file(spark, path) else (path, None)
    query = start_daily_summary_stream(
        spark, source, schema, f"{out}/table", f"{out}/checkpoint",
        file_glob=glob, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_daily_table(spark, f"{out}/table")
