"""Where jobs write their tables when the caller names no output folder.

Jobs that must write (summary CSVs, the normalised table, quarantine splits,
stream state) put their output in a fresh folder below the shared folder the
cluster names in ``spark.checkpoint.dir``. Every run gets its own folder, so a
run never touches another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "No shared folder for job output: set spark.checkpoint.dir on the session "
            "or pass an output folder explicitly.")
    return d.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/farebox/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage: later jobs start from the files, so a lost executor
    costs only its own tasks, and nothing upstream is computed twice.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
