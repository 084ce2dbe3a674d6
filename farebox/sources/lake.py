"""Scans of the trip lake: by service, by year folder, and the file listing.

The lake stores one Parquet file per service and month under
``{root}/{service}/{year}/{file}``; an older layout keeps ``{root}/{year}/{file}``.
Folder names are plain, or ``key=value`` where Spark laid the lake out with
``partitionBy("service", "source_year")``; the folder to read is chosen in
the path before the scan, and ``source_file`` / ``source_year`` come from each
row's file path.

Pooled trip tables already carry ``source_file``; ``select_folder`` picks a
folder's rows from them with a predicate that Parquet can push down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions.paths import file_name, lake_path, service_of, source_year_of


def with_source_year(df: DataFrame) -> DataFrame:
    """Add ``source_year``, the year folder of each row's ``source_file``."""
    return df.withColumn("source_year", source_year_of("source_file"))


def folder_predicate(year: int, service: str | None = None) -> Column:
    """Rows stored in one year folder, optionally of one service.

    With the service known the test is a prefix (and an equality for a bare
    folder path), which Parquet row-group statistics can prune on.
    """
    sf = F.col("source_file")
    if service is not None:
        prefix = f"{service}/{int(year)}"
        return sf.startswith(prefix + "/") | (sf == prefix)
    # The plain search reaches the Parquet reader; the exact test then settles the folder.
    return sf.contains(f"/{int(year)}") & (F.get(F.split(sf, "/"), 1) == F.lit(str(int(year))))


def select_folder(df: DataFrame, year: int, service: str | None = None) -> DataFrame:
    """All rows of a pooled trip table stored in one year folder, whatever their timestamps."""
    return df.where(folder_predicate(year, service))


def _with_relative_path(df: DataFrame) -> DataFrame:
    return df.withColumn("source_file", lake_path("_metadata.file_path"))


def folder_pattern(name: str) -> str:
    """Pattern of a folder's plain name and of its ``key=value`` name."""
    return name if name == "*" else f"{{{name},*={name}}}"


def read_lake(spark: SparkSession, lake_root: str, service: str, year: int | None = None,
              schema: StructType | str | None = None) -> DataFrame:
    """Trip rows of one service, every year folder or just one, from a lake directory.

    Only the chosen folders are listed and read. Footers are merged (in a
    Spark job), so a column that later files added, such as a new fee, is
    kept and reads as null in older files. Each row keeps its file as
    ``source_file`` (``service/year/file``) and its folder year as
    ``source_year``. Files whose footers disagree on a column's type need
    ``schema``, or ``farebox.sources.layout_groups`` to read them per layout.
    """
    folder = "*" if year is None else str(int(year))
    path = f"{lake_root.rstrip('/')}/{folder_pattern(service)}/{folder_pattern(folder)}/*.parquet"
    if schema is not None:
        df = spark.read.schema(schema).parquet(path)
    else:
        df = spark.read.option("mergeSchema", "true").parquet(path)
    return with_source_year(_with_relative_path(df))


def read_year_folder(spark: SparkSession, year_dir: str,
                     schema: StructType | None = None) -> DataFrame:
    """All Parquet files in one year folder as one table, in either lake layout."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{year_dir.rstrip('/')}/*.parquet")


def list_lake_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """The lake's file listing: ``path`` relative to the root, ``length``, ``modified_at``.

    Uses the binary-file source without its ``content`` column, so no file is
    opened; listing runs as a Spark job rather than a walk on one machine.
    """
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.parquet")
               .load(lake_root))
    return listing.select(
        lake_path("path").alias("path"),
        F.col("length"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def lake_file_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows per data file of a lake directory, whatever each file's schema: ``source_file, rows``.

    The files are read with a one-column placeholder schema that no file holds,
    so no column data is decoded and conflicting layouts never meet; each row
    keeps only its file path. A file that cannot be read fails the job rather
    than being skipped. Files without rows do not appear; join the listing from
    ``list_lake_files`` to report them as zeros.
    """
    placeholder = StructType.fromJson(
        {"type": "struct", "fields": [{"name": "__farebox_no_column", "type": "integer",
                                       "nullable": True, "metadata": {}}]})
    rows = (spark.read.schema(placeholder)
            .option("ignoreCorruptFiles", "false")
            .option("ignoreMissingFiles", "false")
            .parquet(f"{lake_root.rstrip('/')}/*/*/*.parquet"))
    return (rows.select(lake_path("_metadata.file_path").alias("source_file"))
            .groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")))


def file_inventory(lake_files: DataFrame) -> DataFrame:
    """Data files per service and year folder, in folder order; no file is read."""
    return (lake_files
            .select(service_of("path").alias("service"),
                    source_year_of("path").alias("source_year"),
                    file_name("path").alias("file_name"))
            .orderBy("service", "source_year", "file_name"))
