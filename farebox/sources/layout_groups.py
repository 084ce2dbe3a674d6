"""Read lake folders whose files disagree on layout, one read per layout.

A column stored as ``bigint`` in one file and ``double`` in another cannot be
read in one scan, with or without schema merging, and one year folder may mix
layouts. The files are therefore grouped by their stored schema: a Spark job
lists the files and reads each footer on an executor (footers only, no data),
then each group is read with its own schema, normalised to the declared
schema, and the groups are stacked by name. Only the file paths of each group
come back to the Spark driver, as for any file listing.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions.paths import lake_path
from farebox.operators.normalize import YELLOW_ALIASES, YELLOW_SCHEMA, normalize_trips
from farebox.sources.lake import folder_pattern, with_source_year

_LAYOUT_ARROW = pa.schema([("path", pa.string()), ("layout", pa.string())])


def _footer_layout(uri: str) -> str:
    import pyarrow.parquet as pq
    from pyarrow import fs

    if uri.startswith("file:"):
        filesystem, path = fs.LocalFileSystem(), uri[len("file:"):].lstrip("/")
        path = "/" + path
    else:
        filesystem, path = fs.FileSystem.from_uri(uri)
    schema = pq.read_schema(path, filesystem=filesystem)
    return json.dumps([[f.name, str(f.type)] for f in schema])


def _layout_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        yield pa.RecordBatch.from_pydict(
            {"path": paths, "layout": [_footer_layout(p) for p in paths]}, schema=_LAYOUT_ARROW)


def file_layouts(spark: SparkSession, lake_root: str, service: str) -> DataFrame:
    """Each data file of a service with its stored layout: ``path`` (URI), ``layout`` (JSON)."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    listing = (spark.read.format("binaryFile")
               .option("pathGlobFilter", "*.parquet")
               .load(f"{lake_root.rstrip('/')}/{folder_pattern(service)}/*/")
               .select("path"))
    return listing.mapInArrow(_layout_batches, "path string, layout string")


def read_layout_groups(spark: SparkSession, lake_root: str, service: str) -> list[DataFrame]:
    """One DataFrame per stored layout of a service's files, each with ``source_file``."""
    # The listing itself (one row per file) is what any file read hands the Spark driver.
    groups: dict[str, list[str]] = {}
    for row in file_layouts(spark, lake_root, service).collect():
        groups.setdefault(row.layout, []).append(row.path)
    frames = []
    for layout in sorted(groups):
        df = spark.read.parquet(*sorted(groups[layout]))
        frames.append(df.withColumn("source_file", lake_path("_metadata.file_path")))
    return frames


def read_normalized(spark: SparkSession, lake_root: str, service: str,
                    schema: StructType = YELLOW_SCHEMA,
                    aliases: Mapping[str, Sequence[str]] = YELLOW_ALIASES) -> DataFrame:
    """All files of a service in the declared schema with ``source_year``, whatever their layouts."""
    frames = [normalize_trips(df, schema, aliases)
              for df in read_layout_groups(spark, lake_root, service)]
    if not frames:
        empty = spark.createDataFrame([], schema)
        return with_source_year(empty.withColumn("source_file", F.lit(None).cast("string"))
                                ).drop("source_file")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
