"""Link jobs over the stored listing pages and the lake's file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import links
from farebox.sources.tables import read_table


def _anchors(spark: SparkSession, root: str) -> DataFrame:
    return links.page_anchors(read_table(spark, root, "listing_pages"))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link of every stored listing page, in document order, with its title."""
    return links.extract_links(read_table(spark, root, "listing_pages"))


def service_year_links(spark: SparkSession, root: str) -> DataFrame:
    """Links inside each year's answer block whose title names a trip service exactly."""
    return links.service_year_links(_anchors(spark, root))


def year_section_headers(spark: SparkSession, root: str) -> DataFrame:
    """The years whose collapsed section heading each listing page carries."""
    return links.year_section_headers(read_table(spark, root, "listing_pages"))


def download_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every data-file link per service and year range, with its lake target path."""
    return links.download_manifest(_anchors(spark, root)).drop("fetched_at")


def latest_download_targets(spark: SparkSession, root: str) -> DataFrame:
    """One link per target path, from the most recently fetched page offering it."""
    return links.latest_download_targets(links.download_manifest(_anchors(spark, root)))


def pending_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Files the listing pages offer that the lake does not hold yet, with their links."""
    latest = links.latest_download_targets(links.download_manifest(_anchors(spark, root)))
    return links.pending_downloads(latest, read_table(spark, root, "lake_files"))
