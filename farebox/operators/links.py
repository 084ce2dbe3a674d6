"""Download links from stored copies of the data portal's listing page.

Each page is scanned once by a plain Python function, the only Python on
executors. Spark hands it a hundred pages at a time, where an Arrow batch may hold
all pages of a task, so its memory doesn't grow with their number. Everything after
that is built-in Spark: exploding answer sections, matching service titles against
a fixed four-entry lookup expressed as a map literal (no join), picking the latest
page per target path with a partially aggregated ``max_by``, and an anti-join
against the lake's file listing.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import html_links
from farebox.functions.html_links import scan_page
from farebox.functions.paths import service_folder_name, url_file_name

# Trip services by exact link title, with the inclusive year range to collect for each.
SERVICE_YEARS = {
    "High Volume For-Hire Vehicle Trip Records": (2019, 2024),
    "Yellow Taxi Trip Records": (2009, 2024),
    "Green Taxi Trip Records": (2014, 2024),
    "For-Hire Vehicle Trip Records": (2015, 2024),
}

ANCHORS = "array<struct<pos:int,title:string,href:string,sections:array<int>,listed:array<int>>>"
HEADINGS = "array<int>"


def _anchors(html: str | None) -> list[tuple] | None:
    if html is None:
        return None
    scan = scan_page(html)
    return [(*anchor, listed) for anchor, listed in zip(scan.anchors, scan.listed)]


def _headings(html: str | None) -> list[int] | None:
    return None if html is None else scan_page(html).headings


def _ship_page_scan() -> None:
    """Send the page scan to Python workers with each task.

    Workers then need only PySpark, not this package, so the job
    also runs where the package is installed on the Spark driver alone.
    """
    for module in (html_links, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)


def _spread(pages: DataFrame) -> DataFrame:
    """Pages spread over all cores when the input has fewer partitions than that.

    Parsing costs far more than moving the page text, so a table stored as a few
    large row groups is redistributed round-robin before the scan; an input that
    already has enough partitions is left as it is.
    """
    try:
        cores = pages.sparkSession.sparkContext.defaultParallelism
        partitions = pages.rdd.getNumPartitions()
    except Exception:
        # Sessions without an RDD view of DataFrames (Spark Connect) keep the input as it is.
        return pages
    return pages.repartition(cores) if partitions < cores else pages


def page_anchors(pages: DataFrame) -> DataFrame:
    """Every anchor with an href of every page, in document order, with its sections."""
    _ship_page_scan()
    scan = F.udf(_anchors, ANCHORS, useArrow=False)
    return (_spread(pages.select("page_id", F.col("fetched_at").cast("timestamp_ntz"), "html"))
            .select("page_id", "fetched_at", F.inline(scan("html"))))


def extract_links(pages: DataFrame) -> DataFrame:
    """``page_id, pos, title, href`` for every anchor with an href; null pages give nothing."""
    return page_anchors(pages).select("page_id", "pos", "title", "href")


def year_section_headers(pages: DataFrame) -> DataFrame:
    """``page_id, year`` of each collapsed year heading; a repeated heading gives one row."""
    _ship_page_scan()
    scan = F.udf(_headings, HEADINGS, useArrow=False)
    return (_spread(pages.select("page_id", "html"))
            .select("page_id", F.explode(scan("html")).alias("year")))


def _service_titles() -> list:
    return [F.lit(t) for t in SERVICE_YEARS]


def section_links(anchors: DataFrame, sections: str = "sections") -> DataFrame:
    """Anchors inside each year's first answer section, one row per (anchor, section year).

    ``sections`` are those of exactly the class ``faq-answers``, ``listed`` those that have it among others.
    """
    return anchors.select("*", F.explode(sections).alias("year")).drop("sections", "listed")


def service_year_links(anchors: DataFrame) -> DataFrame:
    """Links inside each year's answer section, open or not, whose title names a trip service exactly."""
    return (section_links(anchors, "listed")
            .where(F.col("title").isin(*_service_titles()))
            .select("page_id", "year", "title", "pos", "href"))


def download_manifest(anchors: DataFrame) -> DataFrame:
    """Per page, service and year in the service's range: each link and its lake target path.

    The target is ``{service}/{year}/{file}``, the file being element 4 of the
    link split on "/" (query string kept); null when the link is shorter.
    """
    ranges = F.create_map(*[x for t, (lo, hi) in SERVICE_YEARS.items()
                            for x in (F.lit(t), F.struct(F.lit(lo).alias("lo"),
                                                         F.lit(hi).alias("hi")))])
    rng = ranges[F.col("title")]
    links = (section_links(anchors)
             .where(F.col("title").isin(*_service_titles()))
             .where(F.col("year").between(rng["lo"], rng["hi"])))
    service = service_folder_name("title")
    target = F.concat(service, F.lit("/"), F.col("year").cast("string"), F.lit("/"),
                      url_file_name("href"))
    return links.select("page_id", service.alias("service"), "year", "pos", "href",
                        target.alias("target_path"), "fetched_at")


def latest_download_targets(manifest: DataFrame) -> DataFrame:
    """One link per target path, from the most recently fetched page offering it.

    Ties go to the larger page id, then the smaller position. ``max_by`` is
    partially aggregated per task, so a path offered by every page costs one
    row per task in the shuffle.
    """
    rank = F.struct("fetched_at", "page_id", (-F.col("pos")).alias("neg_pos"))
    best = F.max_by(F.struct("service", "year", "href", "page_id", "fetched_at"), rank)
    return (manifest.where(F.col("target_path").isNotNull())
            .groupBy("target_path").agg(best.alias("best"))
            .select("target_path", "best.service", "best.year", "best.href", "best.page_id",
                    "best.fetched_at"))


def pending_downloads(latest: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Latest targets whose path the lake does not hold yet; paths compare exactly."""
    held = lake_files.select(F.col("path").alias("target_path"))
    return (latest.join(held, "target_path", "left_anti")
            .select("target_path", "service", "year", "href"))
