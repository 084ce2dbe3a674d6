"""Link extraction from listing pages: a hand-built golden and an independent scan."""

from __future__ import annotations

import html
import re
import resource

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farebox.functions.html_links import scan_page
from farebox.operators import links
from farebox.sources.tables import read_table
from tests.conftest import data_dir

# A made-up listing page: comments, single quotes, nested divs, a heading
# without "collapsed", a repeated answer id, an anchor without href and entities.
GOLDEN = """
<div data-answer="faq2019" class="faq-questions collapsed">2019</div>
<div data-answer="faq2019" class="faq-questions collapsed">2019 again</div>
<div data-answer="faq2018" class="faq-questions">2018</div>
<div class="faq-answers" id="faq2019">
  <div><a title="Yellow Taxi Trip Records" href="https://example.com/trip-data/y_2019-01.parquet">a</a></div>
  <a href='https://example.com/trip-data/y_2019-02.parquet' title='Yellow Taxi Trip Records'>b</a>
  <a title="High Volume For-Hire Vehicle Trip Records" href="https://example.com/trip-data/h_2019-02.parquet">c</a>
  <!-- <a title="Yellow Taxi Trip Records" href="https://example.com/trip-data/old.parquet">d</a> -->
  <a title="Yellow Taxi Trip Records">e</a>
  <br><img src="x.png">
  <a title="Green Taxi Trip Records " href="https://example.com/trip-data/g_2019-01.parquet">g</a>
</div>
<a title="Yellow Taxi Trip Records" href="https://example.com/trip-data/outside.parquet">f</a>
<div class="faq-answers" id="faq2019">
  <a title="Yellow Taxi Trip Records" href="https://example.com/trip-data/second.parquet">s</a>
</div>
<div class="faq-answers" id="faq2010"><p><a title="Yellow Taxi Trip Records" href="https://example.com/trip-data/y_2010-01.parquet?a=1&amp;download=1">t</a></p></div>
"""


def pages(spark, htmls):
    rows = [(i + 1, "https://portal.example/page", None, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(
        rows, "page_id long, url string, fetched_at timestamp_ntz, html string")


def test_scan_page_golden():
    scan = scan_page(GOLDEN)
    assert [(pos, href.rsplit("/", 1)[1], years) for pos, _, href, years in scan.anchors] == [
        (0, "y_2019-01.parquet", [2019]),
        (1, "y_2019-02.parquet", [2019]),
        (2, "h_2019-02.parquet", [2019]),
        (3, "g_2019-01.parquet", [2019]),
        (4, "outside.parquet", []),
        (5, "second.parquet", []),
        (6, "y_2010-01.parquet?a=1&download=1", [2010]),
    ]
    assert scan.headings == [2019]


def test_broken_markup_never_fails():
    scan = scan_page("<div class='faq-answers' id='faq2020'><a href=x title=y>unclosed <a href")
    assert scan.anchors[0][1:] == ("y", "x", [2020])
    assert scan_page("").anchors == []


def test_manifest_golden(spark):
    anchors = links.page_anchors(pages(spark, [GOLDEN, None]))
    manifest = sorted(tuple(r) for r in links.download_manifest(anchors)
                      .select("page_id", "service", "year", "pos", "target_path").collect())
    assert manifest == [
        (1, "HighVolume", 2019, 2, "HighVolume/2019/h_2019-02.parquet"),
        (1, "YellowTaxi", 2010, 6, "YellowTaxi/2010/y_2010-01.parquet?a=1&download=1"),
        (1, "YellowTaxi", 2019, 0, "YellowTaxi/2019/y_2019-01.parquet"),
        (1, "YellowTaxi", 2019, 1, "YellowTaxi/2019/y_2019-02.parquet"),
    ]
    headers = [tuple(r) for r in links.year_section_headers(pages(spark, [GOLDEN, None])).collect()]
    assert headers == [(1, 2019)]


def test_opened_sections_count_for_service_links_alone(spark):
    # A made-up page: the first section of 2021 is open, the second is not; 2022 has another class altogether.
    link = '<a title="Yellow Taxi Trip Records" href="https://example.com/trip-data/{}.parquet">x</a>'
    page = "".join(f'<div class="{cls}" id="faq{year}">{link.format(name)}</div>' for cls, year, name in [
        ("faq-answers open", 2021, "a"), ("faq-answers", 2021, "b"), ("faq-answers", 2021, "c"),
        ("my-faq-answers", 2022, "d"), ("wide\nfaq-answers", 2022, "e"), ("FAQ-answers", 2023, "f")])
    table = pages(spark, [page]).withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    anchors = links.page_anchors(table)
    assert sorted((r.year, r.pos) for r in links.service_year_links(anchors).collect()) == [(2021, 0), (2022, 4)]
    manifest = links.download_manifest(anchors)
    assert [(r.year, r.pos) for r in manifest.collect()] == [(2021, 1)]
    latest = links.latest_download_targets(manifest)
    assert [r.target_path for r in latest.collect()] == ["YellowTaxi/2021/b.parquet"]
    held = spark.createDataFrame([("YellowTaxi/2021/a.parquet",)], "path string")
    assert [r.target_path for r in links.pending_downloads(latest, held).collect()] == ["YellowTaxi/2021/b.parquet"]


def test_latest_and_pending(spark):
    older = ('<div class="faq-answers" id="faq2020"><a title="Yellow Taxi Trip Records" '
             'href="https://old.example/trip-data/y_2020-01.parquet">o</a></div>')
    newer = ('<div class="faq-answers" id="faq2020"><a title="Yellow Taxi Trip Records" '
             'href="https://new.example/trip-data/y_2020-01.parquet">n</a>'
             '<a title="Yellow Taxi Trip Records" '
             'href="https://dup.example/trip-data/y_2020-01.parquet">d</a></div>')
    df = spark.createDataFrame(
        [(1, "u", "2024-01-01 00:00:00", older), (2, "u", "2024-06-01 00:00:00", newer)],
        "page_id long, url string, fetched_at string, html string",
    ).selectExpr("page_id", "url", "cast(fetched_at as timestamp_ntz) as fetched_at", "html")
    latest = links.latest_download_targets(links.download_manifest(links.page_anchors(df)))
    (row,) = latest.collect()
    assert (row.target_path, row.page_id, row.href) == (
        "YellowTaxi/2020/y_2020-01.parquet", 2, "https://new.example/trip-data/y_2020-01.parquet")
    held = spark.createDataFrame([("YellowTaxi/2020/y_2020-01.parquet",)], "path string")
    assert links.pending_downloads(latest, held).count() == 0
    assert links.pending_downloads(latest, held.limit(0)).count() == 1


def _worker_peaks(batches):
    for batch in batches:
        peak = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024
        yield pa.RecordBatch.from_pydict({"mb": pa.array([peak] * batch.num_rows, pa.int64())})


@pytest.mark.parametrize("scan", [links.extract_links, links.year_section_headers])
def test_memory_does_not_follow_the_number_of_pages(spark, monkeypatch, scan):
    # Workers are kept per environment, so a new variable gives new ones, whose peak this test alone sets.
    monkeypatch.setitem(spark.sparkContext.environment, "FAREBOX_TEST_WORKERS", scan.__name__)
    cores = spark.sparkContext.defaultParallelism

    def peak(pages_per_task: int) -> int:
        # Made-up pages: a small page and 80 KB of comment.
        html = F.concat(F.lit(GOLDEN + "<!--"), F.repeat(F.lit("x"), 80_000), F.lit("-->"))
        table = spark.range(0, cores * pages_per_task, 1, cores).select(
            F.col("id").alias("page_id"), F.lit("2024-01-01").cast("timestamp_ntz").alias("fetched_at"),
            html.alias("html"))
        assert scan(table).select("page_id").distinct().count() == cores * pages_per_task
        return max(r.mb for r in spark.range(0, cores, 1, cores).mapInArrow(_worker_peaks, "mb long").collect())

    # A reused worker keeps some memory of its first task, so the second run counts.
    _, few, many = (peak(n) for n in (100, 100, 900))
    assert many - few < 40


_COMMENT = re.compile(r"<!--.*?-->", re.S)
_ANCHOR = re.compile(r"<a\s([^>]*)>", re.I)
_ATTR = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")


def regex_links(page: str) -> list[tuple[str | None, str]]:
    """Anchors with an href found by regular expressions, comments removed first."""
    out = []
    for m in _ANCHOR.finditer(_COMMENT.sub("", page)):
        attrs = {}
        for a in _ATTR.finditer(m.group(1)):
            attrs[a.group(1).lower()] = html.unescape(next(v for v in a.groups()[1:] if v is not None))
        if "href" in attrs:
            out.append((attrs.get("title"), attrs["href"]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_links_agrees_with_a_regex_scan(spark, scale):
    table = read_table(spark, data_dir(scale), "listing_pages")
    expected = []
    for r in table.select("page_id", "html").collect():
        if r.html is not None:
            expected += [(r.page_id, pos, t, h) for pos, (t, h) in enumerate(regex_links(r.html))]
    got = [tuple(r) for r in links.extract_links(table).collect()]
    assert sorted(got) == sorted(expected)


_DIV = re.compile(r"<(/?)div\b([^>]*)>", re.I)


def regex_sections(page: str) -> list[tuple[int, str, str]]:
    """(year, title, href) of service anchors inside each year's first answer block.

    Comments are removed, each answer block's end is found by counting nested
    div tags, and anchors are numbered among all anchors with an href.
    """
    text = _COMMENT.sub("", page)
    anchors = [(m.start(), a) for m in _ANCHOR.finditer(text)
               for a in [{g.group(1).lower(): html.unescape(next(v for v in g.groups()[1:] if v is not None))
                          for g in _ATTR.finditer(m.group(1))}] if "href" in a]
    seen, blocks = set(), []
    tags = list(_DIV.finditer(text))
    for i, m in enumerate(tags):
        if m.group(1):
            continue
        attrs = {g.group(1).lower(): html.unescape(next(v for v in g.groups()[1:] if v is not None))
                 for g in _ATTR.finditer(m.group(2))}
        ident = attrs.get("id", "")
        if attrs.get("class") != "faq-answers" or "id" not in attrs or ident in seen:
            continue
        seen.add(ident)
        if not re.fullmatch(r"faq[0-9]+", ident):
            continue
        depth, end = 0, len(text)
        for n in tags[i:]:
            depth += -1 if n.group(1) else 1
            if depth == 0:
                end = n.start()
                break
        blocks.append((int(ident[3:]), m.end(), end))
    out = []
    for pos, (start, a) in enumerate(anchors):
        for year, lo, hi in blocks:
            if lo <= start < hi and a.get("title") in links.SERVICE_YEARS:
                out.append((year, a["title"], pos, a["href"]))
    return out


def test_service_year_links_agree_with_a_regex_scan(spark):
    for scale in ("sf0.01", "odd"):
        table = read_table(spark, data_dir(scale), "listing_pages")
        expected = sorted((r.page_id, *x) for r in table.select("page_id", "html").collect()
                          if r.html is not None for x in regex_sections(r.html))
        got = sorted(tuple(r) for r in links.service_year_links(links.page_anchors(table)).collect())
        assert got == expected
