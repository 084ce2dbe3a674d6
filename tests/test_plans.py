"""Physical plan checks: scans, shuffles, pruning, pushdown and where Python runs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from farebox.plans.catalog import JOBS
from tests.conftest import data_dir

PYTHON_NODES = re.compile(r"MapInArrow|MapInPandas|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas")
PAGE_JOBS = {"extract_links", "service_year_links", "year_section_headers", "download_manifest",
             "latest_download_targets", "pending_downloads"}
WRITING_JOBS = {"daily_summary_by_year", "scan_summary_csv", "yearly_trip_report",
                "daily_summary_by_service_year", "yellow_null_profile_by_year",
                "write_null_profile", "yellow_normalize", "legacy_date_quarantine",
                "daily_summary_stream"}


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_summary_is_one_scan_and_one_shuffle(spark):
    text = plan(JOBS["daily_summary"](spark, data_dir("sf0.01")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "HashAggregate" in text and "Join" not in text
    schema = re.search(r"ReadSchema: (struct<.*>)", text).group(1)
    assert schema == ("struct<request_datetime:timestamp_ntz,pickup_datetime:timestamp_ntz,"
                      "dropoff_datetime:timestamp_ntz,trip_miles:double>")


def test_folder_selection_reaches_the_scan(spark):
    text = plan(JOBS["scan_service_year"](spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[.*StringStartsWith\(source_file,YellowTaxi/2015/\)", text)


def test_row_total_reads_no_columns(spark):
    text = plan(JOBS["total_row_count"](spark, data_dir("sf0.01")))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", text) == ["struct<>"] * 4


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITING_JOBS))
def test_python_runs_only_in_page_scans(spark, name):
    text = plan(JOBS[name](spark, data_dir("sf0.001")))
    assert bool(PYTHON_NODES.search(text)) == (name in PAGE_JOBS)
    # No job pairs rows without a join key.
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITING_JOBS))
def test_each_table_is_scanned_once(spark, name):
    text = plan(JOBS[name](spark, data_dir("sf0.001")))
    locations = re.findall(r"^Location: InMemoryFileIndex[^\[]*\[([^\]]*)\]", text, re.M)
    assert locations, "no scan found"
    assert len(locations) == len(set(locations)), locations
