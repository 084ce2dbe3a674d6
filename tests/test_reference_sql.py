"""Every job with reference SQL returns what DuckDB computes over the same tables."""

from __future__ import annotations

import pytest

from farebox.plans.catalog import JOBS, ORDERED
from farebox.plans.sql import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

NAMES = [n for n in reference_sql_names() if n in JOBS]


def test_every_sql_file_names_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    cols, rows = duckdb_rows(root, reference_sql(name))
    assert_same_rows(JOBS[name](spark, root), cols, rows, ordered=name in ORDERED)
