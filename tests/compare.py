"""Compare a Spark result with rows computed by DuckDB over the same tables.

Rows are matched as multisets: both sides are sorted on their values and
compared pairwise, exact for everything but doubles, which must agree within
a relative tolerance (two engines sum in different orders).
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["hv_trips", "yellow_trips", "yellow_legacy_trips", "fhv_trips", "green_trips", "lake_files",
          "listing_pages"]
REL_TOL = 1e-9


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(doubles: set[int]):
    """Sort on exact columns first, then on double columns, so rows pair up despite noise."""
    def key(row: tuple) -> tuple:
        exact = [(0, "") if v is None else (1, repr(_plain(v)))
                 for i, v in enumerate(row) if i not in doubles]
        approx = [(0, 0.0) if v is None else (2, 0.0) if math.isnan(v) else (1, float(v))
                  for i, v in enumerate(row) if i in doubles]
        return (*exact, *approx)
    return key


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    return _plain(a) == _plain(b)


def _rows_equal(x: tuple, y: tuple) -> bool:
    return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))


def assert_same_rows(df: DataFrame, names: list[str], rows: list[tuple],
                     ordered: bool = False) -> None:
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = [tuple(r) for r in df.collect()]
    want = [tuple(r) for r in rows]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    if not ordered:
        doubles = {i for r in got + want for i, v in enumerate(r) if isinstance(v, float)}
        got, want = sorted(got, key=_sort_key(doubles)), sorted(want, key=_sort_key(doubles))
    bad = [(g, w) for g, w in zip(got, want) if not _rows_equal(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. Spark {bad[0][0]} vs DuckDB {bad[0][1]}"
