"""Small tables of made-up trips."""

from __future__ import annotations

import os

from farebox.sources.layouts import TripLayout
from farebox.sources.tables import read_table
from tests.conftest import data_dir


def made_up(spark, root: str, layout: TripLayout, rows: list[dict]) -> None:
    """Add a file of made-up trips to a table: the given columns filled, the others null."""
    table = read_table(spark, data_dir("sf0.001"), layout.table)
    names = {f.name.lower(): f for f in table.schema}
    filled = [tuple(next((v for k, v in row.items() if k.lower() == n), None) for n in names) for row in rows]
    spark.createDataFrame(filled, table.schema).write.mode("append").parquet(os.path.join(root, f"{layout.table}.parquet"))
