"""Safe column references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Column by its exact stored name, even one holding dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
