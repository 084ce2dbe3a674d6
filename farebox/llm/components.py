"""Connected components of a link table, by alternating stars.

Each round replaces links by links to the smallest neighbour, first for the
larger neighbours of every node, then for the smaller ones, until every
component is a star around its smallest node. The number of rounds grows with
the logarithm of the component size, and minima are taken before the shuffle,
so one huge component is as harmless as many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from farebox.llm.store import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every linked node but the roots themselves.

    ``links`` has two columns of whole numbers; self-links and links with a null
    end are ignored. ``root`` is the smallest node of the component.
    """
    a, b = links.columns
    # The first round reads the links several times; finding them again each time would be dear.
    links = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    seen = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        # Whole-number sums of the row hashes: equal sums mean that nothing moved.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
