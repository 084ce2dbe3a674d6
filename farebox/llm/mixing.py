"""Mixing sources of documents to target weights.

Every source gets a target in words. Where that exceeds the source's size, all of
its documents are taken whole, once or more; the rest of the target is a sample
without repeats. The sample is drawn by Pareto order sampling: documents are ranked
by random odds divided by their odds of inclusion, and taken in this order until
the target is reached. So its size is fixed, and longer texts are likelier to come
than scraps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.llm.running import running_totals
from farebox.llm.store import numbered, stored
from farebox.sources.tables import read_table

WEIGHTS = (5, 2, 1)  # of the sources in the order of their names, over and over
SHARE = 1.5          # words of the mix per word of the documents
MOST = 2             # times that a document may be taken
FAVOUR = 4           # times by which length may raise or lower a document's odds
SEED = 13


def _level(sources: DataFrame, share: float, most: float) -> float:
    """Words per unit of weight for the sources that don't reach their limit."""
    limit, level, reached = most * F.col("source_size"), 0.0, -1
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    while True:
        full = limit <= level * F.col("weight")
        n, words, weight = sources.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == reached or not weight:
            return level if weight else float("inf")
        level, reached = (total - (words or 0)) / weight, n


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, from the ``source`` and ``size`` of every document.

    Sources by name, the missing one last, weigh ``weights``, repeated as often as
    needed. They divide ``share`` times all words by weight. No target exceeds
    ``most`` times its source's size; what a source can't take goes to the others.
    """
    # A missing name sorts last, and names by their bytes.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")).select(
        "*", F.lit(1).alias("one"), F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"), F.coalesce("source", F.lit(""))).alias("name"))
    sources = running_totals(sources, "one", ["name"], "one", "number")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    sources = stored(sources.select("source", "source_size", "documents", weight.alias("weight")), "mixed-sources")
    level = _level(sources, share, most)
    return sources.select("source", "source_size", "documents",
                          F.least(most * F.col("source_size").cast("double"), level * F.col("weight")).alias("target"))


def _odds(chance: Column) -> Column:
    return chance / (1 - chance)


def _copies(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """How often each row of ``sizes`` (``row``, ``doc_id``, ``source``, ``size``) is taken."""
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "name")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["name"])).withColumn("whole", whole)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", "size"), 11) + 0.5) / 2.0 ** 53
    favour = F.greatest(F.lit(1 / FAVOUR), F.least(F.lit(float(FAVOUR)), F.col("size") * F.col("documents") / F.col("source_size")))
    rows = rows.withColumn("rest", rest).withColumn(
        "rank", F.when((F.col("rest") > 0) & (F.col("size") > 0), _odds(draw) / (_odds(F.col("rest") / F.col("source_size")) * favour)))
    ranked = running_totals(rows.withColumn("group", F.xxhash64("name")), "group", ["rank", "doc_id"], "size", "up_to")
    # The document at the edge comes along if that brings the source nearer to its target.
    sampled = F.col("rank").isNotNull() & (F.col("up_to") - F.col("size") / 2 <= F.col("rest"))
    return ranked.withColumn("copies", (F.col("whole") + sampled.cast("int")).cast("int"))


def _sizes(docs: DataFrame, row: Column) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return stored(docs.select(row.alias("row"), "doc_id", "source", words.alias("size")), "document-sizes")


def shares(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """What the mix takes of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns a row per input row: ``doc_id``, ``size`` in words, the ``source_size`` and
    ``target`` of its source, ``copies`` and ``taken``, the words taken. Null, empty and
    blank texts have no words, and the sample never takes them. Rows without a source
    form a source of their own. Repeated rows are drawn one by one, next to each other.
    The same documents give the same mix.
    """
    found = _copies(_sizes(docs, F.lit(0)), weights, share, most)
    return found.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The rows of ``docs``, with all columns, as often as the mix takes them."""
    rows = numbered(docs.select(F.struct("*").alias("document")), "row", "rows")
    sizes = _sizes(rows.select("row", "document.doc_id", "document.text", "document.source"), F.col("row"))
    copies = _copies(sizes, weights, share, most).where("copies > 0").select("row", "copies")
    taken = rows.join(copies, "row").select("document", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select("document.*")


def document_shares(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of the table ``documents`` takes of every document."""
    return shares(read_table(spark, root, "documents")).drop("copies")
