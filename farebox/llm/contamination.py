"""Benchmark passages in documents, found by SimHash windows.

Documents are searched with windows as long as the benchmark items. A window
that shares no shingle with an item has similarity zero with it, so windows are laid
around shared shingles and compared with the items that these come from. Window and
item fingerprints meet in blocks of bits: with one block more than bits may differ,
fingerprints within the radius agree in at least one whole block. Candidates are
verified by their exact weighted shingle similarity. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.llm.store import stored
from farebox.sources.tables import read_table

WIDTH = 5             # words in a shingle
SIMILARITY = 0.75     # least weighted similarity of a hit
BITS = 64
RADIUS = 20           # bits in which fingerprints at that similarity may differ: the mean of 11 and three deviations
SMALL = 2_000_000     # places of shingles in items that are still sent to every task, about 50 MB
MARKS = "#*$%&|<>!?.,;:\"'()[]{}"


def _words(text: str) -> Column:
    """Lower-case words without marks."""
    return F.filter(F.split(F.translate(F.lower(text), MARKS, ""), r"\s+"), lambda w: w != "")


def _shingles(words: str) -> Column:
    """The hash of every run of five words; none for a shorter text."""
    at = lambda i, k: F.get(F.col(words), i + k)
    return F.when(F.size(words) >= WIDTH, F.transform(
        F.sequence(F.lit(0), F.size(words) - WIDTH),
        lambda i: F.xxhash64(*(at(i, k) for k in range(WIDTH))))).otherwise(F.array().cast("array<bigint>"))


def simhash(shingles: Column) -> Column:
    """Bit b is set where more than half of the hashes have it."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return F.when(ones * 2 > F.size(shingles), F.lit(1)).otherwise(F.lit(0))

    return F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), bit)


def _blocks(bits: str) -> Column:
    """One row per block of the fingerprint, numbered."""
    edges = [BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.posexplode(F.array(*(F.array_join(F.slice(bits, a + 1, b - a), "") for a, b in zip(edges, edges[1:]))))


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every benchmark item that a document holds, with the best matching window.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Returns ``doc_id``, ``item_id``, ``start`` (the
    window's first word), ``n_words`` and ``similarity``. An item's shingle weighs
    less the more items have it; one that the item lacks weighs the item's average.
    Items and documents of fewer than five words, null and empty texts, and rows
    without an id bring no hits; repeated rows bring one.
    """
    # Items of one text are searched for once; ``passage`` stands for the text.
    named = (items.where("item_id is not null and text is not null").select("item_id", _words("text").alias("w"))
             .select("item_id", F.size("w").alias("n_words"), _shingles("w").alias("item"))
             .withColumn("passage", F.xxhash64("n_words", "item")).distinct())
    texts = named.groupBy("passage").agg(F.first("n_words").alias("n_words"), F.first("item").alias("item"),
                                         F.countDistinct("item_id").alias("ids"))
    places = texts.select("passage", "n_words", "ids", F.posexplode("item").alias("at", "shingle"))
    weights = places.select("shingle", "passage", "ids").distinct().groupBy("shingle").agg((1 / F.sum("ids")).alias("weight"))
    known = stored(places.groupBy("shingle").agg(F.collect_set(F.struct("at", "n_words", "passage")).alias("uses")), "item-shingles")
    if (known.agg(F.sum(F.size("uses"))).first()[0] or 0) <= SMALL:
        known = F.broadcast(known)

    shingled = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    rows = shingled.select("doc_id", _words("text").alias("w")).select("doc_id", F.size("w").alias("size"), _shingles("w").alias("s"))
    # The outer form keeps Spark from testing the list's size first, for which it would build every word again and again.
    windows = (rows.select("doc_id", "size", F.posexplode_outer("s").alias("place", "shingle")).join(known, "shingle")
               .select("doc_id", "size", "place", F.explode("uses").alias("use"))
               .select("doc_id", F.least(F.greatest(F.col("place") - F.col("use.at"), F.lit(0)),
                                         F.greatest(F.col("size") - F.col("use.n_words"), F.lit(0))).alias("start"),
                       F.col("use.n_words").alias("n_words"), F.col("use.passage").alias("passage"))
               .groupBy("doc_id", "start", "n_words").agg(F.collect_set("passage").alias("passages")))
    windows = stored(windows, "windows")

    held = shingled.join(windows.select("doc_id").distinct(), "doc_id", "left_semi")
    held = stored(held.select("doc_id", _words("text").alias("w")).select("doc_id", _shingles("w").alias("s")), "held")
    prints = (windows.join(held, "doc_id")
              .select("doc_id", "start", "n_words", "passages", F.slice("s", F.col("start") + 1, F.col("n_words") - WIDTH + 1).alias("window"))
              .withColumn("bits", simhash(F.col("window"))))
    weighted = (places.join(weights, "shingle").groupBy("passage")
                .agg(F.map_from_entries(F.collect_set(F.struct("shingle", "weight"))).alias("weights"))
                .join(texts.select("passage", simhash(F.col("item")).alias("item_bits")), "passage"))

    left = prints.withColumn("passage", F.explode("passages")).select("*", _blocks("bits").alias("block", "value")).drop("passages")
    right = weighted.select("*", _blocks("item_bits").alias("block", "value"))
    apart = F.aggregate(F.zip_with("bits", "item_bits", lambda a, b: (a != b).cast("int")), F.lit(0), lambda n, x: n + x)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda n, x: n + x)
    both = F.array_intersect("window", F.map_keys("weights"))
    shared = total(F.transform(both, lambda h: F.element_at("weights", h)))
    others = F.size(F.array_distinct("window")) - F.size(both)
    whole = total(F.map_values("weights"))
    # Foreign shingles weigh as much as the item's own on average, or a change would cost more in an item with several ids.
    foreign = others * whole / F.size("weights")
    return (left.join(right, ["passage", "block", "value"]).where(apart <= RADIUS)
            .withColumn("similarity", shared / (whole + foreign))
            .where(F.col("similarity") >= SIMILARITY).join(named.select("passage", "item_id"), "passage").groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("x"))
            .select("doc_id", "item_id", (-F.col("x.col2")).alias("start"), "x.n_words", "x.similarity"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The passages of the table ``benchmark`` in the table ``documents``."""
    return benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
