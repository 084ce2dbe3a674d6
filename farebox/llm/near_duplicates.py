"""Near-duplicate documents: banded MinHash candidates under sequential Bayesian verification.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. Documents with equal sets are merged first. The others meet
in the buckets of banded MinHash signatures. A candidate pair's signatures are
compared batch by batch; after each batch the posterior of the pair's similarity
decides whether it can still reach the threshold, and hopeless pairs are dropped.
The survivors are confirmed on their full shingle sets.

Buckets never emit all their pairs. First every member meets only the bucket's
hub, the member with most company in all buckets; the links found there join
almost every group of copies. Where a hub's company is still in several groups
afterwards, it is compared block by block, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.llm.components import components
from farebox.llm.shingles import mixed, shingle_set
from farebox.llm.store import numbered, stored
from farebox.sources.tables import read_table

WIDTH = 5            # words in a shingle
PERCENT = 75         # least similarity of a link, in percent
BANDS, ROWS = 40, 5  # a pair at 75 % shares no bucket with probability 2e-5
BATCH = 40           # hashes compared before each decision
BLOCK = 500          # nodes of a crowd compared at once
MISS = 1e-6          # posterior chance of a link below which a pair is dropped


def _multipliers(n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each multiplier the smallest hash of the set, 32 bits wide."""
    low = np.full(len(multipliers), 0xFFFFFFFF, np.uint64)
    for start in range(0, len(shingles), 256):
        block = shingles[start:start + 256, None] * multipliers[None, :]
        low = np.minimum(low, (block >> np.uint64(32)).min(axis=0))
    return low.astype("<u4")


def _sketch(batches: Iterator[pd.DataFrame], width: int, hashes: int) -> Iterator[pd.DataFrame]:
    multipliers = _multipliers(hashes)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            s = shingle_set(text, width)
            digest = (s.sum(dtype=np.uint64), mixed(s ^ np.uint64(len(s))).sum(dtype=np.uint64))
            rows.append((doc_id, len(s), *(int(x.astype(np.int64)) for x in digest),
                         signature(s, multipliers).tobytes() if len(s) else None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "d1", "d2", "signature"])


def _sets(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch["doc_id"],
                            "shingles": [shingle_set(t, width).view(np.int64) for t in batch["text"]]})


def least_matches(compared: int, percent: int, miss: float) -> int:
    """The fewest equal hashes of ``compared`` that leave the pair a chance of over ``miss``.

    With a uniform prior the similarity's posterior after m matches is
    Beta(m + 1, compared - m + 1); its upper tail is a binomial sum.
    """
    t, n, tail = percent / 100, compared + 1, 0.0
    for m in range(compared + 1):
        tail += comb(n, m) * t ** m * (1 - t) ** (n - m)
        if tail > miss:
            return m
    return compared


def _survivors(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Which of the pairs ``(left[i], right[j])`` of signatures may still be links, compared batch by batch."""
    alive, same = np.arange(len(i)), np.zeros(len(i), int)
    for end in range(BATCH, left.shape[1] + 1, BATCH):
        part = slice(end - BATCH, end)
        same[alive] += (left[i[alive], part] == right[j[alive], part]).sum(axis=1)
        alive = alive[same[alive] >= least_matches(end, percent, MISS)]
    return alive


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<u4").reshape(len(column), -1)


def _plausible(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            every = np.arange(len(batch))
            alive = _survivors(_signatures(batch["signature_a"]), _signatures(batch["signature_b"]), every, every, percent)
            yield batch.iloc[alive][["a", "b"]]


def _block_links(key: tuple, rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The links between two blocks of one crowd, or within a block, that join different groups."""
    _, low, high = key
    left, right = (rows[rows["block"] == k].reset_index(drop=True) for k in (low, high))
    found = []
    if len(left) and len(right):
        n, m = left["n"].to_numpy()[:, None], right["n"].to_numpy()[None, :]
        open_ = ((left["root"].to_numpy()[:, None] != right["root"].to_numpy()[None, :])
                 & (np.minimum(n, m) * 100 >= np.maximum(n, m) * percent))
        i, j = np.nonzero(np.triu(open_) if low == high else open_)
        for k in _survivors(_signatures(left["signature"]), _signatures(right["signature"]), i, j, percent):
            a, b = left["shingles"][i[k]], right["shingles"][j[k]]
            shared = len(np.intersect1d(a, b, assume_unique=True))
            if shared * 100 >= (len(a) + len(b) - shared) * percent:
                found.append((left["node"][i[k]], right["node"][j[k]]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _band_keys(bands: int, rows: int) -> Column:
    size = 4 * rows
    return F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.xxhash64(i, F.substring("signature", i * size + 1, F.lit(size))))).alias("bucket")


def _links(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are links: pruned on signatures, confirmed on full sets."""
    def side(x: str) -> DataFrame:
        return nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"),
                            F.col("signature").alias(f"signature_{x}"))

    likely = (pairs.join(side("a"), "a").join(side("b"), "b")
              .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
              .select("a", "b", "signature_a", "signature_b")
              .mapInPandas(partial(_plausible, percent=percent), "a long, b long"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return (likely.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
            .where(shared * 100 >= union * percent).select("a", "b"))


def _links_apart(crowds: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within each hub's crowd that join what the links to hubs left apart.

    ``crowds`` has a row ``(hub, node, root)`` for every node that met the hub. A
    crowd is compared in blocks of about ``BLOCK`` nodes, each pair of blocks in its
    own task, and only links leave the task.
    """
    split = (crowds.groupBy("hub").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("size"))
             .where("x < y").select("hub", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    return (crowds.join(split, "hub").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .join(nodes.select("node", "n", "signature"), "node").join(sets, "node")
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .select("hub", "low", "high", "block", "node", "root", "n", "signature", "shingles")
            .groupBy("hub", "low", "high")
            .applyInPandas(lambda key, rows: _block_links(key, rows, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The group of near-duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles`` (size of its shingle set),
    ``component_id`` (smallest doc_id that links lead to, its own included) and
    ``kept`` (whether that is its own). Texts that are null, empty or blank have no
    shingles and no links. Rows that share a doc_id count as one document: their
    links add up. A row without a doc_id has no component and is not kept.
    """
    hashes = BANDS * ROWS
    sketches = stored(docs.select("doc_id", "text").mapInPandas(
        partial(_sketch, width=width, hashes=hashes),
        "doc_id long, n_shingles long, d1 long, d2 long, signature binary"), "sketches")

    # Equal sets are one node, named by its smallest doc_id.
    nodes = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("d1", "d2")
                   .agg(F.min(F.struct("doc_id", F.col("n_shingles").alias("n"), "signature")).alias("x"))
                   .select("d1", "d2", F.col("x.doc_id").alias("node"), "x.n", "x.signature"), "nodes")

    keyed = nodes.select("node", _band_keys(BANDS, ROWS))
    crowded = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(keyed.join(crowded, "bucket").select("bucket", "node", "size"), "buckets")
    # The original of a group of copies shares more buckets with them than they do with each other.
    fame = members.groupBy("node").agg(F.sum("size").alias("fame"))
    hubs = (members.join(fame, "node").groupBy("bucket")
            .agg(F.max(F.struct("fame", "node")).alias("x")).select("bucket", F.col("x.node").alias("hub")))

    crowd = members.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(docs.select("doc_id", "text").join(crowd, "doc_id", "left_semi")
                  .mapInPandas(partial(_sets, width=width), "node long, shingles array<long>"), "shingle-sets")

    met = stored(members.join(hubs, "bucket").where("node <> hub").select("hub", "node").distinct(), "crowds")
    pairs = met.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    roots = components(_links(pairs, nodes, sets, percent))
    more = _links_apart(met.join(roots, "node", "left").select("hub", "node", F.coalesce("root", "node").alias("root")),
                        nodes, sets, percent)
    groups = components(roots.toDF("a", "b").union(more))

    # Rows with one doc_id and different texts tie their nodes together.
    named = sketches.select("doc_id", "n_shingles", "d1", "d2").join(
        nodes.select("d1", "d2", "node"), ["d1", "d2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).otherwise(F.col("doc_id"))
    return (named.join(groups, "node", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, with all columns, for each group of near-duplicates: that with the smallest doc_id.

    Rows are grouped by their texts alone. So rows that share a doc_id stay if their
    texts differ, and rows without a doc_id stay unless the group has one with it.
    Texts without words are nobody's duplicates.
    """
    rows = numbered(docs.select(F.struct("*").alias("document")), "row", "rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text")).select(
        F.col("doc_id").alias("row"), "component_id")
    kept = (rows.select("row", "document.doc_id").join(groups, "row").groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("x")).select("x.row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate groups of the table ``documents``."""
    return near_duplicates(read_table(spark, root, "documents"))
