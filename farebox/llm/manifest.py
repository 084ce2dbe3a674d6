"""A Merkle tree over documents: one digest for all, and a proof for each.

Documents are the leaves of a tree per source, whose roots are the leaves of the
tree above. Leaves are cut into aligned partitions of ``PART`` documents, and each
hashes its own subtree. Then partitions swap the roots of their subtrees, round by
round: those below the same node get each other's digests and all compute that node
themselves. When the last round has reached the root, every partition has the upper
part of its documents' proofs, and nothing has to be sent back down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from farebox.llm.running import running_totals
from farebox.llm.store import stored

FANOUT = 16
LEVELS = 3                # levels of the subtree in a partition
PART = FANOUT ** LEVELS   # leaves in a partition
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIDES = "array<struct<left: string, right: string>>"


def leaf(values: list[Column]) -> Column:
    """The digest of a row: every value with its length in bytes, so no two rows read alike."""
    def one(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(one, values)), 256)


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(path, start, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def _above(nodes: str) -> Column:
    """The digests of every ``FANOUT`` nodes in a row."""
    last = F.floor((F.size(nodes) - 1) / FANOUT).cast("int")
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def _siblings(nodes: str, at: Column) -> Column:
    """What stands left and right of a node in its run."""
    place = at % FANOUT
    joined = lambda start, n: F.array_join(F.slice(nodes, start, n), "")
    return F.struct(joined(at - place + 1, place).alias("left"), joined(at + 2, FANOUT - 1 - place).alias("right"))


def _swap(parts: DataFrame) -> DataFrame:
    """One round: partitions below the same node get each other's digests and go on as that node.

    ``parts`` has ``tree``, ``nodes`` (how many the level has), ``at`` (the place there),
    ``hash`` and ``path``. Trees with a single node left stay as they are.
    """
    run = F.floor(F.col("at") / FANOUT)
    runs = stored(parts.where("nodes > 1").groupBy("tree", run.alias("run")).agg(
        F.array_sort(F.collect_set(F.struct("at", "hash"))).alias("together")), "merkle-runs")
    side = lambda test: F.array_join(F.transform(F.filter("together", test), lambda x: x["hash"]), "")
    met = (parts.withColumn("run", run).join(runs, ["tree", "run"], "left")
           .withColumn("both", F.struct(side(lambda x: x["at"] < F.col("at")).alias("left"),
                                        side(lambda x: x["at"] > F.col("at")).alias("right"))))
    up = F.col("together").isNotNull()
    return stored(met.withColumns({
        "hash": F.when(up, F.sha2(F.concat("both.left", "hash", "both.right"), 256)).otherwise(F.col("hash")),
        "path": F.when(up, F.concat("path", F.array("both"))).otherwise(F.col("path")),
        "nodes": F.ceil(F.col("nodes") / FANOUT), "at": F.col("run")}).drop("run", "together", "both"), "merkle-parts")


def _climb(parts: DataFrame) -> DataFrame:
    """Rounds until every tree has one node."""
    nodes = parts.agg(F.max("nodes")).first()[0] or 0
    while nodes > 1:
        parts, nodes = _swap(parts), -(-nodes // FANOUT)
    return parts


def manifest(docs: DataFrame, found: Column | None = None, keep_path: bool = False) -> DataFrame:
    """Every document's place in the tree, and whether its text is still the one that was recorded.

    ``docs`` needs the columns ``FIELDS``; others are ignored. ``found`` is the text as it
    is now, by default the recorded one. Returns a row per input row: ``doc_id``, its
    ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256`` (the digest of all
    siblings on its way up), ``folded_root`` (from the text found and these siblings) and
    ``verified``; with ``keep_path`` also ``path``, the siblings themselves. Leaves of a
    source are ordered by doc_id, a missing one first, then by digest; repeated rows are
    leaves of their own. Rows without a source form the first source. Null values have
    a mark of their own, so a null text isn't an empty one.
    """
    values = [F.col(f) for f in FIELDS]
    now = values if found is None else [found if f == "text" else F.col(f) for f in FIELDS]
    # A source's name after a mark, so that a missing one comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf(values).alias("leaf"), leaf(now).alias("now"), F.lit(1).alias("one"))
    leaves = running_totals(leaves, "tree", ["doc_id", "leaf"], "one", "number")

    parts = leaves.groupBy("tree", F.floor((F.col("number") - 1) / PART).alias("at")).agg(
        F.array_sort(F.collect_list(F.struct("number", "doc_id", "leaf", "now"))).alias("rows"))
    parts = stored(parts, "merkle-leaves")
    trees = parts.groupBy("tree").agg(F.sum(F.size("rows")).alias("leaves"), F.lit(1).alias("one"))
    trees = stored(running_totals(trees, "one", ["tree"], "one", "number"), "merkle-trees")
    local = parts.join(trees.select("tree", "leaves"), "tree").withColumn("level0", F.transform("rows", lambda x: x["leaf"]))
    for k in range(LEVELS):
        local = local.withColumn(f"level{k + 1}", F.when(F.col("leaves") > FANOUT ** k, _above(f"level{k}")).otherwise(F.col(f"level{k}")))
    local = stored(local, "merkle-subtrees").withColumnRenamed("at", "part")

    own = _climb(local.select("tree", "part", F.ceil(F.col("leaves") / PART).alias("nodes"), F.col("part").alias("at"),
                              F.col(f"level{LEVELS}")[0].alias("hash"), F.expr(f"cast(array() as {SIDES})").alias("path")))
    top = own.join(trees.select("tree", (F.col("number") - 1).alias("place")), "tree").select(
        F.col("tree").alias("source"), "part", F.lit("").alias("tree"), F.lit(trees.count()).alias("nodes"),
        F.col("place").alias("at"), "hash", "path", F.col("hash").alias("subroot"))
    top = _climb(top).select(F.col("source").alias("tree"), "part", "subroot", F.col("hash").alias("root"), F.col("path").alias("upper"))

    def proven(x: Column, i: Column) -> Column:
        steps = [F.when(F.col("leaves") > FANOUT ** k, F.array(_siblings(f"level{k}", F.floor(i / FANOUT ** k).cast("int"))))
                 .otherwise(F.expr(f"cast(array() as {SIDES})")) for k in range(LEVELS)]
        path = F.concat(*steps, F.col("upper"))
        proof = F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
        return F.struct(x["doc_id"].alias("doc_id"), x["leaf"].alias("leaf"), proof.alias("proof_sha256"),
                        fold(x["now"], path).alias("folded_root"), *[path.alias("path")] * keep_path)

    return (local.join(top, ["tree", "part"]).select("subroot", "root", F.explode(F.transform("rows", proven)).alias("x"))
            .select("x.doc_id", "x.leaf", "subroot", "root", "x.proof_sha256", "x.folded_root",
                    (F.col("x.folded_root") == F.col("root")).alias("verified"), *["x.path"] * keep_path))
