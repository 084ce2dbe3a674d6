"""The tree, its proofs and their check against a plain recursive version."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from farebox.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, tree string"


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(nodes: list) -> tuple[str, list]:
    """The root, and for every leaf its siblings with their places, level by level."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, a in enumerate(at):
            start = a // 16 * 16
            proofs[i].append((nodes[start:a], nodes[a + 1:start + 16]))
            at[i] = a // 16
        nodes = [_h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def _expected(rows: list, now) -> list:
    sources = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, _leaf(r))):
        sources.setdefault(row[1], []).append(row)
    trees = [_tree(list(map(_leaf, x))) for x in sources.values()]
    root, upper = _tree([t[0] for t in trees])
    out = []
    for rows_, (subroot, proofs), above in zip(sources.values(), trees, upper):
        for row, proof in zip(rows_, proofs):
            folded, path = _leaf((*row[:4], now(row))), proof + above
            for left, right in path:
                folded = _h(*left, folded, *right)
            out.append((row[0], _leaf(row), subroot, root, _h(*(x for left, right in path for x in left + right)), folded, folded == root))
    return out


def _rows() -> list:
    # Made-up documents: one source above two levels of partitions, small ones, a missing and an empty name.
    sizes = {"big": 700, "é": 17, "Z": 16, "one": 1, None: 3, "": 2} | {f"s{i}": 1 for i in range(15)}
    rows = [(i * 7 % 1009, s, None if i % 3 else "en", i, None if i % 11 == 0 else f"Text {i} ß", 0, "x") for s, n in sizes.items() for i in range(n)]
    return rows + [rows[0], rows[0], (None, "big", "en", 1, "", 0, "x"), (None, "big", "en", 1, None, 0, "x")]


def test_matches_a_plain_tree(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    for levels in (3, 1):  # with one level, the big source takes 44 partitions and two rounds
        monkeypatch.setattr(m, "LEVELS", levels)
        monkeypatch.setattr(m, "PART", 16 ** levels)
        got = m.manifest(docs, F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
        want = _expected(rows, lambda r: r[4].lower() if r[4] and r[0] is not None and r[0] % 5 == 0 else r[4])
        assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)


def test_siblings_lead_to_the_root(spark):
    found = m.manifest(spark.createDataFrame(_rows()[:40], SCHEMA), keep_path=True)
    assert found.where((m.fold(F.col("leaf"), F.col("path")) != F.col("root")) | ~F.col("verified")).count() == 0


def test_single_document_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", None, None, "", 0, "x")], SCHEMA)
    (row,) = m.manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == _h()
    assert m.manifest(docs.limit(0)).count() == 0
