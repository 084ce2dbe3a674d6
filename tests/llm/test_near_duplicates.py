"""Groups of near-duplicates against a comparison of all pairs. The texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tempfile

from corpus_pipeline import drop_contaminated
from farebox.llm.near_duplicates import keep_one, least_matches, near_duplicates


def _set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _brute(texts: dict) -> dict:
    sets, root = {k: _set(v) for k, v in texts.items()}, {k: k for k in texts}
    moved = True
    while moved:
        moved = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    moved = True
    return {k: (len(sets[k]), root[k], root[k] == k) for k in texts}


def test_groups_match_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé", k=5))
    seeds = [[word() for _ in range(n)] for n in (160, 60, 30)]
    texts = {}
    for i in range(150):  # copies with up to six changed words: some linked directly, some through others, some not at all
        copy = list(rng.choice(seeds))
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(len(copy))] = word()
        texts[i] = " ".join(copy).upper() if i % 9 == 0 and "é" not in " ".join(copy) else " ".join(copy)
    texts |= {200: None, 201: "", 202: " \n", 203: "One two", 204: "one\ttwo", 205: "x " * 30_000, 206: "x y z"}
    docs = spark.createDataFrame([(*r, 1) for r in texts.items()], "doc_id long, text string, component_id int")
    got = near_duplicates(docs.repartition(3)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _brute(texts) and len(got) == len(texts)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "a b c d e f", None), (None, "a b c d e f", "y"), (3, "z", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [
        (0, 0, False), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    assert sorted(tuple(r) for r in keep_one(docs).collect()) == [rows[0], rows[4]]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_clean_rows_stay_whatever_their_ids(spark):
    rows = [(1, "a b c d e f"), (1, "g h i j k l"), (None, "m n o p q r"), (None, "s t u v w x"), (None, "a b c d e f"),
            (0, "G H I J K L"), (7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert set(map(tuple, keep_one(docs.repartition(3)).collect())) == {*rows[:1], *rows[2:4], *rows[5:]}
    passage = " ".join(map(str, range(30)))
    mixed = spark.createDataFrame([(1, passage), (1, "clean"), (None, passage), (None, "clean too")], docs.schema)
    folder = tempfile.mkdtemp(prefix="farebox-benchmark-")
    spark.createDataFrame([(5, passage)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    assert set(map(tuple, drop_contaminated(spark, mixed, folder).collect())) == {(1, "clean"), (None, "clean too")}


def test_pruning_leaves_a_true_pair_its_chance():
    assert [least_matches(n, 75, 1e-6) for n in (1, 40)] == [0, least_matches(40, 75, 1e-6)]
    assert 12 <= least_matches(40, 75, 1e-6) <= 20
