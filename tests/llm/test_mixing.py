"""Targets by hand, and mixes that meet them. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from farebox.llm.mixing import mix, shares, source_targets


def _targets(sizes: dict, share: float = 1.5, most: float = 2) -> dict:
    """Share out by weight and pass on what is above the limits until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = {}, share * sum(sizes.values())
    while True:
        left, open_ = total - sum(full.values()), [s for s in names if s not in full]
        part = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s: most * sizes[s] for s in open_ if part[s] > most * sizes[s]}
        if not above:
            return full | part
        full |= above


def test_targets(spark):
    sizes = {"b": 300, "a": 10, "é": 5000, None: 40, "": 7, "z": 0, "c": 900}
    rows = [(s, n // 2, 1) for s, n in sizes.items()] + [(s, n - n // 2, 1) for s, n in sizes.items()]
    got = source_targets(spark.createDataFrame(rows, "source string, size long, weight int")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(_targets(sizes))
    assert {r.source: r.source_size for r in got} == sizes


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "wörd " * rng.randrange(1, 60), rng.choice(["big", "big", "big", "b", "c", None]), 1) for i in range(3000)]
    rows += [(3001, None, "b", 1), (3002, " \n", "b", 1), (None, "no id", "c", 1), (5, "again", "c", 1), (5, "again", "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = shares(docs.repartition(4)).collect()
    assert len(got) == len(rows)
    assert Counter((r.doc_id, r.size) for r in got) == Counter((d, len((t or "").split())) for d, t, *_ in rows)
    assert sorted(map(str, got)) == sorted(map(str, shares(docs.repartition(7)).collect()))
    taken = defaultdict(int)
    for r in got:
        assert r.taken == r.copies * r.size and r.copies in (0, 1, 2)
        taken[r.source_size, r.target] += r.taken
    assert len(taken) == 4 and all(abs(n - target) <= 30 for (_, target), n in taken.items())
    # Longer texts of a source are likelier to be in its sample.
    big = [r for r in got if r.source_size == max(x.source_size for x in got)]
    rate = [sum(r.copies for r in part) / len(part) for part in ([r for r in big if r.size < 15], [r for r in big if r.size > 45])]
    assert rate[0] < rate[1]
    mixed = mix(docs)
    assert mixed.columns == docs.columns and abs(mixed.count() - sum(r.copies for r in got)) < 40


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert shares(docs).count() == mix(docs).count() == 0
    assert [r.taken for r in shares(spark.createDataFrame([(1, None, "a")], docs.schema)).collect()] == [0]
