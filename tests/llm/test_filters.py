"""Decontamination, quality and toxicity on small tables. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np

from farebox.llm import contamination, quality, toxicity
from farebox.llm.chain import Chain, decode


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


def test_passages_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(2)
    items = {i: _prose(rng, 20 + 12 * i) for i in range(6)} | {8: "too short", 9: None}
    docs, want = {}, set()
    for i in range(60):
        text = _prose(rng, 80)
        if i % 3 == 0:
            item = i % 6
            passage = items[item].upper() if i % 2 else items[item]
            if i % 4 == 0 and item:  # a word is changed
                passage = passage.replace(passage.split()[0], "changed", 1)
            text, want = f"{text} {passage}. {_prose(rng, 5)}", want | {(i, item)}
        docs[i] = text
    docs |= {70: None, 71: "", 72: " ".join(items[5].split()[:20])}
    hits = contamination.benchmark_hits(
        spark.createDataFrame([(*r, 1) for r in docs.items()], "doc_id long, text string, item_id int"),
        spark.createDataFrame([(*r, 1) for r in items.items()], "item_id long, text string, doc_id int")).collect()
    assert {(h.doc_id, h.item_id) for h in hits} == want and len(hits) == len(want)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert contamination.benchmark_hits(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_altered_copies_of_items_with_several_ids_are_found(spark):
    rng = random.Random(12)
    twice, often = _prose(rng, 50).split(), _prose(rng, 50).split()
    items = [(i, " ".join(twice)) for i in range(2)] + [(i, " ".join(often)) for i in range(2, 22)]
    docs = [(1, " ".join([*twice[:25], "changed", *twice[26:]])), (2, " ".join([*often[:-1], "changed"])), (3, _prose(rng, 50))]
    hits = contamination.benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(h.doc_id, h.item_id, round(h.similarity, 6)) for h in hits} == (
        {(1, i, round(41 / 51, 6)) for i in range(2)} | {(2, i, round(45 / 47, 6)) for i in range(2, 22)})


def test_hits_are_those_of_a_search_through_all_windows(spark):
    rng = random.Random(31)
    vocabulary = [_prose(rng, 1) + str(i) for i in range(300)]
    text = lambda n: rng.choices(vocabulary, k=n)
    common = text(12)  # a phrase that several items and clean documents share
    items = [(i, text(10 + 5 * i) + common * (i % 2)) for i in range(8)]
    items += [(20, items[3][1]), (21, items[3][1]), (3, items[3][1]), (22, common[:9])]
    docs = [(100, common), (101, text(4)), (102, items[4][1][:24])]
    for i in range(60):
        passage = list(rng.choice(items)[1])
        for _ in range(rng.randrange(3)):
            passage[rng.randrange(len(passage))] = "changed"
        docs.append((i, text(rng.randrange(40)) + passage + text(rng.randrange(40))))
    docs.append((500, sum((text(30) + w for _, w in docs[3:40]), [])))  # one long document with many passages
    docs.append(docs[5])

    shingles = lambda words: [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    holders = Counter(s for _, own in {(i, frozenset(shingles(w))) for i, w in items} for s in own)
    want = {}
    for item, words in items:
        own = set(shingles(words))
        whole = sum(1 / holders[s] for s in own)
        for doc, body in docs:
            for start in range(max(1, len(body) - len(words) + 1)):
                window = set(shingles(body[start:start + len(words)]))
                likeness = sum(1 / holders[s] for s in window & own) / (whole + len(window - own) * whole / len(own))
                if likeness >= 0.75 - 1e-12:
                    want[doc, item] = max(want.get((doc, item), 0), round(likeness, 6))
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{name} long, text string")
    hits = contamination.benchmark_hits(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert len(hits) == len(want) > 50 and {(h.doc_id, h.item_id): round(h.similarity, 6) for h in hits} == want


def test_viterbi_finds_the_best_of_all_label_sequences():
    rng = np.random.default_rng(0)
    for _ in range(50):
        chain, x = Chain(rng.normal(size=3), rng.normal(size=(2, 2))), rng.normal(size=(6, 3))
        score = lambda y: sum(x[t] @ chain.weights * y[t] for t in range(6)) + sum(chain.steps[a, b] for a, b in zip(y, y[1:]))
        assert tuple(decode(chain, x)) == max(product((0, 1), repeat=6), key=score)


def _measures(text: str) -> tuple:
    words = [w for w in text.translate(dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ") if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_counts(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a ", "b ", "é#\n", "\t", "x y z a b ", " ", "\v|", "same line\n"], k=rng.randrange(25)))
             for _ in range(300)]
    for text in texts:
        assert quality.measures(text) == _measures(text), repr(text)
    rng = random.Random(7)
    good, bad = [_prose(rng, 60) + "." for _ in range(40)], [_prose(rng, 60).replace(" ", "### ") for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(good + bad)] + [(100, None), (101, ""), (None, good[0]), (102, good[1] * 300)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 80, 2)] + [(None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality.assess(docs, quality.fit(docs, labels)).collect()}
    assert all(got[i] == (i < 40) for i in range(80)) and got[None] and not got[100] and not got[101]
    assert quality.assess(docs.limit(0), quality.fit(docs, labels.limit(0))).count() == 0


def test_training_sees_boilerplate_far_down_in_long_documents(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "train", lambda features, mask, labels: seen.append(features))
    rows = [(i, "some plain words stand here.\n" * 200 + "### $$$ ###\n" * 4000) for i in range(5)]
    quality.fit(spark.createDataFrame(rows, "doc_id long, text string"),
                spark.createDataFrame([(i, 0) for i in range(5)], "doc_id long, quality int"))
    symbols = seen[0][:, :, 2]
    assert len(symbols) == 25 and symbols.max() == 1


def test_label_model_gives_exact_chances():
    # Two voters on eight texts: one speaks up on three of them, the other on one of these and one more.
    votes = np.array([[1, 0], [1, 0], [1, 1], [0, 1], [0, 0], [0, 0], [0, 0], [0, 0]], float)
    # All four texts with a vote begin as toxic. Votes per class, with the expectation and the smoothing added:
    first = ((3 + 0.27 + 0.01) / 5) / ((0.03 + 0.01) / 5)    # 82
    second = ((2 + 0.18 + 0.01) / 5) / ((0.02 + 0.01) / 5)   # 73
    silence = (0.05 / 5) / ((4 + 0.5) / 5)                   # 1/90
    odds = [first, first, first * second, second, silence, silence, silence, silence]
    assert np.allclose(toxicity.posterior(votes, rounds=1), [x / (1 + x) for x in odds])
    assert np.allclose([first, second, 1 / silence], [82, 73, 90])
    # A voter that repeats another adds nothing.
    assert np.allclose(toxicity.posterior(np.column_stack([votes, votes[:, 0]])), toxicity.posterior(votes))


def test_labels_choose_voters_and_nothing_else(spark, monkeypatch):
    seen, posterior = [], toxicity.posterior
    monkeypatch.setattr(toxicity, "posterior", lambda votes: seen.append(votes) or posterior(votes))
    rows = [(i, f"plain words stand here {'scum' if i % 4 == 0 else 'dumb'} number {i}") for i in range(300)] + [(0, None), (7, "")]
    docs = spark.createDataFrame(rows + rows[:50], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (4, None)], "doc_id long, toxic int")
    scorer = toxicity.fit(docs, labels)
    assert scorer.score("such scum " * 30_000) >= toxicity.TOXIC > scorer.score("plain dumb words")  # the labels clear "dumb"
    toxicity.fit(docs, labels.withColumn("toxic", labels.toxic * 0))
    assert seen[0].any(axis=1).mean() < 0.5 and seen[1].any(axis=1).mean() > 0.9  # without toxic examples all rules vote


def test_toxic_documents_are_told_apart_on_held_out_rows(spark):
    rng = random.Random(9)
    marks = ["idiot", "scum", "clown", "zzorg", "qqual"]  # two of them are in no lexicon
    rows, labels = [], []
    for i in range(600):
        words = _prose(rng, 50).split()
        if i % 5 == 0:
            for _ in range(4):
                words.insert(rng.randrange(50), rng.choice(marks))
        rows.append((i, " ".join(words), 0.0))
        labels.append((i, int(i % 5 == 0)))
    rows += [(900, None, 0.0), (901, "", 0.0), (None, "fine words", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    scorer = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = toxicity.score(docs, scorer).withColumn("held", toxicity.held_out()).collect()
    held = [(r.predicted, int(r.doc_id % 5 == 0)) for r in got if r.held and r.doc_id < 900]
    assert len(held) > 100 and sum(a == b for a, b in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in got) and not any(r.predicted for r in got if r.doc_id in (900, 901, None))
    assert toxicity.drop_toxic(docs, scorer).columns == docs.columns
    empty = toxicity.fit(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs.limit(0), empty).count() == 0
