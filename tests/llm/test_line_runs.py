"""Repeated runs of lines go, everything else stays. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from farebox.llm.line_runs import LEAST_WORDS, drop_repeated_runs
from farebox.llm.screening import screened


def lines(text: str) -> list[str]:
    """The lines and sentences of a text, which joined give the text again."""
    return re.split(r"(?<=\n)|(?<=[.!?] )", text)


def line_hashes(text: str) -> tuple[list, list]:
    found = [x.lower().split() for x in lines(text)]
    return [" ".join(x) for x in found], [len(x) for x in found]


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def _sentences(rng, n):
    return " ".join(_words(rng, rng.randrange(4, 12)) + "." for _ in range(n))


def _brute(rows: list) -> dict:
    """Mark every line in a run of 30 words that occurs at an earlier place, by comparing all places."""
    seen, out = {}, {}
    for doc, text in sorted(r for r in rows if r[1] is not None):
        h, w = line_hashes(text)
        gone = [False] * len(h)
        for i in range(len(h)):
            for j in range(i + 1, len(h) + 1):
                if w[i] and sum(w[i:j]) >= LEAST_WORDS:
                    if seen.setdefault(tuple(h[i:j]), (doc, i)) != (doc, i):
                        gone[i:j] = [True] * (j - i)
        out[doc] = "".join(x for x, g in zip(lines(text), gone) if not g)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    passages = [_sentences(rng, 12) for _ in range(4)] + [_words(rng, 60)]
    rows = []
    for i in range(60):
        parts = [_sentences(rng, rng.randrange(1, 5)) for _ in range(3)]
        if i % 2:
            parts.insert(1, rng.choice(passages))
        rows.append((i, rng.choice(["\n", "\n\n"]).join(parts)))
    rows += [(70, None), (71, ""), (72, rows[1][1]), (73, "short. " * 4), (74, _words(rng, 9000))]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, runs string, lines int")
    got = drop_repeated_runs(docs.repartition(3))
    assert got.columns == docs.columns
    texts, want = {r.doc_id: r.text for r in got.collect()}, _brute(rows)
    assert texts.keys() == dict(rows).keys() and texts[70] is None
    assert {k: "".join(v.split()) for k, v in texts.items() if v is not None} == {k: "".join(v.split()) for k, v in want.items()}


def test_repeats_within_a_text_and_odd_rows(spark):
    rng = random.Random(4)
    passage = _sentences(rng, 9)
    rows = [(1, f"{passage}\nmiddle\n{passage}\nend"), (2, "z"), (2, "z"), (None, passage)]
    got = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.strip()) for r in got) == [
        (0, passage), (1, f"{passage}\nmiddle\nend"), (2, "z"), (2, "z")]
    assert drop_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _brute_words(rows: list) -> dict:
    """The words left when every window of 30 words goes that occurs at an earlier place."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = text.split()
        gone = [False] * len(words)
        for i in range(len(words) - LEAST_WORDS + 1):
            window = tuple(words[i:i + LEAST_WORDS])
            if window in seen:
                gone[i:i + LEAST_WORDS] = [True] * LEAST_WORDS
            seen.add(window)
        out[doc] = [x for x, g in zip(words, gone) if not g]
    return out


def test_runs_that_start_and_end_inside_sentences(spark):
    rng = random.Random(5)
    passages = [_words(rng, n) for n in (29, 30, 31, 53)] + [_sentences(rng, 9)[12:-9]]
    # The first document has a part of every passage, so the passage's own first place is a later one.
    rows = [(0, " ".join(" ".join(p.split()[8:24]) + " " + _words(rng, 3) for p in passages))]
    rows += [(i, f"{_words(rng, rng.randrange(1, 40))} {rng.choice(passages)} {_words(rng, rng.randrange(1, 40))}")
             for i in range(1, 60)]
    rows += [(70, "again " * 500), (71, f"Intro {passages[3]}\nnext line")]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_runs(docs.repartition(3)).collect()}
    assert {k: v.split() for k, v in got.items()} == _brute_words(rows)
    assert got[71] == "Intro\nnext line"


def test_exact_copies_and_common_passages(spark):
    rng = random.Random(6)
    text, passage = _words(rng, 80), _words(rng, 45)
    rows = [(3, text), (1, text), (2, text), (2, text), (4, f" {text}\n"), (5, "a short copy"), (6, "a short copy")]
    rows += [(i, f"{_words(rng, 20)} {passage} {_words(rng, 20)}") for i in range(10, 40)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, doc int, bits string")
    got = drop_repeated_runs(docs.repartition(4))
    assert got.columns == docs.columns
    texts = sorted((r.doc_id, r.text.split()) for r in got.collect())
    want = _brute_words(sorted({r for r in rows}))
    assert texts == sorted((d, want[d]) for d, _ in rows)


def test_screening_keeps_every_partner(spark):
    rows = spark.range(20_000).selectExpr("xxhash64(id) as k", "id")
    likely, others = screened(rows, "k", rows.where("id % 40 = 0").select("k"))
    assert likely.where("id % 40 = 0").count() == 500 and others.where("id % 40 = 0").count() == 0
    assert likely.count() + others.count() == 20_000 and likely.count() < 3000
    assert screened(rows, "k", rows.limit(0).select("k"))[0].count() == 0
