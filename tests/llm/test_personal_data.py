"""Personal data against plain expressions. All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from farebox.llm import personal_data
from farebox.llm.personal_data import KINDS, find_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind: str, s: str) -> bool:
    digits = [int(c) for c in s if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in s.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_checked_kinds_match_plain_expressions(spark):
    rng = random.Random(8)
    parts = ["a@b.c", "@", ".", "x_y", "%", "-", " ", "+1", "(23) ", "4567", "1.2.3.4", "256", "4539578763621486", "é", "𝄞",
             "+", "\n", "0", "77", "mail ", "4111 1111-1111 1111", "001.02.3.255", "call +44 20 7946 0958"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(600)] + [None, "", "7 " * 50_000, "a" * 200_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ip int")
    got = {r.doc_id: r for r in find_personal_data(docs.repartition(4)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        for kind in KINDS:
            want = [m.span() for m in re.finditer(PLAIN[kind], text or "") if _valid(kind, m[0])]
            assert [(s.start, s.end) for s in got[i][kind]] == want, (kind, text)


def test_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_all_proposals_outside_the_training_calibrate_the_threshold(spark, monkeypatch):
    counted, threshold = [], personal_data._threshold
    monkeypatch.setattr(personal_data, "SAMPLE", 50)
    monkeypatch.setattr(personal_data, "_threshold", lambda scores: counted.append(scores.count()) or threshold(scores))
    rows = [(i, f"call +44 20 7946 {i:04}" if i % 2 else f"part 12345{i:06}") for i in range(400)]
    assert find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).count() == 400
    assert counted == [550]  # two generators propose the phone numbers, one the part numbers; 50 proposals train


def test_unchecked_data_are_added_where_they_look_like_checked_ones(spark):
    texts = [f"please call +44 20 7946 {i:04} today" for i in range(1000, 1400)]          # checked
    texts += [f"the part 1234{i:07} is in stock" for i in range(400)]                        # no personal data
    texts += [f"please call 020 7946 {i:04} today" for i in range(2000, 2010)]            # lacks the plus sign
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[-1])], "doc_id long, text string")
    got = find_personal_data(docs).collect()
    added = {(r.doc_id, (texts[r.doc_id] if r.doc_id is not None else texts[-1])[s.start:s.end]) for r in got for s in r.likely}
    assert len(got) == len(texts) + 2
    assert added == {(i, texts[i][12:25]) for i in range(800, 810)} | {(None, texts[-1][12:25])}


def test_the_likelier_of_overlapping_spans_stays(spark):
    rows = [([(0, 5, 0.9), (3, 9, 0.95), (9, 12, 0.9), (9, 11, 0.9), (20, 22, 0.9)], [(3, 9), (9, 12), (20, 22)]), ([], [])]
    frame = spark.createDataFrame([(r,) for r, _ in rows], "spans array<struct<start: int, end: int, chance: double>>")
    got = frame.select(personal_data._disjoint(frame.spans).alias("x")).collect()
    assert [[(s.start, s.end) for s in r.x] for r in got] == [want for _, want in rows]
