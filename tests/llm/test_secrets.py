"""Secrets against plain searches of whole texts. All secrets here are made up for the tests."""

from __future__ import annotations

import random
import re

from farebox.llm.secrets import EXPRESSIONS, KINDS, checksum, find_secrets, secrets_of


def _plain(text: str) -> list:
    """The same kinds by searching everywhere."""
    out = []
    for kind, least, group in (("assign", 12, 2), ("access", 18, 0), ("hex", 16, 0)):
        out += [(kind, *m.span()) for m in re.finditer(EXPRESSIONS[kind], text) if len(m[group]) >= least]
    return sorted(out, key=lambda x: (x[1], KINDS.index(x[0])))


def test_agrees_with_a_plain_search_on_random_texts():
    rng = random.Random(5)
    parts = ["token", "TOKEN", "apikey", "api_key", "Secret", "=", ": ", '"', "'", " ", "AKIA", "akia", "0123", "dead",
             "beef", "DEAD", "ABCDEFGH12", "x", "é", "İ", "K", "ſecret", "\n", "a" * 9, "-", "password=token=", "00"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(40)))
        assert secrets_of(text) == _plain(text), text


def test_checksum_decides():
    body = "A1b2C3d4E5" * 3
    good, bad = f"ghp_{body}{checksum(body)}", f"ghp_{body}000000"
    assert secrets_of(f"é {good} {bad}") == [("checked", 2, 2 + len(good))]


def test_every_row_comes_back(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "y"), (2, "ab " * 90_000 + "secret: abcdefghijkl", "z")]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string")).collect()
    assert sorted((r.doc_id or 0, len(r.secrets)) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 1)]
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
