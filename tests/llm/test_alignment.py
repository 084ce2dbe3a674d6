"""Token links and their counts equal those found token by token. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farebox.llm import alignment
from farebox.llm.alignment import bitmap, document_links, link_index, pair_counts, places_of

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _ends(tokens: list) -> list:
    out, at = [], 0
    for i, data in tokens:
        at += len(data)
        out.append((i, at))
    return out


def _brute(texts: list) -> tuple[list, Counter]:
    """Every text's groups and links, with the libraries' own tokenizers."""
    whole, model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    whole.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}
    out, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(map(byte.__getitem__, whole.id_to_token(i)))) for i in whole.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
             for i in model.encode(text or "") for p in [model.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in x) != b" " + text.encode() for x in (a, b)):
            out.append((0, 0, [], ""))
            continue
        ends_a, ends_b = _ends(a), _ends(b)
        links = [(i, j) for i, x in ends_a for j, y in ends_b if x == y]
        cuts = sorted({x for _, x in ends_a} & {y for _, y in ends_b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, x in side if start < x <= cut) for side in (ends_a, ends_b)))
            start = cut
        counts.update(links)
        out.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return out, counts


def test_matches_brute_force(spark):
    rng = random.Random(1)
    parts = ["the", "Thtionnd", " ", "\n\n", "café", "漢字", "🙂", "don't", "1234", "<|endoftext|>", "</s>", "<0x0A>", "\t", "a  b", "ing.", "ſ", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "the", "the", "the the the the the", "lower ▁ one eighth block", "x" * 700]
    docs = spark.createDataFrame([(i, t, 1, b"x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, bitmap binary")
    index = link_index(docs.repartition(3), *FILES)
    want, counts = _brute(texts)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert {(r.a, r.b): r.links for r in pair_counts(index).collect()} == counts
    assert all(r.documents == sum((r.a, r.b) in set(x[2]) for x in want) for r in pair_counts(index).limit(40).collect())
    got = {r.doc_id: tuple(r)[1:] for r in document_links(index).collect()}
    assert got == {i: (a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(map(counts.__getitem__, links)), sha)
                   for i, (a, b, links, sha) in enumerate(want)}


def test_small_blocks_and_odd_rows(spark, monkeypatch):
    rows = [(None, "the cat"), (2 ** 60 + 1, "the cat"), (2 ** 60 + 1, "the cat"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    whole = sorted(map(str, document_links(link_index(docs, *FILES)).collect()))
    batches = docs.select("doc_id", "text").toArrow().to_batches()
    monkeypatch.setattr(alignment, "LINKS", 1)
    monkeypatch.setattr(alignment.TaskContext, "get", staticmethod(lambda: type("Task", (), {"partitionId": lambda self: 0})()))
    found = [row for batch in alignment._index(iter(batches), *FILES) for row in batch.to_pylist()]
    assert len({r["block"] for r in found}) == 4
    small = spark.createDataFrame([tuple(r.values()) for r in found], alignment.INDEX_SQL)
    assert sorted(map(str, document_links(small).collect())) == whole and str(2 ** 60 + 1) in whole[1]
    assert document_links(link_index(docs.limit(0), *FILES)).count() == 0


def test_bitmaps_give_their_places_back():
    rng = np.random.default_rng(2)
    for n in (1, 2, 50, 9000, 65536):
        places = np.sort(rng.choice(65536, n, replace=False))
        assert (places_of(bitmap(places)) == places).all()
