"""Every token of every document lands in exactly one place, and little is padded."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from farebox.llm.packing import END, pack, tokenizer, tokenizer_path


def _expected(texts: dict) -> dict:
    t = Tokenizer.from_file(tokenizer_path())
    return {k: np.array(t.encode(v or "", add_special_tokens=False).ids + [END], "<u4") for k, v in texts.items()}


def _check(rows: list, texts: dict, size: int) -> dict:
    """Rebuild every document from its pieces; returns the tokens per sequence."""
    want, pieces, sequences = _expected(texts), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        ids = want[r.doc_id][r.start:r.start + r.length]
        assert (r.doc_tokens, r.ids_crc32, bytes(r.ids)) == (len(want[r.doc_id]), zlib.crc32(ids.tobytes()), ids.tobytes())
    assert pieces.keys() == want.keys()
    for parts, end in [*((sorted((r.start, r.length) for r in p), len(want[d])) for d, p in pieces.items()),
                       *((sorted(s), None) for s in sequences.values())]:
        at = 0
        for start, length in parts:
            assert start == at and length > 0
            at += length
        assert at == end or end is None and at <= size
    return {k: sum(n for _, n in s) for k, s in sequences.items()}


def test_round_trip_with_odd_texts(spark):
    texts = {i: f"It's word{i}, 'quoted' ЖУК Σίσυφος… " * (i % 7 * 9) for i in range(120)}
    texts |= {500: None, 501: "", 502: "long text! " * 3000, 503: "a b <|endoftext|> é. café", 504: "###!!"}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, length int")
    used = _check(pack(docs.repartition(3), tokenizer_path(), size=256, windows=4, keep_ids=True).collect(), texts, 256)
    padded = sum(0 if n & (n - 1) == 0 else 256 - n for n in used.values())
    assert padded <= 0.07 * sum(used.values())


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(empty, tokenizer_path()).count() == 0
    rows = pack(spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string"),
                tokenizer_path()).collect()
    assert sum(r.length for r in rows) == 9


def test_word_by_word_ids_match_the_tokenizer():
    rng, whole, encode = random.Random(1), Tokenizer.from_file(tokenizer_path()), tokenizer(tokenizer_path())
    for _ in range(5000):
        text = "".join(rng.choices("aéÉßÑžıİΣσ ǅ漢字한글ﬁ́­ªÅ.,!'7", k=9))
        assert encode(text.encode()) == np.array(whole.encode(text, add_special_tokens=False).ids + [END], "<u4").tobytes(), text
