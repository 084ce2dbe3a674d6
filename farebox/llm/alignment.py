"""Aligning the tokens of two tokenizers, with corpus-wide counts of their links.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
two are linked. An inverted index keeps, for every pair of linked ids, bitmaps of the
documents that hold it: one of all these documents, and planes for the binary digits
of how often it is linked there beyond the first time. Counting their bits gives the
pair's documents and links in the whole corpus. Then the index is read the other way
round, and returns the counts to the documents.

Bitmaps are cut into blocks of documents. A pair that every document has costs one
small row per block, whose counts are added up before and after the shuffle.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from sentencepiece import SentencePieceProcessor

from farebox.llm.store import stored
from farebox.sources.tables import read_table

# How byte-level vocabularies split texts before they look for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# They write bytes as letters: printable ones as themselves, the others as 256, 257 and so on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]

DOCUMENTS = 1 << 16    # documents in a block, at most: places take 16 bits
LINKS = 2_000_000      # pairs of a document and two ids in a block, about
ROWS = 20_000          # rows sent to Spark at once
INDEX = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                   ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
                   ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("ones", pa.int64()), ("bitmap", pa.binary())])
INDEX_SQL = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
             "a int, b int, plane int, ones long, bitmap binary")
DOCUMENT = ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")


class _Tokenizer(NamedTuple):
    """A function from text to ids, and every token's bytes and length."""

    encode: object
    tokens: list[bytes]
    lengths: np.ndarray


def byte_level(path: str) -> _Tokenizer:
    """A byte-level BPE vocabulary whose ids are in the order of its merges; special tokens are plain text."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    hidden = [b for b in range(256) if b not in PRINTABLE]
    byte = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {x["content"] for x in vocabulary["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _Tokenizer(lambda text: encoding.encode_ordinary(" " + text), tokens, np.array(list(map(len, tokens))))


def pieces(path: str) -> _Tokenizer:
    """A sentence piece model, which puts a space before the text itself."""
    model = SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return _Tokenizer(lambda text: model.encode(text, num_threads=1), tokens, np.array(list(map(len, tokens))))


class Aligned(NamedTuple):
    """The ids of both sides, and which of them end a group."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


class Aligner:
    """Aligns texts, and writes their groups down."""

    def __init__(self, a: str, b: str):
        self.a, self.b = byte_level(a), pieces(b)
        n = len(self.a.tokens)
        # An id and what follows it: "," within a side, "|" between the sides, ";" between groups.
        self.written = [f"{i}{end}" for i in range(n) for end in ",|"] + [f"{i}{end}" for i in range(len(self.b.tokens)) for end in ",;"]
        self.offset = 2 * n

    def align(self, text: str | None) -> Aligned | None:
        """None for a text without tokens: an empty one, or one that either side doesn't give back."""
        if not text:
            return None
        a, b, data = self.a.encode(text), self.b.encode(text), b" " + text.encode()
        if any(b"".join(map(side.tokens.__getitem__, ids)) != data for side, ids in ((self.a, a), (self.b, b))):
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b = self.a.lengths[a].cumsum(), self.b.lengths[b].cumsum()
        at_a, at_b = np.zeros((2, len(data) + 1), bool)
        at_a[ends_a] = at_b[ends_b] = True
        return Aligned(a, b, at_b[ends_a], at_a[ends_b])

    def groups(self, x: Aligned) -> str:
        """The groups as text, ``a1,a2|b1;a3|b2,b3``."""
        until_a, until_b = np.flatnonzero(x.last_a) + 1, np.append(0, np.flatnonzero(x.last_b) + 1)
        out = np.empty(len(x.a) + len(x.b), np.int64)
        out[np.arange(len(x.a)) + until_b[x.last_a.cumsum() - x.last_a]] = 2 * x.a + x.last_a
        out[np.arange(len(x.b)) + until_a[x.last_b.cumsum() - x.last_b]] = self.offset + 2 * x.b + x.last_b
        return "".join(map(self.written.__getitem__, out.tolist()))[:-1]


@cache
def _aligner(a: str, b: str) -> Aligner:
    """One per Python worker, which later tasks use again."""
    return Aligner(a, b)


def bitmap(places: np.ndarray) -> bytes:
    """A set of places, in ascending order: as bits, or as a list where that is shorter."""
    bits = int(places[-1]) // 8 + 1
    if 2 * len(places) <= bits:
        return b"L" + places.astype("<u2").tobytes()
    full = np.zeros(bits * 8, bool)
    full[places] = True
    return b"B" + np.packbits(full).tobytes()


def places_of(data: bytes) -> np.ndarray:
    """The places in a bitmap."""
    if data[:1] == b"L":
        return np.frombuffer(data, "<u2", offset=1).astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=1)))


def _postings(block: int, found: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The bitmaps of a block: of each pair's documents, and planes for how often they have it beyond once."""
    pair = np.concatenate([x[0] for x in found])
    place = np.repeat([x[2] for x in found], [len(x[0]) for x in found])
    more = np.concatenate([x[1] for x in found]) - 1
    order = pair.argsort(kind="stable")
    pair, place, more = pair[order], place[order], more[order]
    rows: dict[str, list] = {k: [] for k in ("a", "b", "plane", "ones", "bitmap")}

    def add(key: int, plane: int, places: np.ndarray) -> None:
        for column, value in zip(rows.values(), (key >> 32, key & 0xFFFFFFFF, plane, len(places), bitmap(places))):
            column.append(value)

    edges = np.append(np.flatnonzero(np.diff(pair, prepend=-1)), len(pair))
    most = np.maximum.reduceat(more, edges[:-1]) if len(pair) else more
    for key, start, end, top in zip(pair[edges[:-1]].tolist(), edges[:-1].tolist(), edges[1:].tolist(), most.tolist()):
        add(key, 0, place[start:end])
        for digit in range(top.bit_length()):
            held = (more[start:end] >> digit & 1).astype(bool)
            if held.any():
                add(key, digit + 1, place[start:end][held])
    for start in range(0, len(rows["a"]), ROWS):
        part = [pa.array(column[start:start + ROWS], INDEX.field(name).type) for name, column in rows.items()]
        n = len(part[0])
        yield pa.record_batch([pa.array([block] * n, pa.int64()), *(pa.nulls(n, INDEX.field(c).type) for c in ("place", *DOCUMENT)), *part],
                              schema=INDEX)


def _index(batches: Iterator[pa.RecordBatch], a: str, b: str) -> Iterator[pa.RecordBatch]:
    """A row per document, and the bitmaps of every block of documents."""
    aligner, block, found, place, links = _aligner(a, b), TaskContext.get().partitionId() << 32, [], 0, 0
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            if place == DOCUMENTS or links >= LINKS:
                yield from _postings(block, found)
                block, found, place, links = block + 1, [], 0, 0
            x = aligner.align(text.as_py())
            if x is None:
                rows.append((block, place, doc_id, 0, 0, 0, ""))
            else:
                pairs, times = np.unique(x.a[x.last_a] << 32 | x.b[x.last_b], return_counts=True)
                found.append((pairs, times, place))
                links += len(pairs)
                rows.append((block, place, doc_id, len(x.a), len(x.b), int(x.last_a.sum()),
                             hashlib.sha256(aligner.groups(x).encode()).hexdigest()))
            place += 1
        if rows:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), INDEX)]
            yield pa.record_batch(columns + [pa.nulls(len(rows), f.type) for f in list(INDEX)[len(columns):]], schema=INDEX)
    if found:
        yield from _postings(block, found)


def _times(plane: int) -> int:
    """The links that a bit in a plane stands for; those of plane 0 are the first ones."""
    return 1 << max(0, plane - 1)


def _returned(rows: pa.Table) -> pa.Table:
    """A block's documents with what its bitmaps bring them: the links of best pairs, and the sum of all counts."""
    documents, index = rows.filter(rows.column("bitmap").is_null()), rows.filter(rows.column("bitmap").is_valid())
    places = documents.column("place").to_numpy()
    best, total = np.zeros((2, places.max() + 1), np.int64)
    for data, plane, links, top in zip(*(index.column(c).to_pylist() for c in ("bitmap", "plane", "links", "best"))):
        held, times = places_of(data), _times(plane)
        total[held] += times * links
        best[held] += times * top
    return (documents.select(DOCUMENT).append_column("n_best", pa.array(best[places]))
            .append_column("count_sum", pa.array(total[places])))


def link_index(docs: DataFrame, a: str, b: str) -> DataFrame:
    """The stored index of ``docs`` (``doc_id``, ``text``): rows of documents, and rows of bitmaps.

    ``a`` is the file of a byte-level vocabulary, ``b`` that of a sentence piece model.
    """
    return stored(docs.select("doc_id", "text").mapInArrow(lambda batches: _index(batches, a, b), INDEX_SQL), "link-index")


def pair_counts(index: DataFrame) -> DataFrame:
    """Every linked pair of ids ``a`` and ``b``: its ``documents`` and ``links``, and whether it is b's ``best``, ties included."""
    links = F.col("ones") * F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    counts = index.where("bitmap is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("ones"))).alias("documents"), F.sum(links).alias("links"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def document_links(index: DataFrame) -> DataFrame:
    """What the counts of all documents say about each one's links.

    A row per document: ``doc_id``, its tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the best of its b), ``count_sum`` (over its links, the
    pair's links in all documents) and ``groups_sha256``. Every group ends with one link. A
    text that is null, empty or not given back byte for byte has no tokens. Repeated rows
    count like any other.
    """
    bitmaps = index.where("bitmap is not null").join(pair_counts(index), ["a", "b"]).select("block", "plane", "bitmap", "links", "best")
    documents = index.where("bitmap is null").select("block", "place", *DOCUMENT)
    returned = documents.unionByName(bitmaps, allowMissingColumns=True).groupBy("block").applyInArrow(
        _returned, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long")
    return returned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """The links between two public tokenizers in the table ``documents``; TOKENIZER_DIR names their folder."""
    folder = os.environ["TOKENIZER_DIR"]
    return document_links(link_index(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                     os.path.join(folder, "piece_bpe_32k.model")))
