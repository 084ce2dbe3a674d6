"""Packing tokenised documents into sequences of fixed length.

Every partition keeps a fixed number of open windows. A document's tokens go to
the open window that they fill best. When none has room, the fullest window is
closed, topped up with the head of the document where the gap is worth a cut.
What is still open at the end of the partitions is merged in a second step.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from farebox.llm.store import stored
from farebox.sources.tables import read_table

SIZE = 4096          # tokens in a full sequence
WINDOWS = 32         # open windows of a partition
LEAST_CUT = 16       # a gap of fewer tokens is padded rather than filled by a cut
END = 2              # token after every document
CACHED_WORDS = 500_000
PUNCTUATION = b".,;:!?#$%&*"
MERGED = 64          # partitions whose open windows are merged by one task
_ID = 4              # bytes of a token id
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


# Byte-level vocabularies write bytes as letters: printable ones as themselves, the others as 256, 257 and so on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class _WordIds(dict):
    """Token ids by word, as little-endian 32-bit numbers; the tokenizer never merges across white space."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer

    def _letters(self, word: bytes) -> str:
        """The normalised word if that is letters alone, else nothing."""
        text = word.decode()
        text = text.lower() if text.isascii() else self.normalizer.normalize_str(text)
        return text if text.isalpha() else ""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        stem = word.rstrip(PUNCTUATION)
        letters = self._letters(stem)
        if letters and stem != word:  # the tokenizer cuts between letters and punctuation
            rare = stem not in self
            found = self[stem] + self[word[len(stem):]]
            if rare:
                return found
        else:
            if letters:  # letters alone go to the model in one piece
                ids = [t.id for t in self.model.tokenize(letters.encode().decode("latin-1").translate(_BYTE_LETTERS))]
            else:
                ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found


@cache
def _word_ids(path: str) -> _WordIds:
    """One table per Python worker, which later tasks use again."""
    return _WordIds(path)


def tokenizer(path: str) -> Callable[[bytes | None], bytes]:
    """A function from a text in UTF-8 to its token ids and the closing one, four bytes each."""
    ids, end = _word_ids(path), np.array([END], "<u4").tobytes()
    return lambda text: b"".join(map(ids.__getitem__, (text or b"").split())) + end


class _Window:
    """A sequence being filled: its pieces and the tokens they take."""

    def __init__(self):
        self.pieces, self.used = [], 0

    def add(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        self.pieces.append((doc_id, start, ids, doc_tokens, self.used))
        self.used += len(ids) // _ID


def _rows(window: _Window, sequence: int) -> Iterator[tuple]:
    for doc_id, start, ids, doc_tokens, offset in window.pieces:
        yield doc_id, start, len(ids) // _ID, zlib.crc32(ids), doc_tokens, sequence, offset, ids


def _place(windows: list[_Window], doc_id: int | None, ids: bytes, size: int, limit: int) -> Iterator[_Window]:
    """Put one document into the open windows; yields the windows that this closes."""
    total, start = len(ids) // _ID, 0
    while start < total:
        left = total - start
        if left >= size:
            window, take = _Window(), size
        else:
            room = [w for w in windows if size - w.used >= left]
            if room:
                window, take = max(room, key=lambda w: w.used), left
            elif len(windows) < limit:
                window, take = _Window(), left
                windows.append(window)
            else:
                window = max(windows, key=lambda w: w.used)
                take = size - window.used
                if take < LEAST_CUT:
                    windows.remove(window)
                    yield window
                    continue
        window.add(doc_id, start, ids[start * _ID:(start + take) * _ID], total)
        start += take
        if window.used == size:
            if window in windows:
                windows.remove(window)
            yield window


def _frame(rows: list[tuple], keep_ids: bool) -> pd.DataFrame:
    """Rows of pieces; those of open windows, with a negative sequence, always carry their ids."""
    out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                      "offset", "ids"], dtype=object)
    if not keep_ids:
        out.loc[out["sequence_id"] >= 0, "ids"] = None
    return out


def _merge(key: tuple, rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Lay the pieces of open windows end to end and cut them into full sequences.

    The rest becomes sequences whose lengths are powers of two, which need no padding.
    """
    left = int(rows["length"].sum())
    window, full, done, number = _Window(), min(size, 1 << (left.bit_length() - 1)), [], 0
    for doc_id, start, ids, doc_tokens in zip(rows["doc_id"], rows["start"], rows["ids"], rows["doc_tokens"]):
        doc_id = None if pd.isna(doc_id) else int(doc_id)
        at = 0
        while at < len(ids):
            part = ids[at:at + (full - window.used) * _ID]
            window.add(doc_id, start + at // _ID, part, doc_tokens)
            at += len(part)
            if window.used == full:
                done.extend(_rows(window, (1 << 62) + (int(key[0]) << 32) + number))
                left, number, window = left - full, number + 1, _Window()
                full = min(size, 1 << (left.bit_length() - 1)) if left else size
    return _frame(done, keep_ids=True)


def pack(docs: DataFrame, tokenizer_file: str, size: int = SIZE, windows: int = WINDOWS,
         keep_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most ``size`` tokens (a power of two).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row
    per piece of a document: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence; with ``keep_ids`` also ``ids``, the piece's token ids as
    little-endian 32-bit numbers. A null text is an empty one: its only token is the
    closing one. Repeated rows and rows without a doc_id are packed like any other.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, open_, partition, number = tokenizer(tokenizer_file), [], TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part, rows = batch.iloc[start:start + 1000], []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    for window in _place(open_, None if pd.isna(doc_id) else int(doc_id), encode(text), size, windows):
                        rows.extend(_rows(window, (partition << 32) + number))
                        number += 1
                yield _frame(rows, keep_ids)
        yield _frame([row for window in open_ for row in _rows(window, -1 - partition)], keep_ids)

    schema = f"{PIECE}, ids binary"
    placed = stored(docs.select("doc_id", F.col("text").cast("binary")).mapInPandas(place, schema), "packed")
    share = F.floor(-F.col("sequence_id") / MERGED).alias("share")
    merged = (placed.where("sequence_id < 0").groupBy(share)
              .applyInPandas(lambda key, rows: _merge(key, rows, size), schema))
    whole = placed.where("sequence_id >= 0").unionByName(merged)
    return whole if keep_ids else whole.drop("ids")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The table ``documents`` packed into sequences of 4096 tokens."""
    return pack(read_table(spark, root, "documents"), tokenizer_path())
