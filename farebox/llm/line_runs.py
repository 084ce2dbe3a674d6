"""Deleting runs of words that were seen before, in the same or an earlier document.

A run is deleted when it has at least ``LEAST_WORDS`` words, wherever in a line or
sentence it starts and ends. Texts are first winnowed: of the hashes of ``KEY_WORDS``
words in a row, the smallest in each window of ``LEAST_WORDS`` words is a fingerprint.
Equal windows have equal fingerprints, so only around those that occur twice can there
be a repeated run. There, texts are compared in every way that extends the match to
both sides to a whole window. Exact copies of a text are found first and need none of this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from farebox.llm.screening import screened
from farebox.llm.shingles import hashes, mixed, words
from farebox.llm.store import stored
from farebox.sources.tables import read_table

KEY_WORDS = 10
LEAST_WORDS = 30  # words in a run that is deleted
SENT = 50_000     # windows sent to Spark at once


def run_hashes(word: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, built from runs of half the length; none for fewer words."""
    if len(word) < width:
        return word[:0]
    size = 1
    while size < width:
        step = min(size, width - size)
        word = word[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + word[step:]
        size += step
    return mixed(word)


def window_keys(key: np.ndarray) -> np.ndarray:
    """For every window of ``LEAST_WORDS`` words the smallest of the hashes ``key`` that lie in it."""
    size, width = 1, LEAST_WORDS - KEY_WORDS + 1
    if len(key) < width:
        return key[:0]
    while size < width:
        step = min(size, width - size)
        key = np.minimum(key[:-step], key[step:])
        size += step
    return key


def without(text: str, places: np.ndarray | None) -> str:
    """The text without the windows that start at the words numbered ``places``; None stands for all."""
    data = text.encode("utf-8", "surrogatepass")
    code = np.frombuffer(data, np.uint8)
    white = np.concatenate([[True], (code == 32) | ((code >= 9) & (code <= 13)), [True]])
    edges = np.flatnonzero(white[1:] != white[:-1])
    starts, ends = edges[::2], edges[1::2]
    places = np.arange(len(starts) - LEAST_WORDS + 1) if places is None else places
    depth = np.zeros(len(starts) + 1, int)
    np.add.at(depth, places, 1)
    np.add.at(depth, places + LEAST_WORDS, -1)
    gone = np.concatenate([[False], np.cumsum(depth) > 0])
    turns = np.flatnonzero(gone[1:] != gone[:-1])
    kept, at = [], 0
    for i, j in zip(turns[::2], turns[1::2]):
        before, after = ends[i - 1] if i else 0, starts[j] if j < len(starts) else len(data)
        # The white space on one side of the run stays: that with the line break.
        if i and b"\n" in data[ends[j - 1]:after] and b"\n" not in data[before:starts[i]]:
            kept.append(data[at:before])
            at = ends[j - 1]
        else:
            kept.append(data[at:starts[i]])
            at = after
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every fingerprint of a text, and once more if it has several places there; texts without a window have none."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            key = run_hashes(hashes(words(text)), KEY_WORDS)
            named = window_keys(key)
            named = np.unique(named[np.flatnonzero(np.diff(named, prepend=~named[:1]))])
            key = np.sort(key)
            twice = np.searchsorted(key, named, "right") - np.searchsorted(key, named) > 1
            rows.append(np.concatenate([named, named[twice]]).view(np.int64))
        yield batch[["doc_id", "doc", "copy"]].assign(keys=pd.Series(rows, batch.index, dtype=object))


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows around one of the keys; ``again`` marks those that stand earlier in the same batch of texts."""
    for batch in batches:
        batch = batch.drop_duplicates("doc").sort_values(["doc_id", "doc"], ignore_index=True)
        found, places = [], []
        for text, keys in zip(batch["text"], batch["keys"]):
            word = hashes(words(text))
            places.append(np.flatnonzero(np.isin(window_keys(run_hashes(word, KEY_WORDS)), np.asarray(keys, np.int64).view(np.uint64))))
            found.append(run_hashes(word, LEAST_WORDS)[places[-1]])
        if not found:
            continue
        row, window, place = np.repeat(batch.index, list(map(len, places))), np.concatenate(found), np.concatenate(places)
        again = np.ones(len(window), bool)
        again[np.unique(window, return_index=True)[1]] = False
        # These need no further comparison, so their hashes are spread: a common passage would meet in one task.
        window[again] = mixed(window[again] + place[again].astype(np.uint64) + batch["doc"].to_numpy().view(np.uint64)[row[again]])
        for start in range(0, len(window), SENT):
            part = slice(start, start + SENT)
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[row[part]], "doc": batch["doc"].to_numpy()[row[part]],
                                "window": window[part].view(np.int64), "place": place[part].astype(np.int32), "again": again[part]})


def repeated_windows(docs: DataFrame) -> DataFrame:
    """For every text with windows seen before: ``doc`` (a hash of doc_id and text) and the ``places`` they start at.

    No places at all mean that an earlier document has the same text.
    """
    given = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"), F.xxhash64("text").alias("copy")).where(
        "doc_id is not null and text is not null")
    texts = given.mapInPandas(_keys, "doc_id long, doc long, copy long, keys array<long>").where("size(keys) > 0")
    texts = stored(texts.groupBy("copy").agg(F.min(F.struct("doc_id", "doc", "keys")).alias("first")).select("copy", "first.*"), "fingerprints")
    copies = (given.select("doc_id", "doc", "copy").join(texts.select("copy", F.col("doc_id").alias("original")), "copy")
              .where("doc_id > original").select("doc", F.expr("cast(array() as array<int>)").alias("places")).distinct())

    keys = texts.select("doc", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    marked = stored(keys.join(shared, "key").groupBy("doc").agg(F.collect_set("key").alias("keys")), "shared-fingerprints")
    likely, _ = screened(given.select("doc_id", "doc", "text"), "doc", marked.select("doc"))
    windows = likely.join(marked, "doc").select("doc_id", "doc", "text", "keys").mapInPandas(
        _windows, "doc_id long, doc long, window long, place int, again boolean")
    first = F.first("doc").over(Window.partitionBy("window").orderBy("doc_id", "doc"))
    return (windows.withColumn("first", first).where("again or doc <> first")
            .groupBy("doc").agg(F.collect_list("place").alias("places")).union(copies))


def drop_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` shortened by every run of at least 30 words seen before.

    The first place stays: that of the smallest doc_id, and in a document the
    topmost. Case and white space don't count. All columns come back, and every row
    does, if only with an empty text. Null texts stay null. Rows without a doc_id
    have no place in the order and stay as they are; rows that repeat both doc_id
    and text count as one document.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([t if p is None or t is None else without(t, np.asarray(p, int) if len(p) else None)
                          for t, p in zip(texts, places)], dtype=object)

    found = stored(repeated_windows(docs), "repeated-windows")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
    likely, others = screened(rows, "doc", found.select("doc"))
    # Not to be called again for each condition on the new texts.
    text = cut.asNondeterministic()("row.text", "places")
    shorter = likely.join(found, "doc", "left").select(F.col("row").withField("text", text).alias("row"))
    return shorter.union(others.select("row")).select("row.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The table ``documents`` without repeated runs, and how many characters each text lost."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.length("text").alias("was"))
    return drop_repeated_runs(docs).select(
        "doc_id", F.coalesce(F.col("was") - F.length("text"), F.lit(0)).cast("long").alias("n_removed_chars"), "text")
