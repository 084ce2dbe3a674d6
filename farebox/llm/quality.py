"""Keeping documents that are mostly content.

A linear-chain conditional random field labels every line of a document as
content or boilerplate, judging each line by its form and its neighbours. The
share of words in content lines decides whether the document stays. Simple counts
over the whole text reject the plainly broken documents beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm.chain import Chain, decode, train
from farebox.llm.shingles import hashes, mixed, runs
from farebox.sources.tables import read_table

SAMPLE = 4000           # labelled documents that the model is trained on, at most
LEAST_SHARE = 0.5       # of a kept document's words in content lines
LEAST_WORDS = 10
MOST_REPEATED = 20      # percent of words in repeated windows
WINDOW = 5              # words
PLACES = 40             # training cuts longer documents into sequences of so many lines
SEQUENCES = 5           # that one document gives to the training, at most
SYMBOLS = "#*$%&|<>"
_UPPER, _LOWER, _DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"
MEASURES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """The words that lie in a window of ``WINDOW`` words found twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    _, which, counts = np.unique(runs(hashes(words), WINDOW), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    edge = np.zeros(len(words) + 1, int)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int((np.cumsum(edge) > 0).sum())


def measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of one text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The form of every line that has a word, and how many words it has."""
    rows, counts, seen = [], [], set()
    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
        words = len(line.split())
        if not words:
            continue
        size = len(line)
        upper, lower, digits, symbols, loud = (size - len(line.translate(None, x)) for x in (
            _UPPER, _LOWER, _DIGITS, SYMBOLS.encode(), b"!"))
        rows.append((1.0, min(words, 200) ** 0.5 / 5, min(1.0, symbols / words), upper / (upper + lower + 1), digits / size,
                     min(1.0, loud / words), float(line.rstrip()[-1:] in b".?"), min(size / words, 30) / 10, float(line in seen)))
        counts.append(words)
        seen.add(line)
    return np.array(rows).reshape(-1, 9), np.array(counts, int)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Chain:
    """Train the line model on a sample of labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good documents. A line takes
    its document's label. The sample is the ``sample`` labelled documents whose
    doc_id has the smallest hash, so it is bounded and the same every time. Of a
    document of over 200 lines five sequences of 40 are used, chosen by hash from its
    whole length.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for label, text, draw in zip(batch["quality"], batch["text"], batch["draw"].to_numpy(np.int64).view(np.uint64)):
                x = line_features(text or "")[0]
                starts = np.arange(0, len(x), PLACES)
                places = starts[np.argsort(mixed(starts.astype(np.uint64) + draw))[:SEQUENCES]]
                parts.extend((int(label), x[at:at + PLACES]) for at in np.sort(places))
            yield pd.DataFrame({"label": [p[0] for p in parts], "lines": [p[1].ravel() for p in parts]})

    got = docs.select("doc_id", "text").join(chosen, "doc_id").select(
        "quality", "text", F.xxhash64("doc_id").alias("draw")).mapInPandas(
        lines, "label int, lines array<double>").toPandas()
    k = line_features("a")[0].shape[1]
    features, mask = np.zeros((len(got), PLACES, k)), np.zeros((len(got), PLACES), bool)
    for i, x in enumerate(got["lines"]):
        x = np.asarray(x).reshape(-1, k)
        features[i, :len(x)], mask[i, :len(x)] = x, True
    if not len(got):
        return Chain(np.eye(1, k)[0], np.zeros((2, 2)))
    return train(features, mask, np.repeat(got["label"].to_numpy()[:, None], PLACES, axis=1) * mask)


def assess(docs: DataFrame, model: Chain) -> DataFrame:
    """The measures of every document, the share of its words in content lines, and the verdict.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. There is a
    row per input row. ``base_failed`` marks texts with fewer than ten words (null,
    empty and blank ones among them) or with over a fifth of their words in
    repeated windows; ``kept`` those that pass and are mostly content. Without any
    training rows every line counts as content.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                features, words = line_features(text or "")
                share = float(words @ decode(model, features)) / max(1, words.sum())
                rows.append((doc_id, *measures(text or ""), share))
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in MEASURES.split(", ")] + ["content_share"])

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (docs.select("doc_id", "text").mapInPandas(judge, f"{MEASURES}, content_share double")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= LEAST_SHARE)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``, by a model trained on the table ``labels``."""
    docs = read_table(spark, root, "documents")
    return assess(docs, fit(docs, read_table(spark, root, "labels")))
