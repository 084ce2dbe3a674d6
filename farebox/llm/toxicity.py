"""Toxicity scores by weak supervision.

Many simple voters look at a text: words of a lexicon, patterns, and word beginnings
that are telling when they occur, or when many words share them. Labelled examples
choose the voters and do nothing else. A generative model then estimates from the
votes alone how often each voter speaks up in toxic and in other texts, and lets
voters that echo each other count less. Its posterior labels train a linear
classifier on word beginnings, which scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.llm.store import stored
from farebox.sources.tables import read_table

SAMPLE = 12_000        # labelled documents that are learned from, at most
FEATURES = 800         # word beginnings that the classifier weighs
MINED = 100            # of these, so many may vote
CLEAR = 30             # a voter speaks up so many times as often in toxic examples as in others
TOXIC = 0.7            # least score of a document called toxic
TRUST = 0.9            # how often a voter is expected to be right
FAITH = 0.1            # weight of that expectation beside the voter's own votes
ECHO = 0.5             # voters echo each other if they share so much of the texts on which either speaks up
DENSE = 0.005          # share of a text's words from which on a beginning is frequent
LENGTHS = range(3, 8)  # letters of a word's beginnings
# Insults that vote for toxicity.
LEXICON = ["idiot", "idiots", "idiota", "moron", "morons", "stupid", "dumb", "fool", "loser", "losers", "trash",
           "garbage", "scum", "clown", "pathetic", "worthless", "disgusting", "imbecile", "jerk", "hate", "ugly",
           "abschaum", "dummkopf", "trottel", "imbécile", "crétin", "connard", "estúpido", "basura", "imbécil"]
PATTERNS = [r"you are an? \w+ (idiot|fool|loser)", r"shut up", r"go (die|away and die)", r"nobody (likes|wants) you"]
_WORD = re.compile(r"[^\W\d_]+")


class Scorer(NamedTuple):
    """A linear classifier on the word beginnings of a text."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        known = stems(text) & self.weights.keys()
        x = self.bias + sum(map(self.weights.__getitem__, sorted(known)))
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def stems(text: str | None) -> set[str]:
    """The beginnings of a text's words, in lower case; a short word is its own beginning.

    Those of two words or more and at least the share ``DENSE`` of all occur a second time, with a plus sign.
    """
    words = Counter(_WORD.findall((text or "").lower()))
    begun: Counter[str] = Counter()
    for word, n in words.items():
        for k in range(min(LENGTHS[0], len(word)), min(LENGTHS[-1], len(word)) + 1):
            begun[word[:k]] += n
    least = max(2, DENSE * words.total())
    return begun.keys() | {f"{w}+" for w, n in begun.items() if n >= least}


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure the scores on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _telling(examples: DataFrame, limit: int) -> dict[str, bool]:
    """The word beginnings that set toxic examples apart most clearly, by a two-sample test of their shares.

    True marks those that are ``CLEAR`` enough to vote, counted as if one more of the other examples had them.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, text in zip(batch["toxic"], batch["text"]):
                found = sorted(stems(text))
                yield pd.DataFrame({"stem": pd.Series(found, dtype=object), "toxic": [label] * len(found)}, dtype=object)

    total = examples.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    yes, no = total["toxic"] or 0, total["n"] - (total["toxic"] or 0)
    if not yes or not no:
        return {}
    a, b, p = F.col("a") / yes, (F.col("n") - F.col("a")) / no, F.col("n") / (yes + no)
    counts = (examples.mapInPandas(split, "stem string, toxic int").groupBy("stem")
              .agg(F.sum("toxic").alias("a"), F.count("*").alias("n")))
    ranked = (counts.where((F.col("a") >= 3) & (F.col("n") < yes + no) & (a > 2 * b))
              .orderBy(F.desc((a - b) ** 2 / (p * (1 - p))), "stem").limit(limit)
              .select("stem", (a > CLEAR * (b + 1 / no)).alias("clear")))
    return {r["stem"]: r["clear"] for r in ranked.collect()}


def _apart(ranked: list[str]) -> list[str]:
    """The first of all beginnings that continue each other: they would cast the same vote."""
    chosen: list[str] = []
    for stem in ranked:
        bare = stem.rstrip("+")
        if not any(bare.startswith(c.rstrip("+")) or c.startswith(bare) for c in chosen):
            chosen.append(stem)
    return chosen


def posterior(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The chance that each row is toxic, from binary votes alone.

    Expectation maximisation over the voters' rates in either class, beginning with
    every row that has a vote. Voters are expected to be right with probability
    ``TRUST``. The evidence of voters that echo each other is divided among them. A
    silent voter is no evidence, since insults of one language don't meet those of
    another; only the silence of all is.
    """
    fired, silent = votes.sum(axis=0), (votes.sum(axis=1) == 0).astype(float)
    both = votes.T @ votes
    echo = both / np.maximum(1, fired[:, None] + fired - both)
    weight = 1 / np.maximum(1, np.where(echo > ECHO, echo, 0).sum(axis=1))
    p = 1 - silent
    for _ in range(rounds):
        toxic, other = p.sum() + 1, (1 - p).sum() + 1
        prior = np.clip(p.mean(), 1e-3, 1 - 1e-3)
        yes = (votes.T @ p + FAITH * TRUST * fired + 0.01) / toxic
        no = (votes.T @ (1 - p) + FAITH * (1 - TRUST) * fired + 0.01) / other
        quiet = np.log((silent @ p + 0.05) / toxic) - np.log((silent @ (1 - p) + 0.5) / other)
        logit = np.log(prior / (1 - prior)) + votes @ (weight * np.log(yes / no)) + silent * quiet
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return p


def _logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-4, rounds: int = 400) -> np.ndarray:
    """Weights of a logistic regression; the last column of ``x`` is the bias."""
    w, square = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 1e-8, np.float32)
    for _ in range(rounds):
        gradient = x.T @ (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - y) / len(x) + decay * w
        square += gradient ** 2
        w -= 0.5 * gradient / np.sqrt(square)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Scorer:
    """Learn a scorer from labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``toxic``, 1 for toxic documents. At most
    ``sample`` documents are used, those whose doc_id has the smallest hash. The
    labels add word beginnings to the voters and silence those of the lexicon and the
    patterns that speak up in other texts as well; the label model and the classifier
    never see them. Without examples of both kinds, lexicon and patterns vote alone;
    without any examples every score is about 0.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    examples = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text").distinct(), "examples")
    telling = _telling(examples, FEATURES)
    voters = _apart([w for w, clear in telling.items() if clear])[:MINED]
    known = list(dict.fromkeys([*voters, *telling, *(w[:LENGTHS[-1]] for w in LEXICON)]))
    rules = [re.compile(rf"\b(?:{rule})\b") for rule in LEXICON + PATTERNS]

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stems(t) for t in batch["text"]]
            yield pd.DataFrame({
                "toxic": batch["toxic"], "seen": [[i for i, w in enumerate(known) if w in x] for x in found],
                "ruled": [[float(bool(rule.search((t or "").lower()))) for rule in rules] for t in batch["text"]]})

    got = examples.mapInPandas(look, "toxic int, seen array<int>, ruled array<double>").toPandas()
    if not len(got):
        return Scorer({}, -30.0)
    x = np.zeros((len(got), len(known) + 1), np.float32)
    x[:, -1] = 1
    for i, seen in enumerate(got["seen"]):
        x[i, seen] = 1
    ruled, toxic = np.stack(got["ruled"]), got["toxic"].to_numpy() == 1
    if toxic.any() and not toxic.all():
        ruled = ruled[:, ruled[toxic].mean(axis=0) >= CLEAR * ruled[~toxic].mean(axis=0)]
    target = posterior(np.column_stack([x[:, :len(voters)], ruled]).astype(float))
    w = _logistic(x, target.astype(np.float32))
    raw = x @ w
    slope, shift = _logistic(np.column_stack([raw, np.ones_like(raw)]), target.astype(np.float32), decay=1e-5, rounds=2000)
    w *= slope
    w[-1] += shift
    return Scorer({k: float(v) for k, v in zip(known, w) if abs(v) > 1e-3}, float(w[-1]))


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """A row per document: ``doc_id``, ``score`` from 0 to 1, and ``predicted``, 1 for toxic ones.

    ``docs`` needs ``doc_id`` and ``text``; nothing else is looked at. Null and
    empty texts get the score of a text without telling words.
    """
    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [scorer.score(t) for t in batch["text"]]})

    return (docs.select("doc_id", "text").mapInPandas(rate, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def drop_toxic(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``TOXIC``."""
    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return texts.map(scorer.score).astype(float)

    return docs.where(rate("text") < TOXIC)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the table ``documents``, learned from the table ``labels``."""
    docs = read_table(spark, root, "documents")
    scored = score(docs, fit(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
