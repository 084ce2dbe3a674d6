"""Secrets in documents: keyword prefilter, anchored expressions, embedded checksums.

One Aho-Corasick pass over a text finds every keyword. Expressions are tried only
where a keyword begins, so their cost follows the hits and not the text. Access
tokens that carry a checksum of their own are reported only when it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.sources.tables import read_table

KINDS = ["assign", "access", "hex", "checked"]
BASE_KINDS = KINDS[:3]
# Words that introduce an assigned secret.
ASSIGN_WORDS = ["password", "passwd", "secret", "token", "apikey", "api_key"]
# Prefixes of access tokens whose last six characters are a CRC-32 in base 62.
CHECKED_PREFIXES = ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"]
EXPRESSIONS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "checked": re.compile(r"(gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
FOUND = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"


def checksum(body: str) -> str:
    """The six characters that close an access token with this body."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = _BASE62[digit] + out
    return out


def _valid(kind: str, m: re.Match) -> bool:
    if kind == "assign":
        return len(m[2]) >= 12
    if kind == "access":
        return len(m[0]) >= 18
    if kind == "hex":
        return len(m[0]) >= 16
    return checksum(m[2]) == m[3]


@cache
def _automaton() -> ahocorasick.Automaton:
    """All keywords in lower case; a run of hexadecimal digits is known by any four of them."""
    automaton = ahocorasick.Automaton()
    words = [(w, "assign") for w in ASSIGN_WORDS] + [(w, "checked") for w in CHECKED_PREFIXES] + [("akia", "access")]
    for word, kind in words + [("".join(x), "hex") for x in product("0123456789abcdef", repeat=4)]:
        automaton.add_word(word, (kind, len(word) - 1))
    automaton.make_automaton()
    return automaton


def secrets_of(text: str | None) -> list[tuple[str, int, int]]:
    """The secrets of one text as ``(kind, start, end)``, by start, then in the order of ``KINDS``.

    Per kind, matches are leftmost and do not overlap; one that fails its check is
    dropped, and the search goes on behind it.
    """
    if not text:
        return []
    found, after = [], dict.fromkeys(KINDS, 0)
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z alone: places stay
    for last, (kind, back) in _automaton().iter(lowered):
        start = last - back
        if start >= after[kind] and (m := EXPRESSIONS[kind].match(text, start)):
            after[kind] = m.end()
            if _valid(kind, m):
                found.append((kind, start, m.end()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every document's secrets: ``doc_id`` and ``secrets``, a list of kind, start and end.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Places count
    code points, the end is exclusive. There is a row per input row, repeated rows
    and rows without a doc_id included; null and empty texts have no secrets.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": [
                [{"kind": k, "start": a, "end": b} for k, a, b in secrets_of(t)] for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(scan, FOUND)


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in the table ``documents``, with a digest of the plain kinds."""
    found = find_secrets(read_table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
