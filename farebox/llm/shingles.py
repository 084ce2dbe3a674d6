"""Word shingles as 64-bit hashes.

Words are the runs of bytes between ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(items: list[bytes]) -> np.ndarray:
    """One 64-bit hash per item, the same on every machine."""
    if not items:
        return np.zeros(0, np.uint64)
    array = np.empty(len(items), object)
    array[:] = items
    return pd.util.hash_array(array, categorize=False)


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for a missing one."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def runs(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, in order; of all words when there are fewer."""
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    width = min(width, n)
    total = np.zeros(n - width + 1, np.uint64)
    for k in range(width):
        total = mixed(total + _STEP + word_hashes[k:n - width + 1 + k])
    return total


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(runs(hashes(words(text)), width))
