"""String similarity: ``round(200 * LCS / (len a + len b))`` on a 0-100 scale.

LCS is the length of the longest common subsequence. When one string is a prefix of
the other the LCS is the shorter length, which Spark computes natively; other pairs go
through an Arrow-batched pandas UDF using the bit-parallel LCS recurrence (one big-int
update per character of the second string).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-vector algorithm)."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        m = masks.get(ch, 0)
        u = v & m
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def similarity_score(a: str | None, b: str | None) -> int | None:
    if a is None or b is None:
        return None
    total = len(a) + len(b)
    if total == 0:
        return 100
    x = 200.0 * lcs_length(a, b) / total
    return int(x + 0.5)


def lcs_lengths(a: str, masks: dict[str, np.ndarray], words: int, n: int) -> np.ndarray:
    """:func:`lcs_length` of ``a`` and each of ``n`` strings of up to 64 * ``words`` characters.

    ``masks`` has for each character the places where the strings hold it, as bits in ``words`` rows.
    """
    v = np.full((words, n), ~np.uint64(0))
    u, rest = np.empty_like(v), np.empty_like(v)
    for ch in a:
        if ch not in masks:
            continue
        np.bitwise_and(v, masks[ch], out=u)
        np.bitwise_xor(v, u, out=rest)
        if words == 1:
            v += u
        else:
            carry = np.zeros(n, np.uint64)
            for word, more in zip(v, u):
                word += more
                over = word < more
                word += carry
                carry = (over | (word < carry)).astype(np.uint64)
        v |= rest
    # Places behind a string's end are never matched and keep their bit.
    return 64 * words - np.bitwise_count(v).sum(0, dtype=np.int32)


def most_similar(left: Sequence[str], right: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each left string the place of the first right one with the highest :func:`similarity_score`, and that score."""
    size = np.array([len(b) for b in right])
    words = np.maximum(-(-size // 64), 1)
    scores = np.zeros((len(left), len(right)), np.int32)
    for w in np.unique(words):
        at = np.flatnonzero(words == w)
        sizes = size[at]
        masks: dict[str, np.ndarray] = {}
        for k, b in enumerate(at):
            for i, ch in enumerate(right[b]):
                if ch not in masks:
                    masks[ch] = np.zeros((w, len(at)), np.uint64)
                masks[ch][i // 64, k] |= np.uint64(1 << i % 64)
        for j, a in enumerate(left):
            total = len(a) + sizes
            share = 200.0 * lcs_lengths(a, masks, w, len(at)) / np.maximum(total, 1)
            scores[j, at] = np.where(total > 0, share + 0.5, 100)
    best = scores.argmax(1)
    return best, scores[np.arange(len(left)), best]


@F.pandas_udf(IntegerType())
def _similarity_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity_score(x, y) for x, y in zip(a, b)], dtype="Int32")


def similarity(a: Column | str, b: Column | str) -> Column:
    """0-100 similarity of two strings; NULL if either is NULL."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    la, lb = F.length(a), F.length(b)
    prefix = F.startswith(a, b) | F.startswith(b, a)
    closed = F.round(200.0 * F.least(la, lb) / (la + lb)).cast("int")
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("int")).when(prefix & ((la + lb) > 0), closed).otherwise(
        _similarity_udf(a, b))


def normalize_name(c: Column | str) -> Column:
    """Lower case, runs of white space collapsed to one space, trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))
