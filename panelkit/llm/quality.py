"""Document quality learned from trusted good texts and unlabelled ones.

Bad web text comes in ever new kinds, so no sample of it is taken for typical. A logistic model is
fitted to trusted good texts (positives) and to all texts (unlabelled) instead. Given the share of
good texts among all, the class prior, the risk on bad texts follows without an example of them:
it is the risk of calling unlabelled texts good, less the part that good texts have in it. Together
with the risk on good texts this is the unbiased risk. No true risk is below zero, so a step that
makes the estimated risk on bad texts negative, which only overfitting can, is shortened.

The class prior is estimated from the texts too. Wherever a good text is found, the unlabelled ones
are at least as dense there as their good part alone, so the share of good texts is at most the
ratio of both densities. It is that ratio where no bad texts are, among those that look best.

A text is described by a few measures of its shape: how often it has symbols, digits, capitals and
white space, and how much of it repeats. They don't depend on its language. Every text
counts in the fit, and a step sends only sums to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import pieces
from panelkit.session import checkpoint_root

KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:?'\"()-")
STEPS = 25
# Draws the weights to zero, relative to how much a measure varies.
PULL = 1e-4
TAILS = (0.3, 0.4, 0.5, 0.6, 0.7)


def kinds_of_bytes() -> np.ndarray:
    """For each byte its kind: those of KINDS, other ASCII symbols, and letters with all beyond ASCII."""
    kind = np.full(256, len(KINDS))
    for k, members in enumerate(KINDS):
        kind[list(members)] = k
    letters = [*range(ord("a"), ord("z") + 1), *range(128, 256)]
    kind[letters] = len(KINDS) + 1
    return np.eye(len(KINDS) + 2)[kind]


def shape_of(text: str | None, kinds: np.ndarray) -> np.ndarray:
    """The measures of one text, each from 0 to about 1, and their square roots."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.zeros(kinds.shape[1])
    words = different = repeated = lines = different_lines = 0
    for piece in pieces(data):
        counts += np.bincount(np.frombuffer(piece, np.uint8), minlength=256) @ kinds
        found = piece.split()
        words += len(found)
        different += len(set(found))
        repeated += sum(map(eq, found, found[1:]))
        found = piece.split(b"\n")
        lines += len(found)
        different_lines += len(set(found))
    shares = [*counts / max(len(data), 1), repeated / max(words, 1), np.log1p(different) / np.log1p(max(words, 1)),
              1 - different_lines / max(lines, 1), words / max(len(data), 1), np.log1p(len(data)) / 20]
    return np.concatenate([[1.0], shares, np.sqrt(shares)])


def measures(text: Column) -> Column:
    """An array of measures of a text's shape, the first of them 1. Null is an empty text."""

    @F.pandas_udf("array<double>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = kinds_of_bytes()
        for batch in batches:
            yield pd.Series([shape_of(t, kinds) for t in batch.where(batch.notna(), None)], dtype=object)

    return found(text)


def score(measures: Column, weights: np.ndarray) -> Column:
    """How likely a text with these measures is good, from 0 to 1."""
    products = F.zip_with(measures, F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(products, F.lit(0.0), lambda s, x: s + x)))


class Sums:
    """What one set of weights gives on all texts: the risks, and slope and curvature of the unbiased one."""

    def __init__(self, texts: DataFrame, weights: np.ndarray, prior: float):
        d = len(weights)

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(4 + 2 * d + d * d)
            for batch in batches:
                if len(batch):
                    x, good = np.stack(batch["measures"]), batch["trusted"].to_numpy(float)
                    z = x @ weights
                    p = 1 / (1 + np.exp(-z.clip(-500, 500)))
                    as_bad = np.logaddexp(0, z)  # the loss of calling a text bad that scores z
                    total += np.concatenate([[len(x), good.sum(), as_bad.sum(), good @ as_bad], p @ x, good @ x,
                                             ((x.T * (p * (1 - p))) @ x).ravel()])
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

        rows = texts.mapInPandas(add_up, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
        n, self.n_good, as_bad, good_as_bad, *rest = np.array([v for _, v in sorted(map(tuple, rows))] or [0.0] * (4 + 2 * d + d * d))
        slope, good, curve = np.split(np.array(rest), [d, 2 * d])
        n, n_good = max(n, 1.0), max(self.n_good, 1.0)
        self.on_bad = as_bad / n - prior * good_as_bad / n_good
        self.risk = as_bad / n - prior * (good @ weights) / n_good
        self.slope, self.curve = slope / n - prior * good / n_good, curve.reshape(d, d) / n


def fit(texts: DataFrame, prior: float, n_measures: int) -> np.ndarray:
    """Weights with the least non-negative unbiased risk, by Newton's method. Zeros if no text is trusted."""
    weights = np.zeros(n_measures)
    now = Sums(texts, weights, prior)
    if not now.n_good:
        return weights
    pull = PULL * np.maximum(4 * now.curve.diagonal(), 1e-6)
    for _ in range(STEPS):
        slope = now.slope + pull * weights
        step = -np.linalg.solve(now.curve + np.diag(pull), slope)
        if -slope @ step < 1e-5:
            break
        for _ in range(6):
            ahead = Sums(texts, weights + step, prior)
            if ahead.on_bad >= 0 and ahead.risk + pull @ (weights + step) ** 2 / 2 <= now.risk + pull @ weights**2 / 2:
                break
            step = step / 2
        else:
            break
        weights, now = weights + step, ahead
    return weights


def class_prior(texts: DataFrame, weights: np.ndarray) -> float:
    """The share of good texts among all, from the scores of trusted and of all texts."""
    scored = texts.select("trusted", score(F.col("measures"), weights).alias("score")).checkpoint()
    limits = scored.where("trusted").agg(F.percentile_approx("score", [1 - t for t in TAILS], 10_000)).first()[0] or []
    above = scored.groupBy("trusted").agg(F.count("*").alias("n"), *[F.count_if(F.col("score") > x).alias(f"n{k}") for k, x in enumerate(limits)])
    counts = {r[0]: np.array(r[1:], float) for r in above.collect()}
    if not limits:
        return 0.5
    good, every = counts[True], sum(counts.values())
    known = good[1:] > 0
    ratios = (every[1:] / every[0])[known] / (good[1:] / good[0])[known]
    return float(np.clip(ratios.min(initial=1.0), 0.01, 0.99))


def train(texts: DataFrame, prior: float | None = None) -> np.ndarray:
    """Weights of the measures, learned from ``texts`` (measures, trusted): all texts, and which of them are known to be good.

    ``prior`` is the share of good texts among all; if it isn't given it is estimated. Store ``texts``
    before, as every step reads it. Without any trusted text all scores are one half.
    """
    checkpoint_root(texts.sparkSession)
    n_measures = 1 + 2 * (len(KINDS) + 7)
    if prior is None:
        prior = class_prior(texts, fit(texts, 0.5, n_measures))
    return fit(texts, prior, n_measures)


def rate(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): how likely each text is good, where ``trusted`` has the keys of texts known to be good.

    Every row of ``docs`` has a result; null and empty texts are scored by their measures like any
    other, and texts may be of any length. Repeated keys in ``trusted`` count once, null keys match nothing, and other
    columns are left out. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    described = docs.select(F.col(key).alias("key"), measures(F.col(text)).alias("measures")).checkpoint()
    known = trusted.select(F.col(key).alias("key"), F.lit(True).alias("trusted")).distinct()
    texts = described.join(known, "key", "left").select("key", "measures", F.coalesce("trusted", F.lit(False)).alias("trusted")).checkpoint()
    return texts.select(F.col("key").alias(key), score(F.col("measures"), train(texts)).alias("score"))
