"""Mixing documents so that domains reach target token totals.

Documents need no domain label. A naive Bayes classifier, trained on a labelled table, gives
each passage of a document its domain posteriors, and a document belongs to each domain by
the share of its words. Each document then gets a rate, the number of times it should occur
on average, so that the expected tokens of every domain match its target. The rates solve a
least-squares problem by projected gradient steps from a rate of one: a step moves a rate by
the document's membership times the domains' remaining misses and keeps it at or above the
least rate. A step is one aggregation over a narrow table; only sums by domain reach the
driver. A rate follows from the document's membership and the few misses of each step, so
documents get theirs where they are read, without a join.

Documents without words (or null) have no tokens and keep the rate one. A target for a
domain that no document belongs to can't be met and is missed in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.labels import drawn
from panelkit.llm.words import slices
from panelkit.session import checkpoint_root

BUCKET_BITS = 16
PASSAGE_WORDS = 50
TOLERANCE = 1e-3


@dataclass
class DomainModel:
    domains: list[str]
    scores: np.ndarray  # log likelihood of each bucket of words in each domain


def buckets(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def train(labelled: DataFrame, text: str, domain: str, max_rows: int = 10_000) -> DomainModel:
    """Learns from the labelled texts; of a domain with more than ``max_rows``, from about so many."""
    labelled = (labelled.select(F.col(text).alias("text"), F.col(domain).cast("string").alias("domain"))
                .where("text is not null and domain is not null"))
    labelled = drawn(labelled, "domain", max_rows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, group in batch.groupby("domain"):
                counts = sum((np.bincount(buckets(w.keys), minlength=1 << BUCKET_BITS) for w in slices(group["text"])))
                at = np.flatnonzero(counts)
                yield pd.DataFrame({"domain": name, "bucket": at, "n": counts[at]})

    rows = (labelled.mapInPandas(count, "domain string, bucket long, n long")
            .groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas())
    domains = sorted(rows["domain"].unique())
    counts = np.full((1 << BUCKET_BITS, len(domains)), 0.5)
    counts[rows["bucket"], [domains.index(d) for d in rows["domain"]]] += rows["n"]
    return DomainModel(domains, np.log(counts / counts.sum(0)))


def membership(text: Column, model: DomainModel) -> Column:
    """Struct of the number of words and the share of them in each domain."""

    @F.pandas_udf("tokens long, shares array<double>")
    def shares(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = np.zeros(len(batch), np.int64)
            found = np.zeros((len(batch), len(model.domains)))
            for words in slices(batch.where(batch.notna(), None)):
                if not len(words.keys) or not model.domains:
                    continue
                n = np.bincount(words.text, minlength=words.n_texts)
                place = np.arange(len(words.keys)) - (np.cumsum(n) - n)[words.text]
                begins = np.flatnonzero(place % PASSAGE_WORDS == 0)
                score = np.add.reduceat(model.scores[buckets(words.keys)], begins)
                posterior = np.exp(score - score.max(1, keepdims=True))
                posterior *= (np.diff(begins, append=len(place)) / posterior.sum(1))[:, None]
                of = slice(words.first, words.first + words.n_texts)
                np.add.at(found[of], words.text[begins], posterior)
                found[of] /= np.maximum(n, 1)[:, None]
                tokens[of] = n
            yield pd.DataFrame({"tokens": tokens, "shares": list(found)})

    return shares(text)


def domain_totals(members: DataFrame, n_domains: int, rate: Column) -> np.ndarray:
    """Expected tokens of each domain at these rates."""
    sums = members.agg(*[F.sum(F.col("tokens") * rate * F.col("shares")[d]).alias(f"d{d}") for d in range(n_domains)])
    return np.array([x or 0.0 for x in sums.first()])


def tempered(totals: np.ndarray, power: float) -> np.ndarray:
    """Targets in proportion to a power of the totals, as low as they can be without shrinking a domain."""
    weights = np.where(totals > 0, totals, 0.0) ** power
    weights[totals <= 0] = 0.0
    used = weights > 0
    return weights * (totals[used] / weights[used]).max() if used.any() else weights


def rate_of(shares: Column, moves: list[list[float]], least: float) -> Column:
    """The rate of a document with these shares after the moves of all steps."""
    rate = F.lit(1.0)
    for move in moves:
        step = sum((shares[d] * m for d, m in enumerate(move)), F.lit(0.0))
        rate = F.greatest(F.lit(float(least)), rate - step)
    return rate


def fit_moves(members: DataFrame, targets: np.ndarray, least: float = 0.0, max_steps: int = 30) -> list[list[float]]:
    """The moves by domain that take the rates of ``members`` (tokens, shares) to the targets, for ``rate_of``."""
    n = len(targets)
    # Steps are taken in the measure of these moments, in which one step would do if no rate met its bound.
    pairs = [(a, b) for a in range(n) for b in range(a, n)]
    moments = np.zeros((n, n))
    if pairs:
        sums = members.agg(*[F.sum(F.col("tokens") * F.col("shares")[a] * F.col("shares")[b]).alias(f"m{a}_{b}") for a, b in pairs])
        for (a, b), value in zip(pairs, sums.first()):
            moments[a, b] = moments[b, a] = value or 0.0
    inverse = np.linalg.pinv(moments, rcond=1e-9, hermitian=True)
    moves: list[list[float]] = []
    best = math.inf
    while len(moves) < max_steps:
        miss = domain_totals(members, n, rate_of(F.col("shares"), moves, least)) - targets
        size = float(np.abs(miss).sum() / max(targets.sum(), 1.0))
        if size < TOLERANCE or size > best * 0.98:
            break
        best = size
        moves.append((inverse @ miss).tolist())
    return moves


def copies(rate: Column, *seed: Column) -> Column:
    """How often a document occurs: the rate, rounded up or down at random by a hash of ``seed``."""
    return F.floor(rate + F.pmod(F.xxhash64(*seed), F.lit(1 << 30)) / (1 << 30)).cast("int")


def mix(docs: DataFrame, model: DomainModel, text: str = "text", power: float = 0.7, least: float = 1.0) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with tokens, shares by domain, rate and copies.

    The targets are tempered: rare domains get more than their share. With ``least`` at one no
    document is lost.
    """
    checkpoint_root(docs.sparkSession)
    members = docs.select(membership(F.col(text), model).alias("m")).select("m.*").where("tokens > 0").checkpoint()
    targets = tempered(domain_totals(members, len(model.domains), F.lit(1.0)), power)
    moves = fit_moves(members, targets, least)
    found = docs.select(F.struct("*").alias("row"), membership(F.col(text), model).alias("m")).select("row", "m.*")
    found = found.withColumn("rate", F.when(F.col("tokens") > 0, rate_of(F.col("shares"), moves, least)).otherwise(1.0))
    return found.withColumn("copies", copies(F.col("rate"), F.col("row")))
