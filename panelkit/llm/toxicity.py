"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

The models predict each letter of a word from the three before it. Their counts are kept
apart; what both back off to are shared counts over the whole corpus: in how many different
surroundings a letter sequence occurs. An expression that a class has hardly seen thus gets
nearly the same likelihood from both, and says nothing. A document's evidence is the
difference of its log likelihoods per word. Its subject or language may be commoner in one
class, which moves all its words alike, so the evidence of its median word goes along. A
logistic curve over both, fitted to labelled documents that the counts left out, gives the
score.

A text without letters (or null) has evidence 0, and so the score of a text that tells
nothing. Texts with several labels count as toxic if one label says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import Words, mixed, ragged, slices
from panelkit.session import checkpoint_root

ORDER = 4
DISCOUNT = 0.75
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Every so many-th labelled document fits the logistic curve; the others are counted.
CURVE_SHARE = 4


@dataclass
class ToxicityModel:
    grams: np.ndarray  # sorted keys of letter sequences that a class has seen
    gram_evidence: np.ndarray
    contexts: np.ndarray  # sorted keys of their contexts, for letters never seen after them
    context_evidence: np.ndarray
    curve: tuple[float, float, float] = (1.0, 0.0, 0.0)  # weights of mean and median, and an offset

    def evidence(self, words: Words) -> np.ndarray:
        """Mean and median over the words of the difference of log likelihoods, for each text of a slice."""
        found = np.zeros((words.n_texts, 2))
        if not len(words.keys):
            return found
        _, of, which = np.unique(words.keys, return_index=True, return_inverse=True)
        symbols, at, begins = spelled(words, of)
        value = lookup(self.contexts, self.context_evidence, keys_of(symbols, at, ORDER, 1))
        value = lookup(self.grams, self.gram_evidence, keys_of(symbols, at, ORDER, 0), value)
        value = np.add.reduceat(value, begins)[which]
        n = np.bincount(words.text, minlength=words.n_texts)
        has = n > 0
        found[has, 0] = np.bincount(words.text, value, words.n_texts)[has] / n[has]
        middle = (np.cumsum(n) - n + n // 2)[has]
        found[has, 1] = value[np.lexsort((value, words.text))][middle]
        return found


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: np.ndarray | float = 0.0) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted)) + other
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


def spelled(words: Words, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Some words as symbols between zeros, the places to predict (letters and word ends), and each word's first."""
    lengths = words.lengths[of]
    rows = lengths + ORDER
    starts = np.cumsum(rows) - rows
    symbols = np.zeros(rows.sum(), np.uint64)
    symbols[ragged(starts + ORDER - 1, lengths)] = words.chars[ragged(words.starts[of], lengths)]
    return symbols, ragged(starts + ORDER - 1, lengths + 1), np.cumsum(lengths + 1) - (lengths + 1)


def keys_of(symbols: np.ndarray, at: np.ndarray, n: int, skip: int) -> np.ndarray:
    """Keys of the ``n`` symbols that end at each place, without the last ``skip`` of them."""
    key = np.full(len(at), n * 2 + skip, np.uint64)
    for back in range(skip, n):
        key = key * FACTOR + symbols[at - back] + np.uint64(1)
    return mixed(key)


def _columns(n: int) -> list[str]:
    return [f"{kind}{k}" for k in range(1, n + 1) for kind in ("gram", "context")]


def class_counts(labelled: DataFrame) -> pd.DataFrame:
    """How often each class has each sequence of ORDER symbols, with the keys of its shorter endings."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, group in batch.groupby("toxic"):
                for words in slices(group["text"]):
                    if len(words.keys):
                        _, of, n = np.unique(words.keys, return_index=True, return_counts=True)
                        symbols, at, _ = spelled(words, of)
                        _, first, which = np.unique(keys_of(symbols, at, ORDER, 0), return_index=True, return_inverse=True)
                        n = np.bincount(which, np.repeat(n, words.lengths[of] + 1)).astype(np.int64)
                        found = {c: keys_of(symbols, at[first], int(c[-1]), c[0] == "c").view(np.int64) for c in _columns(ORDER)}
                        yield pd.DataFrame({"toxic": toxic, **found, "n": n})

    keys = _columns(ORDER)
    counted = labelled.mapInPandas(count, f"toxic int, {', '.join(f'{c} long' for c in keys)}, n long")
    return counted.groupBy("toxic", *keys).agg(F.sum("n").alias("n")).toPandas()


def shared_counts(docs: DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
    """Continuation counts over all texts, for the wanted (n, gram, context).

    ``own`` is the number of different symbols seen before the gram, ``all`` the sum of these
    over the context's grams, and ``kinds`` the number of such grams.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words in slices(batch["text"]):
                if len(words.keys):
                    symbols, at, _ = spelled(words, np.unique(words.keys, return_index=True)[1])
                    for n in range(1, ORDER):
                        longer, first = np.unique(keys_of(symbols, at, n + 1, 0), return_index=True)
                        yield pd.DataFrame({"n": n, "longer": longer.view(np.int64),
                                            "gram": keys_of(symbols, at[first], n, 0).view(np.int64),
                                            "context": keys_of(symbols, at[first], n, 1).view(np.int64)})

    seen = docs.select("text").mapInPandas(find, "n int, longer long, gram long, context long").distinct()
    grams = seen.groupBy("n", "gram", "context").agg(F.count("*").alias("own")).checkpoint()
    contexts = grams.groupBy("n", "context").agg(F.sum("own").alias("all"), F.count("*").alias("kinds"))
    asked = docs.sparkSession.createDataFrame(wanted, "n int, gram long, context long")
    return asked.join(grams, ["n", "gram", "context"]).join(contexts, ["n", "context"]).toPandas()


def compare(counts: pd.DataFrame, shared: pd.DataFrame) -> ToxicityModel:
    """The evidence of every sequence and context that a class has seen."""
    keys = _columns(ORDER)
    grams = counts.pivot_table(index=keys, columns="toxic", values="n", fill_value=0).reindex(columns=[0, 1], fill_value=0).reset_index()
    likely = np.full(len(grams), 1e-3)  # of a letter about which nothing is known
    for n in range(1, ORDER):
        level = shared[shared["n"] == n].rename(columns={"gram": f"gram{n}"})
        found = grams[[f"gram{n}"]].merge(level, how="left").fillna({"own": 0, "all": 1, "kinds": 1})
        likely = ((found["own"] - DISCOUNT).clip(lower=0) + DISCOUNT * found["kinds"] * likely).to_numpy() / found["all"].to_numpy()
    context = grams[f"context{ORDER}"]
    evidence, unseen = 0.0, 0.0
    for toxic, sign in ((1, 1), (0, -1)):
        total = grams[toxic].groupby(context).transform("sum").to_numpy()
        kinds = (grams[toxic] > 0).groupby(context).transform("sum").to_numpy()
        left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        evidence = evidence + sign * np.log((grams[toxic] - DISCOUNT).clip(lower=0) / np.maximum(total, 1) + left * likely)
        unseen = unseen + sign * np.log(left)
    gram_keys, first = np.unique(grams[f"gram{ORDER}"].to_numpy().view(np.uint64), return_index=True)
    context_keys, of = np.unique(context.to_numpy().view(np.uint64), return_index=True)
    return ToxicityModel(gram_keys, np.asarray(evidence)[first], context_keys, np.asarray(unseen)[of])


def logistic(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Weights and offset of the logistic curve, by Newton's method with a slight pull to zero."""
    scale = np.append(evidence.std(0), 1.0)
    scale[scale == 0] = 1.0
    x = np.column_stack([evidence, np.ones(len(evidence))]) / scale
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-(x @ beta).clip(-30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 1e-3 * beta
        beta = beta + np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 1e-3 * np.eye(len(beta)), slope).clip(-2, 2)
    return tuple((beta / scale).tolist())


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", max_rows: int = 10_000) -> ToxicityModel:
    """Learns from the texts that ``labels`` (key, toxic) marks, and from all texts of ``docs``.

    Of either class at most about ``max_rows`` labels are used, and at most twice as many as
    the rarer class has, chosen by a hash of the key; this bounds the model's size. The shared
    counts cover every text. Both classes weigh the same in the curve.
    """
    checkpoint_root(docs.sparkSession)
    labels = labels.where(f"{key} is not null and toxic is not null").groupBy(key).agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    most = min(max_rows, 2 * min(sizes.values(), default=0))
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for toxic, n in sizes.items():
        chosen = chosen | ((F.col("toxic") == toxic) & (draw < most / n))
    # About 2 * max_rows keys at most, so every task can have them all.
    labels = labels.where(chosen).withColumn("curve", F.crc32(F.col(key).cast("string")) % CURVE_SHARE == 0)
    labelled = docs.select(key, F.col(text).alias("text")).join(F.broadcast(labels), key)
    counts = class_counts(labelled.where("not curve").select("toxic", "text"))
    wanted = pd.concat([counts[[f"gram{n}", f"context{n}"]].drop_duplicates().set_axis(["gram", "context"], axis=1).assign(n=n)
                        for n in range(1, ORDER)])[["n", "gram", "context"]]
    model = compare(counts, shared_counts(docs.select(F.col(text).alias("text")), wanted))
    known = labelled.where("curve").select("toxic", evidence(F.col("text"), model).alias("e")).select("toxic", "e.*").toPandas()
    if known["toxic"].nunique() == 2:
        toxic = known["toxic"].to_numpy()
        model.curve = logistic(known[["mean", "median"]].to_numpy(), toxic, 1 / np.bincount(toxic)[toxic])
    return model


def evidence(text: Column, model: ToxicityModel) -> Column:
    """Struct of the mean and median difference of the words' log likelihoods; above 0 the toxic model fits better."""

    @F.pandas_udf("mean double, median double")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [model.evidence(words) for words in slices(batch.where(batch.notna(), None))]
            yield pd.DataFrame(np.concatenate([np.zeros((0, 2)), *parts]), columns=["mean", "median"])

    return found(text)


def score(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1."""
    mean, median, offset = model.curve
    found = evidence(text, model)
    return 1 / (1 + F.exp(-(found["mean"] * mean + found["median"] * median + offset)))
