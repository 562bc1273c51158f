"""Language identification of mixed-language text.

Every word gets a score for each language from the character n-grams of labelled text. The
word's script narrows the languages: those that labelled text never writes in this script
are out. Viterbi decoding with a penalty for each switch of language then labels spans of
words, and the document's language is the one whose spans hold most letters.

A text that is null or has no letter is ``und`` with score 0 and no spans. A script that no
labelled text uses leaves every language open. Ties go to the language first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.labels import drawn
from panelkit.llm.words import Words, mixed, ragged, slices

UNDETERMINED = "und"
# First and last code points of scripts; a letter outside them belongs to script "other".
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0xAC00, 0xD7AF), (0x1100, 0x11FF)],
}
BUCKETS = 1 << 16  # n-grams are counted by hash
GRAMS = (1, 2, 3)
# A language is possible in a script if it writes at least this share of its letters in it.
LEAST_SHARE = 0.01
SWITCH_PENALTY = 12.0


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log likelihood of each n-gram bucket in each language
    possible: np.ndarray  # by script and language


def script_of(chars: np.ndarray) -> np.ndarray:
    edges = sorted((a, b, k) for k, ranges in enumerate(SCRIPTS.values()) for a, b in ranges)
    at = np.searchsorted([a for a, _, _ in edges], chars, "right") - 1
    lasts, kinds = np.array([b for _, b, _ in edges]), np.array([k for _, _, k in edges])
    return np.where((at >= 0) & (chars <= lasts[at]), kinds[at], len(SCRIPTS))


def word_grams(words: Words, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of some words, one word after another, and where each word's begin."""
    lengths = words.lengths[of] + 2
    text = np.zeros(lengths.sum(), np.uint64)  # each word stands between two zeros
    starts = np.cumsum(lengths) - lengths
    text[ragged(starts + 1, lengths - 2)] = words.chars[ragged(words.starts[of], lengths - 2)]
    grams = np.zeros((len(text), len(GRAMS)), np.int64)
    for k, n in enumerate(GRAMS):
        key = np.full(len(text), n, np.uint64)
        for shift in range(n):
            # The last n-grams of a word reach over its end: they read zeros from there on.
            key = key * np.uint64(0x100000001B3) + np.roll(text, -shift)
        grams[:, k] = (mixed(key) >> np.uint64(48)).astype(np.int64)
    keep = np.ones(len(text), bool)
    keep[starts + lengths - 1] = keep[starts + lengths - 2] = False
    kept = lengths - 2
    return grams[keep], np.cumsum(kept) - kept


def train(labelled: DataFrame, text: str, label: str, max_rows: int = 8_000) -> LanguageModel:
    """Learns from the labelled texts; of a label with more than ``max_rows``, from about so many."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where("text is not null and label is not null")
    labelled = drawn(labelled, "label", max_rows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, group in batch.groupby("label"):
                counts = np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64)
                for words in slices(group["text"]):
                    if len(words.keys):
                        grams, _ = word_grams(words, np.arange(len(words.keys)))
                        counts[:BUCKETS] += np.bincount(grams.ravel(), minlength=BUCKETS)
                        scripts = script_of(words.chars[words.starts])
                        counts[BUCKETS:] += np.bincount(scripts, words.lengths, len(SCRIPTS) + 1).astype(np.int64)
                at = np.flatnonzero(counts)
                yield pd.DataFrame({"label": name, "bucket": at, "n": counts[at]})

    rows = (labelled.mapInPandas(count, "label string, bucket long, n long")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["label"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    counts[rows["bucket"], [languages.index(x) for x in rows["label"]]] = rows["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    possible = scripts >= LEAST_SHARE * scripts.sum(0)
    possible &= scripts > 0
    possible[~possible.any(1)] = True
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), possible)


def best_prefixes(scores: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """For each position and state, the best total of a path that ends there.

    ``penalty[t]`` is what a change of state from t - 1 to t costs. Blocks of the sequence are
    worked on side by side: first for every state a block can begin with, then, once the
    totals before each block are known, for good.
    """
    n, states = scores.shape
    blocks = max(1, int(np.sqrt(n)))
    steps = -(-n // blocks)
    grid = np.zeros((blocks * steps, states))
    grid[:n] = scores
    cost = np.zeros(blocks * steps)
    cost[:n] = penalty
    # Blocks come last, so that numpy works on long runs.
    grid = np.ascontiguousarray(grid.reshape(blocks, steps, states).transpose(1, 2, 0))
    cost = np.ascontiguousarray(cost.reshape(blocks, steps).T)
    through = np.full((states, states, blocks), -np.inf)  # by the state before the block and the state now
    through[range(states), range(states)] = 0
    for t in range(steps):
        np.maximum(through, (through.max(1) - cost[t])[:, None], out=through)
        through += grid[t]
    before = np.zeros((states, blocks))
    for b in range(1, blocks):
        before[:, b] = (before[:, b - 1, None] + through[:, :, b - 1]).max(0)
    totals = np.empty((steps, states, blocks))
    for t in range(steps):
        before = np.maximum(before, before.max(0) - cost[t]) + grid[t]
        totals[t] = before
    return totals.transpose(2, 0, 1).reshape(-1, states)[:n]


def decode_path(scores: np.ndarray, starts: np.ndarray, switch: float) -> np.ndarray:
    """The best state of each position; a path may change freely where ``starts`` is set."""
    penalty = np.where(starts, 0.0, switch)
    forward = best_prefixes(scores, penalty)
    backward = best_prefixes(scores[::-1], np.append(0.0, penalty[:0:-1]))[::-1]
    return (forward + backward - scores).argmax(1)


def identify_words(words: Words, model: LanguageModel) -> np.ndarray:
    """The language index of every word of a slice."""
    _, of, which = np.unique(words.keys, return_index=True, return_inverse=True)
    grams, begins = word_grams(words, of)
    scores = np.add.reduceat(sum(model.scores[g] for g in grams.T), begins) / len(GRAMS)
    scores[~model.possible[script_of(words.chars[words.starts[of]])]] -= 1e3
    scores -= scores.max(1, keepdims=True)
    return decode_path(scores[which].astype(float), np.diff(words.text, prepend=-1) > 0, SWITCH_PENALTY)


SPANS = "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"


def identify(text: Column, model: LanguageModel, spans: bool = True) -> Column:
    """Struct of the language, the share of letters in its spans, and the spans by character position."""

    @F.pandas_udf(SPANS)
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            langs, shares = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for words in slices(batch.where(batch.notna(), None)):
                if not len(words.keys) or not model.languages:
                    continue
                path = identify_words(words, model)
                n = len(model.languages)
                letters = np.bincount(words.text * n + path, words.lengths, words.n_texts * n).reshape(-1, n)
                has = np.flatnonzero(letters.sum(1))
                langs[words.first + has] = np.array(model.languages, object)[letters[has].argmax(1)]
                shares[words.first + has] = letters[has].max(1) / letters[has].sum(1)
                if spans:
                    new = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(words.text, prepend=-1) > 0))
                    last = np.append(new[1:], len(path)) - 1
                    base = words.text_starts[words.text[new]]
                    for text, start, end, lang in zip(words.text[new], words.starts[new] - base,
                                                      words.starts[last] + words.lengths[last] - base, path[new]):
                        found[words.first + text].append({"start": start, "end": end, "lang": model.languages[lang]})
            yield pd.DataFrame({"lang": langs, "score": shares, "spans": found})

    # Else a filter on the language would run all this a second time, before the filter.
    return identified.asNondeterministic()(text)
