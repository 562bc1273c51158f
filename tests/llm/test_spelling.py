"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelkit.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(words: list[str], least_chars: int, least_count: int, factor: int) -> dict:
    n = {w: c for w, c in Counter(words).items() if c >= least_count and len(w) >= least_chars}
    near = {w: sorted((v for v in n if one_edit(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= factor * n[w] else None for w, v in near.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def found(table, **settings) -> dict:
    rows = spelling.variants(table, **settings).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}


@pytest.mark.parametrize("tile", [40, 1 << 15])
def test_variants_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_CHARS", tile)
    rng = random.Random(3)
    words = []
    for _ in range(70):
        word = "".join(rng.choices("aabé😀", k=rng.randint(1, 9)))
        words += [word] * rng.choice([1, 2, 30, 400])
        for _ in range(6):
            at = rng.randint(0, len(word))
            words += [word[:at] + rng.choice(["", "a", "b"]) + word[at + rng.randint(0, 1) :]] * rng.choice([1, 2, 20])
    words += ["a" * 3000, "a" * 2999, "a" * 2999 + "b", ""] * 2
    rng.shuffle(words)
    table = spark.createDataFrame([(w, i) for i, w in enumerate([*words, None, None])], "word string, n int")
    for least_chars, least_count in ((1, 1), (4, 2)):
        got = found(table, least_chars=least_chars, least_count=least_count)
        assert got == all_pairs(words, least_chars, least_count, 10)
    assert sum(r[4] not in (w, r[2]) for w, r in got.items()) > 0  # some roots are more than one step away


def test_no_words(spark):
    table = spark.createDataFrame([(None,), ("single",)], "word string")
    assert found(table) == {} and found(table.where("false")) == {}
    assert found(spark.createDataFrame([("lonely",)] * 3, "word string"), least_chars=2) == {"lonely": (3, 0, None, None, "lonely")}


def test_runs_of_letters(spark):
    texts = spark.createDataFrame([(0, "Ärger ab1cde É×÷x_Ωabc"), (1, None), (2, ""), (3, "12")], "id int, text string")
    rows = texts.select("id", spelling.letter_runs(F.col("text"), 3).alias("runs"), spelling.lower_ascii(F.col("text")).alias("low")).orderBy("id").collect()
    assert [r.runs for r in rows] == [["Ärger", "cde", "É×÷x", "abc"], [], [], []] and rows[0].low == "Ärger ab1cde É×÷x_Ωabc"
