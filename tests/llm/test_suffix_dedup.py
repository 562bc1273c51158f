"""Removal of repeated passages against a brute-force search over the same rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from panelkit.llm import suffix_dedup


def left_over(texts: list[str | None], length: int) -> list[bytes]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = {j for i in range(len(d) - length + 1) if seen[d[i : i + length]] > 1 for j in range(i, i + length)}
        out.append(bytes(c for j, c in enumerate(d) if j not in gone))
    return out


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, copies and near copies, made up for this test."""
    rng = random.Random(7)
    words = lambda n: " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(n))
    passage, base = words(30), words(80)
    texts = [words(rng.randint(0, 60)) + passage[rng.randint(0, 40):] + words(20) for _ in range(60)]
    texts += [base, base, base[:200] + "X" + base[200:], base[5:], "ab" * 300, "ab" * 90, "", None, "短い", words(3)]
    return texts


@pytest.mark.parametrize("shard_bytes", [2_000_000, 4_000])  # the small shards split the common passage
def test_equals_brute_force(spark, shard_bytes):
    texts = made_up_texts()
    rows = [(None if i == 3 else i // 2 * 2, t, i) for i, t in enumerate(texts)]  # repeated and null keys
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans long")
    found = suffix_dedup.remove_repeats(docs, length=100, shard_bytes=shard_bytes).select("row.spans", "dedup.*").collect()
    expected = left_over(texts, 100)
    assert sorted((r.spans, bytes(r.kept)) for r in found) == list(enumerate(expected))
    for r in found:
        data = (texts[r.spans] or "").encode()
        assert len(r.kept) == len(data) - sum(s["to"] - s["from"] for s in r.removed)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeats(docs).count() == 0


def test_suffix_array_and_prefixes():
    text = np.frombuffer(b"mississippi" * 9 + b"banana" * 5, np.uint8)
    data = text.tobytes()
    order = suffix_dedup.suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    shared = suffix_dedup.common_prefixes(text, order, 20)
    for a, b in zip(order[:-1], order[1:]):
        n = 0
        while n < 20 and max(a, b) + n < len(data) and data[a + n] == data[b + n]:
            n += 1
        assert shared[b] == n
