"""Scalar helpers checked against brute force, and the key export's written file."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.functions.similarity import lcs_length, similarity, similarity_score
from panelkit.plans import links


def lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, other in enumerate(b):
            cur.append(prev[j] + 1 if ch == other else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcAB 1", max_size=40), st.text(alphabet="abcAB 1", max_size=40))
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == lcs_dp(a, b)


def test_similarity_column_matches_python(spark):
    pairs = [("APPLE INC", "APPLE"), ("ACME CORP", "ACME CORPORATION"), ("", ""), ("abc", "xyz"), (None, "a"),
             ("ABC", "abc"), ("12345678", "123456789"), ("MICROSOFT", "MICRO SOFT")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.s for r in df.select(similarity("a", "b").alias("s")).collect()]
    assert got == [similarity_score(a, b) for a, b in pairs]
    assert got[1] == round(200 * 9 / 25)


def test_export_keys_writes_sorted_lines(spark, root, tmp_path):
    out = str(tmp_path / "keys")
    df = links.export_link_cusips(spark, root, out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = [line.rstrip("\n") for f in parts for line in open(os.path.join(out, f))]
    assert lines == sorted(lines)
    assert len(lines) == len(set(lines)) == df.count()
    assert all(line.strip() for line in lines)
