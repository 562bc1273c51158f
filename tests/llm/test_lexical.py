"""Ranked search against SQL over whole tables, and against plain scoring of made-up rows."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from panelkit.llm import lexical, queries


def whole_result(root: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return sorted(con.execute(queries.BENCHMARK_MATCHES_SQL).fetchall())


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_search_equals_sql(spark, request, monkeypatch, tables):
    folder = request.getfixturevalue(tables)
    found = queries.benchmark_matches(spark, folder)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    expected = whole_result(folder)
    assert sorted(map(tuple, found.collect())) == expected
    monkeypatch.setattr(lexical, "SHARD_ENTRIES", 20_000)
    monkeypatch.setattr(lexical, "FIRST_READ", 1)
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 3_000)
    assert sorted(map(tuple, queries.benchmark_matches(spark, folder).collect())) == expected


def test_a_search_stops_early_and_keeps_ties(monkeypatch):
    rng = random.Random(5)
    n, m = 3000, 4
    impact = np.array([[rng.randint(1, 10**rng.randint(1, 6)) for _ in range(n)] for _ in range(m)])
    document, term = np.tile(np.arange(n), m), np.repeat(np.arange(m), n)
    lists = lexical.impact_lists(document, term, impact.ravel(), n, m)
    times = np.array([1, 2, 1, 1])
    documents, scores = lexical.best(lists, np.arange(m), times, 5)
    whole = times @ impact
    assert len(documents) < n and (whole[documents] == scores).all()
    assert sorted(scores)[-5:] == sorted(whole)[-5:]
    ties = lexical.impact_lists(document, term, np.ones(n * m, np.int64), n, m)
    assert len(lexical.best(ties, np.arange(m), times, 5)[0]) == n


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x y"), (4, "X, y!"), (4, "x y"), (2, "y" * 50), (3, None), (5, ""), (6, "é9 z " * 300_000)],
                                 "doc_id long, text string")
    asked = spark.createDataFrame([(1, "x x"), (1, "É9 é9"), (None, "Y"), (7, None), (8, "absent")], "item_id long, text string")
    rows = [tuple(r)[:3] for r in lexical.ranked_search(docs, asked).collect()]
    assert sorted(rows, key=repr) == sorted([(1, 1, 4), (1, 2, 4), (1, 3, None), (1, 1, 6), (None, 1, 4), (None, 2, 4), (None, 3, None)], key=repr)
    assert lexical.ranked_search(docs.where("false"), asked).count() == 0
    assert lexical.ranked_search(docs, asked.where("false")).count() == 0
    assert lexical.term_counts("a_b A\x7f1é É")[b"a"] == 2
