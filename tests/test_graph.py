"""Connected components against hand-made graphs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from panelkit.operators import graph


def test_long_chains_resolve_in_few_rounds(spark, monkeypatch):
    rounds = []
    one_round = graph._round
    monkeypatch.setattr(graph, "_round", lambda *a: rounds.append(1) or one_round(*a))
    falling = [(i, i - 1) for i in range(999, 0, -1)]
    order = random.Random(5).sample(range(2000, 3000), 1000)
    edges = spark.createDataFrame(falling + list(zip(order, order[1:])), "src long, dst long")
    nodes = spark.range(1000).union(spark.range(2000, 3001)).withColumnRenamed("id", "node")
    found = graph.connected_components(nodes, edges).groupBy("component").agg(F.count("*").alias("n")).collect()
    assert {(r.component, r.n) for r in found} == {(0, 1000), (2000, 1000), (3000, 1)}
    assert len(rounds) < 20
