"""Chat transcripts, page archives and nearest vectors against plain versions on made-up rows."""

from __future__ import annotations

import random

import numpy as np

from panelkit.llm import chat, nearest, vector_graph, warc


def test_snapshots_collapse(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK", 3)  # so that short conversations span several blocks
    rng = random.Random(1)
    # Turns made up for this test; later conversations often repeat the beginning of earlier ones.
    logs = {0: [("user", "hi"), ("assistant", "x<|im_end|>y")]}
    for i in range(1, 60):
        old = logs[rng.randrange(i)]
        logs[i] = old[: rng.randint(1, len(old))] + [(rng.choice(["user", None]), rng.choice("ab"))] * rng.randint(0, 4)
    rows = [(i, 10 * k, role, text, "x") for i, turns in logs.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, None, None, None, "x")], "conv_id long, turn int, role string, text string, part string")
    found: dict = {}
    for r in chat.transcripts(table).orderBy("part").collect():
        found[r.conv_id] = found.get(r.conv_id, "") + r.text
    inner = {tuple(t[:k]) for t in logs.values() for k in range(1, len(t))}
    first = {}
    for i, turns in logs.items():
        first.setdefault(tuple(turns), i)
    plain = lambda t: t.replace("<|im_end|>", "< |im_end| >")
    expected = {i: "".join(f"<|im_start|>{role or 'unknown'}\n{plain(text)}<|im_end|>\n" for role, text in turns)
                for turns, i in first.items() if turns not in inner}
    expected[None] = "<|im_start|>unknown\n<|im_end|>\n"
    assert found == expected
    assert chat.transcripts(table.where("false")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    tricky = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nß</p>\n"
    pages = [(1, "https://b.example/x", tricky), (2, "https://a.example/", tricky), (3, None, None), (4, "not a url [", ""),
             (5, "https://a.example/", "other"), (6, "https://www.b.example/x?q=1", "long " * 5000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write(table, str(tmp_path / "all"), "page_id", "url", "html", "2024-01-01T00:00:00Z")
    rows = warc.capture_histories(warc.entries(spark, str(tmp_path / "all"))).collect()
    found = {int(r.id): (r.record_type, r.refers_to, r.payload_bytes, r.intact) for r in rows}
    assert found == {1: ("revisit", "2", len(tricky.encode()), True), 2: ("response", None, len(tricky.encode()), True),
                     3: ("revisit", "4", 0, True), 4: ("response", None, 0, True), 5: ("response", None, 5, True),
                     6: ("response", None, 25000, True)}
    keys = [(r.url_key, r.captured_at, r.archive, r.offset) for r in rows]
    assert keys == sorted(keys)
    warc.write(table, str(tmp_path / "large"), "page_id", "url", "html", "2024-01-01T00:00:00Z", least_bytes=100)
    assert warc.entries(spark, str(tmp_path / "large")).where("record_type = 'revisit'").isEmpty()


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(2)
    for n in range(9):
        runs = [sorted((rng.randrange(50), k, i) for i in range(rng.randrange(12))) for k in range(n)]
        assert list(warc.LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 12)) * rng.uniform(0.5, 2, size=(600, 1))
    vectors[300:400] = vectors[7]  # many copies of one vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 12, 0), (902, [float("nan")] * 12, 0), (903, [None] + [1.0] * 11, 0), (None, [1.0] * 12, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>, rank int")
    found: dict = {}
    for r in nearest.nearest(table, table.where("vec_id % 20 = 0"), "vec_id", "v", top=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for query, pairs in found.items():
        scores = (vectors * vectors[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:10]
        hits += len({i for i, _ in pairs} & set(best))
        assert len(pairs) == 10 and all(s == scores[i] for i, s in pairs)
    assert hits / (10 * len(found)) >= 0.95
    few = table.where("vec_id < 3")
    assert nearest.nearest(few, few, "vec_id", "v", top=10).count() == 6
    assert nearest.nearest(few.where("false"), few.where("false"), "vec_id", "v", top=10).count() == 0


def test_one_very_long_vector_hides_no_other(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(800, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[5] *= 10_000
    vectors[6] *= 1e-200
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    hits = 0
    for r in nearest.nearest(table, table.where("vec_id % 20 = 0"), "vec_id", "v", top=10).collect():
        scores = (vectors * vectors[r.query_id]).sum(1)
        scores[r.query_id] = -np.inf
        hits += r.score >= np.sort(scores)[-10]
    assert hits / 400 >= 0.95


def test_graph_of_one_point():
    graph = vector_graph.build(np.ones((1, 4)))
    assert vector_graph.search(graph, np.ones((2, 4)), 5)[:, 0].tolist() == [0, 0]
