"""Approximate nearest neighbours by largest inner product, for large tables of vectors.

The different vectors are dealt to shards of a bounded size, those of similar length together, and
each shard gets a neighbour graph. In a graph of very different lengths the longest vector would
drown the distances between all others. Queries search every shard in blocks, and each query keeps the best finds of
all shards, scored in double precision. Equal vectors are one point with their smallest ids,
as many as a result can show, so a vector in a third of the rows costs no more than another.

Vectors that are null, zero, or hold null or non-finite components take no part. Ties go to
the smaller id. All vectors must have the same length. Rows with a null id take no part, and
rows with the same id and vector count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm import vector_graph
from panelkit.session import checkpoint_root

SHARD_ROWS = 8192
# Vectors whose largest components lie within a factor of 2 ** MAGNITUDE_BITS share shards.
MAGNITUDE_BITS = 3
BEAM = 256


def usable(vector: Column) -> Column:
    """Whether a vector is there, has only finite components, and isn't zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def different(vectors: DataFrame, ids_kept: int) -> DataFrame:
    """(vector, magnitude, ids): each different vector as bytes, how long it is, and its smallest ids."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Adding zero makes a negative zero positive, so that equal vectors have equal bytes.
            batch = batch.assign(vector=[(np.asarray(v, "<f8") + 0.0).tobytes() for v in batch["vector"]])
            batch = batch.drop_duplicates().sort_values("id")
            lists = batch.groupby("vector", sort=False)["id"].agg(lambda x: x.iloc[:ids_kept].tolist())
            largest = [np.abs(np.frombuffer(v, "<f8")).max() for v in lists.index]
            magnitude = np.floor(np.log2(np.array(largest, float)) / MAGNITUDE_BITS).astype(int)
            yield pd.DataFrame({"vector": lists.index, "magnitude": magnitude, "ids": lists.array})

    part = vectors.mapInPandas(gather, "vector binary, magnitude int, ids array<long>")
    ids = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, ids_kept)
    return part.groupBy("vector", "magnitude").agg(ids.alias("ids"))


def in_shards(points: DataFrame) -> tuple[DataFrame, int]:
    """``points`` with the number of their shard, and how many shards there are."""
    # A double has few magnitudes: at most 700.
    sizes = sorted((r.magnitude, r["count"] // SHARD_ROWS + 1) for r in points.groupBy("magnitude").count().collect())
    first = np.cumsum([0] + [n for _, n in sizes]).tolist()
    table = points.sparkSession.createDataFrame([(m, n, k) for (m, n), k in zip(sizes, first)], "magnitude int, _shards long, _first long")
    shard = F.col("_first") + F.pmod(F.xxhash64("vector"), "_shards")
    return points.join(F.broadcast(table), "magnitude").select("vector", "ids", shard.alias("shard")), first[-1]


def as_matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, vectors)), "<f8").reshape(len(vectors), -1)


def build_graphs(points: DataFrame) -> DataFrame:
    """One row for each shard: its vectors in order, their ids, and the edges between them."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        graph = vector_graph.build(as_matrix(rows["vector"]))
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "vectors": [b"".join(map(bytes, rows["vector"]))],
                             "ids": [[list(x) for x in rows["ids"]]], "edges": [graph.edges.astype("<i4").tobytes()],
                             "entry": [graph.entry]})

    return points.groupBy("shard").applyInPandas(
        build, "shard long, vectors binary, ids array<array<long>>, edges binary, entry long")


def search_graphs(graphs: DataFrame, queries: DataFrame, top: int, beam: int) -> DataFrame:
    """(query, id, score): the ``top`` best finds of each query (a vector as bytes) in each shard."""

    def search(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or block.empty:
            return pd.DataFrame({"query": [], "id": np.zeros(0, np.int64), "score": np.zeros(0)})
        shard, targets = graph.iloc[0], as_matrix(block["query"])
        vectors = np.frombuffer(shard["vectors"], "<f8").reshape(-1, targets.shape[1])
        edges = np.frombuffer(shard["edges"], "<i4").reshape(len(vectors), -1)
        found = vector_graph.search(vector_graph.Graph(vector_graph.evened(vectors), edges, int(shard["entry"])), targets, beam)
        rows = []
        for query, target, places in zip(block["query"], targets, found):
            places = places[places >= 0]
            # Row by row in the order of the components, so that equal vectors score exactly alike.
            scores = (vectors[places] * target).sum(1)
            hits = [(-s, i) for s, p in zip(scores.tolist(), places.tolist()) for i in shard["ids"][p]]
            rows += [(query, i, -s) for s, i in sorted(hits)[:top]]
        return pd.DataFrame(rows, columns=["query", "id", "score"])

    return (graphs.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
            .applyInPandas(search, "query binary, id long, score double"))


def nearest(vectors: DataFrame, queries: DataFrame, id: str, vector: str, top: int, beam: int = BEAM) -> DataFrame:
    """(query_id, rank, id, score): for each row of ``queries`` its ``top`` nearest other rows of ``vectors``."""
    checkpoint_root(vectors.sparkSession)
    rows = lambda table: table.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null").where(usable(F.col("vector")))
    # One more than wanted, for a query finds itself too.
    points = different(rows(vectors), top + 1).checkpoint()
    points, n_shards = in_shards(points)
    graphs = build_graphs(points).checkpoint()

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"query_id": batch["id"], "query": [(np.asarray(v, "<f8") + 0.0).tobytes() for v in batch["vector"]]})

    asked = rows(queries).mapInPandas(keyed, "query_id long, query binary").distinct().checkpoint()
    wanted = asked.select("query").distinct().checkpoint()
    n_blocks = wanted.count() // SHARD_ROWS + 1
    blocks = wanted.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(n_blocks)))
    found = search_graphs(graphs.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block")),
                          blocks.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n_shards, 1) - 1).cast("long"))).alias("shard")),
                          top + 1, beam)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top + 1)
    own = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return (asked.join(found, "query").where("query_id != id").withColumn("rank", F.row_number().over(own))
            .where(F.col("rank") <= top).select("query_id", "rank", "id", "score"))
