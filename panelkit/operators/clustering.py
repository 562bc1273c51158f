"""Ward-linkage grouping of features from a feature-by-feature similarity table.

The matrix has one row per feature, so it is bounded by the number of features, not by
the data; it is gathered once and clustered on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def ward_merges(points: np.ndarray) -> list[tuple[int, int]]:
    """The merges of agglomerative Ward clustering of the rows of ``points``, first to last.

    Each merges the pair of clusters whose union raises the within-cluster sum of squares
    least. A cluster goes by its first member, and the second of a pair joins the first.
    """
    centre = {i: p.astype(float) for i, p in enumerate(points)}
    size = dict.fromkeys(centre, 1)
    merges = []
    while len(centre) > 1:
        keys = sorted(centre)
        _, a, b = min((size[a] * size[b] / (size[a] + size[b]) * float(np.sum((centre[a] - centre[b]) ** 2)), a, b)
                      for n, a in enumerate(keys) for b in keys[n + 1:])
        centre[a] = (size[a] * centre[a] + size[b] * centre[b]) / (size[a] + size[b])
        size[a] += size[b]
        del centre[b], size[b]
        merges.append((a, b))
    return merges


def cut_merges(merges: list[tuple[int, int]], k: int) -> list[int]:
    """The cluster of each row if merging stops at ``k`` clusters; clusters are numbered by first member."""
    first = list(range(len(merges) + 1))
    for a, b in merges[: max(len(first) - max(k, 1), 0)]:
        first = [a if f == b else f for f in first]
    number = {f: n for n, f in enumerate(sorted(set(first)))}
    return [number[f] for f in first]


def ward_labels(points: np.ndarray, k: int) -> list[int]:
    """Ward clustering of the rows of ``points`` into at most ``k`` clusters."""
    return cut_merges(ward_merges(points), k) if len(points) else []


def pair_matrix(pairs: DataFrame, a: str = "feature_a", b: str = "feature_b", value: str = "dcor") -> tuple[list[str], np.ndarray]:
    """The features of a pair table in order, and their values as a matrix with 1 on its diagonal."""
    rows = pairs.select(a, b, value).collect()
    names = sorted({r[0] for r in rows} | {r[1] for r in rows})
    index = {f: i for i, f in enumerate(names)}
    m = np.eye(len(names))
    for x, y, v in rows:
        m[index[x], index[y]] = v
    return names, m


def ward_clusters(pairs: DataFrame, k: int, a: str = "feature_a", b: str = "feature_b",
                  value: str = "dcor") -> DataFrame:
    """(feature, cluster): features grouped by Ward linkage over their rows of the pair table (diagonal 1)."""
    names, m = pair_matrix(pairs, a, b, value)
    labels = ward_labels(m, k)
    spark = pairs.sparkSession
    return spark.createDataFrame([(f, int(c)) for f, c in zip(names, labels)], "feature string, cluster int")
