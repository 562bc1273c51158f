"""A directed neighbour graph over vectors, for nearest-neighbour search by largest inner product.

Greedy searches over the graph so far propose neighbours for each vector. Robust pruning keeps
the nearest one, drops all that lie much nearer to it than to the vector, and goes on with what
is left, so that few edges lead in many directions. A query walks the graph with a beam of its
best finds. One more coordinate gives all vectors of a shard the same length, which makes the
largest inner product the smallest distance.

Many vectors or queries advance together, one numpy operation for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 32
BEAM = 64
RELAXED = 1.2
TOGETHER = 256
EXPANDED = 4  # nodes of the beam that a step looks around


@dataclass
class Graph:
    points: np.ndarray  # with the coordinate that makes their lengths equal
    edges: np.ndarray  # DEGREE neighbours of each point, -1 where there are fewer
    entry: int


def evened(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate that gives all of them length 1, once the longest has it."""
    vectors = vectors / (np.abs(vectors).max(initial=0.0) or 1.0)
    vectors = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=0.0) or 1.0)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0))]).astype(np.float32)


def walk(graph: Graph, targets: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points that a beam search finds for each target, nearest first, and their distances.

    -1 at an infinite distance fills rows of a graph with fewer points.
    """
    n, rows = len(targets), np.arange(len(targets))[:, None]
    nodes = np.full((n, beam), -1)
    distance = np.full((n, beam), np.inf, np.float32)
    nodes[:, 0] = graph.entry
    distance[:, 0] = ((targets - graph.points[graph.entry]) ** 2).sum(1)
    open_ = np.zeros((n, beam), bool)
    open_[:, 0] = True
    seen = np.zeros((n, len(graph.points) + 1), bool)  # the last column is for -1
    seen[:, [graph.entry, -1]] = True
    lengths = np.einsum("ij,ij->i", graph.points, graph.points)
    while open_.any():
        # The beam is sorted, so the first open nodes are the nearest.
        chosen = open_ & (np.cumsum(open_, axis=1) <= EXPANDED)
        open_ &= ~chosen
        at = np.argsort(~chosen, axis=1, kind="stable")[:, :EXPANDED]
        around = np.where(np.take_along_axis(chosen, at, 1), np.take_along_axis(nodes, at, 1), -1)
        found = np.where(around[:, :, None] >= 0, graph.edges[around], -1).reshape(n, -1)
        found = np.where(seen[rows, found], -1, found)
        seen[rows, found] = True
        # Two nodes of the beam may share a neighbour: only its first place counts.
        order = np.argsort(found, axis=1, kind="stable")
        ranked = np.take_along_axis(found, order, 1)
        ranked[:, 1:][ranked[:, 1:] == ranked[:, :-1]] = -1
        new = np.where(ranked < 0, np.inf, lengths[ranked] - 2 * np.einsum("ijk,ik->ij", graph.points[ranked], targets)
                       + np.einsum("ij,ij->i", targets, targets)[:, None]).astype(np.float32)
        nodes = np.concatenate([nodes, ranked], axis=1)
        distance = np.concatenate([distance, new], axis=1)
        open_ = np.concatenate([open_, ranked >= 0], axis=1)
        best = np.argsort(distance, axis=1, kind="stable")[:, :beam]
        nodes, distance, open_ = (np.take_along_axis(x, best, 1) for x in (nodes, distance, open_))
    return nodes, distance


def robust_prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most DEGREE diverse neighbours for each of the points ``of`` among its candidates (-1: none)."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == of[:, None]] = -1
    near = points[candidates]
    own = ((near - points[of][:, None]) ** 2).sum(2)
    own[candidates < 0] = np.inf
    order = np.argsort(own, axis=1)
    candidates, own = np.take_along_axis(candidates, order, 1), np.take_along_axis(own, order, 1)
    near = np.take_along_axis(near, order[:, :, None], 1)
    squares = (near**2).sum(2)
    between = squares[:, :, None] + squares[:, None] - 2 * near @ near.transpose(0, 2, 1)
    rows = np.arange(len(of))
    left = candidates >= 0
    kept = np.full((len(of), DEGREE), -1)
    for k in range(DEGREE):
        first = left.argmax(1)
        any_ = left[rows, first]
        if not any_.any():
            break
        kept[any_, k] = candidates[rows, first][any_]
        left &= RELAXED**2 * between[rows, first] > own
        left[rows, first] = False
    return kept


def build(vectors: np.ndarray, seed: int = 7) -> Graph:
    """The graph over different vectors."""
    points, n = evened(vectors), len(vectors)
    rng = np.random.default_rng(seed)
    edges = rng.integers(0, n, (n, DEGREE)) if n > 1 else np.full((n, DEGREE), -1)
    graph = Graph(points, edges, int(((points - points.mean(0)) ** 2).sum(1).argmin()))
    order = rng.permutation(n)
    for start in range(0, n if n > 1 else 0, TOGETHER):
        of = order[start : start + TOGETHER]
        found, _ = walk(graph, points[of], BEAM)
        edges[of] = robust_prune(points, of, np.concatenate([found, edges[of]], axis=1))
        # Neighbours get an edge back; one with too many edges is pruned.
        to, back = edges[of].ravel(), np.repeat(of, DEGREE)
        to, back = to[to >= 0], back[to >= 0]
        by = np.argsort(to, kind="stable")
        to, back = to[by], back[by]
        nodes, first, count = np.unique(to, return_index=True, return_counts=True)
        incoming = np.full((len(nodes), count.max(initial=0)), -1)
        incoming[np.repeat(np.arange(len(nodes)), count), np.arange(len(to)) - np.repeat(first, count)] = back
        for k in range(0, len(nodes), TOGETHER):
            part = slice(k, k + TOGETHER)
            edges[nodes[part]] = robust_prune(points, nodes[part], np.concatenate([edges[nodes[part]], incoming[part]], axis=1))
    return graph


def search(graph: Graph, queries: np.ndarray, beam: int) -> np.ndarray:
    """Indices of the points with the largest inner products that each query finds (-1: fewer points)."""
    # A query's length doesn't change which points are nearest.
    queries = queries / np.abs(queries).max(1, keepdims=True)
    queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    targets = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
    parts = [walk(graph, targets[k : k + TOGETHER], beam)[0] for k in range(0, len(targets), TOGETHER)]
    return np.concatenate(parts) if parts else np.zeros((0, beam), int)
