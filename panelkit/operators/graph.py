"""Connected components of an undirected graph given as an edge table.

Minimum-label propagation with hooking and pointer jumping: every round each node takes
the smallest label among itself and its neighbours, passes it on to the node that its old
label names, and then jumps to its label's label. A chain of any order is halved or better
in each round, so the rounds grow with the logarithm of a component's size. Each round is
a few aggregations and joins keyed by node, so no node's neighbourhood is ever gathered in
one place, and a round's result is checkpointed to the session's checkpoint folder, so
lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import checkpoint_root


def star_edges(sets: DataFrame, col: str) -> DataFrame:
    """Edges (src, dst) linking each member of every array in ``col`` to the array's smallest member.

    A set of k members gives k - 1 edges instead of all pairs; connectivity is the same.
    """
    arrays = sets.where(F.size(col) >= 2).select(F.array_distinct(col).alias("_s")).distinct()
    members = arrays.select(F.array_min("_s").alias("src"), F.explode("_s").alias("dst"))
    return members.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` (nodes both).
    Isolated nodes form their own component. Labels only ever fall, so the rounds end.
    """
    checkpoint_root(nodes.sparkSession)
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct().checkpoint())
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint()
    while True:
        labels, changed = _round(labels, both)
        if not changed:
            return labels.select("node", F.col("label").alias("component"))


def _round(labels: DataFrame, both: DataFrame) -> tuple[DataFrame, bool]:
    """One round of propagation, and whether any label fell."""
    offered = (both.join(labels.withColumnRenamed("node", "src"), "src")
               .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("_offer")))
    taken = (labels.join(offered, "node", "left")
             .select("node", "label", F.least("label", "_offer").alias("_new")))
    hooked = (taken.where(F.col("_new") < F.col("label"))
              .groupBy(F.col("label").alias("node")).agg(F.min("_new").alias("_hook")))
    moved = taken.join(hooked, "node", "left").select("node", "label", F.least("_new", "_hook").alias("_new"))
    targets = moved.select(F.col("node").alias("_new"), F.col("_new").alias("_jump"))
    after = (moved.join(targets, "_new", "left")
             .select("node", F.col("label").alias("_old"), F.least("_new", "_jump").alias("label")).checkpoint())
    changed = not after.where(F.col("label") < F.col("_old")).isEmpty()
    return after.select("node", "label"), changed
