"""Drawing labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drawn(labelled: DataFrame, label: str, most: int) -> DataFrame:
    """Of each label all rows, or about ``most`` of them, chosen at random, if there are more.

    A rare label so keeps its rows however large the table is.
    """
    sizes = labelled.groupBy(label).agg(F.count("*").alias("_n"))
    found = labelled.withColumn("_draw", F.rand(7)).join(F.broadcast(sizes), label)
    return found.where(F.col("_draw") * F.col("_n") < most).drop("_draw", "_n")
