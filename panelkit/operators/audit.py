"""Data audits. Each returns a table of findings; the ``assert_*`` helpers raise instead."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import is_blank


class AuditError(AssertionError):
    """A data check that a job relies on did not hold."""


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their count ``n`` and ``surplus`` = n - 1."""
    return (df.groupBy(*keys).count()
            .where(F.col("count") > 1)
            .select(*keys, F.col("count").alias("n"), (F.col("count") - 1).alias("surplus")))


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raises :class:`AuditError` if any key occurs twice (one aggregation job)."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise AuditError(f"key {list(keys)} is not unique, e.g. {dup[0].asDict()}")


def dependency_violations(df: DataFrame, key: str, other: str) -> DataFrame:
    """Non-NULL keys carrying more than one distinct non-NULL ``other``: count and sorted values."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.countDistinct(other).alias("n_values"), F.sort_array(F.collect_set(other)).alias("values"))
            .where(F.col("n_values") > 1))


def reconcile_counts(before: DataFrame, after: DataFrame, expected_delta: int = 0, strict: bool = False) -> DataFrame:
    """One row: rows before and after a step, and whether after = before + expected_delta."""
    b, a = before.count(), after.count()
    ok = a == b + expected_delta
    if strict and not ok:
        raise AuditError(f"row count changed: {b} before, {a} after, expected delta {expected_delta}")
    spark = before.sparkSession
    return spark.createDataFrame([(b, a, ok)], "before long, after long, ok boolean")


def non_finite_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Columns holding NULL/NaN (``n_null``) or infinite (``n_inf``) values; one aggregation."""
    inf = F.lit(float("inf"))
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull() | F.isnan(c)).alias(f"{c}__null"))
        aggs.append(F.count_if(F.abs(F.col(c)) == inf).alias(f"{c}__inf"))
    wide = df.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__inf").alias("n_inf"))
        for c in cols])).alias("s")).select("s.*")
    return stacked.where((F.col("n_null") > 0) | (F.col("n_inf") > 0))


def match_report(matched: DataFrame, candidates: str, size: str) -> DataFrame:
    """How rows matched: rows per candidate count, and keys shared by different multi-key sets.

    kind 'size': value = the candidate count, n = rows. kind 'shared_key': value = a key
    found in at least two distinct candidate sets of size >= 2, n = the number of such sets.
    """
    sizes = (matched.groupBy(size).count()
             .select(F.lit("size").alias("kind"), F.col(size).cast("string").alias("value"), F.col("count").alias("n")))
    sets = matched.where(F.size(candidates) >= 2).select(candidates).distinct()
    shared = (sets.select(F.explode(candidates).alias("value")).groupBy("value").count()
              .where(F.col("count") >= 2)
              .select(F.lit("shared_key").alias("kind"), "value", F.col("count").alias("n")))
    return sizes.unionByName(shared)


def repair_report(before: DataFrame, after: DataFrame, entity: str, cols: Sequence[str],
                  stages: tuple[str, str] = ("before", "after")) -> DataFrame:
    """Per stage and column: entities with several values, entities with several blank rows, NULL cells.

    Each stage is unpivoted once and aggregated twice (per entity, then per column).
    """
    def one(df: DataFrame, stage: str) -> DataFrame:
        long = df.select(entity, F.explode(F.array(*[
            F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("v")) for c in cols])).alias("s")
        ).select(entity, "s.*")
        per_entity = long.groupBy("variable", entity).agg(
            F.countDistinct(F.when(~is_blank("v"), F.col("v"))).alias("n_values"),
            F.count_if(F.col("v").isNull() | is_blank("v")).alias("n_blank"),
            F.count_if(F.col("v").isNull()).alias("n_null"))
        return per_entity.groupBy("variable").agg(
            F.count_if(F.col("n_values") > 1).alias("multi"),
            F.count_if(F.col("n_blank") > 1).alias("blanks"),
            F.sum("n_null").cast("long").alias("nulls")).withColumn("stage", F.lit(stage))
    return one(before, stages[0]).unionByName(one(after, stages[1])).select("stage", "variable", "multi", "blanks", "nulls")
