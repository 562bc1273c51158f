"""Exact order statistics without holding a group's values in one task.

Values are range-partitioned and sorted by (group, value); each row's rank inside its
group is the count of the group's rows in earlier partitions plus its position in its
own partition. The per-(partition, group) counts form a small table bounded by
partitions x groups; the planner picks its join by its measured size. The sorted table is
checkpointed to the shared checkpoint folder so the ranks are stable if a task reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def ranked(long: DataFrame, group: str, value: str, partitions: int | None = None, ties: Sequence[str] = (),
           few_groups: bool = False) -> DataFrame:
    """Adds ``_rank``, the 1-based position of ``value`` inside ``group`` (NULL values must be removed).

    ``ties`` orders equal values. It also spreads a value that fills many rows over several tasks.
    With ``few_groups`` the counts go to all tasks, and the rows are shuffled only once.
    """
    spark = long.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = (long.repartitionByRange(n, group, value, *ties)
         .sortWithinPartitions(group, value, *ties)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id())
         .checkpoint())
    s = s.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS))
    blocks = s.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    blocks = blocks.select("_pid", group, "_offset", "_first")
    out = s.join(F.broadcast(blocks) if few_groups else blocks, ["_pid", group])
    return (out.withColumn("_rank", F.col("_offset") + F.col("_local") - F.col("_first") + 1)
            .drop("_pid", "_mid", "_local", "_offset", "_first"))


def values_at_ranks(ranked_df: DataFrame, group: str, value: str, targets: DataFrame) -> DataFrame:
    """Joins wanted ``(group, _rank)`` pairs (with any extra columns) to their values.

    The wanted pairs grow with the number of groups, so the join is left to the planner:
    adaptive execution broadcasts them only when their measured size is small.
    """
    return ranked_df.select(group, "_rank", value).join(targets, [group, "_rank"])


def exact_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Per group, linear-interpolated quantiles (as numpy's default) of non-NULL ``value``.

    Returns one row per group with one column per name.
    """
    clean = long.where(F.col(value).isNotNull()).select(group, value)
    r = ranked(clean, group, value)
    sizes = r.groupBy(group).agg(F.max("_rank").alias("_n"))
    qs = F.array(*[F.struct(F.lit(name).alias("q"), F.lit(float(p)).alias("p")) for name, p in zip(names, probs)])
    t = sizes.select(group, "_n", F.explode(qs).alias("t")).select(group, "_n", "t.q", "t.p")
    t = t.withColumn("_h", (F.col("_n") - 1).cast("double") * F.col("p"))
    t = t.withColumn("_lo", F.floor("_h").cast("long")).withColumn("_frac", F.col("_h") - F.floor("_h"))
    t = t.withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
    ends = t.select(group, "q", "_frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), (F.col("_lo") + 1).alias("_rank")),
        F.struct(F.lit("hi").alias("end"), (F.col("_hi") + 1).alias("_rank")))).alias("e")).select(
        group, "q", "_frac", "e.end", "e._rank")
    picked = values_at_ranks(r, group, value, ends)
    per_q = picked.groupBy(group, "q").agg(
        F.max(F.when(F.col("end") == "lo", F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("end") == "hi", F.col(value))).alias("_vhi"),
        F.first("_frac").alias("_frac"))
    per_q = per_q.withColumn("_v", F.when(F.col("_frac") == 0, F.col("_vlo"))
                             .otherwise(F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))))
    return per_q.groupBy(group).pivot("q", list(names)).agg(F.first("_v"))


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Per combination of ``keys``, the median of non-NULL ``value``, interpolated between the middle two.

    Equal values are counted before the groups meet, so a task holds a group's different
    values, not its rows. NULL key fields form their own group.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*keys).agg(F.percentile(value, 0.5, F.col("_n")).alias(out))


def exact_rank_values(long: DataFrame, group: str, value: str, rank_cols: dict[str, object]) -> DataFrame:
    """Per group, the values at ranks given as expressions of ``_n`` (the group's count).

    ``rank_cols`` maps an output name to a Column over ``_n`` giving a 1-based rank.
    """
    clean = long.where(F.col(value).isNotNull()).select(group, value)
    r = ranked(clean, group, value)
    sizes = r.groupBy(group).agg(F.max("_rank").alias("_n"))
    wants = sizes.select(group, F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"), expr.cast("long").alias("_rank")) for name, expr in rank_cols.items()
    ])).alias("t")).select(group, "t.q", "t._rank")
    picked = values_at_ranks(r, group, value, wants)
    return picked.groupBy(group).pivot("q", list(rank_cols)).agg(F.first(value))


def prefix_sums(df: DataFrame, group: Sequence[str], order: str | Sequence[str], values: Sequence[str],
                partitions: int | None = None) -> DataFrame:
    """Adds ``{v}_below``: the sum of ``v`` over the group's rows with a smaller ``order``.

    ``order`` is one column or several (compared in turn); ``df`` must have one row per
    (group, order). Rows are range-partitioned on
    (group, order); running sums are taken inside each (partition, group) block and
    shifted by the totals of the group's earlier blocks, a table bounded by
    partitions x groups. A large group is spread over many tasks.
    """
    spark = df.sparkSession
    group = list(group)
    order = [order] if isinstance(order, str) else list(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    # Range bounds come from a sample of the input; checkpointing fixes each row's
    # partition so the block totals and the running sums below see the same layout.
    s = df.repartitionByRange(n, *group, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumns({f"_in_{v}": F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values})
    blocks = s.groupBy("_pid", *group).agg(*[F.sum(v).alias(f"_blk_{v}") for v in values])
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_pid", *group, *[
        F.coalesce(F.sum(f"_blk_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values])
    out = s.join(offsets, ["_pid", *group])
    out = out.withColumns({f"{v}_below": F.col(f"_in_{v}") + F.col(f"_off_{v}") for v in values})
    return out.drop("_pid", *[f"_in_{v}" for v in values], *[f"_off_{v}" for v in values])
