"""Panel operators: deduplication, repair and time-series windows over (entity, time).

Two families:

* Whole-group choices (the latest row, the latest non-NULL value, a group-constant fill)
  are aggregates (``max``/``max_by`` over structs), so Spark combines map-side before the
  shuffle and a hot key or a large group of copies never lands whole in one task.
* Order-dependent running values (lag, lead, carry-forward, runs) are windows per
  entity; an entity's rows are bounded by its history length, and every window of one
  entity shares a single exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import blank_to_null


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def keep_latest(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One whole row per key: the row with the largest ``order`` tuple.

    NULL sorts lowest within each order field. Ties on ``order`` are broken by the
    row's remaining values, so the result is deterministic. Implemented as a ``max``
    over a struct, which is combined map-side before the shuffle.
    """
    keys = _cols(keys)
    rest = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[(F.col(o) if isinstance(o, str) else o).alias(f"o{i}") for i, o in enumerate(order)])
    best = F.max(F.struct(order_struct.alias("o"), F.struct(*rest).alias("r"))).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, "best.r.*")


def coalesce_latest(df: DataFrame, keys: str | Sequence[str], order: Column | str,
                    cols: Sequence[str], order_alias: str | None = None) -> DataFrame:
    """Per key, each column's value from the latest row (by ``order``) where it is not NULL.

    Different columns may come from different rows; rows tied on ``order`` give the
    larger value. With ``order_alias`` the latest order value itself is returned too.
    """
    keys = _cols(keys)
    order = F.col(order) if isinstance(order, str) else order
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(order, F.col(c)))).alias(c) for c in cols]
    if order_alias:
        aggs.append(F.max(order).alias(order_alias))
    return df.groupBy(*keys).agg(*aggs)


def last_non_null_per_group(df: DataFrame, keys: Sequence[str], order: str, col: str,
                            first: bool = False, blank_is_null: bool = False) -> DataFrame:
    """Per group key, the last (or first) non-NULL value of ``col`` by ``order``: (keys..., col).

    Ties on ``order`` go to the larger value for the last and the smaller for the first.
    """
    value = blank_to_null(col) if blank_is_null else F.col(col)
    rank = F.when(value.isNotNull(), F.struct(F.col(order), value))
    pick = F.min_by(value, rank) if first else F.max_by(value, rank)
    return df.groupBy(*keys).agg(pick.alias(col))


def fill_from_groups(df: DataFrame, col: str, groupings: Sequence[Sequence[str]], order: str,
                     firsts: Sequence[bool]) -> DataFrame:
    """Fills only NULL values of ``col`` in passes, each seeing the previous.

    Pass i uses the last (or first, per ``firsts``) non-NULL value among rows sharing
    ``groupings[i]``, ordered by ``order`` (ties: larger value last, smaller first).
    Rows whose group key has a NULL are not filled by that pass; they are spread over
    partitions by a hash of the row instead of forming one large NULL-key group. Each
    pass is one window, so the plan grows linearly with the number of passes.
    """
    out = df
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    for keys, first in zip(groupings, firsts):
        keys = list(keys)
        known = F.lit(True)
        for k in keys:
            known = known & F.col(k).isNotNull()
        spread = F.when(~known, row_hash)
        w = (Window.partitionBy(*[F.col(k) for k in keys], spread)
             .orderBy(F.col(order), F.col(col))
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        pick = F.first(col, ignorenulls=True) if first else F.last(col, ignorenulls=True)
        out = out.withColumn(col, F.coalesce(F.col(col), F.when(known, pick.over(w))))
    return out


def broadcast_last(df: DataFrame, entity: str, time: str, cols: Sequence[str], missing: str = "") -> DataFrame:
    """Overwrites every row of an entity with its last non-blank, non-NULL value of each column.

    An entity without any such value gets ``missing``.
    """
    whole = Window.partitionBy(entity).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns({
        c: F.coalesce(F.last(blank_to_null(c), ignorenulls=True).over(whole), F.lit(missing)) for c in cols
    })


def broadcast_last_by_join(df: DataFrame, entity: str, time: str, cols: Sequence[str], missing: str = "") -> DataFrame:
    """As :func:`broadcast_last` but as a pre-aggregated lookup; suited to entities with very many rows."""
    aggs = [F.max_by(blank_to_null(c), F.when(blank_to_null(c).isNotNull(), F.col(time))).alias(c) for c in cols]
    lookup = df.where(F.col(entity).isNotNull()).groupBy(entity).agg(*aggs)
    out = df.drop(*cols).join(lookup, entity, "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(missing)) for c in cols}).select(*df.columns)


def forward_fill(df: DataFrame, entity: str, order: Sequence[Column | str], cols: Sequence[str],
                 suffix: str = "") -> DataFrame:
    """Carries the last non-NULL value forward within an entity, without limit; leading NULLs stay."""
    w = Window.partitionBy(entity).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({f"{c}{suffix}": F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def entity_window(entity: str | Sequence[str], time: str | Sequence[Column | str]):
    return Window.partitionBy(*_cols(entity)).orderBy(*_cols(time) if isinstance(time, str) else time)


def next_change(df: DataFrame, entity: str, time: str, col: str, out: str) -> DataFrame:
    """Next row's value minus this row's, even across a gap in time."""
    w = entity_window(entity, time)
    return df.withColumn(out, F.lead(col).over(w) - F.col(col))


def detrend(df: DataFrame, entity: str, time: str, col: str, out: str, periods: int = 4) -> DataFrame:
    """Subtracts the mean of the up to ``periods`` preceding non-NULL values of the same entity."""
    w = entity_window(entity, time).rowsBetween(-periods, -1)
    return df.withColumn(out, F.col(col) - F.avg(col).over(w))


def mark_runs(df: DataFrame, entity: str, time: str, valid: Column, min_len: int = 2,
              in_run: str = "in_run", run_id: str = "run_id") -> DataFrame:
    """Numbers runs of consecutive ``time`` values whose rows are valid.

    A run is a maximal stretch of an entity's valid rows with no missing period; runs
    of at least ``min_len`` rows get ``in_run`` true and ``run_id`` 0, 1, ... in time
    order; all other rows get false and -1. ``time`` must be unique per entity.
    """
    w = entity_window(entity, time)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    out = out.withColumn("_island", F.when(F.col("_valid"),
                                           F.col(time) - F.sum(F.col("_valid").cast("int")).over(running)))
    island = Window.partitionBy(entity, "_island")
    out = out.withColumn("_kept", F.col("_valid") & (F.count(F.lit(1)).over(island) >= min_len))
    out = out.withColumn("_start", F.col("_kept") & (F.col(time) == F.min(time).over(island)))
    out = out.withColumn(in_run, F.col("_kept"))
    out = out.withColumn(run_id, F.when(F.col("_kept"), F.sum(F.col("_start").cast("int")).over(running) - 1)
                         .otherwise(F.lit(-1)).cast("int"))
    return out.drop("_valid", "_island", "_kept", "_start")


def previous_row_key(df: DataFrame, entity: str, time: str, out: str = "prev_time") -> DataFrame:
    """Points each row at the entity's previous row by its time value (NULL for the first)."""
    return df.withColumn(out, F.lag(time).over(entity_window(entity, time)))


def add_lags(df: DataFrame, entity: str, time: str, cols: Sequence[str], suffix: str = "_lag1",
             fill: float | None = 0.0) -> DataFrame:
    """Previous-row values of ``cols`` within the entity; NULL becomes ``fill`` unless it is None.

    Apply to the unfiltered history, then filter: the lag of a row is its previous row
    in the full panel, not in a sample.
    """
    w = entity_window(entity, time)
    lagged = {}
    for c in cols:
        v = F.lag(c).over(w)
        lagged[f"{c}{suffix}"] = v if fill is None else F.coalesce(v, F.lit(fill))
    return df.withColumns(lagged)


def forward_fill_split(df: DataFrame, entity: str, bucket: Column, order: Sequence[Column | str],
                       cols: Sequence[str], suffix: str = "", constant: Sequence[str] = ()) -> DataFrame:
    """:func:`forward_fill` for entities too large for one task.

    Rows are windowed per (entity, bucket) where ``bucket`` is a coarse, order-monotone
    key such as the year. Each bucket's last non-NULL value is then carried into the
    following buckets by a small window over the per-bucket summary, which is joined
    back. A single entity with a third of all rows is spread over its buckets.
    ``order`` holds plain ascending columns; NULL sorts first. Columns in ``constant`` get the
    entity's last non-NULL value on all its rows; with them, ``bucket`` must not be NULL.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    out = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(entity, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumns({f"_in_{c}": F.last(F.col(c), ignorenulls=True).over(inner) for c in cols})
    key = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    summary = out.groupBy(entity, "_bucket").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), key)).alias(f"_last_{c}") for c in [*cols, *constant]])
    before = Window.partitionBy(entity).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(entity).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = summary.select(entity, "_bucket", *[
        F.last(F.col(f"_last_{c}"), ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols], *[
        F.last(F.col(f"_last_{c}"), ignorenulls=True).over(whole).alias(f"_all_{c}") for c in constant])
    out = out.join(carry, [entity, "_bucket"], "left")
    out = out.withColumns({f"{c}{suffix}": F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")) for c in cols} | {c: F.col(f"_all_{c}") for c in constant})
    return out.drop("_bucket", *[f"_in_{c}" for c in cols], *[f"_carry_{c}" for c in cols], *[f"_all_{c}" for c in constant])


def best_before(asks: DataFrame, events: DataFrame, entity: str, time: str, best: Sequence[str]) -> DataFrame:
    """``asks`` with the largest value of each ``best`` column among the entity's events strictly before the ask's time.

    A struct that begins with a time gives the latest record known by then. Both sides are
    merged into one time line, which is scanned month by month; what earlier months hold is carried
    over from a summary with a row for each month. So no entity's history has to fit in one task,
    and no pair of ask and event is formed. NULL where there is no event.
    """
    own = [c for c in asks.columns if c not in (entity, time)]
    nothing = {c: F.lit(None).cast(events.schema[c].dataType) for c in best}
    asked = asks.select(entity, time, F.struct(*own).alias("_ask"), *[v.alias(c) for c, v in nothing.items()], F.lit(False).alias("_event"))
    known = events.select(entity, time, F.lit(None).cast(asked.schema["_ask"].dataType).alias("_ask"), *best, F.lit(True).alias("_event"))
    line = asked.unionByName(known).withColumn("_month", F.trunc(F.col(time).cast("date"), "month"))
    # At the same time asks come first, so that they don't see the event.
    inside = Window.partitionBy(entity, "_month").orderBy(time, "_event").rowsBetween(Window.unboundedPreceding, 0)
    line = line.withColumns({f"_in_{c}": F.max(c).over(inside) for c in best}).where(~F.col("_event"))
    months = known.unionByName(asked).groupBy(entity, F.trunc(F.col(time).cast("date"), "month").alias("_month")).agg(*[F.max(c).alias(c) for c in best])
    earlier = Window.partitionBy(entity).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(entity, "_month", *[F.max(c).over(earlier).alias(f"_before_{c}") for c in best])
    return line.join(months, [entity, "_month"]).select(
        entity, time, *[F.col("_ask")[c].alias(c) for c in own], *[F.greatest(f"_in_{c}", f"_before_{c}").alias(c) for c in best])
