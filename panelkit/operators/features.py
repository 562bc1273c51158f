"""Feature transforms over a firm-year table: changes, scaling, clipping and magnitude scaling.

Row-wise transforms are plain column expressions. Column-wide statistics (clip bounds,
largest magnitudes) are computed in one aggregation over all columns and attached to
every row as a one-row table, so the statistics' size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import finite_or
from panelkit.operators.order_stats import exact_rank_values
from panelkit.operators.profile import attach_one_row, unpivot_columns


def zero_fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL (and NaN) amounts become 0."""
    return df.withColumns({c: F.coalesce(F.when(~F.isnan(c), F.col(c)), F.lit(0.0)) for c in cols})


def percent_changes(df: DataFrame, cols: Sequence[str], lag_suffix: str = "_lag1", suffix: str = "_pc") -> DataFrame:
    """(v - lag) / lag using the signed lag; NULL, NaN or infinite results become 0.

    ``df`` must hold ``v`` and ``v{lag_suffix}`` with NULLs already zero-filled.
    """
    return df.withColumns({
        f"{c}{suffix}": finite_or(F.try_divide(F.col(c) - F.col(f"{c}{lag_suffix}"), F.col(f"{c}{lag_suffix}")))
        for c in cols})


def ratio_to(df: DataFrame, cols: Sequence[str], base: str, suffix: str = "_s") -> DataFrame:
    """Each column divided by ``base``; NULL, NaN or infinite results become 0."""
    return df.withColumns({f"{c}{suffix}": finite_or(F.try_divide(F.col(c), F.col(base))) for c in cols})


def log10_of(df: DataFrame, cols: Sequence[str], suffix: str = "_log") -> DataFrame:
    """Base-10 logarithm; non-positive or missing inputs give 0."""
    return df.withColumns({f"{c}{suffix}": finite_or(F.when(F.col(c) > 0, F.log10(F.col(c)))) for c in cols})


def clip_bounds(df: DataFrame, cols: Sequence[str], tail: float = 0.01) -> DataFrame:
    """One row with exact clip bounds per column: ``{c}__lo`` and ``{c}__hi``.

    Among a column's n non-NULL values sorted ascending, with k = floor(tail * n), the
    bounds are the (k+1)th and the (n-k)th smallest.
    """
    long = unpivot_columns(df, cols, "double").where(F.col("value").isNotNull())
    k = F.floor(F.lit(tail) * F.col("_n"))
    bounds = exact_rank_values(long, "variable", "value", {"lo": k + 1, "hi": F.col("_n") - k})
    wide = bounds.groupBy().pivot("variable", list(cols)).agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    renamed = [F.col(f"{c}_lo").alias(f"{c}__lo") for c in cols] + [F.col(f"{c}_hi").alias(f"{c}__hi") for c in cols]
    return wide.select(*renamed)


def winsorize(df: DataFrame, cols: Sequence[str], tail: float = 0.01, suffix: str = "_w") -> DataFrame:
    """Clips each column to its exact ``tail`` order statistics; NULL stays NULL."""
    out = attach_one_row(df, clip_bounds(df, cols, tail))
    # greatest and least skip NULLs, so a missing value would turn into a bound.
    out = out.withColumns({f"{c}{suffix}": F.when(F.col(c).isNotNull(), F.least(F.greatest(c, f"{c}__lo"), f"{c}__hi"))
                           for c in cols})
    return out.drop(*[f"{c}__lo" for c in cols], *[f"{c}__hi" for c in cols])


def magnitude_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_m") -> DataFrame:
    """Divides each column by 10^ceil(log10(max |v|)); unchanged when that maximum is 0 or absent."""
    peaks = df.agg(*[F.max(F.abs(c)).alias(f"{c}__max") for c in cols])
    out = attach_one_row(df, peaks)

    def scaled(c: str):
        m = F.col(f"{c}__max")
        return F.when(m.isNull() | (m == 0), F.col(c)).otherwise(F.col(c) / F.pow(F.lit(10.0), F.ceil(F.log10(m))))
    out = out.withColumns({f"{c}{suffix}": scaled(c) for c in cols})
    return out.drop(*[f"{c}__max" for c in cols])


def zero_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(variable, pct_zero): percent of rows equal to 0, rounded half-up to one decimal."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c) == 0).alias(c) for c in cols])
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).alias("zeros")) for c in cols])).alias("s"))
    return long.select("s.variable", F.round(100.0 * F.col("s.zeros") / F.col("_rows"), 1).alias("pct_zero"))
