"""Row filters, column arrangement and set operations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_values(df: DataFrame, tests: Mapping[str, object]) -> DataFrame:
    """AND of equality (scalar) and IN (list, tuple or set) tests; NULL fails every test."""
    cond = F.lit(True)
    for col, value in tests.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            cond = cond & F.col(col).isin(list(value))
        else:
            cond = cond & (F.col(col) == F.lit(value))
    return df.where(F.coalesce(cond, F.lit(False)))


def valid_rows(not_null: Sequence[str] = (), sentinels: Mapping[str, Iterable[object]] | None = None,
               positive: Sequence[str] = (), not_blank: Sequence[str] = ()) -> Column:
    """The condition of :func:`drop_invalid`."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c in not_blank:
        cond = cond & F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
    for c, values in (sentinels or {}).items():
        for v in values:
            cond = cond & ~F.col(c).eqNullSafe(F.lit(v))
    for c in positive:
        cond = cond & F.coalesce(F.col(c) > 0, F.lit(False)) & ~F.isnan(F.col(c))
    return cond


def drop_invalid(df: DataFrame, not_null: Sequence[str] = (), sentinels: Mapping[str, Iterable[object]] | None = None,
                 positive: Sequence[str] = (), not_blank: Sequence[str] = ()) -> DataFrame:
    """Drops rows with NULL ids, blank ids, sentinel ids or non-positive amounts.

    A NULL survives a sentinel test; NULL and NaN fail a positivity test.
    """
    return df.where(valid_rows(not_null, sentinels, positive, not_blank))


def arrange(df: DataFrame, first: Sequence[str] = (), rename: Mapping[str, str] | None = None,
            drop: Sequence[str] = (), lowercase: bool = False) -> DataFrame:
    """Moves ``first`` to the front, renames, drops and optionally lower-cases names, in one select."""
    rename = dict(rename or {})
    order = [c for c in first if c in df.columns] + [c for c in df.columns if c not in first and c not in drop]
    exprs = []
    for c in order:
        name = rename.get(c, c)
        exprs.append(F.col(f"`{c}`").alias(name.lower() if lowercase else name))
    return df.select(*exprs)


def empty_columns(df: DataFrame) -> list[str]:
    """Columns that are NULL on every row (one aggregation job)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if counts[c] == 0]


def drop_empty_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Removes all-NULL columns and lists them."""
    empty = empty_columns(df)
    return df.drop(*empty), empty


def fill_constant(df: DataFrame, cols: Sequence[str], value: object) -> DataFrame:
    """Fills NULLs of the listed columns that exist with ``value``."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols if c in df.columns})


def drop_ambiguous_keys(df: DataFrame, key: str, other: str) -> tuple[DataFrame, DataFrame]:
    """Drops every row whose non-NULL ``key`` occurs with more than one distinct ``other``.

    Returns the kept rows and the dropped keys with their distinct counts. NULL keys stay.
    """
    ambiguous = (df.where(F.col(key).isNotNull()).groupBy(key)
                 .agg(F.countDistinct(other).alias("n_values"))
                 .where(F.col("n_values") > 1))
    return df.join(ambiguous.select(key), key, "left_anti"), ambiguous


def restrict_to(df: DataFrame, keys: DataFrame, on: str | Sequence[str], negate: bool = False) -> DataFrame:
    """Keeps (or with ``negate`` removes) rows whose key occurs in ``keys``."""
    return df.join(keys, on, "left_anti" if negate else "left_semi")


def stack(*dfs: DataFrame) -> DataFrame:
    """Appends tables by column name, keeping duplicates; missing columns become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def distinct_keys(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.select(*cols).distinct()


def key_overlap(left: DataFrame, right: DataFrame, left_key: str, right_key: str, out: str = "key",
                labels: tuple[str, str, str] = ("both", "left_only", "right_only")) -> DataFrame:
    """Each distinct non-NULL key of either side, with the side it occurs on.

    One full outer join of the two distinct key sets.
    """
    lk = left.where(F.col(left_key).isNotNull()).select(F.col(left_key).alias(out)).distinct().withColumn("_l", F.lit(True))
    rk = right.where(F.col(right_key).isNotNull()).select(F.col(right_key).alias(out)).distinct().withColumn("_r", F.lit(True))
    both, lo, ro = labels
    joined = lk.join(rk, out, "full")
    side = (F.when(F.col("_l") & F.col("_r"), F.lit(both))
            .when(F.col("_l"), F.lit(lo)).otherwise(F.lit(ro)))
    return joined.select(out, side.alias("side"))


def missing_keys(left: DataFrame, right: DataFrame, key: str,
                 labels: tuple[str, str] = ("left_only", "right_only")) -> DataFrame:
    """Keys present on one side only, with the side."""
    overlap = key_overlap(left, right, key, key, out=key, labels=("both",) + labels)
    return overlap.where(F.col("side") != "both")


def ordered(df: DataFrame, by: Sequence[Column | str], limit: int | None = None) -> DataFrame:
    """Sorted rows, optionally only the first ``limit`` (a preview)."""
    out = df.orderBy(*by)
    return out.limit(limit) if limit else out
