"""Profiling and summary aggregates.

Wide profiles unpivot the table once into (variable, value) rows and aggregate by
variable, so the number of jobs does not grow with the number of columns. Quantiles are
exact by default (range-partitioned ranks); an approximate variant exists for very
large inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.columns import is_blank, is_finite
from panelkit.operators.order_stats import exact_quantiles

QUANTILES = (("p01", 0.01), ("p05", 0.05), ("median", 0.5), ("p95", 0.95), ("p99", 0.99))


def unpivot_columns(df: DataFrame, cols: Sequence[str], value_type: str | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., variable, value) rows, one per input row and column."""
    def v(c: str) -> Column:
        col = F.col(f"`{c}`")
        return col.cast(value_type) if value_type else col
    items = F.array(*[F.struct(F.lit(c).alias("variable"), v(c).alias("value")) for c in cols])
    return df.select(*keep, F.explode(items).alias("_u")).select(*keep, "_u.variable", "_u.value")


def _order_like(stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    pos = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return stats.withColumn("_pos", pos[F.col("variable")]).orderBy("_pos").drop("_pos")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def profile_numeric(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True,
                    accuracy: int = 10_000) -> DataFrame:
    """Per numeric column: counts, and distribution statistics over finite values.

    rows, distinct (non-NULL; NaN and infinities count), missing (NULL or NaN),
    infinite, zeros; over finite values min, max, mean, population std, total, median
    and the 1/5/95/99 percentiles (linear interpolation). Statistics are NULL for a
    column without finite values.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    long = unpivot_columns(df, cols, "double")
    v = F.col("value")
    fin = F.when(is_finite(v), v)
    per_value = long.groupBy("variable", "value").agg(
        F.count(F.lit(1)).alias("n"),
    )
    counts = per_value.groupBy("variable").agg(
        F.sum("n").alias("rows"),
        F.count("value").alias("distinct"),
        F.sum(F.when(v.isNull() | F.isnan(v), F.col("n")).otherwise(0)).alias("missing"),
        F.sum(F.when(F.abs(v) == F.lit(float("inf")), F.col("n")).otherwise(0)).alias("infinite"),
        F.sum(F.when(v == 0, F.col("n")).otherwise(0)).alias("zeros"),
    )
    moments = long.groupBy("variable").agg(
        F.min(fin).alias("min"), F.max(fin).alias("max"), F.avg(fin).alias("mean"),
        F.stddev_pop(fin).alias("std"), F.sum(fin).alias("total"),
    )
    names = [n for n, _ in QUANTILES]
    probs = [p for _, p in QUANTILES]
    finite_long = long.where(is_finite(v))
    if exact:
        qs = exact_quantiles(finite_long, "variable", "value", probs, names)
    else:
        approx = F.percentile_approx(v, probs, accuracy)
        qs = finite_long.groupBy("variable").agg(approx.alias("_q")).select(
            "variable", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    out = counts.join(moments, "variable").join(qs, "variable", "left")
    out = out.select("variable", *[F.col(c).cast("long") for c in ("rows", "distinct", "missing", "infinite", "zeros")],
                     "min", "max", "mean", "std", "total",
                     *[F.col(n).cast("double") for n in ("median", "p01", "p05", "p95", "p99")])
    return _order_like(out, cols)


def profile_numeric_approx(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.02,
                           accuracy: int = 10_000) -> DataFrame:
    """Numeric profile for very large tables: one pass, approximate distinct counts and quantiles.

    rows, missing, min, max and mean are exact; approx_distinct has relative standard
    deviation ``rsd``; median/p01/p99 are within 1/accuracy of the exact rank.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    long = unpivot_columns(df, cols, "double")
    v = F.col("value")
    fin = F.when(is_finite(v), v)
    q = F.percentile_approx(fin, [0.5, 0.01, 0.99], accuracy)
    out = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull() | F.isnan(v)).alias("missing"),
        F.min(fin).alias("min"), F.max(fin).alias("max"), F.avg(fin).alias("mean"),
        F.approx_count_distinct(v, rsd).alias("approx_distinct"),
        q.alias("_q"))
    out = out.select("variable", "rows", "missing", "min", "max", "mean", "approx_distinct",
                     F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p01"), F.col("_q")[2].alias("p99"))
    return _order_like(out, cols)


def top_values(counts: DataFrame, group: str, value: str, n: str, k: int = 40, sep: str = "|") -> DataFrame:
    """Per group, the ``k`` most frequent values joined by ``sep`` (ties by ascending value).

    ``counts`` has one row per (group, value) with its count. The row-number limit is
    applied per partition before the shuffle (window group limit).
    """
    w = Window.partitionBy(group).orderBy(F.col(n).desc(), F.col(value).asc())
    top = counts.where(F.col(value).isNotNull()).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy(group).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_r", F.col(value).alias("v")))),
                                 lambda s: s["v"]), sep).alias("top"))


def profile_categorical(df: DataFrame, cols: Sequence[str] | None = None, top: int = 40) -> DataFrame:
    """Per text column: rows, distinct non-NULL values, NULLs, blanks and the ``top`` values."""
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    long = unpivot_columns(df, cols, "string")
    per_value = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("variable").agg(
        F.sum("n").alias("rows"),
        F.count("value").alias("distinct"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.sum(F.when(is_blank("value"), F.col("n")).otherwise(0)).alias("blank"))
    tops = top_values(per_value, "variable", "value", "n", k=top)
    out = counts.join(tops, "variable", "left").select(
        "variable", *[F.col(c).cast("long") for c in ("rows", "distinct", "missing", "blank")],
        F.coalesce(F.col("top"), F.lit("")).alias("top"))
    return _order_like(out, cols)


def profile_dates(df: DataFrame, cols: Sequence[str] | None = None, unit: str | None = None) -> DataFrame:
    """Per date column: distinct, missing, min, max and rank-based quantiles.

    Each non-NULL row gets the dense rank of its (optionally truncated) date; the
    linear quantile of these ranks over all rows is floored and mapped back to its date.
    Distinct dates are few (days in the covered years), so the rank window is small.
    """
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.DateType)]
    long = unpivot_columns(df, cols, "date")
    per_date = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = per_date.groupBy("variable").agg(
        F.count("value").alias("distinct"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    dated = per_date.where(F.col("value").isNotNull())
    if unit:
        dated = (dated.withColumn("value", F.date_trunc(unit, "value").cast("date"))
                 .groupBy("variable", "value").agg(F.sum("n").alias("n")))
    ranks = dated.withColumn("_rank", F.dense_rank().over(Window.partitionBy("variable").orderBy("value")))
    names = [n for n, _ in QUANTILES]
    probs = [p for _, p in QUANTILES]
    q = ranks.groupBy("variable").agg(F.percentile(F.col("_rank"), probs, F.col("n")).alias("_q"))
    q = q.select("variable", F.posexplode("_q").alias("_i", "_h")).withColumn("_rank", F.floor("_h").cast("int"))
    names_arr = F.array(*[F.lit(n) for n in names])
    q = q.withColumn("q", names_arr[F.col("_i")])
    dates = q.join(ranks.select("variable", "_rank", "value"), ["variable", "_rank"]).groupBy("variable").pivot(
        "q", names).agg(F.first("value"))
    out = counts.join(dates, "variable", "left").select(
        "variable", F.col("distinct").cast("long"), F.col("missing").cast("long"), "min", "max",
        *[F.col(n) for n in names])
    return _order_like(out, cols)


def column_kinds(df: DataFrame) -> list[tuple[str, int, str]]:
    """(column, position, kind) with kind numeric, text, date or other."""
    out = []
    for i, f in enumerate(df.schema.fields):
        t = f.dataType
        if isinstance(t, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType,
                          T.DecimalType)):
            kind = "numeric"
        elif isinstance(t, T.StringType):
            kind = "text"
        elif isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            kind = "date"
        else:
            kind = "other"
        out.append((f.name, i, kind))
    return out


def profile_columns(df: DataFrame, dictionary: DataFrame | None = None, name_col: str = "variable_name",
                    description_col: str = "description") -> DataFrame:
    """One row per column in input order: kind by type, rows, missing, distinct and a description.

    Columns are unpivoted per kind, so all counts come from one shuffle per kind.
    """
    spark = df.sparkSession
    kinds = column_kinds(df)
    parts = []
    for kind, cast in (("numeric", "double"), ("text", "string"), ("date", "timestamp")):
        cols = [c for c, _, k in kinds if k == kind]
        if not cols:
            continue
        long = unpivot_columns(df, cols, cast)
        missing = F.col("value").isNull()
        if kind == "numeric":
            missing = missing | F.isnan("value")
        per_value = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_value.groupBy("variable").agg(
            F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing"),
            F.count("value").alias("distinct")))
    meta = spark.createDataFrame(kinds, "variable string, position int, kind string")
    out = meta
    if parts:
        stats = parts[0]
        for p in parts[1:]:
            stats = stats.unionByName(p)
        out = meta.join(stats, "variable", "left")
    else:
        out = out.withColumns({"rows": F.lit(None).cast("long"), "missing": F.lit(None).cast("long"),
                               "distinct": F.lit(None).cast("long")})
    if dictionary is not None:
        desc = (dictionary.select(F.lower(F.col(name_col)).alias("_key"), F.col(description_col).alias("description"))
                .groupBy("_key").agg(F.min("description").alias("description")))
        out = out.withColumn("_key", F.lower("variable")).join(F.broadcast(desc), "_key", "left").drop("_key")
    else:
        out = out.withColumn("description", F.lit(None).cast("string"))
    return out.select("variable", "position", "kind", F.col("rows").cast("long"), F.col("missing").cast("long"),
                      F.col("distinct").cast("long"), F.coalesce("description", F.lit("")).alias("description")
                      ).orderBy("position")


def frequency(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-NULL value; share is over rows with a non-NULL value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    out = attach_one_row(counts, counts.agg(F.sum("n").alias("_total")))
    return out.withColumn("share", F.col("n") / F.col("_total")).drop("_total")


def missingness(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Per group (NULL group keys excluded): missing, total, percent missing and valid counts."""
    grouped = df
    for b in by:
        grouped = grouped.where(F.col(b).isNotNull())
    out = grouped.groupBy(*by).agg(F.count_if(F.col(col).isNull()).alias("missing"), F.count(F.lit(1)).alias("total"))
    return out.withColumns({"pct_missing": 100.0 * F.col("missing") / F.col("total"),
                            "valid": F.col("total") - F.col("missing")})


def cardinality_histogram(df: DataFrame, key: str, other: str) -> DataFrame:
    """How many non-NULL keys have k distinct non-NULL values of ``other``: (k, n_keys)."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.countDistinct(other).alias("k"))
    return per_key.groupBy("k").agg(F.count(F.lit(1)).alias("n_keys"))


def status_combinations(df: DataFrame, entity: str, col: str, sep: str = "-") -> DataFrame:
    """Per entity its sorted distinct non-NULL values joined by ``sep``; entities per combination."""
    per = df.groupBy(entity).agg(F.array_join(F.sort_array(F.collect_set(col)), sep).alias("statuses"))
    return per.groupBy("statuses").agg(F.count(F.lit(1)).alias("n_firms"))


def period_counts(df: DataFrame, time: str) -> DataFrame:
    """Rows per period plus a total row (period NULL, is_total true), via ROLLUP."""
    out = df.rollup(time).agg(F.count(F.lit(1)).alias("n"), F.grouping(time).alias("_g"))
    return out.select(F.col(time).alias("period"), (F.col("_g") == 1).alias("is_total"), "n")


def class_balance(df: DataFrame, time: str, label: str) -> DataFrame:
    """Per period: rows, label-1 rows, label-0 rows and the percent of label 1."""
    out = df.groupBy(F.col(time).alias("period")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_up"),
        F.count_if(F.col(label) == 0).alias("n_down"))
    return out.withColumn("pct_up", 100.0 * F.col("n_up") / F.col("n"))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row aggregate to every row (broadcast equi-join on a constant)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def span_distribution(df: DataFrame, entity: str, time: str, skip_first: bool = True, min_obs: int = 5,
                      min_count: int = 50) -> DataFrame:
    """Distribution of entities' spans from their second (or first) period to their last.

    Per (start, end): entities n, their share, length = end - start, keep when
    length + 1 >= min_obs or n >= min_count, and the summed share of kept spans.
    Entities with a single row are skipped when the first period is skipped.
    """
    w = Window.partitionBy(entity).orderBy(time)
    first_kept = 2 if skip_first else 1
    starts = (df.select(entity, time).withColumn("_r", F.row_number().over(w))
              .where(F.col("_r") == first_kept).select(entity, F.col(time).alias("start")))
    ends = df.groupBy(entity).agg(F.max(time).alias("end"))
    per = starts.join(ends, entity)
    spans = per.groupBy("start", "end").agg(F.count(F.lit(1)).alias("n"))
    spans = attach_one_row(spans, spans.agg(F.sum("n").alias("_all")))
    spans = spans.withColumn("share", F.col("n") / F.col("_all"))
    spans = spans.withColumn("length", (F.col("end") - F.col("start")).cast("int"))
    spans = spans.withColumn("keep", (F.col("length") + 1 >= min_obs) | (F.col("n") >= min_count))
    kept = spans.agg(F.coalesce(F.sum(F.when(F.col("keep"), F.col("n"))), F.lit(0)).alias("_kept"))
    spans = attach_one_row(spans, kept).withColumn("kept_share", F.col("_kept") / F.col("_all"))
    return spans.select(F.col("start").cast("int"), F.col("end").cast("int"), "n", "share", "length", "keep",
                        "kept_share")


FULL_PROFILE = ("distinct long, infinite long, zeros long, blank long, min double, max double, mean double, std double, total double, "
                "median double, p01 double, p05 double, p95 double, p99 double, first_date date, last_date date, median_date date, top string")
BOOLEAN_STATISTICS = ("zeros", "mean", "std", "total", "median", "p01", "p05", "p95", "p99")


def full_profile(df: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """One row per column with the statistics that suit its type; all others are NULL.

    Numbers and booleans (true is 1) are profiled together, so that a table needs one pass for
    them, one for its text and one for its dates. A column without values still has its counts.
    """
    spark = df.sparkSession
    kinds = [(f.name, n, "boolean" if isinstance(f.dataType, T.BooleanType) else kind)
             for f, (_, n, kind) in zip(df.schema.fields, column_kinds(df))]
    of = {kind: [c for c, _, k in kinds if k == kind] for kind in ("numeric", "boolean", "text", "date")}
    parts = []
    if of["numeric"] or of["boolean"]:
        numbers = profile_numeric(df.withColumns({c: F.col(c).cast("double") for c in of["boolean"]}), of["numeric"] + of["boolean"])
        known = ~F.col("variable").isin(of["boolean"])
        parts.append(numbers.select("variable", "missing", *[
            c if c in BOOLEAN_STATISTICS else F.when(known, F.col(c)).alias(c) for c in numbers.columns if c not in ("variable", "missing", "rows")]))
    if of["text"]:
        parts.append(profile_categorical(df, of["text"]).drop("rows"))
    if of["date"]:
        parts.append(profile_dates(df, of["date"]).select(
            "variable", "missing", "distinct", F.col("min").alias("first_date"), F.col("max").alias("last_date"), F.col("median").alias("median_date")))
    stats = spark.createDataFrame([], f"variable string, missing long, {FULL_PROFILE}")
    for part in parts:
        stats = stats.unionByName(part, allowMissingColumns=True)
    meta = spark.createDataFrame(kinds, "variable string, position int, kind string").join(df.agg(F.count("*").alias("rows")))
    out = meta.join(stats, "variable", "left")
    counts = {"missing": F.lit(True), "distinct": F.col("kind") != "boolean", "infinite": F.col("kind") == "numeric",
              "zeros": F.col("kind").isin("numeric", "boolean"), "blank": F.col("kind") == "text"}
    out = out.withColumns({c: F.when(F.col(c).isNull() & where, F.lit(0)).otherwise(F.col(c)) for c, where in counts.items()})
    if dictionary is None:
        dictionary = spark.createDataFrame([], "variable_name string, description string")
    names = dictionary.groupBy(F.lower("variable_name").alias("_key")).agg(F.min("description").alias("description"))
    out = out.join(F.broadcast(names), F.lower("variable") == F.col("_key"), "left").withColumn("description", F.coalesce("description", F.lit("")))
    fields = [f.split()[0] for f in FULL_PROFILE.split(", ")]
    return out.select("variable", "position", "kind", "rows", "missing", *fields, "description")
