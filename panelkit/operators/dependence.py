"""Dependence measures between firm-year amounts, computed without pairing rows.

Distance correlation: the bias-corrected (U-centred) squared distance covariance of
two univariate samples needs, besides plain sums, the row sums of |x_i - x_j| and the
cross sum of |x_i - x_j| |y_i - y_j| over all pairs. Row sums come from prefix sums
over the sorted values. The cross sum is 4C - D where D is a plain sum and C sums
(x_i - x_j)(y_i - y_j) over pairs with j below i in both x and y: a two-dimensional
dominance sum, taken by splitting places in x order into binary levels, so that each level
is a one-dimensional prefix sum in y order (the order-statistics tree algorithm of Huo and
Szekely, 2016). Tasks take these sums over chunks of rows, so that none holds a large
group, and no pair of rows is formed.

Mutual information between a continuous feature and a discrete label uses the
nearest-neighbour estimator (Ross, 2014). In one dimension the k nearest same-class
neighbours are among the k ranks on either side; the count of all points within the
k-th neighbour distance is a difference of two prefix counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.order_stats import prefix_sums, ranked

EULER_GAMMA = 0.5772156649015329
# Rows of a period that are taken together; a task holds two such chunks at most.
CHUNK = 200_000
# A task correlates the features of two sets of this size.
FEATURES_A_SET = 16


def digamma(x: Column) -> Column:
    """psi(x) for x >= 1: shifted by six, then the asymptotic series (error below 1e-12)."""
    shift = sum((F.lit(1.0) / (x + k) for k in range(6)), F.lit(0.0))
    z = x + 6
    series = F.log(z) - 0.5 / z - 1 / (12 * z ** 2) + 1 / (120 * z ** 4) - 1 / (252 * z ** 6)
    return series - shift


def _row_sums(long: DataFrame, group: list[str]) -> DataFrame:
    """Per row: a_i = sum over j of |v_i - v_j| within its group."""
    ordered = prefix_sums(long.withColumn("_one", F.lit(1)), group, ["value", "row_id"], ["_one", "value"])
    totals = long.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("S"))
    out = ordered.join(F.broadcast(totals), group)
    cnt_b, sum_b = F.col("_one_below"), F.col("value_below")
    v = F.col("value")
    a = (cnt_b * v - sum_b) + ((F.col("S") - sum_b - v) - (F.col("n") - 1 - cnt_b) * v)
    return out.select(*group, "row_id", "value", a.alias("a"))


def _omega(n: Column, cross: Column, sum_ab: Column, a_tot: Column, b_tot: Column) -> Column:
    """Unbiased squared distance covariance from the pair cross sum, row-sum products and totals."""
    return (cross - 2.0 / (n - 2) * sum_ab + a_tot * b_tot / ((n - 1) * (n - 2))) / (n * (n - 3))


def distance_products(x: np.ndarray, y: np.ndarray) -> float:
    """The sum of |x_i - x_j| |y_i - y_j| over all i and j, in O(n log n)."""
    n = len(x)
    order = np.argsort(x, kind="stable")
    x, y = x[order], y[order]
    size = 1 << max(n - 1, 1).bit_length()
    values = np.zeros((4, size))
    values[:, :n] = np.ones(n), x, y, x * y
    # Places in x order, sorted by y within ever smaller blocks of places.
    at = np.append(np.argsort(y, kind="stable"), np.arange(n, size))[None]
    below = 0.0
    while (half := at.shape[1] // 2) > 0:
        upper = (at & half) > 0
        one, vx, vy, vxy = found = values[:, at]
        n_low, x_low, y_low, xy_low = np.cumsum(np.where(upper, 0.0, found), axis=2)
        below += np.sum((n_low * vxy - vx * y_low - vy * x_low + one * xy_low)[upper])
        at = np.stack([at[~upper].reshape(-1, half), at[upper].reshape(-1, half)], 1).reshape(-1, half)
    return 4 * below - 2 * n * (x @ y) + 2 * x.sum() * y.sum()


def distance_correlation(long: DataFrame, period: str = "period", min_rows: int = 4, chunk: int = CHUNK) -> DataFrame:
    """Mean over periods of the bias-corrected distance correlation of every ordered feature pair.

    ``long`` has (period, row_id, feature, value) with non-NULL values, every feature once for each
    row. Per period with at least ``min_rows`` rows: dcor^2 = Omega(x, y) / sqrt(Omega(x, x) Omega(y, y));
    NaN becomes 1, negatives 0, then the square root. Result: (feature_a, feature_b, dcor).

    A task takes the pairs between two sets of features. Periods of over ``chunk`` rows are dealt into
    chunks, and a task sees two of them: each pair of rows is in one pair of chunks, and pairs
    within a chunk, which are in all pairs of chunks that it belongs to, are taken off again.
    """
    # dcor is unchanged by shifting and scaling each variable; standardizing keeps the
    # sums below of comparable size, so their differences lose little precision.
    scale = long.groupBy(period, "feature").agg(F.count("*").alias("_rows"), F.avg("value").alias("_mu"), F.stddev_pop("value").alias("_sd"))
    scale = scale.where(F.col("_rows") >= min_rows)
    long = long.join(F.broadcast(scale), [period, "feature"]).withColumn(
        "value", F.coalesce(F.try_divide(F.col("value") - F.col("_mu"), F.when(F.col("_sd") > 0, F.col("_sd"))),
                            F.lit(0.0))).select(period, "feature", "row_id", "value")
    names = sorted(r.feature for r in scale.select("feature").distinct().collect())
    sets = [range(k, min(k + FEATURES_A_SET, len(names))) for k in range(0, len(names), FEATURES_A_SET)]

    rows = _row_sums(long, [period, "feature"]).groupBy(period, "row_id").agg(
        F.sort_array(F.collect_list(F.struct("feature", "value", "a"))).alias("_f"))
    chunks = scale.groupBy(period).agg(F.ceil(F.max("_rows") / chunk).cast("int").alias("_k"))
    own = F.pmod(F.xxhash64("row_id"), "_k").cast("int")
    rows = rows.join(F.broadcast(chunks), period).select(
        period, "_k", own.alias("_own"), F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_other"), "_f.value", "_f.a")
    rows = rows.withColumns({"_c": F.least("_own", "_other"), "_d": F.greatest("_own", "_other")})
    parts = [F.struct(F.lit(i).alias("s"), F.lit(j).alias("t"),
                      *[F.concat(*[F.slice(c, sets[m].start + 1, len(sets[m])) for m in sorted({i, j})]).alias(c) for c in ("value", "a")])
             for i in range(len(sets)) for j in range(i, len(sets))]
    if not parts:
        return long.sparkSession.createDataFrame([], "feature_a string, feature_b string, dcor double")
    n_tasks = int(long.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.select(period, "_k", "_c", "_d", F.explode(F.array(*parts)).alias("_p")).select(
        period, "_k", "_c", "_d", "_p.*").repartition(n_tasks, period, "_c", "_d", "s", "t")

    def sums(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        when, k, c, d, s, t = key
        x, a = (np.stack(found[v]).T for v in ("value", "a"))
        places = [f for m in sorted({int(s), int(t)}) for f in sets[m]]
        alone = c == d
        out = []
        for i, f in enumerate(places):
            for j, g in enumerate(places):
                if f <= g and (s == t or (f in sets[s]) != (g in sets[s])):
                    # A chunk is in k - 1 pairs with others, and counts once.
                    cross = distance_products(x[i], x[j]) * (2 - k if alone else 1)
                    out.append((when, names[f], names[g], cross, *((len(x[i]), a[i] @ a[j], a[i].sum(), a[j].sum()) if alone else (0, 0.0, 0.0, 0.0))))
        return pd.DataFrame(out, columns=["period", "fa", "fb", "cross", "n", "sab", "atot", "btot"])

    kind = long.schema[period].dataType.simpleString()
    found = dealt.groupBy(period, "_k", "_c", "_d", "s", "t").applyInPandas(
        sums, f"period {kind}, fa string, fb string, cross double, n double, sab double, atot double, btot double")
    n = F.col("n")
    stats = found.groupBy("period", "fa", "fb").agg(*[F.sum(c).alias(c) for c in ("cross", "n", "sab", "atot", "btot")]).select(
        "period", "fa", "fb", _omega(n, F.col("cross"), F.col("sab"), F.col("atot"), F.col("btot")).alias("omega")).checkpoint()
    own = stats.where("fa = fb")
    sa = own.select("period", "fa", F.col("omega").alias("oa"))
    sb = own.select("period", "fb", F.col("omega").alias("ob"))
    stats = stats.where("fa < fb").join(F.broadcast(sa), ["period", "fa"]).join(F.broadcast(sb), ["period", "fb"])
    r2 = F.try_divide(F.col("omega"), F.sqrt(F.col("oa") * F.col("ob")))
    r2 = F.when(r2.isNull() | F.isnan(r2), F.lit(1.0)).when(r2 < 0, F.lit(0.0)).otherwise(r2)
    mean = stats.withColumn("dcor", F.sqrt(r2)).groupBy("fa", "fb").agg(F.avg("dcor").alias("dcor"))
    return mean.select(F.col("fa").alias("feature_a"), F.col("fb").alias("feature_b"), "dcor").unionByName(
        mean.select(F.col("fb").alias("feature_a"), F.col("fa").alias("feature_b"), "dcor"))


def mutual_information(long: DataFrame, k: int = 3, stretch: int = 100_000) -> DataFrame:
    """Per feature, the nearest-neighbour estimate of its mutual information with a discrete label.

    ``long`` has (row_id, feature, value, label). Rows whose label occurs once are left
    out. psi(N) + mean psi(k_i) - mean psi(N_label) - mean psi(m_i), floored at 0, where
    k_i = min(k, N_label - 1) and m_i counts all points (itself included) strictly
    closer than the k_i-th nearest same-label neighbour. Tied values are ordered by a
    fixed position (an infinitesimal jitter): distance is compared on (|dv|, |dpos|).
    """
    counts = long.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("n_label")).where("n_label > 1")
    rows = long.select("feature", "label", "row_id", "value").join(F.broadcast(counts), ["feature", "label"])
    # Position within the feature (ties in a fixed order), then rank within the label.
    rows = ranked(rows, "feature", "value", ties=["row_id"], few_groups=True).withColumnRenamed("_rank", "t")
    rows = ranked(rows.withColumn("_g", F.struct("feature", "label")), "_g", "t", few_groups=True)
    # Stretches of ranks, each with the k next ranks on either side that belong to other stretches.
    home = F.floor(F.col("_rank") / stretch)
    ends = F.array_distinct(F.array(*[F.floor((F.col("_rank") + o) / stretch) for o in (-k, 0, k)]))
    spread = rows.select("*", home.alias("_home"), F.explode(ends).alias("_at"))
    w = Window.partitionBy("_g", "_at").orderBy("_rank")
    seen = F.struct("value", "t")
    near = F.array(*[F.lag(seen, o).over(w) for o in range(1, k + 1)], *[F.lead(seen, o).over(w) for o in range(1, k + 1)])
    rows = spread.withColumn("_near", near).where(F.col("_at") == F.col("_home"))
    away = F.transform(F.filter("_near", lambda s: s.isNotNull()), lambda s: F.struct(
        F.abs(s["value"] - F.col("value")).alias("a"), F.abs(s["t"] - F.col("t")).alias("b"), s["t"].alias("tk")))
    k_i = F.least(F.lit(k), F.col("n_label") - 1)
    dist = rows.select("feature", "row_id", "value", "t", "n_label", k_i.alias("k_i"), F.element_at(F.sort_array(away), k_i.cast("int")).alias("_kth"))
    dist = dist.select("feature", "row_id", "value", "t", "n_label", "k_i", "_kth.*")
    # All points between a row and its neighbour are closer. On the other side those are that are nearer than the
    # neighbour, and, if the neighbour has the same value, only those of this value.
    up, tied = F.col("tk") > F.col("t"), F.col("a") == 0
    mirrored = F.when(up, F.col("value") - F.col("a")).otherwise(F.col("value") + F.col("a"))
    kind = F.when(up == tied, 0).otherwise(2)
    ask = F.struct("t", "tk", "b", "n_label", "k_i", up.alias("up"), tied.alias("tied"))
    asks = dist.select("feature", mirrored.alias("value"), kind.alias("_kind"), "row_id", F.lit(0).alias("w"), ask.alias("_ask"))
    data = dist.select("feature", "value", F.lit(1).alias("_kind"), "row_id", F.lit(1).alias("w"), F.lit(None).cast(asks.schema["_ask"].dataType).alias("_ask"))
    counted = prefix_sums(data.unionByName(asks), ["feature"], ["value", "_kind", "row_id"], ["w"]).where("_kind != 1")
    per_row = counted.select("feature", "_ask.*", F.col("w_below").alias("end"))
    low = F.when(F.col("tied"), F.greatest(F.col("t") - F.col("b"), "end")).otherwise(F.col("end"))
    high = F.when(F.col("tied"), F.least(F.col("t") + F.col("b") - 1, "end")).otherwise(F.col("end"))
    per_row = per_row.withColumn("m", F.when(F.col("up"), F.col("tk") - 1 - low).otherwise(high - F.col("tk")))
    out = per_row.groupBy("feature").agg(
        F.count(F.lit(1)).cast("double").alias("N"), F.avg(digamma(F.col("k_i").cast("double"))).alias("pk"),
        F.avg(digamma(F.col("n_label").cast("double"))).alias("pn"),
        F.avg(digamma(F.col("m").cast("double"))).alias("pm"))
    mi = digamma(F.col("N")) + F.col("pk") - F.col("pn") - F.col("pm")
    return out.select("feature", F.greatest(mi, F.lit(0.0)).alias("mi"))
