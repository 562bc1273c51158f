"""Walk-forward validation over the model sample: folds, threshold metrics, exact AUC and threshold search.

Folds are defined on the sample's periods (years), so the fold table is tiny; every
metric is an aggregation of the sample rows joined to their folds. The exact AUC uses
distributed prefix sums over distinct scores, and the threshold search buckets scores
onto the 0.001 grid, so neither gathers a fold's rows in one task.

Until a model is fitted, the score is a stand-in: the logistic function of the change
in EPS from the firm's previous panel row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.order_stats import prefix_sums
from panelkit.operators.panel import add_lags
from panelkit.operators.profile import attach_one_row
from panelkit.plans.fundamentals import (
    MODEL_SAMPLE_CTE,
    enriched_panel,
    model_sample_rows,
)
from panelkit.sources.tables import Tables

N_TRAIN, N_VALID = 2, 1
GRID = 1000
ROLES = ("train", "valid", "test")
METRICS = ("f1", "precision", "recall", "accuracy")


def scored_sample(t: Tables) -> DataFrame:
    """Model-sample rows (gvkey, fyear, period, label) with the stand-in score."""
    panel = add_lags(enriched_panel(t), "gvkey", "fyear", ["epspx"], fill=None)
    d = F.col("epspx") - F.col("epspx_lag1")
    score = F.when(d.isNull(), F.lit(0.5)).otherwise(1.0 / (1.0 + F.exp(-d)))
    return model_sample_rows(panel).select("gvkey", "fyear", "period", "label", score.alias("score"))


def walk_forward_folds(sample: DataFrame, n_train: int = N_TRAIN, n_valid: int = N_VALID) -> DataFrame:
    """(fold, role, period, n): forward folds over the sample's periods, the last period held out.

    Over all periods but the last, fold f trains on periods f .. f+n_train-1 and
    validates on the next n_valid; its test period is the one after. Only whole folds.
    """
    counts = sample.groupBy("period").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct period: a handful of years, so a global window is cheap.
    idx = counts.withColumns({"_i": F.row_number().over(Window.orderBy("period")) - 1,
                              "_m": F.count(F.lit(1)).over(Window.partitionBy())})
    offsets = [(k, "train") for k in range(n_train)] + [(n_train + k, "valid") for k in range(n_valid)] + \
              [(n_train + n_valid, "test")]
    roles = F.array(*[F.struct(F.lit(k).alias("off"), F.lit(r).alias("role")) for k, r in offsets])
    span = n_train + n_valid
    out = idx.select("period", "n", "_i", "_m", F.explode(roles).alias("r"))
    out = out.withColumn("fold", (F.col("_i") - F.col("r.off")).cast("int"))
    last_fold = F.col("_m") - 1 - span
    out = out.where((F.col("fold") >= 0) & (F.col("fold") <= last_fold))
    return out.select("fold", F.col("r.role").alias("role"), F.col("period").cast("int"), F.col("n").cast("long"))


def fold_rows(sample: DataFrame, folds: DataFrame) -> DataFrame:
    """Sample rows once per (fold, role) whose period they fall in."""
    return sample.join(F.broadcast(folds.select("fold", "role", "period")), "period")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def metrics_at(rows: DataFrame, threshold: Column) -> DataFrame:
    """Per (fold, role): f1, precision, recall and accuracy when score >= threshold predicts 1."""
    pred = F.col("score") >= threshold
    pos = F.col("label") == 1
    counts = rows.groupBy("fold", "role").agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count(F.lit(1)).alias("rows"),
        F.count_if(pred == pos).alias("correct"))
    p = _ratio(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    r = _ratio(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    out = counts.withColumns({"precision": p, "recall": r})
    out = out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    return out.withColumn("accuracy", F.col("correct") / F.col("rows")).select(
        "fold", "role", "f1", "precision", "recall", "accuracy")


def exact_auc(rows: DataFrame) -> DataFrame:
    """Per (fold, role): P(score of a label-1 row > score of a label-0 row), ties one half.

    NULL when either class is absent.
    """
    per_score = rows.groupBy("fold", "role", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"))
    below = prefix_sums(per_score, ["fold", "role"], "score", ["neg"])
    wins = F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))
    out = below.groupBy("fold", "role").agg(F.sum(wins).alias("_w"), F.sum("pos").alias("_p"),
                                           F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_w") / (F.col("_p") * F.col("_n")))
    return out.select("fold", "role", auc.cast("double").alias("auc"))


def grid_index(score: Column, size: int = GRID) -> Column:
    """Largest i in 0..size-1 with i * (1/size) <= score (the grid thresholds a score reaches); -1 if none."""
    step = 1.0 / size
    b = F.floor(score * size).cast("int")
    b = F.when(b * step > score, b - 1).otherwise(b)
    b = F.when((b + 1) * step <= score, b + 1).otherwise(b)
    return F.least(F.greatest(b, F.lit(-1)), F.lit(size - 1))


def threshold_search(rows: DataFrame, size: int = GRID) -> DataFrame:
    """One row: the lowest grid threshold maximizing the mean over folds of validation F1, and that mean."""
    valid = rows.where(F.col("role") == "valid").withColumn("_b", grid_index(F.col("score"), size))
    counts = valid.groupBy("fold", "_b").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                             F.count_if(F.col("label") != 1).alias("neg"))
    grid = (valid.select("fold").distinct()
            .select("fold", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_b")))
    full = grid.join(counts, ["fold", "_b"], "left").fillna(0, ["pos", "neg"])
    at_or_above = Window.partitionBy("fold").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("fold")
    # Rows whose score reaches no threshold (index -1) still count as positives missed.
    below_grid = counts.where(F.col("_b") < 0).groupBy("fold").agg(F.sum("pos").alias("_pos_low"))
    full = full.join(below_grid, "fold", "left").fillna(0, ["_pos_low"])
    full = full.withColumns({"tp": F.sum("pos").over(at_or_above), "fp": F.sum("neg").over(at_or_above),
                             "P": F.sum("pos").over(total) + F.col("_pos_low")})
    p = _ratio(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    r = _ratio(F.col("tp").cast("double"), F.col("P").cast("double"))
    f1 = full.withColumns({"_p": p, "_r": r}).withColumn(
        "f1", _ratio(2 * F.col("_p") * F.col("_r"), F.col("_p") + F.col("_r")))
    mean = f1.groupBy("_b").agg(F.round(F.avg("f1"), 12).alias("mean_f1"))
    best = mean.orderBy(F.col("mean_f1").desc(), F.col("_b").asc()).limit(1)
    return best.select((F.col("_b") * (1.0 / size)).alias("threshold"), "mean_f1")


def long_metrics(m: DataFrame, threshold: Column) -> DataFrame:
    return m.select("fold", "role", threshold.cast("double").alias("at_threshold"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(k).alias("value")) for k in METRICS])).alias("s")).select(
        "fold", "role", "s.metric", "at_threshold", "s.value")


def scores_table(rows: DataFrame, best: DataFrame) -> DataFrame:
    """Each metric per fold and role at the best threshold and at 0.5, AUC, and fold -1 means."""
    t_row = best.select(F.col("threshold").alias("_t"))
    with_best = attach_one_row(rows, t_row)
    at_best = attach_one_row(metrics_at(with_best, F.col("_t")), t_row)
    at_best = long_metrics(at_best, F.col("_t"))
    at_half = long_metrics(metrics_at(rows, F.lit(0.5)), F.lit(0.5))
    auc = exact_auc(rows).select("fold", "role", F.lit("auc").alias("metric"),
                                 F.lit(None).cast("double").alias("at_threshold"), F.col("auc").alias("value"))
    per_fold = at_best.unionByName(at_half).unionByName(auc)
    means = per_fold.groupBy("role", "metric", "at_threshold").agg(F.avg("value").alias("value"))
    means = means.select(F.lit(-1).alias("fold"), "role", "metric", "at_threshold", "value")
    return per_fold.select(F.col("fold").cast("int"), "role", "metric", "at_threshold", "value").unionByName(
        means.select(F.col("fold").cast("int"), "role", "metric", "at_threshold", "value"))


def folded(t: Tables) -> tuple[DataFrame, DataFrame]:
    sample = scored_sample(t)
    folds = walk_forward_folds(sample)
    return fold_rows(sample, folds), folds


# ----------------------------------------------------------------------------------------
# Queries over a data folder.
# ----------------------------------------------------------------------------------------

def rolling_folds(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward folds over the model sample's periods: two training, one validation and one test period."""
    return walk_forward_folds(scored_sample(Tables(spark, root)))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per fold and role, F1, precision, recall and accuracy of the stand-in score at threshold 0.5."""
    rows, _ = folded(Tables(spark, root))
    return metrics_at(rows, F.lit(0.5)).select(F.col("fold").cast("int"), "role", "f1", "precision", "recall",
                                               "accuracy")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per fold and role, the exact area under the ROC curve of the stand-in score."""
    rows, _ = folded(Tables(spark, root))
    return exact_auc(rows).select(F.col("fold").cast("int"), "role", "auc")


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The 0.001-grid threshold maximizing mean validation F1 over folds."""
    rows, _ = folded(Tables(spark, root))
    return threshold_search(rows)


def fold_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each metric per fold and role at the best threshold and at 0.5, with means over folds."""
    rows, _ = folded(Tables(spark, root))
    return scores_table(rows, threshold_search(rows))


# Reference SQL (DuckDB over the raw tables).

SCORED_CTE = MODEL_SAMPLE_CTE + """,
prev AS (SELECT gvkey, fyear, lag(epspx) OVER (PARTITION BY gvkey ORDER BY fyear) AS eps_prev FROM panel),
scored AS (
  SELECT s.gvkey, s.fyear, s.period, s.label,
         CASE WHEN s.epspx - p.eps_prev IS NULL THEN 0.5 ELSE 1.0 / (1.0 + exp(-(s.epspx - p.eps_prev))) END AS score
  FROM sample s JOIN prev p USING (gvkey, fyear)
),
per AS (SELECT period, count(*) AS n, row_number() OVER (ORDER BY period) - 1 AS i, count(*) OVER () AS m
        FROM scored GROUP BY period),
folds AS (
  SELECT CAST(f.fold AS INTEGER) AS fold, f.role, CAST(per.period AS INTEGER) AS period, per.n
  FROM per JOIN (
    SELECT p.i - o.off AS fold, o.role, p.period FROM per p,
      (VALUES (0, 'train'), (1, 'train'), (2, 'valid'), (3, 'test')) o(off, role)
  ) f ON f.period = per.period
  WHERE f.fold >= 0 AND f.fold <= per.m - 4
),
rows AS (SELECT f.fold, f.role, s.* FROM scored s JOIN folds f USING (period))"""

_METRICS_SELECT = """
  SELECT fold, role, prec AS precision, rec AS recall,
         CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1, acc AS accuracy
  FROM (
    SELECT fold, role,
      CASE WHEN count(*) FILTER (WHERE score >= {t}) = 0 THEN 0.0
           ELSE count(*) FILTER (WHERE score >= {t} AND label = 1) * 1.0 / count(*) FILTER (WHERE score >= {t}) END
        AS prec,
      CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN 0.0
           ELSE count(*) FILTER (WHERE score >= {t} AND label = 1) * 1.0 / count(*) FILTER (WHERE label = 1) END AS rec,
      count(*) FILTER (WHERE (score >= {t}) = (label = 1)) * 1.0 / count(*) AS acc
    FROM {src} GROUP BY fold, role)"""

ROLLING_FOLDS_SQL = "WITH" + SCORED_CTE + "\nSELECT fold, role, period, n FROM folds"

CLASSIFICATION_METRICS_SQL = "WITH" + SCORED_CTE + "\nSELECT fold, role, f1, precision, recall, accuracy FROM (" + \
    _METRICS_SELECT.format(t="0.5", src="rows") + ")"

_AUC_SELECT = """
  SELECT fold, role,
    CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label <> 1) > 0 THEN
      sum(CASE WHEN label = 1 THEN nb + 0.5 * ne END) / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label <> 1))
    END AS auc
  FROM (
    SELECT r.*,
      (SELECT count(*) FROM rows q WHERE q.fold = r.fold AND q.role = r.role AND q.label <> 1 AND q.score < r.score) AS nb,
      (SELECT count(*) FROM rows q WHERE q.fold = r.fold AND q.role = r.role AND q.label <> 1 AND q.score = r.score) AS ne
    FROM rows r)
  GROUP BY fold, role"""

ROC_AUC_SQL = "WITH" + SCORED_CTE + "\nSELECT fold, role, CAST(auc AS DOUBLE) AS auc FROM (" + _AUC_SELECT + ")"

_BEST_CTE = SCORED_CTE + """,
grid AS (SELECT i, i * 0.001 AS t FROM range(0, 1000) g(i)),
vf AS (
  SELECT v.fold, g.i, g.t,
    count(*) FILTER (WHERE v.score >= g.t AND v.label = 1) AS tp,
    count(*) FILTER (WHERE v.score >= g.t AND v.label <> 1) AS fp,
    count(*) FILTER (WHERE v.label = 1) AS p
  FROM (SELECT * FROM rows WHERE role = 'valid') v, grid g GROUP BY v.fold, g.i, g.t
),
vf1 AS (
  SELECT i, t, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM (
    SELECT i, t, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS pr,
           CASE WHEN p = 0 THEN 0.0 ELSE tp * 1.0 / p END AS rc FROM vf)
),
best AS (SELECT t AS threshold, round(avg(f1), 12) AS mean_f1 FROM vf1 GROUP BY i, t
         ORDER BY mean_f1 DESC, i ASC LIMIT 1)"""

BEST_THRESHOLD_SQL = "WITH" + _BEST_CTE + "\nSELECT CAST(threshold AS DOUBLE) AS threshold, mean_f1 FROM best"

FOLD_SCORES_SQL = "WITH" + _BEST_CTE + """,
mb AS (""" + _METRICS_SELECT.format(t="(SELECT threshold FROM best)", src="rows") + """),
mh AS (""" + _METRICS_SELECT.format(t="0.5", src="rows") + """),
au AS (""" + _AUC_SELECT + """),
per_fold AS (
  SELECT fold, role, unnest(['f1', 'precision', 'recall', 'accuracy']) AS metric,
         (SELECT threshold FROM best) AS at_threshold, unnest([f1, precision, recall, accuracy]) AS value FROM mb
  UNION ALL
  SELECT fold, role, unnest(['f1', 'precision', 'recall', 'accuracy']), 0.5,
         unnest([f1, precision, recall, accuracy]) FROM mh
  UNION ALL SELECT fold, role, 'auc', NULL, CAST(auc AS DOUBLE) FROM au
)
SELECT CAST(fold AS INTEGER) AS fold, role, metric, CAST(at_threshold AS DOUBLE) AS at_threshold, value FROM per_fold
UNION ALL
SELECT -1, role, metric, CAST(at_threshold AS DOUBLE), avg(value) FROM per_fold GROUP BY role, metric, at_threshold"""

