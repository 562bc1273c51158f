"""The next-year EPS direction model: dependence between features and walk-forward fits.

Models are Spark ML pipelines fitted once per walk-forward fold on that fold's training
periods; each fit is a distributed job over the fold's rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.dependence import distance_correlation as dcor_table
from panelkit.operators.dependence import mutual_information as mi_table
from panelkit.operators.clustering import ward_clusters
from panelkit.operators.features import zero_fill
from panelkit.plans.features import dense_amounts, dictionary_descriptions, feature_matrix
from panelkit.plans.fundamentals import AMOUNT_COLUMNS, enriched_panel, firm_year_panel, model_sample_rows
from panelkit.plans.validation import exact_auc, walk_forward_folds
from panelkit.sources.stages import input_fingerprint, stored_stage
from panelkit.sources.tables import Tables

DEPENDENCE_FEATURES = ("revt", "ni", "at", "epspx")
KEYS = ("gvkey", "fyear", "period", "label")
# Fold models fitted at once; each fit is its own Spark job sharing the cluster.
FIT_PARALLELISM = 8


def sample_amounts(t: Tables, cols=DEPENDENCE_FEATURES) -> DataFrame:
    """Model-sample rows with the listed panel amounts, NULL as 0, in long form (period, row_id, feature, value, label)."""
    sample = model_sample_rows(enriched_panel(t)).select("gvkey", "fyear", "period", "label", *cols)
    sample = zero_fill(sample, cols).withColumn("row_id", F.concat_ws("_", "gvkey", F.col("fyear").cast("string")))
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
    return sample.select("period", "row_id", "label", F.explode(items).alias("s")).select(
        "period", "row_id", "label", "s.feature", "s.value")


def stored_sample_amounts(spark: SparkSession, root: str, cols=DEPENDENCE_FEATURES) -> DataFrame:
    """``sample_amounts`` written once as a stage and read back.

    The dependence measures join and rank this table several times; reading it from a
    stage keeps their plans short and lets a rerun after a lost executor start from it.
    """
    t = Tables(spark, root)
    fp = input_fingerprint(spark, [t.annual_funda, t.sec_submissions, t.firm_links],
                           {"stage": "sample_amounts", "cols": list(cols), "v": 1})
    return stored_stage(spark, "sample_amounts", fp, lambda: sample_amounts(t, cols))


def candidate_amounts(spark: SparkSession, root: str) -> DataFrame:
    """``stored_sample_amounts`` of every amount that the model's features are made from."""
    cols = dense_amounts(firm_year_panel(Tables(spark, root).annual_funda), list(AMOUNT_COLUMNS))
    return stored_sample_amounts(spark, root, tuple(cols))


def amount_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance correlation of every ordered pair of ``candidate_amounts``, computed once and stored."""
    amounts = candidate_amounts(spark, root)
    return stored_stage(spark, "amount_distances", input_fingerprint(spark, [amounts], {"v": 1}),
                        lambda: dcor_table(amounts.select("period", "row_id", "feature", "value")))


def amount_information(spark: SparkSession, root: str) -> DataFrame:
    """What each of ``candidate_amounts`` tells about the rise label, computed once and stored."""
    amounts = candidate_amounts(spark, root)
    return stored_stage(spark, "amount_information", input_fingerprint(spark, [amounts], {"v": 1}),
                        lambda: mi_table(amounts.select("row_id", "feature", "value", "label"), k=3))


def feature_columns(data: DataFrame) -> list[str]:
    return [c for c in data.columns if c not in (*KEYS, "eps_next_change")]


def balanced_weights(train: DataFrame) -> DataFrame:
    """Training rows with ``weight`` = n / (2 n_label), so both classes weigh the same in total.

    The per-label counts are one row per class and are joined by broadcast.
    """
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("_nl"))
    total = F.sum("_nl").over(Window.partitionBy())
    counts = counts.withColumn("weight", total / (2.0 * F.col("_nl"))).drop("_nl")
    return train.join(F.broadcast(counts), "label")


def fit_fold(train: DataFrame, features: list[str], params: dict) -> object:
    """A classifier pipeline fitted on one fold's training rows.

    ``params["learner"]`` picks the model: ``logistic`` (default; elastic-net logistic
    regression), ``forest`` (random forest without bootstrap) or ``boosting``
    (gradient-boosted trees on log loss). Both classes weigh the same in all of them.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    learner = params.get("learner", "logistic")
    train = balanced_weights(train.withColumn("label", F.col("label").cast("double")))
    if learner == "forest":
        model = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                       numTrees=int(params.get("numTrees", 50)), maxDepth=int(params.get("maxDepth", 5)),
                                       minInstancesPerNode=int(params.get("minInstancesPerNode", 1)),
                                       featureSubsetStrategy=str(params.get("featureSubsetStrategy", "sqrt")),
                                       bootstrap=False, seed=7)
    elif learner == "boosting":
        model = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                              maxIter=int(params.get("maxIter", 50)),
                              maxDepth=int(params.get("maxDepth", 3)), stepSize=float(params.get("stepSize", 0.1)),
                              subsamplingRate=float(params.get("subsamplingRate", 0.8)), seed=7)
    else:
        model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                   maxIter=int(params.get("maxIter", 20)),
                                   regParam=float(params.get("regParam", 0.01)),
                                   elasticNetParam=float(params.get("elasticNetParam", 0.0)), standardization=False)
    return Pipeline(stages=[assembler, model]).fit(train)


def fold_predictions(data: DataFrame, folds: DataFrame, params: dict | None = None,
                     features: list[str] | None = None, parallelism: int = FIT_PARALLELISM) -> tuple[DataFrame, dict]:
    """Per fold: fit on its training periods, score train, valid and test rows (probability of a rise).

    Folds are few (one per year of history) and independent, so their fits are submitted
    as concurrent Spark jobs (as Spark ML's cross-validation does with ``parallelism``);
    each fit is still a distributed job over its fold's rows.
    """
    params = params or {}
    features = features or feature_columns(data)
    fold_ids = [r.fold for r in folds.select("fold").distinct().orderBy("fold").collect()]
    rows = data.join(F.broadcast(folds.select("fold", "role", "period")), "period")

    def fit_one(f):
        return f, fit_fold(rows.where((F.col("fold") == f) & (F.col("role") == "train")), features, params)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(fold_ids)))) as pool:
        models = dict(pool.map(fit_one, fold_ids))
    outs = []
    for f in fold_ids:
        part = rows.where(F.col("fold") == f)
        scored = models[f].transform(part.withColumn("label", F.col("label").cast("double")))
        outs.append(scored.select("fold", "role", "gvkey", "fyear", "period", F.col("label").cast("int"),
                                  vector_to_array("probability")[1].alias("score")))
    return reduce(DataFrame.unionByName, outs), models


def modelling_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, str]:
    """The stored feature matrix, its walk-forward folds and the inputs' fingerprint.

    The feature matrix is only planned when its stage is missing: its plan is large, and
    every modelling query starts from it.
    """
    t = Tables(spark, root)
    fp = input_fingerprint(spark, [t.annual_funda, t.sec_submissions, t.firm_links], {"stage": "features", "v": 2})
    data = stored_stage(spark, "model_features", fp, lambda: feature_matrix(spark, root))
    folds = walk_forward_folds(data)
    return data, folds, fp


# ----------------------------------------------------------------------------------------
# Queries over a data folder.
# ----------------------------------------------------------------------------------------

def distance_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per ordered feature pair, the mean over periods of the bias-corrected distance correlation."""
    return dcor_table(stored_sample_amounts(spark, root).select("period", "row_id", "feature", "value"))


def mutual_information(spark: SparkSession, root: str) -> DataFrame:
    """Per feature, the nearest-neighbour estimate (k = 3) of its mutual information with the rise label."""
    return mi_table(stored_sample_amounts(spark, root).select("row_id", "feature", "value", "label"), k=3)


def walk_forward_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, a logistic model fitted on the training periods; rise probabilities for every role's rows."""
    data, folds, _ = modelling_inputs(spark, root)
    preds, _ = fold_predictions(data, folds)
    return preds


def feature_groups(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The model's amounts in at most k clusters, by Ward linkage over rows of the distance-correlation matrix."""
    return ward_clusters(amount_distances(spark, root), k)


def importance_table(shap: DataFrame, top: int = 5) -> DataFrame:
    """Mean |attribution| per fold (and -1 for all folds), true class and feature, with its rank."""
    per = shap.groupBy("fold", "label", "feature").agg(F.avg(F.abs("shap")).alias("importance"))
    overall = shap.groupBy("label", "feature").agg(F.avg(F.abs("shap")).alias("importance")).withColumn(
        "fold", F.lit(-1))
    both = per.unionByName(overall)
    w = Window.partitionBy("fold", "label").orderBy(F.col("importance").desc(), "feature")
    both = both.withColumn("rank", F.row_number().over(w))
    return both.withColumn("top", F.col("rank") <= top).select("fold", "label", "feature", "importance", "rank",
                                                              "top")


def representatives(groups: DataFrame, mi: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Each group's members ranked by mutual information, the first flagged as representative.

    ``groups`` is (feature, cluster) and ``mi`` is (feature, mi); both have one row per
    feature. Ties in information go to the smaller feature name. Descriptions come from
    the variable dictionary by lower-cased name; a derived column (``at_pc``) takes its
    base amount's description.
    """
    w = Window.partitionBy("cluster").orderBy(F.col("mi").desc(), "feature")
    out = groups.join(mi, "feature", "left").fillna(0.0, ["mi"]).withColumn("rank", F.row_number().over(w))
    out = out.withColumn("representative", F.col("rank") == 1)
    if dictionary is not None:
        desc = dictionary_descriptions(dictionary)
        out = out.join(F.broadcast(desc), F.lower(F.split("feature", "_")[0]) == F.col("_key"), "left").drop("_key")
    else:
        out = out.withColumn("description", F.lit(None).cast("string"))
    return out.select("cluster", "feature", "mi", "rank", "representative", "description")


def attribution_spread(shap: DataFrame, buckets: int = 10) -> DataFrame:
    """Per feature and value bucket, how the feature's attributions are spread.

    Bucket bounds are approximate per-feature quantiles of the value (one distributed
    aggregate; the bounds table has ``buckets`` rows per feature and is broadcast). Each
    (feature, bucket) then gets row count, value range, mean attribution and the 10th,
    50th and 90th percentiles of attribution, all as distributed aggregates.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = shap.groupBy("feature").agg(F.percentile_approx("value", probs, 10000).alias("_b"))
    rows = shap.join(F.broadcast(bounds), "feature")
    bucket = F.expr("size(filter(_b, q -> q < value))")
    rows = rows.withColumn("bucket", bucket.cast("int"))
    return rows.groupBy("feature", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("value_min"), F.max("value").alias("value_max"),
        F.avg("shap").alias("shap_mean"),
        F.percentile_approx("shap", [0.1, 0.5, 0.9], 10000).alias("_q")).select(
        "feature", "bucket", "n", "value_min", "value_max", "shap_mean", F.col("_q")[0].alias("shap_p10"),
        F.col("_q")[1].alias("shap_p50"), F.col("_q")[2].alias("shap_p90"))


def attribution_pairs(shap: DataFrame, top: int = 5, tail: float = 0.01) -> DataFrame:
    """For the ``top`` features by mean |attribution|: per row and ordered pair (a, b), a != b,
    a's attribution next to the values of a and b, each clipped to its fold's tail quantiles.

    Only the top features are paired, so each row yields top x (top - 1) rows. Clip
    bounds are approximate per-(fold, feature) quantiles, a table of folds x top rows.
    """
    w = Window.orderBy(F.col("imp").desc(), "feature")
    tops = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("imp")).withColumn("_r", F.row_number().over(w))
    names = [r.feature for r in tops.where(F.col("_r") <= top).select("feature").collect()]
    rows = shap.where(F.col("feature").isin(names))
    qs = rows.groupBy("fold", "feature").agg(
        F.percentile_approx("value", [tail, 1 - tail], 10000).alias("_vb"),
        F.percentile_approx("shap", [tail, 1 - tail], 10000).alias("_sb"))
    rows = rows.join(F.broadcast(qs), ["fold", "feature"]).select(
        "fold", "gvkey", "fyear", "feature",
        F.least(F.greatest("value", F.col("_vb")[0]), F.col("_vb")[1]).alias("value"),
        F.least(F.greatest("shap", F.col("_sb")[0]), F.col("_sb")[1]).alias("shap"))
    left = rows.select("fold", "gvkey", "fyear", F.col("feature").alias("feature_a"), F.col("shap").alias("shap_a"),
                       F.col("value").alias("value_a"))
    right = rows.select("fold", "gvkey", "fyear", F.col("feature").alias("feature_b"), F.col("value").alias("value_b"))
    pairs = left.join(right, ["fold", "gvkey", "fyear"]).where(F.col("feature_a") != F.col("feature_b"))
    return pairs.select("fold", "gvkey", "fyear", "feature_a", "feature_b", "shap_a", "value_a", "value_b")


def group_representatives(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Feature groups with members ranked by information about the rise label, and descriptions."""
    return representatives(feature_groups(spark, root, k), amount_information(spark, root),
                           Tables(spark, root).var_dictionary)


LEARNERS = ("logistic", "forest", "boosting")


def learner_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean validation and test AUC over walk-forward folds for each learner at its default settings."""
    data, folds, _ = modelling_inputs(spark, root)

    def score(learner: str):
        preds, _ = fold_predictions(data, folds, {"learner": learner})
        auc = exact_auc(preds.where(F.col("role").isin("valid", "test")))
        return auc.groupBy("role").agg(F.avg("auc").alias("auc")).withColumn("learner", F.lit(learner))

    with ThreadPoolExecutor(max_workers=len(LEARNERS)) as pool:
        parts = list(pool.map(score, LEARNERS))
    both = reduce(DataFrame.unionByName, parts)
    return both.groupBy("learner").pivot("role", ["valid", "test"]).agg(F.first("auc")).select(
        "learner", F.col("valid").alias("mean_valid_auc"), F.col("test").alias("mean_test_auc"))
