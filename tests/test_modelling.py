"""Walk-forward fits and tables of attributions on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelkit.plans import modelling
from panelkit.plans.features import base_amount


@pytest.fixture(scope="module")
def small(spark):
    return "/".join([__import__("os").environ["TEST_DATA_DIR"], "sf0.001"])


def test_predictions_cover_every_fold_role_row(spark, small):
    data, folds, _ = modelling.modelling_inputs(spark, small)
    preds = modelling.walk_forward_predictions(spark, small)
    expected = data.join(folds.select("fold", "role", "period"), "period").count()
    assert preds.count() == expected
    assert preds.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0


def test_features_know_their_amount():
    names = {"prcc_f_pc": "prcc_f", "prcc_f_lag1_s": "prcc_f", "at_log": "at", "at_lag1_log": "at", "ni_s": "ni"}
    assert {n: base_amount(n) for n in names} == names


def test_representatives_rank_by_information_with_ties_and_missing(spark):
    groups = spark.createDataFrame([("at_pc", 0), ("revt", 0), ("ni", 1), ("epspx", 1), ("lt", 2)],
                                   "feature string, cluster int")
    # "lt" has no information row; "ni" and "epspx" tie.
    mi = spark.createDataFrame([("at_pc", 0.2), ("revt", 0.05), ("ni", 0.1), ("epspx", 0.1)], "feature string, mi double")
    dictionary = spark.createDataFrame([("AT", "", "Assets - Total"), ("ni", "", "Net Income")],
                                       "variable_name string, vtype string, description string")
    got = {r.feature: r for r in modelling.representatives(groups, mi, dictionary).collect()}
    assert {f for f, r in got.items() if r.representative} == {"at_pc", "epspx", "lt"}
    assert got["revt"].rank == 2 and got["ni"].rank == 2 and got["lt"].mi == 0.0
    assert got["at_pc"].description == "Assets - Total" and got["ni"].description == "Net Income"
    assert got["revt"].description is None


def test_attribution_spread_matches_brute_force(spark):
    import bisect

    import numpy as np

    rng = np.random.default_rng(3)
    rows = []
    for feature, n in (("a", 57), ("b", 8), ("c", 1)):
        values = rng.normal(size=n).round(1)  # rounding leaves repeated values
        for i, v in enumerate(values):
            rows.append((0, f"g{i}", 2000, 1, feature, float(v), float(rng.normal())))
    shap = spark.createDataFrame(rows, "fold int, gvkey string, fyear int, label int, feature string, value double, "
                                       "shap double")
    got = modelling.attribution_spread(shap, buckets=4).collect()
    bounds = {r.feature: r._b for r in shap.groupBy("feature").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], 10000).alias("_b")).collect()}
    want = {}
    for _, _, _, _, feature, v, s in rows:
        b = bisect.bisect_left(bounds[feature], v)
        want.setdefault((feature, b), []).append((v, s))
    assert {(r.feature, r.bucket) for r in got} == set(want)
    for r in got:
        vs = want[(r.feature, r.bucket)]
        assert r.n == len(vs)
        assert r.value_min == min(v for v, _ in vs) and r.value_max == max(v for v, _ in vs)
        assert abs(r.shap_mean - float(np.mean([s for _, s in vs]))) < 1e-9
        assert r.shap_p10 <= r.shap_p50 <= r.shap_p90


def test_every_amount_of_the_model_is_grouped(spark, small):
    data, _, _ = modelling.modelling_inputs(spark, small)
    grouped = [r.feature for r in modelling.feature_groups(spark, small).collect()]
    assert len(grouped) > 4 and sorted(grouped) == sorted({base_amount(c) for c in modelling.feature_columns(data)})


def test_balanced_weights_give_each_class_half_the_total(spark):
    train = spark.createDataFrame([(1.0,), (0.0,), (0.0,), (0.0,), (1.0,), (0.0,), (0.0,)], "label double")
    got = modelling.balanced_weights(train).groupBy("label").agg(F.sum("weight").alias("w")).collect()
    assert {r.label: round(r.w, 12) for r in got} == {0.0: 3.5, 1.0: 3.5}


def test_learner_comparison_scores_every_learner(spark, small):
    rows = modelling.learner_comparison(spark, small).collect()
    assert sorted(r.learner for r in rows) == sorted(modelling.LEARNERS)
    for r in rows:
        for v in (r.mean_valid_auc, r.mean_test_auc):
            assert v is None or 0.0 <= v <= 1.0


def test_attribution_pairs_cover_top_features_and_clip(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    rows = []
    for fold in (0, 1):
        for i in range(200):
            for j, feature in enumerate(["f0", "f1", "f2", "f3", "f4", "f5", "f6"]):
                # f6 has the smallest attributions, so it is left out of the top five.
                scale = 0.01 if feature == "f6" else 1.0 + j
                rows.append((fold, f"g{i}", 2000, 1, feature, float(rng.normal()), float(scale * rng.normal())))
    # One extra firm-year with an extreme value on f5 and an extreme attribution on f4,
    # which clipping must pull in (a 1% tail of 201 values holds at least one row);
    # f0 (scale 1) and f6 stay below the top five.
    rows += [(0, "g0", 2001, 0, "f5", 1e9, 0.0), (0, "g0", 2001, 0, "f4", 0.0, 1e6)]
    shap = spark.createDataFrame(rows, "fold int, gvkey string, fyear int, label int, feature string, value double, "
                                       "shap double")
    got = modelling.attribution_pairs(shap, top=5).collect()
    assert {r.feature_a for r in got} == {r.feature_b for r in got} == {"f1", "f2", "f3", "f4", "f5"}
    assert all(r.feature_a != r.feature_b for r in got)
    full_rows = sum(1 for r in got if r.fyear == 2000)
    assert full_rows == 2 * 200 * 5 * 4
    assert sum(1 for r in got if r.fyear == 2001) == 2
    assert max(r.value_a for r in got) < 1e9 and max(r.value_b for r in got) < 1e9
    assert max(r.shap_a for r in got) < 1e6
