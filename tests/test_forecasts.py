"""Forecasts, returns by forecast, plans of folds, and the full profile."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators.profile import full_profile
from panelkit.plans import profiles
from panelkit.plans.features import feature_matrix, feature_names, feature_rows, model_amounts, scaled_like_sample
from panelkit.plans.fundamentals import FIRM_YEAR_PANEL_CTE
from panelkit.plans.validation import rolling_folds
from panelkit.sources.tables import Tables
from tests.conftest import duck


def test_new_rows_are_scaled_as_the_sample_is(spark, root):
    t = Tables(spark, root)
    cols = model_amounts(t)
    names = feature_names(cols)
    rows = feature_rows(t, cols).checkpoint()
    # The sample again, this time as new rows.
    again = scaled_like_sample(rows.where("in_sample").unionByName(rows.where("in_sample").withColumn("in_sample", F.lit(False))), names)
    expected = {(r.gvkey, r.fyear): [r[n] for n in names] for r in feature_matrix(spark, root).collect()}
    found = {(r.gvkey, r.fyear): [r[n] for n in names] for r in again.collect()}
    assert found.keys() == expected.keys() and expected
    for key, values in expected.items():
        np.testing.assert_allclose(found[key], values, rtol=1e-12)


def test_full_profile_of_odd_columns(spark):
    rows = [(1.0, True, "a", dt.date(2020, 1, 1), None), (float("nan"), None, " ", None, None), (3.0, False, "a", dt.date(2020, 1, 3), None)]
    table = spark.createDataFrame(rows, "n double, b boolean, t string, d date, e double")
    found = {r.variable: r.asDict() for r in full_profile(table).collect()}
    assert [found[c]["missing"] for c in "nbtde"] == [1, 1, 0, 1, 3] and found["n"]["mean"] == 2
    assert (found["b"]["mean"], found["b"]["zeros"], found["b"]["min"], found["b"]["distinct"]) == (0.5, 1, None, None)
    assert (found["t"]["top"], found["t"]["blank"], found["t"]["zeros"]) == ("a| ", 1, None)
    assert found["d"]["median_date"] == dt.date(2020, 1, 1) and found["e"]["distinct"] == found["e"]["zeros"] == 0 and found["e"]["mean"] is None
    assert {r.rows for r in full_profile(table.where("false")).collect()} == {0}


def test_panel_profile(spark, root):
    rows = {r.variable: r for r in profiles.panel_profile(spark, root).collect()}
    con = duck(root)
    n, at, share = con.execute(f'WITH {FIRM_YEAR_PANEL_CTE} SELECT count(*), quantile_cont("at", 0.5) FILTER (isfinite("at")), count(DISTINCT tic) FROM panel').fetchone()
    assert len(rows) == 20 and all(r.rows == n for r in rows.values())
    assert rows["at"].median == pytest.approx(at) and rows["tic"].distinct == share and rows["at"].description
    assert [rows[c].kind for c in ("gvkey", "datadate", "fyear", "in_run")] == ["text", "date", "numeric", "boolean"]
    assert sorted(r.position for r in rows.values()) == list(range(20)) and rows["gap_lag"].position == 19
