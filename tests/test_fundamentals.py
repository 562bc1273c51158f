"""The firm-year panel chain against its reference SQL, plus worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelkit.plans import fundamentals as fu
from tests.conftest import assert_same_rows, duck

CASES = [
    (fu.fundamentals_firm_year, fu.FIRM_YEAR_PANEL_SQL),
    (fu.eps_change_target_query, fu.EPS_CHANGE_TARGET_SQL),
    (fu.panel_runs_and_lags, fu.PANEL_RUNS_AND_LAGS_SQL),
    (fu.filing_period_match, fu.FILING_PERIOD_MATCH_SQL),
    (fu.model_sample, fu.MODEL_SAMPLE_SQL),
    (fu.class_balance, fu.CLASS_BALANCE_SQL),
    (fu.drop_invalid_firm_years, fu.DROP_INVALID_FIRM_YEARS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, query, sql):
    assert_same_rows(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("query,sql", CASES[:4], ids=[q.__name__ for q, _ in CASES[:4]])
def test_odd_tables(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), duck(odd_root), sql)


def test_one_firm_worked_case(spark):
    # Invented firm history: EPS per year with a gap in 2013 and 2015.
    years = [(2010, 1.0), (2011, 2.0), (2012, 4.0), (2014, 3.0), (2016, 3.0), (2017, 5.0), (2018, 4.0)]
    panel = spark.createDataFrame([("A", y, e) for y, e in years], "gvkey string, fyear int, epspx double")
    out = fu.runs_and_lags(fu.eps_change_target(panel)).orderBy("fyear").collect()
    assert [r.eps_next_change for r in out] == [1, 2, -1, 0, 2, -1, None]
    detr = [None if r.eps_change_detrended is None else round(r.eps_change_detrended, 4) for r in out]
    assert detr == [None, 1.0, -2.5, -0.6667, 1.5, -1.75, None]
    assert [r.run_id for r in out] == [0, 0, 0, -1, 1, 1, -1]
    assert [r.in_sample for r in out] == [False, True, True, False, True, True, False]
    assert out[4].prev_fyear == 2014


def test_keep_latest_prefers_later_update_and_null_lowest(spark):
    from panelkit.operators.panel import keep_latest
    df = spark.createDataFrame(
        [("A", 1, None, 1.0), ("A", 1, "2020-01-01", 0.5), ("B", 1, None, None), ("B", 1, None, 2.0)],
        "k string, t int, d string, v double").withColumn("d", F.to_date("d"))
    out = {r.k: (r.d, r.v) for r in keep_latest(df, ["k", "t"], ["d", "v"]).collect()}
    assert out["A"][1] == 0.5
    assert out["B"][1] == 2.0
