"""Checks for queries whose output is approximate or not fixed by a single statement."""

from __future__ import annotations

import math

import numpy as np

from panelkit.plans import features, fundamentals, profiles
from tests.conftest import duck


def test_profile_numeric_approx_within_bounds(spark, root):
    got = {r.variable: r for r in profiles.profile_numeric_approx(spark, root).collect()}
    con = duck(root)
    assert set(got) == {"spread_5y", "recovery"}
    for col, r in got.items():
        vals = [v for (v,) in con.execute(f"SELECT {col} FROM cds_quotes").fetchall()]
        finite = np.sort(np.array([v for v in vals if v is not None and math.isfinite(v)]))
        n_distinct = len({v for v in vals if v is not None})
        assert r.rows == len(vals)
        assert r.missing == sum(1 for v in vals if v is None or (isinstance(v, float) and math.isnan(v)))
        assert r.min == finite.min() and r.max == finite.max()
        assert math.isclose(r.mean, finite.mean(), rel_tol=1e-9)
        assert abs(r.approx_distinct - n_distinct) <= 0.05 * n_distinct
        for name, p in (("median", 0.5), ("p01", 0.01), ("p99", 0.99)):
            value = getattr(r, name)
            lo = np.searchsorted(finite, value, side="left")
            hi = np.searchsorted(finite, value, side="right")
            exact_rank = p * len(finite)
            tol = 0.01 * len(vals)
            assert lo - tol <= exact_rank <= hi + tol, (col, name)


def test_model_dataset_rows_and_ranges(spark, root):
    data = features.model_dataset_build(spark, root)
    sample = fundamentals.model_sample(spark, root)
    n_sample_positive = (sample.join(fundamentals.firm_year_panel(
        spark.read.parquet(f"{root}/annual_funda.parquet")).select("gvkey", "fyear", "at"), ["gvkey", "fyear"])
        .where("at > 0").count())
    rows = data.collect()
    assert len(rows) == n_sample_positive
    feature_cols = [c for c in data.columns if c not in ("gvkey", "fyear", "period", "label", "eps_next_change")]
    assert "revt_pc" in feature_cols and "at_log" in feature_cols
    for r in rows:
        for c in feature_cols:
            v = getattr(r, c)
            assert v is not None and -1.0 <= v <= 1.0, (c, v)
        assert r.label in (0, 1)


def test_annual_ratio_panel_keys_and_next_year(spark, root):
    from panelkit.plans import ratios
    rows = ratios.annual_ratio_panel(spark, root).collect()
    keys = [(r.gvkey, r.year) for r in rows]
    assert len(keys) == len(set(keys))
    by_entity_year = {(r.entity_id, r.year): r.eps for r in rows if r.entity_id is not None}
    for r in rows:
        nxt = by_entity_year.get((r.entity_id, r.year + 1))
        if r.eps_next is not None and nxt is not None:
            assert nxt == r.eps_next
        if r.in_run:
            assert r.eps_next is not None
