"""Distance correlation, mutual information and Ward grouping against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelkit.operators import dependence
from panelkit.operators.clustering import ward_labels
from panelkit.plans import modelling
from panelkit.plans.fundamentals import MODEL_SAMPLE_CTE
from tests.conftest import duck

FEATURES = ["revt", "ni", "at", "epspx"]
GAMMA = 0.5772156649015329


def psi(n: int) -> float:
    return -GAMMA + sum(1.0 / k for k in range(1, int(n)))


def u_dcov(x: np.ndarray, y: np.ndarray) -> float:
    n = len(x)

    def centred(v):
        a = np.abs(v[:, None] - v[None, :])
        r = a.sum(axis=1)
        t = a.sum()
        u = a - r[:, None] / (n - 2) - r[None, :] / (n - 2) + t / ((n - 1) * (n - 2))
        np.fill_diagonal(u, 0.0)
        return u
    return float((centred(x) * centred(y)).sum() / (n * (n - 3)))


def brute_dcor(rows):
    by_period = {}
    for period, *vals in rows:
        by_period.setdefault(period, []).append(vals)
    out = {}
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES):
            if i == j:
                continue
            vals = []
            for period, data in by_period.items():
                if len(data) < 4:
                    continue
                m = np.array(data, dtype=float)
                x, y = m[:, i], m[:, j]
                with np.errstate(invalid="ignore", divide="ignore"):
                    r2 = u_dcov(x, y) / math.sqrt(u_dcov(x, x) * u_dcov(y, y)) \
                        if u_dcov(x, x) * u_dcov(y, y) > 0 else float("nan")
                if math.isnan(r2):
                    r2 = 1.0
                vals.append(math.sqrt(max(r2, 0.0)))
            out[(a, b)] = float(np.mean(vals))
    return out


def brute_mi(values: np.ndarray, labels: np.ndarray, k: int = 3) -> float:
    """The estimator with ties broken by a fixed order: distance compared on (|dv|, |dpos|)."""
    keep = np.array([np.sum(labels == lab) > 1 for lab in labels])
    v, lab = values[keep], labels[keep]
    order = np.argsort(v, kind="stable")
    pos = np.empty(len(v), dtype=int)
    pos[order] = np.arange(len(v))
    n = len(v)
    ks, ns, ms = [], [], []
    for i in range(n):
        keys = sorted((abs(v[j] - v[i]), abs(pos[j] - pos[i])) for j in range(n) if lab[j] == lab[i])
        cnt = len(keys)
        kk = min(k, cnt - 1)
        d = keys[kk]  # keys[0] is the point itself
        m = sum(1 for j in range(n) if (abs(v[j] - v[i]), abs(pos[j] - pos[i])) < d)
        ks.append(psi(kk))
        ns.append(psi(cnt))
        ms.append(psi(m))
    return max(0.0, psi(n) + np.mean(ks) - np.mean(ns) - np.mean(ms))


def _sample_rows(root):
    cols = ", ".join(f'coalesce(CASE WHEN NOT isnan(s."{c}") THEN s."{c}" END, 0)' for c in FEATURES)
    return duck(root).execute("WITH" + MODEL_SAMPLE_CTE + f" SELECT s.period, {cols}, s.label FROM sample s ORDER BY concat_ws('_', s.gvkey, s.fyear)").fetchall()


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_distance_correlation_matches_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [r[:-1] for r in _sample_rows(folder)]
    want = brute_dcor(rows)
    got = {(r.feature_a, r.feature_b): r.dcor for r in modelling.distance_correlation(spark, folder).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert abs(got[key] - value) < 1e-6, (key, got[key], value)


def test_mutual_information_within_tolerance(spark, root):
    rows = _sample_rows(root)
    labels = np.array([r[-1] for r in rows])
    got = {r.feature: r.mi for r in modelling.mutual_information(spark, root).collect()}
    for i, f in enumerate(FEATURES):
        values = np.array([r[1 + i] for r in rows], dtype=float)
        assert abs(got[f] - brute_mi(values, labels)) <= 0.02, f


def test_dependence_is_the_same_in_parts(spark):
    rng = np.random.default_rng(4)
    values = np.exp(rng.integers(0, 9, size=(90, 4)) / 3) * np.array([1.0, 1.0, 0.5, 0.0]) + rng.normal(size=(90, 4)) * [0, 1, 0, 0]
    rows = [(i % 2, f"r{i:02}", f, float(v), int(i % 3 == 0)) for i, r in enumerate(values) for f, v in zip(FEATURES, r)]
    long = spark.createDataFrame(rows, "period int, row_id string, feature string, value double, label int")
    want = brute_dcor([(i % 2, *r) for i, r in enumerate(values)])
    for chunk in (1000, 20, 11):
        got = {(r.feature_a, r.feature_b): r.dcor for r in dependence.distance_correlation(long, chunk=chunk).collect()}
        assert got == pytest.approx(want, abs=1e-6)
    labels = np.array([int(i % 3 == 0) for i in range(90)])
    for stretch in (1000, 7):
        got = {r.feature: r.mi for r in dependence.mutual_information(long, stretch=stretch).collect()}
        assert got == pytest.approx({f: brute_mi(values[:, i], labels) for i, f in enumerate(FEATURES)}, abs=1e-9)


def test_ward_groups_close_points():
    pts = np.array([[0.0, 0.1], [0.05, 0.12], [5.0, 5.0], [5.1, 4.9], [10.0, 0.0]])
    assert ward_labels(pts, 3) == [0, 0, 1, 1, 2]
    assert ward_labels(pts, 1) == [0] * 5
