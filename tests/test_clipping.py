"""Clipping and scaling on values written by hand."""

from __future__ import annotations

from panelkit.operators import features


def test_null_stays_null(spark):
    rows = [(i, float(i)) for i in range(1, 101)] + [(101, None)]
    df = spark.createDataFrame(rows, "id int, v double")
    clipped = features.winsorize(df, ["v"])
    found = {r.id: r.v_w for r in clipped.collect()}
    assert found[101] is None and found[1] == 2 and found[2] == 2 and found[50] == 50 and found[100] == 99
    scaled = {r.id: r.v_w_m for r in features.magnitude_scale(clipped, ["v_w"]).collect()}
    assert scaled[101] is None and scaled[50] == 0.5
