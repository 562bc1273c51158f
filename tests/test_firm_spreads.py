"""Credit spreads of firm-years: how quotes meet the months of fiscal years."""

from __future__ import annotations

from panelkit.plans.firm_spreads import quotes_in_years


def test_months_of_firm_years_are_not_sent_to_every_task(spark):
    panel = spark.sql("SELECT '001' AS gvkey, 2020 AS fyear, 'ABC' AS tic, DATE '2020-12-31' AS datadate")
    quotes = spark.sql("SELECT 'ABC' AS tic, EXPLODE(ARRAY(DATE '2019-12-01', DATE '2020-01-01', DATE '2020-12-01')) AS month, 0.5D AS spread_5y")
    found = quotes_in_years(quotes, panel)
    assert sorted((r.fyear, r.month.isoformat(), r.last) for r in found.collect()) == [(2020, "2020-01-01", False), (2020, "2020-12-01", True)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
