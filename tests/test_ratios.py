"""Monthly ratios: how often the repair moves the rows."""

from __future__ import annotations

from panelkit.plans import ratios


def test_filling_firm_keys_shuffles_the_rows_once(spark):
    names = "permno double, gvkey string, public_date date, adate date, qdate date"
    sectors = ", ".join(f"{c} double" for c in ratios.SECTOR_COLUMNS)
    rows = spark.sql("""SELECT CAST(id % 5 AS DOUBLE), IF(id % 3 = 0, NULL, CONCAT('00', id % 5)), DATE_ADD(DATE '2020-01-31', CAST(id AS INT)),
        DATE '2019-12-31', DATE '2020-03-31', 1D, 2D, 3D, 4D, 5D, 6D FROM RANGE(40)""").toDF(*[c.split()[0] for c in f"{names}, {sectors}".split(", ")])
    filled = ratios.fill_firm_keys(ratios.typed_ratios(rows))
    assert filled._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert all(r.gvkey == f"00{r.permno}" for r in filled.collect())
