"""Credit spreads of firms by fiscal year.

A fiscal year covers twelve calendar months, so a quote belongs to a firm-year if its ticker and its
month do. Joining on both spreads a ticker that holds a large part of all quotes over as many tasks
as it has months, and medians are taken from distributed ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.order_stats import exact_quantiles
from panelkit.plans.credit import filter_quotes
from panelkit.plans.fundamentals import FIRM_YEAR_PANEL_CTE, firm_year_panel
from panelkit.sources.tables import Tables


def fiscal_months(panel: DataFrame, length: int = 12) -> DataFrame:
    """(gvkey, fyear, tic, month, last): the months of each firm-year with a ticker, the last one flagged."""
    end = F.trunc("datadate", "month")
    months = F.sequence(F.add_months(end, 1 - length), end, F.expr("interval 1 month"))
    return (panel.where(F.trim("tic") != "").select("gvkey", "fyear", "tic", end.alias("end"), F.explode(months).alias("month"))
            .select("gvkey", "fyear", "tic", "month", (F.col("month") == F.col("end")).alias("last")))


def quotes_in_years(quotes: DataFrame, panel: DataFrame) -> DataFrame:
    """The quotes (tic, month, ...) of each firm-year.

    Months of firm-years are twelve times as many as the planner takes them for, so that it would send
    them all to every task; both sides are shuffled instead.
    """
    return quotes.join(fiscal_months(panel).hint("merge"), ["tic", "month"])


def spreads_by_year(panel: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row for each row of ``panel`` (gvkey, fyear, tic, datadate): its quotes' numbers, medians and change."""
    rows = quotes.where(F.col("spread_5y").isNotNull() & ~F.isnan("spread_5y")).select(
        F.col("ticker").alias("tic"), F.trunc("quote_date", "month").alias("month"), "contributor", "spread_5y")
    found = quotes_in_years(rows, panel)
    counts = found.groupBy("gvkey", "fyear").agg(F.count("*").alias("n_quotes"), F.countDistinct("contributor").alias("n_dealers"))
    parts = F.when(F.col("last"), F.array(F.lit("median"), F.lit("end"))).otherwise(F.array(F.lit("median")))
    long = found.select("gvkey", "fyear", F.explode(parts).alias("part"), "spread_5y")
    long = long.select(F.struct("gvkey", "fyear", "part").alias("group"), "spread_5y")
    medians = exact_quantiles(long, "group", "spread_5y", [0.5], ["middle"]).select("group.*", "middle")
    medians = medians.groupBy("gvkey", "fyear").pivot("part", ["median", "end"]).agg(F.first("middle"))
    out = panel.select("gvkey", "fyear").join(counts, ["gvkey", "fyear"], "left").join(medians, ["gvkey", "fyear"], "left")
    change = F.col("median") - F.lag("median").over(Window.partitionBy("gvkey").orderBy("fyear"))
    return out.select("gvkey", "fyear", F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"), F.coalesce("n_dealers", F.lit(0)).alias("n_dealers"),
                      F.col("median").alias("spread_median"), F.col("end").alias("spread_end"), change.alias("spread_change"))


def firm_year_credit_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Credit spread quoted for each firm during each fiscal year, and its change from the firm's previous row."""
    t = Tables(spark, root)
    return spreads_by_year(firm_year_panel(t.annual_funda), filter_quotes(t.cds_quotes))


FIRM_YEAR_CREDIT_SPREADS_SQL = f"""
WITH {FIRM_YEAR_PANEL_CTE},
quotes AS (
  SELECT ticker, quote_date, contributor, spread_5y FROM cds_quotes
  WHERE tier = 'SNRFOR' AND ccy = 'USD' AND doc_clause = 'XR14' AND spread_5y IS NOT NULL AND NOT isnan(spread_5y)),
years AS (
  SELECT gvkey, fyear, count(spread_5y) AS n_quotes, count(DISTINCT contributor) AS n_dealers, quantile_cont(spread_5y, 0.5) AS spread_median,
         quantile_cont(spread_5y, 0.5) FILTER (WHERE quote_date >= date_trunc('month', datadate)) AS spread_end
  FROM panel LEFT JOIN quotes ON ticker = tic AND trim(tic) <> '' AND quote_date >= date_trunc('month', datadate) - INTERVAL 11 MONTH
       AND quote_date < date_trunc('month', datadate) + INTERVAL 1 MONTH
  GROUP BY gvkey, fyear)
SELECT *, spread_median - lag(spread_median) OVER (PARTITION BY gvkey ORDER BY fyear) AS spread_change FROM years
"""
