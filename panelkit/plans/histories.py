"""Histories by firm: versions of each reported EPS, and monthly stock returns through the links of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import id_to_string, is_finite
from panelkit.sources.tables import Tables

REPORT = ("ticker", "pends", "pdicity", "curr_act")


def eps_restatement_history(spark: SparkSession, root: str) -> DataFrame:
    """Each reported EPS with the values that were on record, from when to when, and how much each restatement changed it."""
    rows = Tables(spark, root).eps_actuals.where("measure = 'EPS' and value is not null and not isnan(value)")
    at = F.to_timestamp(F.concat_ws(" ", F.col("actdats").cast("string"), "acttims"), "yyyy-MM-dd HH:mm:ss")
    # Of several values of one moment the largest counts.
    rows = rows.groupBy(*REPORT, at.alias("valid_from")).agg(F.max("value").alias("value"))
    order = Window.partitionBy(*REPORT).orderBy("valid_from")
    rows = rows.withColumn("_before", F.lag("value").over(order)).where("_before is null or value != _before")
    return rows.select(*REPORT, (F.row_number().over(order) - 1).alias("version"), "value", "valid_from",
                       F.lead("valid_from").over(order).alias("valid_to"), (F.col("value") - F.col("_before")).alias("change"))


EPS_RESTATEMENT_HISTORY_SQL = """
WITH moments AS (
  SELECT ticker, pends, pdicity, curr_act, actdats + acttims::TIME AS valid_from, max(value) AS value
  FROM eps_actuals WHERE measure = 'EPS' AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
changes AS (
  SELECT *, lag(value) OVER (PARTITION BY ticker, pends, pdicity, curr_act ORDER BY valid_from) AS before FROM moments
  QUALIFY before IS NULL OR value <> before)
SELECT ticker, pends, pdicity, curr_act, row_number() OVER w - 1 AS version, value, valid_from, lead(valid_from) OVER w AS valid_to,
       value - before AS change
FROM changes WINDOW w AS (PARTITION BY ticker, pends, pdicity, curr_act ORDER BY valid_from)
"""


def monthly_returns(stocks: DataFrame, links: DataFrame, months: int = 12) -> DataFrame:
    """(gvkey, month, n_securities, permno, ret, ret_12m): a firm's return in each month, from its primary security if it has one."""
    valid = links.where("lpermno is not null").select("gvkey", F.col("lpermno").alias("permno"), "linkdt", "linkenddt",
                                                      (F.col("linkprim") == "P").alias("primary"))
    rows = stocks.where(is_finite(F.col("ret"))).select("permno", "date", "ret").join(valid, "permno")
    rows = rows.where("linkdt <= date and (linkenddt is null or date <= linkenddt)")
    first = F.min_by(F.struct("permno", "ret"), F.struct(~F.col("primary"), F.col("permno"), -F.unix_date("date"), -F.col("ret")))
    by_month = rows.groupBy("gvkey", F.trunc("date", "month").alias("month")).agg(F.countDistinct("permno").alias("n_securities"), first.alias("r"))
    place = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy("gvkey").orderBy(place).rangeBetween(1 - months, 0)
    whole = F.when(F.count("*").over(year) == months, F.product(1 + F.col("r.ret")).over(year) - 1)
    return by_month.select("gvkey", "month", "n_securities", id_to_string("r.permno").alias("permno"), F.col("r.ret").alias("ret"), whole.alias("ret_12m"))


def firm_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stock return of every firm, through the security links valid at that date, with that of the last twelve months."""
    t = Tables(spark, root)
    return monthly_returns(t.monthly_stocks, t.firm_links)


FIRM_MONTHLY_RETURNS_SQL = """
WITH linked AS (
  SELECT gvkey, date_trunc('month', date)::DATE AS month, permno, date, ret, linkprim
  FROM monthly_stocks JOIN firm_links ON permno = lpermno AND linkdt <= date AND (linkenddt IS NULL OR date <= linkenddt)
  WHERE isfinite(ret)),
sizes AS (SELECT gvkey, month, count(DISTINCT permno) AS n_securities FROM linked GROUP BY ALL),
chosen AS (
  SELECT gvkey, month, permno, ret FROM linked
  QUALIFY row_number() OVER (PARTITION BY gvkey, month ORDER BY linkprim <> 'P', permno, date DESC, ret DESC) = 1)
SELECT gvkey, month, n_securities, permno::BIGINT::VARCHAR AS permno, ret,
       CASE WHEN count(*) OVER w = 12 THEN product(1 + ret) OVER w - 1 END AS ret_12m
FROM chosen JOIN sizes USING (gvkey, month)
WINDOW w AS (PARTITION BY gvkey ORDER BY year(month) * 12 + month(month) RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""
