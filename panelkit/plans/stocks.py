"""Monthly stock records: per-security summaries, return carry-forward and the firm-year link.

Firm-years reach stock records through (8-character CUSIP, ticker) pairs present on
both sides. The stock side is aggregated per pair before the join, so the join meets
one summary row per pair rather than every month of every security.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import blank_to_null, id_to_string, sorted_distinct
from panelkit.operators.panel import forward_fill_split
from panelkit.plans.fundamentals import FIRM_YEAR_PANEL_CTE, firm_year_panel
from panelkit.sources.tables import Tables


def panel_pairs(panel: DataFrame) -> DataFrame:
    """Distinct non-blank (cusip8, tic) pairs of the firm-year panel."""
    return (panel.where(blank_to_null("cusip8").isNotNull() & blank_to_null("tic").isNotNull())
            .select("cusip8", "tic").distinct())


def pair_summary(stocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per (ncusip, ticker) pair of ``pairs``: returns, date range and latest industry code.

    The stock table is first reduced to the wanted pairs (a semi-join on a table bounded
    by the panel's firm count), then exact repeats are removed and the rest aggregated.
    """
    wanted = pairs.select(F.col("cusip8").alias("ncusip"), F.col("tic").alias("ticker"))
    rows = stocks.join(wanted, ["ncusip", "ticker"], "left_semi").distinct()
    sic = id_to_string("siccd")
    return rows.groupBy("ncusip", "ticker").agg(
        F.count("ret").alias("n_returns"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max_by(sic, F.when(sic.isNotNull(), F.struct(F.col("date"), sic))).alias("siccd"))


def link_firm_years(panel: DataFrame, stocks: DataFrame) -> DataFrame:
    """Each firm-year with its stock pair id (``cusip8|ticker``) and the pair's summary; NULL if unlinked."""
    summary = pair_summary(stocks, panel_pairs(panel))
    joined = panel.join(summary, (panel["cusip8"] == summary["ncusip"]) & (panel["tic"] == summary["ticker"]), "left")
    return joined.select(
        "gvkey", "fyear",
        F.when(F.col("ncusip").isNotNull(), F.concat_ws("|", "cusip8", "tic")).alias("link_id"),
        "n_returns", "first_date", "last_date", "siccd")


def summarize_securities(stocks: DataFrame) -> DataFrame:
    """One row per security number over distinct stock rows."""
    rows = stocks.distinct()
    naics_key = F.when(F.col("naics").isNotNull(), F.struct("date", "naics"))
    return rows.groupBy(id_to_string("permno").alias("permno")).agg(
        F.count("ret").alias("n_returns"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        sorted_distinct("ncusip").alias("ncusips"),
        sorted_distinct("ticker").alias("tickers"),
        F.max_by("naics", naics_key).alias("naics"))


def fill_returns(stocks: DataFrame) -> DataFrame:
    """Distinct stock rows with the last known return carried forward per security.

    Rows are ordered by date, then ncusip (NULL first), then return for exact ties.
    Security histories are split by calendar year so a very long one is not one task.
    """
    rows = stocks.distinct().select(id_to_string("permno").alias("permno"), "date", "ncusip", "ret")
    order = ["date", "ncusip", "ret"]
    return forward_fill_split(rows, "permno", F.year("date"), order, ["ret"], suffix="_filled")


# ----------------------------------------------------------------------------------------
# Queries over a data folder.
# ----------------------------------------------------------------------------------------

def stock_security_link(spark: SparkSession, root: str) -> DataFrame:
    """Firm-years linked to monthly stock records through (CUSIP, ticker) pairs."""
    t = Tables(spark, root)
    out = link_firm_years(firm_year_panel(t.annual_funda), t.monthly_stocks)
    return out.select("gvkey", "fyear", "link_id", F.col("n_returns").cast("long"), "first_date", "last_date",
                      "siccd")


def security_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per security number: return coverage, date range, identifier sets and latest industry code."""
    return summarize_securities(Tables(spark, root).monthly_stocks)


def forward_fill_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each security's last known monthly return carried forward."""
    return fill_returns(Tables(spark, root).monthly_stocks).select("permno", "date", "ncusip", "ret", "ret_filled")


# Reference SQL (DuckDB over the raw tables).

_PERMNO = "CAST(CAST(permno AS BIGINT) AS VARCHAR)"

STOCK_SECURITY_LINK_SQL = """
WITH {panel},
pairs AS (
  SELECT DISTINCT cusip8, tic FROM panel
  WHERE cusip8 IS NOT NULL AND trim(cusip8) <> '' AND tic IS NOT NULL AND trim(tic) <> ''
),
srows AS (SELECT DISTINCT * FROM monthly_stocks),
summ AS (
  SELECT s.ncusip, s.ticker, count(s.ret) AS n_returns, min(s.date) AS first_date, max(s.date) AS last_date,
         arg_max(CAST(CAST(s.siccd AS BIGINT) AS VARCHAR), (s.date, CAST(CAST(s.siccd AS BIGINT) AS VARCHAR))) FILTER (WHERE s.siccd IS NOT NULL) AS siccd
  FROM srows s JOIN pairs p ON s.ncusip = p.cusip8 AND s.ticker = p.tic
  GROUP BY s.ncusip, s.ticker
)
SELECT p.gvkey, p.fyear, CASE WHEN s.ncusip IS NOT NULL THEN p.cusip8 || '|' || p.tic END AS link_id,
       s.n_returns, s.first_date, s.last_date, s.siccd
FROM panel p LEFT JOIN summ s ON p.cusip8 = s.ncusip AND p.tic = s.ticker"""

SECURITY_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM monthly_stocks)
SELECT {_PERMNO} AS permno, count(ret) AS n_returns, min(date) AS first_date, max(date) AS last_date,
       coalesce(list_sort(list_distinct(list(ncusip) FILTER (WHERE ncusip IS NOT NULL))), []) AS ncusips,
       coalesce(list_sort(list_distinct(list(ticker) FILTER (WHERE ticker IS NOT NULL))), []) AS tickers,
       arg_max(naics, (date, naics)) FILTER (WHERE naics IS NOT NULL) AS naics
FROM r GROUP BY {_PERMNO}"""

FORWARD_FILL_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM monthly_stocks)
SELECT {_PERMNO} AS permno, date, ncusip, ret,
       last_value(ret IGNORE NULLS) OVER (PARTITION BY permno ORDER BY date, ncusip NULLS FIRST, ret NULLS FIRST
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ret_filled
FROM r"""


def stock_security_link_sql(panel_cte: str) -> str:
    return STOCK_SECURITY_LINK_SQL.format(panel=panel_cte)


STOCK_SECURITY_LINK_SQL_PANEL = stock_security_link_sql(FIRM_YEAR_PANEL_CTE)
