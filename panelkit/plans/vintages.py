"""What was on record about a firm at a given date, without what was restated later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import archive_order, cusip8, zero_pad
from panelkit.operators.panel import best_before
from panelkit.plans.fundamentals import cik_map
from panelkit.sources.tables import Tables

NO_CUSIP = "00000000"


def first_listings(filings: DataFrame, links: DataFrame) -> DataFrame:
    """(adsh, gvkey, filed): every annual filing as its earliest archive lists it, for each firm with its filer number."""
    annual = filings.where("fp = 'FY'").groupBy("adsh").agg(
        F.min(F.struct(archive_order("archive").alias("order"), "filed", "cik")).alias("first"))
    filer = zero_pad(F.col("first.cik").cast("string"), 10)
    return annual.select("adsh", "first.filed", filer.alias("cik10")).join(cik_map(links), "cik10").select("adsh", "gvkey", "filed")


def cusip_firms(links: DataFrame) -> DataFrame:
    """Distinct (cusip, gvkey) with the first 8 characters of every identifier that a firm ever had."""
    return links.select(cusip8("cusip").alias("cusip"), "gvkey").where((F.trim("cusip") != "") & (F.col("cusip") != NO_CUSIP)).distinct()


def recorded_eps(actuals: DataFrame, links: DataFrame) -> DataFrame:
    """(gvkey, at, eps): annual EPS by the date of their record; the largest ``eps`` is the one that counts."""
    rows = actuals.where("pdicity = 'ANN' and measure = 'EPS' and value is not null").join(cusip_firms(links), "cusip")
    return rows.select("gvkey", F.col("actdats").alias("at"), F.struct("pends", "actdats", "acttims", "value").alias("eps"))


def known_at_filing(spark: SparkSession, root: str) -> DataFrame:
    """For each annual filing and firm, the last EPS, book-to-market and return on assets recorded before the day it was filed."""
    t = Tables(spark, root)
    eps = recorded_eps(t.eps_actuals, t.firm_links)
    ratios = t.firm_ratios.where("gvkey is not null").select("gvkey", F.col("public_date").alias("at"), *[
        F.when(F.col(c).isNotNull(), F.struct("public_date", c)).alias(c) for c in ("bm", "roa")])
    asks = first_listings(t.sec_submissions, t.firm_links).withColumnRenamed("filed", "at")
    found = best_before(asks, eps.unionByName(ratios, allowMissingColumns=True), "gvkey", "at", ["eps", "bm", "roa"])
    return found.select("adsh", "gvkey", F.col("at").alias("filed"), F.col("eps.pends").alias("eps_period"), F.col("eps.value").alias("eps"),
                        F.col("bm.bm").alias("bm"), F.col("roa.roa").alias("roa"))


KNOWN_AT_FILING_SQL = """
WITH filed AS (
  SELECT adsh, filed, lpad(cik::VARCHAR, greatest(10, length(cik::VARCHAR))::INTEGER, '0') AS cik10 FROM sec_submissions WHERE fp = 'FY'
  QUALIFY row_number() OVER (PARTITION BY adsh ORDER BY archive) = 1),
ask AS (
  SELECT DISTINCT adsh, gvkey, filed
  FROM filed JOIN (SELECT DISTINCT gvkey, lpad(cik, greatest(10, length(cik))::INTEGER, '0') AS cik10 FROM firm_links WHERE cik IS NOT NULL) USING (cik10)),
ids AS (SELECT DISTINCT gvkey, left(cusip, 8) AS cusip FROM firm_links WHERE trim(left(cusip, 8)) <> '' AND left(cusip, 8) <> '00000000'),
eps AS (
  SELECT adsh, gvkey, pends, value
  FROM ask JOIN ids USING (gvkey) JOIN eps_actuals USING (cusip)
  WHERE pdicity = 'ANN' AND measure = 'EPS' AND value IS NOT NULL AND actdats < filed
  QUALIFY row_number() OVER (PARTITION BY adsh, gvkey ORDER BY pends DESC, actdats DESC, acttims DESC, value DESC) = 1),
bm AS (
  SELECT adsh, gvkey, bm FROM ask JOIN firm_ratios USING (gvkey) WHERE public_date < filed AND bm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY adsh, gvkey ORDER BY public_date DESC, bm DESC) = 1),
roa AS (
  SELECT adsh, gvkey, roa FROM ask JOIN firm_ratios USING (gvkey) WHERE public_date < filed AND roa IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY adsh, gvkey ORDER BY public_date DESC, roa DESC) = 1)
SELECT adsh, gvkey, filed, pends AS eps_period, value AS eps, bm, roa
FROM ask LEFT JOIN eps USING (adsh, gvkey) LEFT JOIN bm USING (adsh, gvkey) LEFT JOIN roa USING (adsh, gvkey)
"""
