"""Credit-default-swap quotes: filtering, key audits, spread statistics and the name crosswalk.

The quote table is the largest input and one ticker may carry a large share of it, so
every statistic here is an aggregation that Spark combines map-side (counts, sums,
HyperLogLog sketches) or is grouped by day as well as ticker. The crosswalk to company
names compares blocks of names at once, with a few machine instructions for a character
of one name and a whole other name, so that every pair is looked at.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.similarity import most_similar, normalize_name
from panelkit.operators.clean import key_overlap
from panelkit.operators.order_stats import exact_medians
from panelkit.plans.fundamentals import FIRM_YEAR_PANEL_CTE, firm_year_panel
from panelkit.session import checkpoint_root, scratch_path
from panelkit.sources.tables import Tables

log = logging.getLogger(__name__)

# The credit-spread input: senior unsecured, US dollar, one documentation clause.
SENIOR_USD = {"tier": "SNRFOR", "ccy": "USD", "doc_clause": "XR14"}
QUOTE_KEY = ("quote_date", "ticker", "tier", "ccy", "doc_clause", "contributor")


def filter_quotes(quotes: DataFrame, tests: dict[str, str] = SENIOR_USD) -> DataFrame:
    cond = F.lit(True)
    for c, v in tests.items():
        cond = cond & F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    return quotes.where(cond)


def file_report(quotes: DataFrame) -> DataFrame:
    """Per delivered daily file: rows, distinct quote dates and whether it holds several dates."""
    return quotes.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("quote_date").alias("n_dates")
    ).withColumn("several_dates", F.col("n_dates") > 1)


def key_audit(quotes: DataFrame) -> DataFrame:
    """Repeated quote keys and tickers carrying several short names, as (kind, value, n)."""
    ticked = quotes.where(F.col("ticker").isNotNull())
    parts = [F.col(c).cast("string") for c in QUOTE_KEY]
    key = F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])
    dups = (ticked.groupBy(*QUOTE_KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .select(F.lit("duplicate_key").alias("kind"), key.alias("value"), "n"))
    names = (ticked.groupBy("ticker").agg(F.countDistinct("short_name").alias("n")).where(F.col("n") > 1)
             .select(F.lit("ticker_names").alias("kind"), F.col("ticker").alias("value"), "n"))
    return dups.unionByName(names)


def spread_history(quotes: DataFrame) -> DataFrame:
    """Per (ticker, month): quotes, mean and max spread, and quotes received over a day late."""
    rows = quotes.where(F.col("ticker").isNotNull() & F.col("spread_5y").isNotNull())
    late = F.col("received_at") > (F.col("quote_date").cast("timestamp") + F.expr("INTERVAL 1 DAY"))
    return rows.groupBy("ticker", F.trunc("quote_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("spread_5y").alias("avg_spread"), F.max("spread_5y").alias("max_spread"),
        F.count_if(late).alias("n_late"))


def spread_outliers(quotes: DataFrame, factor: float = 10.0) -> DataFrame:
    """Quotes whose spread exceeds ``factor`` times the median of their (day, ticker, tier, currency) group."""
    rows = quotes.where(F.col("ticker").isNotNull() & F.col("spread_5y").isNotNull())
    group = ["quote_date", "ticker", "tier", "ccy"]
    medians = exact_medians(rows, group, "spread_5y")
    out = rows.join(medians, group).where(F.col("spread_5y") > factor * F.col("median"))
    return out.select("quote_id", "spread_5y", "median", (F.col("spread_5y") / F.col("median")).alias("ratio"))


def daily_medians(quotes: DataFrame) -> DataFrame:
    """Per (day, ticker, tier, currency, clause): quotes with a spread, exact median spread, distinct dealers."""
    rows = quotes.where(F.col("ticker").isNotNull() & F.col("spread_5y").isNotNull())
    # All from one grouping, so that quotes are shuffled once. A task holds a group's different spreads and dealers.
    return rows.groupBy("quote_date", "ticker", "tier", "ccy", "doc_clause").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.percentile("spread_5y", 0.5).alias("spread_median"),
        F.size(F.collect_set("contributor")).cast("long").alias("n_dealers"))


def _blocks(names: DataFrame, column: str, size: int) -> DataFrame:
    """The distinct non-NULL values of a column in sorted arrays of about ``size``."""
    checkpoint_root(names.sparkSession)
    names = names.where(F.col(column).isNotNull()).select(column).distinct().checkpoint()
    n = max(1, -(-names.count() // size))
    return names.groupBy(F.pmod(F.xxhash64(column), F.lit(n)).alias("_b")).agg(F.sort_array(F.collect_list(column)).alias(column)).drop("_b")


def best_matches(left: DataFrame, right: DataFrame, left_size: int = 2000, right_size: int = 4000) -> DataFrame:
    """For each left ``name`` the right ``name`` with the highest similarity; ties go to the smaller right name.

    Names are dealt into blocks, and a task compares a block of left names with a block of right
    ones at a time, so its memory doesn't grow with the tables. Only each left name's best match
    in a block leaves the task.
    """
    lefts = _blocks(left.select(F.col("name").alias("lname")), "lname", left_size)
    rights = _blocks(right.select(F.col("name").alias("rname")), "rname", right_size)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lnames, rnames in zip(batch["lname"], batch["rname"]):
                place, score = most_similar(lnames, rnames)
                yield pd.DataFrame({"name": lnames, "best_name": rnames[place], "best_score": score})

    # A given number of partitions, as Spark would put the few pairs of blocks into one task.
    n = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = lefts.crossJoin(rights).repartition(n).mapInPandas(compare, "name string, best_name string, best_score int")
    best = F.min(F.struct((-F.col("best_score")).alias("s"), "best_name"))
    return found.groupBy("name").agg(best.alias("_m")).select("name", "_m.best_name", (-F.col("_m.s")).alias("best_score"))


def name_crosswalk(quotes: DataFrame, panel: DataFrame) -> DataFrame:
    """Each distinct quoted (ticker, short_name) with the best-matching company name and its score."""
    pairs = quotes.where(F.col("ticker").isNotNull()).select("ticker", "short_name").distinct()
    pairs = pairs.withColumn("name", normalize_name("short_name"))
    firms = panel.where(F.col("conm").isNotNull()).select("conm").distinct().withColumn("name", normalize_name("conm"))
    best = best_matches(pairs.select("name"), firms.select("name"))
    # A normalized name may stand for several raw names; report the smallest raw one.
    raw = firms.groupBy("name").agg(F.min("conm").alias("conm"))
    out = pairs.join(best, "name", "left").join(raw.withColumnRenamed("name", "best_name"), "best_name", "left")
    return out.select("ticker", "short_name", F.col("conm").alias("best_name"), "best_score")


# ----------------------------------------------------------------------------------------
# Queries over a data folder.
# ----------------------------------------------------------------------------------------

def cds_quote_filter(spark: SparkSession, root: str) -> DataFrame:
    """Senior USD quotes under one documentation clause.

    Writes the rows per daily file, with a flag for files of several quote dates, as a table
    below the checkpoint folder, and logs where it is and how many files are flagged.
    """
    quotes = Tables(spark, root).cds_quotes
    path = scratch_path(spark, "quote_file_reports", uuid.uuid4().hex)
    file_report(quotes).write.parquet(path)
    several = spark.read.parquet(path).where("several_dates").count()
    log.warning("files holding several quote dates: %d; all files: %s", several, path)
    return filter_quotes(quotes).select("quote_id", "quote_date", "ticker", "short_name", "contributor", "spread_5y")


def cds_ticker_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ticker of the quotes or the firm-year panel, with the side it occurs on."""
    t = Tables(spark, root)
    firms = firm_year_panel(t.annual_funda).where(F.trim("tic") != "")
    return key_overlap(t.cds_quotes, firms, "ticker", "tic", out="ticker",
                       labels=("both", "quotes_only", "firms_only"))


def cds_name_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """For each quoted (ticker, short name), the best-matching company name of the panel and its score."""
    t = Tables(spark, root)
    return name_crosswalk(t.cds_quotes, firm_year_panel(t.annual_funda))


def cds_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated quote keys and tickers carrying several short names."""
    return key_audit(Tables(spark, root).cds_quotes).select("kind", "value", F.col("n").cast("long"))


def approx_distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Per quote year: approximate distinct tickers (HyperLogLog, 2% standard error) and exact quote count."""
    quotes = Tables(spark, root).cds_quotes
    return quotes.groupBy(F.year("quote_date").cast("int").alias("year")).agg(
        F.approx_count_distinct("ticker", 0.02).cast("long").alias("n_tickers"),
        F.count(F.lit(1)).alias("n_quotes"))


def hot_ticker_spread_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spread statistics per ticker, the most heavily quoted included."""
    return spread_history(Tables(spark, root).cds_quotes).select(
        "ticker", "month", F.col("n").cast("long"), "avg_spread", "max_spread", F.col("n_late").cast("long"))


def spread_outlier_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes with a spread above ten times their day-ticker-tier-currency median."""
    return spread_outliers(Tables(spark, root).cds_quotes)


# Reference SQL (DuckDB over the raw tables).

CDS_QUOTE_FILTER_SQL = """
SELECT quote_id, quote_date, ticker, short_name, contributor, spread_5y FROM cds_quotes
WHERE tier = 'SNRFOR' AND ccy = 'USD' AND doc_clause = 'XR14'"""

CDS_TICKER_OVERLAP_SQL = "WITH" + FIRM_YEAR_PANEL_CTE + """,
l AS (SELECT DISTINCT ticker FROM cds_quotes WHERE ticker IS NOT NULL),
r AS (SELECT DISTINCT tic AS ticker FROM panel WHERE tic IS NOT NULL AND trim(tic) <> '')
SELECT coalesce(l.ticker, r.ticker) AS ticker,
       CASE WHEN l.ticker IS NOT NULL AND r.ticker IS NOT NULL THEN 'both'
            WHEN l.ticker IS NOT NULL THEN 'quotes_only' ELSE 'firms_only' END AS side
FROM l FULL OUTER JOIN r ON l.ticker = r.ticker"""

CDS_KEY_AUDIT_SQL = """
SELECT 'duplicate_key' AS kind,
       concat_ws('|', CAST(quote_date AS VARCHAR), ticker, tier, ccy, coalesce(doc_clause, ''), contributor) AS value,
       count(*) AS n
FROM cds_quotes WHERE ticker IS NOT NULL
GROUP BY quote_date, ticker, tier, ccy, doc_clause, contributor HAVING count(*) > 1
UNION ALL
SELECT 'ticker_names', ticker, count(DISTINCT short_name) FROM cds_quotes WHERE ticker IS NOT NULL
GROUP BY ticker HAVING count(DISTINCT short_name) > 1"""

HOT_TICKER_SPREAD_HISTORY_SQL = """
SELECT ticker, CAST(date_trunc('month', quote_date) AS DATE) AS month, count(*) AS n, avg(spread_5y) AS avg_spread,
       max(spread_5y) AS max_spread,
       count(*) FILTER (WHERE received_at > CAST(quote_date AS TIMESTAMP) + INTERVAL 1 DAY) AS n_late
FROM cds_quotes WHERE ticker IS NOT NULL AND spread_5y IS NOT NULL GROUP BY 1, 2"""

SPREAD_OUTLIER_QUOTES_SQL = """
WITH r AS (SELECT * FROM cds_quotes WHERE ticker IS NOT NULL AND spread_5y IS NOT NULL),
m AS (SELECT quote_date, ticker, tier, ccy, median(spread_5y) AS med FROM r GROUP BY 1, 2, 3, 4)
SELECT r.quote_id, r.spread_5y, m.med AS median, r.spread_5y / m.med AS ratio
FROM r JOIN m USING (quote_date, ticker, tier, ccy) WHERE r.spread_5y > 10 * m.med"""

DAILY_SPREAD_SQL = """
SELECT quote_date, ticker, tier, ccy, doc_clause, count(*) AS n_quotes, median(spread_5y) AS spread_median,
       count(DISTINCT contributor) AS n_dealers
FROM cds_quotes WHERE ticker IS NOT NULL AND spread_5y IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""
