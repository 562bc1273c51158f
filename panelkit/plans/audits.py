"""Audits and counts over the raw tables and the firm-year panel.

Each query returns a small table of findings computed by one or two aggregations over
the whole input; nothing is collected to the driver except where a check must raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import id_to_string
from panelkit.operators import profile as prof
from panelkit.operators.audit import duplicate_keys as dup_keys
from panelkit.operators.audit import non_finite_report as non_finite
from panelkit.operators.clean import drop_empty_columns
from panelkit.operators.profile import attach_one_row
from panelkit.plans.fundamentals import (
    AMOUNT_COLUMNS,
    FILING_MATCH_CTE,
    FIRM_YEAR_PANEL_CTE,
    MODEL_SAMPLE_CTE,
    RUNS_CTE,
    attach_filings,
    enriched_panel,
    eps_change_target,
    firm_year_panel,
    model_sample_rows,
    runs_and_lags,
    standard_rows,
)
from panelkit.plans.stocks import link_firm_years
from panelkit.sources.tables import Tables


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Firm-years of the raw fundamentals occurring more than once, with counts and surplus rows."""
    funda = Tables(spark, root).annual_funda.where(F.col("fyear").isNotNull())
    return dup_keys(funda, ["gvkey", "fyear"])


def non_finite_report(spark: SparkSession, root: str) -> DataFrame:
    """Amount columns of the firm-year panel (empty columns removed) still holding NULL, NaN or infinities."""
    panel = firm_year_panel(Tables(spark, root).annual_funda)
    kept, _ = drop_empty_columns(panel.select(*AMOUNT_COLUMNS))
    return non_finite(kept, kept.columns)


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Checks that deduplicating the panel removed exactly the surplus rows of repeated firm-years."""
    rows = standard_rows(Tables(spark, root).annual_funda)
    groups = rows.groupBy("gvkey", "fyear").agg(F.count(F.lit(1)).alias("_n"))
    # The panel keeps one row per group, so its size is the group count; it is counted
    # from the panel itself to check that.
    before = groups.agg(F.sum("_n").cast("long").alias("before"), F.sum(F.col("_n") - 1).cast("long").alias("surplus"))
    after = firm_year_panel(Tables(spark, root).annual_funda).agg(F.count(F.lit(1)).alias("after"))
    out = attach_one_row(before, after)
    return out.select(F.coalesce("before", F.lit(0)).alias("before"), F.coalesce("surplus", F.lit(0)).alias("surplus"),
                      "after",
                      (F.col("after") == F.coalesce("before", F.lit(0)) - F.coalesce("surplus", F.lit(0))).alias("ok"))


def span_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of firms' usable spans (second to last fiscal year), flagging common spans."""
    panel = firm_year_panel(Tables(spark, root).annual_funda)
    return prof.span_distribution(panel, "gvkey", "fyear", skip_first=True, min_obs=5, min_count=50)


def usable_run_totals(runs: DataFrame, links: DataFrame) -> DataFrame:
    """Firm-years usable for training: each run of length L gives L - 1; also over fully linked runs."""
    per_row = runs.where(F.col("run_id") >= 0).join(links.select("gvkey", "fyear", "link_id"), ["gvkey", "fyear"], "left")
    per_run = per_row.groupBy("gvkey", "run_id").agg(
        F.count(F.lit(1)).alias("_len"), F.count("link_id").alias("_linked"))
    return per_run.agg(
        F.coalesce(F.sum(F.col("_len") - 1), F.lit(0)).cast("long").alias("usable"),
        F.coalesce(F.sum(F.when(F.col("_linked") == F.col("_len"), F.col("_len") - 1)), F.lit(0))
        .cast("long").alias("usable_linked"))


def usable_observations(spark: SparkSession, root: str) -> DataFrame:
    """Firm-years usable for training (runs of at least two), overall and with a stock link."""
    t = Tables(spark, root)
    panel = firm_year_panel(t.annual_funda)
    runs = runs_and_lags(eps_change_target(panel))
    return usable_run_totals(runs, link_firm_years(panel, t.monthly_stocks))


def filing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per filing year: firm-years matched to an annual filing, and those also in the model sample."""
    t = Tables(spark, root)
    runs = runs_and_lags(eps_change_target(firm_year_panel(t.annual_funda)))
    matched = attach_filings(runs, t.sec_submissions, t.firm_links).where(F.col("archive_year").isNotNull())
    return matched.groupBy(F.col("archive_year").cast("int").alias("archive_year")).agg(
        F.count(F.lit(1)).alias("matched"), F.count_if(F.col("in_sample")).alias("eligible"))


def period_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the model sample per period, plus a total row."""
    sample = model_sample_rows(enriched_panel(Tables(spark, root)))
    out = prof.period_counts(sample, "period")
    return out.select(F.col("period").cast("int"), "is_total", F.col("n").cast("long"))


def value_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of each filing form type."""
    return prof.frequency(Tables(spark, root).sec_submissions, "form").select("form", "n", "share")


def missingness_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Missing return-on-assets values per sector and month of the monthly ratios."""
    ratios = Tables(spark, root).firm_ratios.withColumn("gsector", id_to_string("gsector"))
    return prof.missingness(ratios, ["gsector", "public_date"], "roa").select(
        "gsector", "public_date", "missing", "total", "pct_missing", "valid")


def cardinality_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many earnings CUSIPs carry 1, 2, 3 ... distinct analyst tickers."""
    out = prof.cardinality_histogram(Tables(spark, root).eps_actuals, "cusip", "ticker")
    return out.select(F.col("k").cast("long"), F.col("n_keys").cast("long"))


def status_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Counts of firms by the set of activity statuses they carry over time."""
    return prof.status_combinations(Tables(spark, root).annual_funda, "gvkey", "costat").select(
        "statuses", F.col("n_firms").cast("long"))


# Reference SQL (DuckDB over the raw tables).

DUPLICATE_KEYS_SQL = """
SELECT gvkey, fyear, count(*) AS n, count(*) - 1 AS surplus
FROM annual_funda WHERE fyear IS NOT NULL GROUP BY gvkey, fyear HAVING count(*) > 1"""

_AMOUNTS_SQL = ", ".join(f'"{c}"' for c in AMOUNT_COLUMNS)
_NAMES_SQL = ", ".join(f"'{c}'" for c in AMOUNT_COLUMNS)

NON_FINITE_REPORT_SQL = "WITH" + FIRM_YEAR_PANEL_CTE + f""",
long AS (
  SELECT unnest([{_NAMES_SQL}]) AS variable, unnest([{_AMOUNTS_SQL}]) AS v FROM panel
),
per AS (
  SELECT variable, count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_null,
         count(*) FILTER (WHERE isinf(v)) AS n_inf, count(v) AS n_present
  FROM long GROUP BY variable
)
SELECT variable, n_null, n_inf FROM per WHERE n_present > 0 AND (n_null > 0 OR n_inf > 0)"""

RECONCILE_COUNTS_SQL = "WITH" + FIRM_YEAR_PANEL_CTE + """,
g AS (SELECT gvkey, fyear, count(*) AS n FROM std GROUP BY gvkey, fyear)
SELECT coalesce(sum(n), 0) AS before, coalesce(sum(n - 1), 0) AS surplus, (SELECT count(*) FROM panel) AS after,
       (SELECT count(*) FROM panel) = coalesce(sum(n), 0) - coalesce(sum(n - 1), 0) AS ok
FROM g"""

SPAN_DISTRIBUTION_SQL = "WITH" + FIRM_YEAR_PANEL_CTE + """,
r AS (SELECT gvkey, fyear, row_number() OVER (PARTITION BY gvkey ORDER BY fyear) AS rn FROM panel),
per AS (
  SELECT gvkey, min(fyear) FILTER (WHERE rn = 2) AS start, max(fyear) AS "end" FROM r GROUP BY gvkey
  HAVING count(*) >= 2
),
spans AS (SELECT start, "end", count(*) AS n FROM per GROUP BY start, "end"),
flag AS (
  SELECT *, n * 1.0 / sum(n) OVER () AS share, CAST("end" - start AS INTEGER) AS length,
         ("end" - start + 1 >= 5 OR n >= 50) AS keep
  FROM spans
)
SELECT start, "end", n, share, length, keep, sum(CASE WHEN keep THEN share ELSE 0 END) OVER () AS kept_share FROM flag"""

FILING_COVERAGE_SQL = "WITH" + RUNS_CTE + "," + FILING_MATCH_CTE + """
SELECT CAST(substr(fm.archive, 1, 4) AS INTEGER) AS archive_year, count(*) AS matched,
       count(*) FILTER (WHERE r.in_sample) AS eligible
FROM runs r JOIN fm USING (gvkey, fyear)
GROUP BY 1"""

PERIOD_COUNTS_SQL = "WITH" + MODEL_SAMPLE_CTE + """
SELECT period, false AS is_total, count(*) AS n FROM sample GROUP BY period
UNION ALL SELECT NULL, true, count(*) FROM sample"""

VALUE_FREQUENCY_SQL = """
SELECT form, count(*) AS n, count(*) * 1.0 / sum(count(*)) OVER () AS share
FROM sec_submissions WHERE form IS NOT NULL GROUP BY form"""

MISSINGNESS_BY_GROUP_SQL = """
SELECT CAST(CAST(gsector AS BIGINT) AS VARCHAR) AS gsector, public_date,
       count(*) FILTER (WHERE roa IS NULL) AS missing, count(*) AS total,
       100.0 * count(*) FILTER (WHERE roa IS NULL) / count(*) AS pct_missing,
       count(*) - count(*) FILTER (WHERE roa IS NULL) AS valid
FROM firm_ratios WHERE gsector IS NOT NULL AND NOT isnan(gsector) GROUP BY 1, 2"""

CARDINALITY_HISTOGRAM_SQL = """
WITH per AS (SELECT cusip, count(DISTINCT ticker) AS k FROM eps_actuals WHERE cusip IS NOT NULL GROUP BY cusip)
SELECT k, count(*) AS n_keys FROM per GROUP BY k"""

STATUS_COMBINATIONS_SQL = """
WITH per AS (
  SELECT gvkey, coalesce(array_to_string(list_sort(list_distinct(list(costat) FILTER (WHERE costat IS NOT NULL))), '-'),
                         '') AS statuses
  FROM annual_funda GROUP BY gvkey
)
SELECT statuses, count(*) AS n_firms FROM per GROUP BY statuses"""


def usable_observations_sql(link_sql_cte: str) -> str:
    return "WITH" + RUNS_CTE + "," + link_sql_cte + """,
per AS (
  SELECT r.gvkey, r.run_id, count(*) AS len, count(l.link_id) AS linked
  FROM runs r LEFT JOIN links l USING (gvkey, fyear) WHERE r.run_id >= 0 GROUP BY r.gvkey, r.run_id
)
SELECT coalesce(sum(len - 1), 0) AS usable, coalesce(sum(CASE WHEN linked = len THEN len - 1 END), 0) AS usable_linked
FROM per"""


USABLE_OBSERVATIONS_SQL = usable_observations_sql("""
pairs AS (
  SELECT DISTINCT cusip8, tic FROM panel
  WHERE cusip8 IS NOT NULL AND trim(cusip8) <> '' AND tic IS NOT NULL AND trim(tic) <> ''
),
skeys AS (SELECT DISTINCT ncusip, ticker FROM monthly_stocks),
links AS (
  SELECT p.gvkey, p.fyear, CASE WHEN s.ncusip IS NOT NULL THEN p.cusip8 || '|' || p.tic END AS link_id
  FROM panel p LEFT JOIN pairs q ON p.cusip8 = q.cusip8 AND p.tic = q.tic
  LEFT JOIN skeys s ON q.cusip8 = s.ncusip AND q.tic = s.ticker
)""")

