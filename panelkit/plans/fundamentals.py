"""The firm-year panel and everything keyed by (gvkey, fyear).

The panel is one standard-format fundamentals row per firm and fiscal year. On it we
build the next-year EPS change target, runs of consecutive usable years with a
pointer to the previous row, the matching annual filing, and the model sample, whose
time axis is the filing archive's year.

All of it is one lazy plan: a deduplicating aggregate on (gvkey, fyear), then windows
partitioned by gvkey that share one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import (
    archive_order,
    archive_year,
    cusip8,
    zero_pad,
)
from panelkit.operators.audit import assert_unique, reconcile_counts
from panelkit.operators.clean import drop_empty_columns, drop_invalid, filter_values
from panelkit.operators.panel import (
    broadcast_last,
    detrend,
    keep_latest,
    mark_runs,
    next_change,
    previous_row_key,
)
from panelkit.sources.stages import input_fingerprint, stored_stage
from panelkit.sources.tables import Tables

# Filters that select the standard industrial, consolidated, domestic format rows.
STANDARD_FORMAT = {"indfmt": "INDL", "datafmt": "STD", "consol": "C", "popsrc": "D"}

# Amount columns of the annual fundamentals (millions, or per share for EPS).
AMOUNT_COLUMNS = (
    "at", "lt", "teq", "revt", "sale", "cogs", "xsga", "oibdp", "ebitda", "ebit", "dp", "xint", "txt", "spi",
    "ib", "ni", "epspx", "epspi", "epsfx", "epsfi", "csho", "prcc_f", "dvc", "capx", "che", "act", "lct",
    "invt", "rect", "ppent", "dltt", "dlc", "oancf",
)

PANEL_COLUMNS = ("gvkey", "fyear", "datadate", "fyr", "pdate", "conm", "tic", "cusip8", "cik", "costat", "gsector",
                 "at", "revt", "ni", "epspx")

ENTITY, TIME = "gvkey", "fyear"


def standard_rows(funda: DataFrame) -> DataFrame:
    """Standard-format rows with a known fiscal year."""
    return filter_values(funda, STANDARD_FORMAT).where(F.col("fyear").isNotNull())


def firm_year_panel(funda: DataFrame) -> DataFrame:
    """One whole row per (gvkey, fyear), gsector made firm-constant, cusip8 added.

    The kept row has the largest fiscal year-end month, then the latest update date,
    then the latest filing date, then the largest EPS (NULL lowest in each).
    """
    rows = standard_rows(funda)
    latest = keep_latest(rows, [ENTITY, TIME], ["fyr", "pdate", "fdate", "epspx"])
    panel = broadcast_last(latest, ENTITY, TIME, ["gsector"], missing="")
    return panel.withColumn("cusip8", cusip8("cusip"))


def eps_change_target(panel: DataFrame) -> DataFrame:
    """Adds next reported year's EPS change, its detrended form and the rise label."""
    out = next_change(panel, ENTITY, TIME, "epspx", "eps_next_change")
    out = detrend(out, ENTITY, TIME, "eps_next_change", "eps_change_detrended", periods=4)
    return out.withColumn("label", F.coalesce((F.col("eps_next_change") > 0).cast("int"), F.lit(0)))


def runs_and_lags(target: DataFrame, min_len: int = 2) -> DataFrame:
    """Adds runs of consecutive years with a known next change, and the previous-row pointer."""
    out = mark_runs(target, ENTITY, TIME, F.col("eps_next_change").isNotNull(), min_len=min_len)
    out = previous_row_key(out, ENTITY, TIME, "prev_fyear")
    return out.withColumns({
        "in_sample": F.col("in_run") & F.col("prev_fyear").isNotNull(),
        "gap_lag": F.coalesce(F.col("prev_fyear").isNotNull() & (F.col(TIME) - F.col("prev_fyear") > 1), F.lit(False)),
    })


def cik_map(links: DataFrame) -> DataFrame:
    """Distinct (cik10, gvkey) of the link table; cik padded to 10 digits."""
    return (links.where(F.col("cik").isNotNull())
            .select(zero_pad("cik", 10).alias("cik10"), "gvkey").distinct())


def annual_filings(filings: DataFrame, links: DataFrame) -> DataFrame:
    """Annual filings (fp FY, known fy) mapped to every firm sharing their filer number."""
    fy = (filings.where((F.col("fp") == "FY") & F.col("fy").isNotNull())
          .select("adsh", "archive", "fy", zero_pad(F.col("cik").cast("string"), 10).alias("cik10")))
    return fy.join(cik_map(links), "cik10")


def filing_matches(filings: DataFrame, links: DataFrame) -> DataFrame:
    """Per (gvkey, fy): the latest archive holding an annual filing, its year and the filing count."""
    mapped = annual_filings(filings, links)
    return (mapped.groupBy("gvkey", F.col("fy").alias(TIME))
            .agg(F.max_by("archive", archive_order("archive")).alias("archive"),
                 F.countDistinct("adsh").alias("n_filings"))
            .withColumn("archive_year", archive_year("archive")))


def attach_filings(panel: DataFrame, filings: DataFrame, links: DataFrame) -> DataFrame:
    """Left-joins the latest matching annual filing; the right side is unique per (gvkey, fyear)."""
    out = panel.join(filing_matches(filings, links), [ENTITY, TIME], "left")
    return out.withColumn("n_filings", F.coalesce(F.col("n_filings"), F.lit(0)))


def enriched_panel(t: Tables) -> DataFrame:
    """Panel with target, runs, lag pointer and filing match (one lazy plan)."""
    panel = runs_and_lags(eps_change_target(firm_year_panel(t.annual_funda)))
    return attach_filings(panel, t.sec_submissions, t.firm_links)


def model_sample_rows(enriched: DataFrame) -> DataFrame:
    """Firm-years in a run with a previous row and a matched filing; period = archive year."""
    return (enriched.where(F.col("in_sample") & F.col("archive_year").isNotNull())
            .withColumn("period", F.col("archive_year").cast("int")))


# ----------------------------------------------------------------------------------------
# Queries over a data folder.
# ----------------------------------------------------------------------------------------

def fundamentals_firm_year(spark: SparkSession, root: str) -> DataFrame:
    """The firm-year panel.

    Writes the full panel (every amount column) as a stored stage, lists and drops the
    columns NULL on every kept row, and verifies (gvkey, fyear) is unique.
    """
    t = Tables(spark, root)
    funda = t.annual_funda
    fp = input_fingerprint(spark, [funda], {"stage": "firm_year_panel", "v": 1})
    stage = stored_stage(spark, "firm_year_panel", fp, lambda: firm_year_panel(funda))
    kept, dropped = drop_empty_columns(stage)
    assert_unique(kept, [ENTITY, TIME])
    cols = [F.col(c) if c in kept.columns else F.lit(None).cast(stage.schema[c].dataType).alias(c)
            for c in PANEL_COLUMNS]
    return kept.select(*cols)


def eps_change_target_query(spark: SparkSession, root: str) -> DataFrame:
    """Per firm-year, next reported year's EPS change, its detrended form and the rise label."""
    t = Tables(spark, root)
    return eps_change_target(firm_year_panel(t.annual_funda)).select(
        "gvkey", "fyear", "epspx", "eps_next_change", "eps_change_detrended", "label")


def panel_runs_and_lags(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive years with a known next EPS change; pointer to the previous row."""
    t = Tables(spark, root)
    return runs_and_lags(eps_change_target(firm_year_panel(t.annual_funda))).select(
        "gvkey", "fyear", "in_run", "run_id", F.col("prev_fyear").cast("int").alias("prev_fyear"),
        "in_sample", "gap_lag")


def filing_period_match(spark: SparkSession, root: str) -> DataFrame:
    """Each firm-year with the latest archive of a matching annual filing and its year."""
    t = Tables(spark, root)
    panel = firm_year_panel(t.annual_funda)
    out = attach_filings(panel, t.sec_submissions, t.firm_links)
    reconcile_counts(panel, out, expected_delta=0, strict=True)
    return out.select("gvkey", "fyear", "archive", F.col("archive_year").cast("int").alias("archive_year"),
                      F.col("n_filings").cast("long").alias("n_filings"))


def model_sample(spark: SparkSession, root: str) -> DataFrame:
    """Firm-years eligible for modelling, with the filing archive year as time axis."""
    sample = model_sample_rows(enriched_panel(Tables(spark, root)))
    return sample.select("gvkey", "fyear", "period", "label", F.col("prev_fyear").cast("int").alias("prev_fyear"))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per period of the model sample: rows, rises, falls and the percent that rise."""
    sample = model_sample_rows(enriched_panel(Tables(spark, root)))
    from panelkit.operators.profile import class_balance as balance
    return balance(sample, "period", "label")


def drop_invalid_firm_years(spark: SparkSession, root: str) -> DataFrame:
    """Firm-years fit for features: positive assets and a known, non-sentinel 8-character CUSIP."""
    panel = firm_year_panel(Tables(spark, root).annual_funda)
    kept = drop_invalid(panel, not_blank=["cusip8"], sentinels={"cusip8": ["00000000"]}, positive=["at"])
    return kept.select("gvkey", "fyear", "at")


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views under their names) stating what the
# queries above return; tests compare each query with its statement.
# ----------------------------------------------------------------------------------------

FIRM_YEAR_PANEL_CTE = """
std AS (
  SELECT * FROM annual_funda
  WHERE indfmt = 'INDL' AND datafmt = 'STD' AND consol = 'C' AND popsrc = 'D' AND fyear IS NOT NULL
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY gvkey, fyear
      ORDER BY fyr DESC NULLS LAST, pdate DESC NULLS LAST, fdate DESC NULLS LAST, epspx DESC NULLS LAST) AS rn
    FROM std) WHERE rn = 1
),
sector AS (
  SELECT gvkey, arg_max(gsector, fyear) FILTER (WHERE gsector IS NOT NULL AND trim(gsector) <> '') AS gs
  FROM dedup GROUP BY gvkey
),
panel AS (
  SELECT d.* EXCLUDE (gsector), coalesce(s.gs, '') AS gsector, substr(d.cusip, 1, 8) AS cusip8
  FROM dedup d LEFT JOIN sector s USING (gvkey)
)"""

EPS_TARGET_CTE = FIRM_YEAR_PANEL_CTE + """,
chg AS (
  SELECT *, lead(epspx) OVER (PARTITION BY gvkey ORDER BY fyear) - epspx AS eps_next_change FROM panel
),
target AS (
  SELECT *,
    eps_next_change - avg(eps_next_change) OVER (PARTITION BY gvkey ORDER BY fyear
                                                 ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS eps_change_detrended,
    CASE WHEN eps_next_change > 0 THEN 1 ELSE 0 END AS label
  FROM chg
)"""

RUNS_CTE = EPS_TARGET_CTE + """,
isl AS (
  SELECT *,
    CASE WHEN eps_next_change IS NOT NULL THEN fyear - sum(CASE WHEN eps_next_change IS NOT NULL THEN 1 ELSE 0 END)
      OVER (PARTITION BY gvkey ORDER BY fyear ROWS UNBOUNDED PRECEDING) END AS island,
    lag(fyear) OVER (PARTITION BY gvkey ORDER BY fyear) AS prev_fyear
  FROM target
),
kept AS (
  SELECT *, coalesce(island IS NOT NULL AND count(*) OVER (PARTITION BY gvkey, island) >= 2, false) AS in_run FROM isl
),
runs AS (
  SELECT *,
    CASE WHEN in_run THEN dense_rank() OVER (PARTITION BY gvkey, in_run ORDER BY island) - 1 ELSE -1 END AS run_id,
    in_run AND prev_fyear IS NOT NULL AS in_sample,
    coalesce(prev_fyear IS NOT NULL AND fyear - prev_fyear > 1, false) AS gap_lag
  FROM kept
)"""

FILING_MATCH_CTE = """
cikmap AS (
  SELECT DISTINCT CASE WHEN length(cik) < 10 THEN lpad(cik, 10, '0') ELSE cik END AS cik10, gvkey
  FROM firm_links WHERE cik IS NOT NULL
),
fil AS (
  SELECT s.adsh, s.archive, s.fy, m.gvkey
  FROM sec_submissions s
  JOIN cikmap m ON (CASE WHEN length(CAST(s.cik AS VARCHAR)) < 10 THEN lpad(CAST(s.cik AS VARCHAR), 10, '0')
                    ELSE CAST(s.cik AS VARCHAR) END) = m.cik10
  WHERE s.fp = 'FY' AND s.fy IS NOT NULL
),
fm AS (
  SELECT gvkey, fy AS fyear, max(archive) AS archive, count(DISTINCT adsh) AS n_filings FROM fil GROUP BY gvkey, fy
)"""

MODEL_SAMPLE_CTE = RUNS_CTE + "," + FILING_MATCH_CTE + """,
sample AS (
  SELECT r.*, CAST(substr(fm.archive, 1, 4) AS INTEGER) AS period
  FROM runs r JOIN fm USING (gvkey, fyear)
  WHERE r.in_sample
)"""

FIRM_YEAR_PANEL_SQL = "WITH" + FIRM_YEAR_PANEL_CTE + """
SELECT gvkey, fyear, datadate, fyr, pdate, conm, tic, cusip8, cik, costat, gsector, "at", revt, ni, epspx FROM panel"""

EPS_CHANGE_TARGET_SQL = "WITH" + EPS_TARGET_CTE + """
SELECT gvkey, fyear, epspx, eps_next_change, eps_change_detrended, label FROM target"""

PANEL_RUNS_AND_LAGS_SQL = "WITH" + RUNS_CTE + """
SELECT gvkey, fyear, in_run, CAST(run_id AS INTEGER) AS run_id, prev_fyear, in_sample, gap_lag FROM runs"""

FILING_PERIOD_MATCH_SQL = "WITH" + FIRM_YEAR_PANEL_CTE + "," + FILING_MATCH_CTE + """
SELECT p.gvkey, p.fyear, fm.archive, CAST(substr(fm.archive, 1, 4) AS INTEGER) AS archive_year,
       coalesce(fm.n_filings, 0) AS n_filings
FROM panel p LEFT JOIN fm USING (gvkey, fyear)"""

MODEL_SAMPLE_SQL = "WITH" + MODEL_SAMPLE_CTE + """
SELECT gvkey, fyear, period, label, prev_fyear FROM sample"""

CLASS_BALANCE_SQL = "WITH" + MODEL_SAMPLE_CTE + """
SELECT period, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_up, count(*) FILTER (WHERE label = 0) AS n_down,
       100.0 * count(*) FILTER (WHERE label = 1) / count(*) AS pct_up
FROM sample GROUP BY period"""

DROP_INVALID_FIRM_YEARS_SQL = "WITH" + FIRM_YEAR_PANEL_CTE + """
SELECT gvkey, fyear, "at" FROM panel
WHERE "at" > 0 AND cusip8 IS NOT NULL AND trim(cusip8) <> '' AND cusip8 <> '00000000'"""
