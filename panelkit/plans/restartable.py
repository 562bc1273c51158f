"""The firm-year panel built as stored stages that a rerun resumes.

Each stage is written once under a fingerprint of its input files, its parameters and
the fingerprints of the stages it reads. A rerun with the same inputs reads finished
stages instead of recomputing them; a changed input file changes the fingerprints of
every stage downstream of it, so stale stages are never read. Reading a stage back also
cuts the lineage, so a lost executor recomputes from the last stored stage only.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.fundamentals import (
    FILING_MATCH_CTE,
    RUNS_CTE,
    eps_change_target,
    filing_matches,
    firm_year_panel,
    runs_and_lags,
)
from panelkit.plans.stocks import link_firm_years
from panelkit.session import scratch_path
from panelkit.sources.stages import input_fingerprint, stored_stage
from panelkit.sources.tables import Tables

log = logging.getLogger(__name__)

STAGE_VERSION = 1
RESULT_COLUMNS = ("gvkey", "fyear", "epspx", "eps_next_change", "label", "run_id", "in_sample", "link_id",
                  "archive_year")


def staged_panel(spark: SparkSession, root: str, export_path: str | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Builds (or reads) each stage and returns the joined result and the stage fingerprints."""
    t = Tables(spark, root)
    funda, links, stocks, filings = t.annual_funda, t.firm_links, t.monthly_stocks, t.sec_submissions
    fps: dict[str, str] = {}

    fps["panel"] = input_fingerprint(spark, [funda], {"stage": "panel", "v": STAGE_VERSION})
    panel = stored_stage(spark, "panel", fps["panel"], lambda: firm_year_panel(funda))

    fps["target"] = input_fingerprint(spark, [fps["panel"]], {"stage": "target", "v": STAGE_VERSION})
    target = stored_stage(spark, "target", fps["target"], lambda: eps_change_target(panel).select(
        "gvkey", "fyear", "epspx", "eps_next_change", "eps_change_detrended", "label"))

    fps["runs"] = input_fingerprint(spark, [fps["target"]], {"stage": "runs", "v": STAGE_VERSION})
    runs = stored_stage(spark, "runs", fps["runs"], lambda: runs_and_lags(target).select(
        "gvkey", "fyear", "in_run", "run_id", "prev_fyear", "in_sample", "gap_lag"))

    fps["stock_link"] = input_fingerprint(spark, [fps["panel"], stocks], {"stage": "stock_link", "v": STAGE_VERSION})
    stock_link = stored_stage(spark, "stock_link", fps["stock_link"], lambda: link_firm_years(panel, stocks))

    fps["filings"] = input_fingerprint(spark, [filings, links], {"stage": "filings", "v": STAGE_VERSION})
    matched = stored_stage(spark, "filings", fps["filings"], lambda: filing_matches(filings, links))

    out = (panel.select("gvkey", "fyear")
           .join(target.select("gvkey", "fyear", "epspx", "eps_next_change", "label"), ["gvkey", "fyear"])
           .join(runs.select("gvkey", "fyear", "run_id", "in_sample"), ["gvkey", "fyear"])
           .join(stock_link.select("gvkey", "fyear", "link_id"), ["gvkey", "fyear"], "left")
           .join(matched.select("gvkey", "fyear", F.col("archive_year").cast("int")), ["gvkey", "fyear"], "left"))
    out = out.select(*RESULT_COLUMNS)
    if export_path:
        export_delimited(out, export_path)
    return out, fps


def export_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Writes ``df`` as delimited text with a header; array and map columns are left out."""
    flat = [f.name for f in df.schema.fields if f.dataType.typeName() not in ("array", "map", "struct")]
    df.select(*flat).write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def panel_stage_restart(spark: SparkSession, root: str) -> DataFrame:
    """The firm-year panel with target, runs, stock link and filing year, built from stored stages.

    The result is also exported as pipe-delimited text next to the stages.
    """
    first, fps = staged_panel(spark, root)
    export = scratch_path(spark, "exports", "panel", fps["panel"] + fps["filings"] + fps["stock_link"])
    export_delimited(first, export)
    log.info("stages %s; export %s", fps, export)
    return first


# Reference SQL (DuckDB over the raw tables).

PANEL_STAGE_RESTART_SQL = "WITH" + RUNS_CTE + "," + FILING_MATCH_CTE + """,
pairs AS (
  SELECT DISTINCT cusip8, tic FROM panel
  WHERE cusip8 IS NOT NULL AND trim(cusip8) <> '' AND tic IS NOT NULL AND trim(tic) <> ''
),
skeys AS (SELECT DISTINCT ncusip, ticker FROM monthly_stocks),
lk AS (
  SELECT p.gvkey, p.fyear, CASE WHEN s.ncusip IS NOT NULL THEN p.cusip8 || '|' || p.tic END AS link_id
  FROM panel p LEFT JOIN pairs q ON p.cusip8 = q.cusip8 AND p.tic = q.tic
  LEFT JOIN skeys s ON q.cusip8 = s.ncusip AND q.tic = s.ticker
)
SELECT r.gvkey, r.fyear, r.epspx, r.eps_next_change, r.label, CAST(r.run_id AS INTEGER) AS run_id, r.in_sample,
       lk.link_id, CAST(substr(fm.archive, 1, 4) AS INTEGER) AS archive_year
FROM runs r LEFT JOIN lk USING (gvkey, fyear) LEFT JOIN fm USING (gvkey, fyear)"""
