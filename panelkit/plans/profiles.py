"""Column profiles of the raw tables: numeric, approximate numeric, date and type-dispatched.

Every profile unpivots the table once and aggregates by column name, so the number of
jobs does not grow with the number of columns; exact quantiles come from a
range-partitioned ranking, never from gathering a column in one task.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import profile as prof
from panelkit.plans.fundamentals import fundamentals_firm_year, panel_runs_and_lags
from panelkit.session import scratch_path
from panelkit.sources.tables import Tables

log = logging.getLogger(__name__)


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Per double column of the fundamentals: counts and exact distribution statistics over finite values."""
    return prof.profile_numeric(Tables(spark, root).annual_funda)


def profile_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    """Numeric profile of the credit quotes with approximate distinct counts and quantiles (one pass)."""
    return prof.profile_numeric_approx(Tables(spark, root).cds_quotes, rsd=0.02, accuracy=10_000)


def profile_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per date column of the earnings actuals: counts, range and rank-based day quantiles."""
    return prof.profile_dates(Tables(spark, root).eps_actuals)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per column of the fundamentals, with descriptions from the variable dictionary."""
    t = Tables(spark, root)
    return prof.profile_columns(t.annual_funda, t.var_dictionary)


def panel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Full profile of the firm-year panel with its runs: per column the statistics that suit its type.

    The profile is also written as delimited text with a header; where it is goes to the log.
    """
    panel = fundamentals_firm_year(spark, root).join(panel_runs_and_lags(spark, root), ["gvkey", "fyear"]).checkpoint()
    found = prof.full_profile(panel, Tables(spark, root).var_dictionary).checkpoint()
    path = scratch_path(spark, "panel_profiles", uuid.uuid4().hex)
    # A row per column of the panel: one file holds them.
    found.coalesce(1).sortWithinPartitions("position").write.csv(path, header=True, escape='"')
    log.warning("profile of the panel as delimited text: %s", path)
    return found


# Reference SQL (DuckDB over the raw tables).

def _numeric_sql(table: str, cols: list[str]) -> str:
    names = ", ".join(f"'{c}'" for c in cols)
    vals = ", ".join(f'CAST("{c}" AS DOUBLE)' for c in cols)
    return f"""
WITH long AS (SELECT unnest([{names}]) AS variable, unnest([{vals}]) AS v FROM {table}),
fin AS (SELECT variable, v FROM long WHERE isfinite(v))
SELECT l.variable, count(*) AS rows, count(DISTINCT v) AS "distinct",
       count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS missing, count(*) FILTER (WHERE isinf(v)) AS infinite,
       count(*) FILTER (WHERE v = 0) AS zeros,
       f.min, f.max, f.mean, f.std, f.total, f.median, f.p01, f.p05, f.p95, f.p99
FROM long l LEFT JOIN (
  SELECT variable, min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_pop(v) AS std, sum(v) AS total,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.05) AS p05,
         quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99
  FROM fin GROUP BY variable
) f USING (variable)
GROUP BY l.variable, f.min, f.max, f.mean, f.std, f.total, f.median, f.p01, f.p05, f.p95, f.p99"""


FUNDA_DOUBLE_COLUMNS = ["at", "lt", "teq", "revt", "sale", "cogs", "xsga", "oibdp", "ebitda", "ebit", "dp", "xint",
                        "txt", "spi", "ib", "ni", "epspx", "epspi", "epsfx", "epsfi", "csho", "prcc_f", "dvc", "capx",
                        "che", "act", "lct", "invt", "rect", "ppent", "dltt", "dlc", "oancf"]

PROFILE_NUMERIC_SQL = _numeric_sql("annual_funda", FUNDA_DOUBLE_COLUMNS)

_DATES = ["pends", "anndats", "actdats"]

PROFILE_DATES_SQL = f"""
WITH long AS (SELECT unnest([{", ".join(f"'{c}'" for c in _DATES)}]) AS variable,
                     unnest([{", ".join(_DATES)}]) AS v FROM eps_actuals),
rk AS (SELECT variable, v, dense_rank() OVER (PARTITION BY variable ORDER BY v) AS r FROM long WHERE v IS NOT NULL),
q AS (
  SELECT variable, floor(quantile_cont(r, 0.01)) AS q01, floor(quantile_cont(r, 0.05)) AS q05,
         floor(quantile_cont(r, 0.5)) AS q50, floor(quantile_cont(r, 0.95)) AS q95, floor(quantile_cont(r, 0.99)) AS q99
  FROM rk GROUP BY variable
),
d AS (SELECT DISTINCT variable, v, r FROM rk),
c AS (
  SELECT variable, count(DISTINCT v) AS "distinct", count(*) FILTER (WHERE v IS NULL) AS missing,
         min(v) AS min, max(v) AS max FROM long GROUP BY variable
)
SELECT c.variable, c."distinct", c.missing, c.min, c.max,
  (SELECT v FROM d WHERE d.variable = c.variable AND d.r = q.q01) AS p01,
  (SELECT v FROM d WHERE d.variable = c.variable AND d.r = q.q05) AS p05,
  (SELECT v FROM d WHERE d.variable = c.variable AND d.r = q.q50) AS median,
  (SELECT v FROM d WHERE d.variable = c.variable AND d.r = q.q95) AS p95,
  (SELECT v FROM d WHERE d.variable = c.variable AND d.r = q.q99) AS p99
FROM c LEFT JOIN q USING (variable)"""

FUNDA_COLUMNS = (
    [("gvkey", "text"), ("datadate", "date"), ("fyear", "numeric"), ("fyr", "numeric")]
    + [(c, "text") for c in ("indfmt", "consol", "popsrc", "datafmt", "tic", "cusip", "conm", "cik", "costat", "curcd",
                             "naicsh", "sich", "gsector")]
    + [(c, "date") for c in ("apdedate", "fdate", "pdate")]
    + [(c, "numeric") for c in FUNDA_DOUBLE_COLUMNS]
)


def _column_counts(col: str, kind: str) -> str:
    missing = f'"{col}" IS NULL' + (f' OR isnan(CAST("{col}" AS DOUBLE))' if kind == "numeric" else "")
    return (f"SELECT '{col}' AS variable, count(*) AS rows, count(*) FILTER (WHERE {missing}) AS missing, "
            f'count(DISTINCT "{col}") AS "distinct" FROM annual_funda')


COLUMN_PROFILE_SQL = """
WITH cols AS (SELECT * FROM (VALUES """ + ", ".join(
    f"('{c}', {i}, '{k}')" for i, (c, k) in enumerate(FUNDA_COLUMNS)) + """) AS t(variable, position, kind)),
stats AS (""" + "\n  UNION ALL ".join(_column_counts(c, k) for c, k in FUNDA_COLUMNS) + """),
d AS (SELECT lower(variable_name) AS k, min(description) AS description FROM var_dictionary GROUP BY 1)
SELECT cols.variable, CAST(cols.position AS INTEGER) AS position, cols.kind, stats.rows, stats.missing,
       stats."distinct", coalesce(d.description, '') AS description
FROM cols JOIN stats USING (variable) LEFT JOIN d ON lower(cols.variable) = d.k"""
