"""Firm-year features: changes, asset scaling, clipping, magnitude scaling, sparsity and names.

Lags always come from the full panel (a row's previous panel row), and samples are
filtered afterwards, so a sample never changes what a row's lag is.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.features import (
    clip_bounds,
    log10_of,
    magnitude_scale,
    percent_changes,
    ratio_to,
    winsorize as clip_columns,
    zero_fill,
    zero_shares,
)
from panelkit.operators.panel import add_lags
from panelkit.operators.profile import attach_one_row, numeric_columns
from panelkit.plans.fundamentals import (
    AMOUNT_COLUMNS,
    FIRM_YEAR_PANEL_CTE,
    attach_filings,
    eps_change_target,
    firm_year_panel,
    runs_and_lags,
)
from panelkit.sources.tables import Tables

ENTITY, TIME = "gvkey", "fyear"
CHANGE_COLUMNS = ("revt", "ni", "at")
WINSOR_COLUMNS = ("revt", "ni", "epspx")


def with_lags(panel: DataFrame, cols) -> DataFrame:
    """Zero-filled amounts with the previous panel row's (zero-filled) values as ``v_lag1``."""
    filled = zero_fill(panel, cols)
    return add_lags(filled, ENTITY, TIME, cols, fill=0.0)


def asset_scaled(panel: DataFrame, cols) -> DataFrame:
    """Rows with positive assets; amounts and lags over assets, assets as base-10 logs."""
    others = [c for c in cols if c != "at"]
    lagged = with_lags(panel, list(dict.fromkeys([*cols, "at"])))
    kept = lagged.where(F.col("at") > 0)
    out = ratio_to(kept, others, "at", suffix="_s")
    out = ratio_to(out, [f"{c}_lag1" for c in others], "at_lag1", suffix="_s")
    return log10_of(out, ["at", "at_lag1"], suffix="_log")


def dictionary_descriptions(dictionary: DataFrame) -> DataFrame:
    """(_key, description) with the lower-cased variable name as key (one per key)."""
    return (dictionary.select(F.lower("variable_name").alias("_key"), "description")
            .groupBy("_key").agg(F.min("description").alias("description")))


# ----------------------------------------------------------------------------------------
# Queries over a data folder.
# ----------------------------------------------------------------------------------------

def percent_change(spark: SparkSession, root: str) -> DataFrame:
    """Per firm-year, the fractional change of revenue, net income and assets from the previous panel row."""
    panel = firm_year_panel(Tables(spark, root).annual_funda)
    out = percent_changes(with_lags(panel, list(CHANGE_COLUMNS)), CHANGE_COLUMNS)
    return out.select(ENTITY, TIME, *[f"{c}_pc" for c in CHANGE_COLUMNS])


def scale_by_assets(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and net income over assets, lagged revenue over lagged assets, assets as logs."""
    panel = firm_year_panel(Tables(spark, root).annual_funda)
    out = asset_scaled(panel, ["revt", "ni", "at"])
    return out.select(ENTITY, TIME, "revt_s", "ni_s", F.col("revt_lag1_s"), "at_log", F.col("at_lag1_log"))


def winsorize(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, net income and EPS clipped to their exact 1% order statistics."""
    panel = firm_year_panel(Tables(spark, root).annual_funda)
    out = clip_columns(panel.select(ENTITY, TIME, *WINSOR_COLUMNS), WINSOR_COLUMNS, 0.01)
    return out.select(ENTITY, TIME, *[f"{c}_w" for c in WINSOR_COLUMNS])


def scale_magnitude(spark: SparkSession, root: str) -> DataFrame:
    """Clipped amounts divided by the power of ten just above their largest absolute value."""
    clipped = winsorize(spark, root)
    cols = [f"{c}_w" for c in WINSOR_COLUMNS]
    out = magnitude_scale(clipped, cols, suffix="_m")
    return out.select(ENTITY, TIME, *[F.col(f"{c}_w_m").alias(f"{c}_m") for c in WINSOR_COLUMNS])


def prune_sparse(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Amount columns with their percent zeros after zero-filling, and whether they are dropped."""
    t = Tables(spark, root)
    panel = firm_year_panel(t.annual_funda)
    rows = zero_fill(panel.where(F.col("at") > 0), AMOUNT_COLUMNS)
    shares = zero_shares(rows, AMOUNT_COLUMNS)
    out = shares.withColumn("_key", F.lower("variable")).join(
        dictionary_descriptions(t.var_dictionary), "_key", "left")
    return out.select("variable", "pct_zero", (F.col("pct_zero") / 100 >= threshold).alias("dropped"),
                      F.coalesce("description", F.lit("")).alias("description"))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary descriptions for amount columns and their lag and change columns."""
    t = Tables(spark, root)
    amounts = numeric_columns(t.annual_funda)
    names = [(v, v, "") for v in amounts] + [(f"{v}_lag1", v, "Lag of ") for v in amounts] + \
            [(f"{v}_pc", v, "Percentage change of ") for v in amounts]
    wanted = spark.createDataFrame(names, "variable string, base string, prefix string")
    out = wanted.withColumn("_key", F.lower("base")).join(dictionary_descriptions(t.var_dictionary), "_key", "left")
    desc = F.when(F.col("description").isNull(), F.lit("")).otherwise(F.concat("prefix", "description"))
    return out.select("variable", desc.alias("description"))


def base_amount(feature: str) -> str:
    """The amount that a column of :func:`feature_matrix` comes from: ``prcc_f_lag1_s`` gives ``prcc_f``."""
    return re.sub(r"(_lag1)?_(pc|s|log)$", "", feature)


def dense_amounts(panel: DataFrame, cols, threshold: float = 0.3) -> list[str]:
    """Amounts with fewer than ``threshold`` zeros among rows with assets; assets always stay."""
    shares = zero_shares(zero_fill(panel.where(F.col("at") > 0), cols), cols).where(F.col("pct_zero") / 100 >= threshold)
    sparse = {r.variable for r in shares.select("variable").collect()} - {"at"}
    return [c for c in cols if c not in sparse]


def feature_names(cols) -> list[str]:
    others = [c for c in cols if c != "at"]
    return ([f"{c}_pc" for c in cols] + [f"{c}_s" for c in others] + [f"{c}_lag1_s" for c in others]
            + ["at_log", "at_lag1_log"])


def feature_rows(t: Tables, cols, keep=()) -> DataFrame:
    """Firm-years with assets and a matched filing, with unclipped features.

    Per amount v (zero-filled): v_pc (change from the previous panel row), v_s (v over assets), v_lag1_s
    (previous v over previous assets), at_log and at_lag1_log. ``keep`` names further panel columns.
    """
    panel = runs_and_lags(eps_change_target(firm_year_panel(t.annual_funda)))
    panel = attach_filings(panel, t.sec_submissions, t.firm_links)
    lagged = with_lags(panel, cols)
    lagged = percent_changes(lagged, cols)
    rows = lagged.where(F.col("archive_year").isNotNull() & (F.col("at") > 0))
    others = [c for c in cols if c != "at"]
    feats = ratio_to(rows, others, "at", suffix="_s")
    feats = ratio_to(feats, [f"{c}_lag1" for c in others], "at_lag1", suffix="_s")
    feats = log10_of(feats, ["at", "at_lag1"], suffix="_log")
    return feats.select(ENTITY, TIME, F.col("archive_year").cast("int").alias("period"), "label", "eps_next_change", "in_sample",
                        *keep, *feature_names(cols))


def model_amounts(t: Tables, cols=AMOUNT_COLUMNS) -> list[str]:
    """The amounts that features are made from: those that are not mostly zero."""
    return dense_amounts(firm_year_panel(t.annual_funda), list(cols))


def feature_matrix(spark: SparkSession, root: str, cols=AMOUNT_COLUMNS, tail: float = 0.01) -> DataFrame:
    """The model dataset: labelled firm-years of the model sample with scaled features.

    The features of :func:`feature_rows` are clipped to their exact 1% order statistics over the
    sample and divided by the power of ten above their largest magnitude.
    """
    t = Tables(spark, root)
    cols = model_amounts(t, cols)
    names = feature_names(cols)
    base = feature_rows(t, cols).where("in_sample").drop("in_sample")
    clipped = clip_columns(base, names, tail, suffix="_w")
    scaled = magnitude_scale(clipped.drop(*names), [f"{n}_w" for n in names], suffix="_m")
    return scaled.select(ENTITY, TIME, "period", "label", "eps_next_change",
                         *[F.col(f"{n}_w_m").alias(n) for n in names])


def scaled_like_sample(rows: DataFrame, names, tail: float = 0.01) -> DataFrame:
    """``rows`` of :func:`feature_rows` outside the sample, clipped and scaled as :func:`feature_matrix` does it with the sample."""
    bounds = clip_bounds(rows.where("in_sample"), names, tail)
    out = attach_one_row(rows.where("not in_sample"), bounds)

    def scaled(c: str):
        low, high = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        # Bounds are values of the sample, so the largest of them is the sample's largest magnitude.
        peak = F.greatest(F.abs(low), F.abs(high))
        value = F.least(F.greatest(c, low), high)
        return F.when(peak > 0, value / F.pow(F.lit(10.0), F.ceil(F.log10(peak)))).otherwise(value)

    return out.withColumns({c: scaled(c) for c in names}).drop(*[f"{c}__{end}" for c in names for end in ("lo", "hi")])


def model_dataset_build(spark: SparkSession, root: str) -> DataFrame:
    """Labelled, lagged, percentage-change, asset-scaled, clipped and magnitude-scaled feature matrix."""
    return feature_matrix(spark, root)


# Reference SQL (DuckDB over the raw tables).

def _lag_cte(cols) -> str:
    vals = ", ".join(f'coalesce(CASE WHEN NOT isnan("{c}") THEN "{c}" END, 0) AS "{c}"' for c in cols)
    lags = ", ".join(
        f'coalesce(lag(coalesce(CASE WHEN NOT isnan("{c}") THEN "{c}" END, 0)) OVER (PARTITION BY gvkey ORDER BY fyear), 0)'
        f' AS "{c}_lag1"' for c in cols)
    return f"""lagged AS (SELECT gvkey, fyear, {vals}, {lags} FROM panel)"""


def _fin(expr: str) -> str:
    return f"coalesce(CASE WHEN isfinite({expr}) THEN {expr} END, 0)"


_PANEL = FIRM_YEAR_PANEL_CTE
PERCENT_CHANGE_SQL = "WITH" + _PANEL + ",\n" + _lag_cte(CHANGE_COLUMNS) + "\nSELECT gvkey, fyear, " + ", ".join(
    _fin(f'("{c}" - "{c}_lag1") / "{c}_lag1"') + f" AS {c}_pc" for c in CHANGE_COLUMNS) + " FROM lagged"
SCALE_BY_ASSETS_SQL = "WITH" + _PANEL + ",\n" + _lag_cte(("revt", "ni", "at")) + """
SELECT gvkey, fyear, """ + ", ".join([
    _fin('revt / "at"') + " AS revt_s", _fin('ni / "at"') + " AS ni_s",
    _fin('revt_lag1 / at_lag1') + " AS revt_lag1_s",
    _fin('CASE WHEN "at" > 0 THEN log10("at") END') + " AS at_log",
    _fin('CASE WHEN at_lag1 > 0 THEN log10(at_lag1) END') + " AS at_lag1_log"]) + """
FROM lagged WHERE "at" > 0"""
_bounds = []
for _c in WINSOR_COLUMNS:
    _bounds.append(f"""b_{_c} AS (
  SELECT max(CASE WHEN r = k + 1 THEN v END) AS lo, max(CASE WHEN r = n - k THEN v END) AS hi FROM (
SELECT "{_c}" AS v, row_number() OVER (ORDER BY "{_c}") AS r, count(*) OVER () AS n,
       floor(0.01 * count(*) OVER ()) AS k
FROM panel WHERE "{_c}" IS NOT NULL))""")
_clipped = ", ".join(f'CASE WHEN p."{c}" IS NOT NULL THEN least(greatest(p."{c}", b_{c}.lo), b_{c}.hi) END AS {c}_w' for c in WINSOR_COLUMNS)
_joins = " ".join(f"CROSS JOIN b_{c}" for c in WINSOR_COLUMNS)
WINSORIZE_SQL = "WITH" + _PANEL + ",\n" + ",\n".join(_bounds) + f"""
SELECT p.gvkey, p.fyear, {_clipped} FROM panel p {_joins}"""
_mags = ", ".join(
    f"CASE WHEN m.{c} IS NULL OR m.{c} = 0 THEN w.{c}_w ELSE w.{c}_w / pow(10, ceil(log10(m.{c}))) END AS {c}_m"
    for c in WINSOR_COLUMNS)
SCALE_MAGNITUDE_SQL = "WITH" + _PANEL + ",\n" + ",\n".join(_bounds) + f""",
w AS (SELECT p.gvkey, p.fyear, {_clipped} FROM panel p {_joins}),
m AS (SELECT {", ".join(f"max(abs({c}_w)) AS {c}" for c in WINSOR_COLUMNS)} FROM w)
SELECT w.gvkey, w.fyear, {_mags} FROM w CROSS JOIN m"""
_zero = ", ".join(f"""('{c}', 100.0 * count(*) FILTER (WHERE coalesce(CASE WHEN NOT isnan("{c}") THEN "{c}" END, 0) = 0)
                  / count(*))""" for c in AMOUNT_COLUMNS)
PRUNE_SPARSE_SQL = "WITH" + _PANEL + f""",
kept AS (SELECT * FROM panel WHERE "at" > 0),
z AS (SELECT unnest([{_zero}]) AS s FROM kept),
zz AS (SELECT s[1] AS variable, round(CAST(s[2] AS DOUBLE), 1) AS pct_zero FROM z),
d AS (SELECT lower(variable_name) AS k, min(description) AS description FROM var_dictionary GROUP BY 1)
SELECT variable, pct_zero, pct_zero / 100 >= 0.3 AS dropped, coalesce(d.description, '') AS description
FROM zz LEFT JOIN d ON lower(zz.variable) = d.k"""


DESCRIBE_COLUMNS_SQL = """
WITH cols AS (
  SELECT column_name AS v FROM (DESCRIBE SELECT * FROM annual_funda) WHERE column_type IN ('DOUBLE', 'FLOAT')
),
d AS (SELECT lower(variable_name) AS k, min(description) AS description FROM var_dictionary GROUP BY 1),
names AS (
  SELECT v AS variable, v AS base, '' AS prefix FROM cols
  UNION ALL SELECT v || '_lag1', v, 'Lag of ' FROM cols
  UNION ALL SELECT v || '_pc', v, 'Percentage change of ' FROM cols
)
SELECT variable, CASE WHEN d.description IS NULL THEN '' ELSE prefix || d.description END AS description
FROM names LEFT JOIN d ON lower(base) = d.k"""
