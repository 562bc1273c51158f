"""Monthly financial ratios: key repair, firm-constant sector codes, carry-forward and year-end rows.

A security has a row a month, so its rows are brought together once and firm keys are filled in place.
What a firm's other years hold comes from a summary with a row for each year, so that no
firm's history has to fit in one task. Repaired rows are stored, as reports read them too.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import id_to_string
from panelkit.operators.audit import repair_report as stage_report
from panelkit.operators.panel import fill_from_groups, forward_fill_split, keep_latest
from panelkit.session import scratch_path
from panelkit.sources.stages import save_stage
from panelkit.sources.tables import Tables

log = logging.getLogger(__name__)

SECTOR_COLUMNS = ("gsector", "gind", "ffi5", "ffi10", "ffi12", "ffi48")
FILLED_RATIOS = ("bm", "roa", "roe", "npm")


def typed_ratios(raw: DataFrame) -> DataFrame:
    """Distinct ratio rows with the security number and sector codes as digit strings.

    The rows of a security are placed together; ``_place`` is its number, or a hash of the row if it has none.
    Partitions are smaller than usual, as a task sorts its rows for each pass of ``fill_firm_keys``.
    """
    parts = 4 * int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(id_to_string("permno"), F.concat(F.lit("-"), F.xxhash64(*raw.columns).cast("string")))
    rows = raw.withColumn("_place", place).repartition(parts, "_place").distinct()
    return rows.withColumns({"permno": id_to_string("permno"), **{c: id_to_string(c) for c in SECTOR_COLUMNS}})


def fill_firm_keys(df: DataFrame) -> DataFrame:
    """Fills missing gvkey from rows of the same security and quarter, then fiscal year-end date.

    Four passes, each seeing the previous: last non-NULL by public date among rows with
    the same (permno, qdate); the same for (permno, adate); then the first non-NULL of
    each grouping. As ``df`` has the rows of a security in one place, no pass shuffles them.
    """
    groupings = [("_place", "qdate"), ("_place", "adate"), ("_place", "qdate"), ("_place", "adate")]
    return fill_from_groups(df, "gvkey", groupings, "public_date", [False, False, True, True])


def keyed_ratios(raw: DataFrame) -> DataFrame:
    """``typed_ratios`` with firm keys filled, stored; ``own_gvkey`` is the key that a row came with."""
    spark = raw.sparkSession
    rows = fill_firm_keys(typed_ratios(raw).withColumn("own_gvkey", F.col("gvkey"))).drop("_place")
    return save_stage(rows, scratch_path(spark, "ratios", uuid.uuid4().hex))


def clean_ratios(keyed: DataFrame) -> DataFrame:
    """Sector codes made firm-constant and ratios carried forward, for the rows of ``keyed_ratios``.

    Every row of a firm gets the firm's last non-NULL code by public date, or '' if none. The
    listed ratios are carried forward per firm by public date. Rows without a firm key stay as they are.
    """
    rows = keyed.drop("own_gvkey")
    order = ["public_date", "permno", *FILLED_RATIOS]
    year = F.coalesce(F.year("public_date"), F.lit(0))
    filled = forward_fill_split(rows.where(F.col("gvkey").isNotNull()), "gvkey", year, order, list(FILLED_RATIOS), constant=SECTOR_COLUMNS)
    filled = filled.withColumns({c: F.coalesce(c, F.lit("")) for c in SECTOR_COLUMNS})
    return filled.unionByName(rows.where(F.col("gvkey").isNull()))


def sector_report(keyed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Sector codes of rows that came with a firm key, and of those that have one after the repair."""
    before = keyed.where(F.col("own_gvkey").isNotNull()).drop("gvkey").withColumnRenamed("own_gvkey", "gvkey")
    return stage_report(before, cleaned.where(F.col("gvkey").isNotNull()), "gvkey", list(SECTOR_COLUMNS))


def null_cells(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with the NULL count of each column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def year_end_rows(raw: DataFrame) -> DataFrame:
    """Rows dated at a fiscal year end of the same security; the latest such row per security and year."""
    rows = raw.distinct()
    ends = rows.where(F.col("adate").isNotNull()).select("permno", F.col("adate").alias("public_date")).distinct()
    at_end = rows.join(ends, ["permno", "public_date"], "left_semi")
    at_end = at_end.withColumns({"permno": id_to_string("permno"), "year": F.year("public_date")})
    return keep_latest(at_end, ["permno", "year"], ["public_date", "gvkey", "bm", "roa"])


# ----------------------------------------------------------------------------------------
# Queries over a data folder.
# ----------------------------------------------------------------------------------------

def ratios_clean(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ratios with firm keys filled, sector codes made firm-constant and ratios carried forward.

    Logs the sector repair report and the NULL cells left per column.
    """
    keyed = keyed_ratios(Tables(spark, root).firm_ratios)
    cleaned = save_stage(clean_ratios(keyed), scratch_path(spark, "ratios", uuid.uuid4().hex))
    for row in sector_report(keyed, cleaned).collect():
        log.warning("sector repair %s", row.asDict())
    log.warning("NULL cells %s", null_cells(cleaned, list(cleaned.columns)).first().asDict())
    return cleaned.select("gvkey", "permno", "public_date", "gsector", "ffi48", *FILLED_RATIOS)


def repair_report(spark: SparkSession, root: str) -> DataFrame:
    """Sector codes before and after the repair: firms with several values or blanks, and NULL cells."""
    keyed = keyed_ratios(Tables(spark, root).firm_ratios)
    out = sector_report(keyed, clean_ratios(keyed))
    return out.select("stage", "variable", F.col("multi").cast("long"), F.col("blanks").cast("long"),
                      F.col("nulls").cast("long"))


def fiscal_year_end_rows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ratio rows dated at any fiscal year end of the same security, latest per security and year."""
    out = year_end_rows(Tables(spark, root).firm_ratios)
    return out.select("permno", F.col("year").cast("int"), "public_date", "gvkey", "bm", "roa")


def annual_ratio_panel(spark: SparkSession, root: str) -> DataFrame:
    """Year-end monthly ratios per firm, matched by security number, with next year's EPS and runs.

    Year-end rows (:func:`year_end_rows`) reach firms through the link table's security
    numbers; a firm with several securities keeps its latest year-end row per year. The
    EPS of the year and of the next year come from the cleaned, entity-resolved
    earnings; runs mark consecutive years with a known next-year EPS.
    """
    from panelkit.operators.panel import mark_runs
    from panelkit.plans.earnings import attach_next, majority_rows

    t = Tables(spark, root)
    ends = year_end_rows(t.firm_ratios).drop("gvkey")
    permno_firm = (t.firm_links.where(F.col("lpermno").isNotNull())
                   .select(id_to_string("lpermno").alias("permno"), "gvkey").distinct())
    firm_years = keep_latest(ends.join(permno_firm, "permno"), ["gvkey", "year"],
                             ["public_date", "permno", "bm", "roa"])
    eps = attach_next(majority_rows(t))
    entity_eps = eps.groupBy("entity_id", "year").agg(F.max("value").alias("eps"),
                                                     F.max("next_value").alias("eps_next"))
    from panelkit.plans.earnings import resolve, match_firms
    entities = resolve(match_firms(t.eps_actuals, t.firm_links)).select("gvkey", "entity_id")
    out = firm_years.join(entities, "gvkey", "left").join(entity_eps, ["entity_id", "year"], "left")
    out = mark_runs(out, "gvkey", "year", F.col("eps_next").isNotNull(), min_len=2)
    return out.select("gvkey", "permno", F.col("year").cast("int"), "public_date", "bm", "roa", "entity_id", "eps",
                      "eps_next", "in_run", "run_id")


# Reference SQL (DuckDB over the raw tables).

FISCAL_YEAR_END_ROWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM firm_ratios),
e AS (SELECT DISTINCT permno, adate FROM r WHERE adate IS NOT NULL),
k AS (SELECT r.* FROM r WHERE EXISTS (SELECT 1 FROM e WHERE e.permno = r.permno AND e.adate = r.public_date)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY permno, year(public_date)
    ORDER BY public_date DESC, gvkey DESC NULLS LAST, bm DESC NULLS LAST, roa DESC NULLS LAST) AS rn FROM k
)
SELECT CAST(CAST(permno AS BIGINT) AS VARCHAR) AS permno, CAST(year(public_date) AS INTEGER) AS year, public_date,
       gvkey, bm, roa
FROM ranked WHERE rn = 1"""

_SECTORS_SQL = ", ".join(f"CAST(CAST({c} AS BIGINT) AS VARCHAR) AS {c}" for c in SECTOR_COLUMNS)

RATIOS_CLEAN_CTE = f"""
r AS (
  SELECT DISTINCT * EXCLUDE (permno, {", ".join(SECTOR_COLUMNS)}), CAST(CAST(permno AS BIGINT) AS VARCHAR) AS permno,
         {_SECTORS_SQL}
  FROM firm_ratios
),
p1 AS (
  SELECT * REPLACE (coalesce(gvkey, CASE WHEN qdate IS NOT NULL THEN
    last_value(gvkey IGNORE NULLS) OVER (PARTITION BY permno, qdate ORDER BY public_date, gvkey
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) END) AS gvkey) FROM r
),
p2 AS (
  SELECT * REPLACE (coalesce(gvkey, CASE WHEN adate IS NOT NULL THEN
    last_value(gvkey IGNORE NULLS) OVER (PARTITION BY permno, adate ORDER BY public_date, gvkey
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) END) AS gvkey) FROM p1
),
p3 AS (
  SELECT * REPLACE (coalesce(gvkey, CASE WHEN qdate IS NOT NULL THEN
    first_value(gvkey IGNORE NULLS) OVER (PARTITION BY permno, qdate ORDER BY public_date, gvkey
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) END) AS gvkey) FROM p2
),
p4 AS (
  SELECT * REPLACE (coalesce(gvkey, CASE WHEN adate IS NOT NULL THEN
    first_value(gvkey IGNORE NULLS) OVER (PARTITION BY permno, adate ORDER BY public_date, gvkey
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) END) AS gvkey) FROM p3
),
sect AS (
  SELECT * REPLACE ({", ".join(
      f"CASE WHEN gvkey IS NULL THEN {c} ELSE coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY gvkey "
      f"ORDER BY public_date, permno ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), '') END AS {c}"
      for c in SECTOR_COLUMNS)})
  FROM p4
),
cleaned AS (
  SELECT * REPLACE ({", ".join(
      f"CASE WHEN gvkey IS NULL THEN {c} ELSE last_value({c} IGNORE NULLS) OVER (PARTITION BY gvkey "
      f"ORDER BY public_date, permno NULLS FIRST, bm NULLS FIRST, roa NULLS FIRST, roe NULLS FIRST, "
      f"npm NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS {c}"
      for c in FILLED_RATIOS)})
  FROM sect
)"""

RATIOS_CLEAN_SQL = "WITH" + RATIOS_CLEAN_CTE + """
SELECT gvkey, permno, public_date, gsector, ffi48, bm, roa, roe, npm FROM cleaned"""

_REPORT_STAGE_SQL = """
SELECT '{stage}' AS stage, variable,
       count(*) FILTER (WHERE n_values > 1) AS multi, count(*) FILTER (WHERE n_blank > 1) AS blanks,
       sum(n_null) AS nulls
FROM (
  SELECT variable, gvkey, count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND trim(v) <> '') AS n_values,
         count(*) FILTER (WHERE v IS NULL OR trim(v) = '') AS n_blank, count(*) FILTER (WHERE v IS NULL) AS n_null
  FROM (SELECT gvkey, unnest([{names}]) AS variable, unnest([{cols}]) AS v FROM {src} WHERE gvkey IS NOT NULL)
  GROUP BY variable, gvkey
) GROUP BY variable"""

_SECTOR_NAMES_SQL = ", ".join(f"'{c}'" for c in SECTOR_COLUMNS)

REPAIR_REPORT_SQL = "WITH" + RATIOS_CLEAN_CTE + "\n" + \
    _REPORT_STAGE_SQL.format(stage="before", cols=", ".join(SECTOR_COLUMNS), names=_SECTOR_NAMES_SQL, src="r") + \
    "\nUNION ALL\n" + _REPORT_STAGE_SQL.format(stage="after", cols=", ".join(SECTOR_COLUMNS), names=_SECTOR_NAMES_SQL,
                             src="cleaned")
