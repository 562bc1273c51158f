"""The firm-security link table: typing, identifier sets, CUSIP conversion audit and key export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import blank_to_null, cusip8, id_to_string, zero_pad
from panelkit.functions.similarity import similarity
from panelkit.operators.audit import dependency_violations
from panelkit.operators.profile import profile_categorical as categorical_profile
from panelkit.sources.stages import input_fingerprint, stored_stage
from panelkit.sources.tables import Tables

log = logging.getLogger(__name__)

LINK_COLUMNS = ("gvkey", "conm", "tic", "cusip", "cusip8", "cik", "linktype", "linkprim", "lpermno", "lpermco",
                "linkdt", "linkenddt")


def prepare_links(raw: DataFrame) -> DataFrame:
    """Typed link table: security and company numbers as digit strings, 8-character CUSIP added.

    Every row is kept, whatever its validity dates.
    """
    return raw.select(
        "gvkey", "conm", "tic", "cusip", cusip8("cusip").alias("cusip8"), "cik", "linktype", "linkprim",
        id_to_string("lpermno").alias("lpermno"), id_to_string("lpermco").alias("lpermco"), "linkdt", "linkenddt")


def audit_crosswalk(df: DataFrame, src: str, dst: str) -> DataFrame:
    """One row checking an id conversion ``src`` -> ``dst`` over distinct non-NULL source ids.

    Size agreement (distinct source and target ids), min and max similarity of each
    pair, target ids reached from several sources, and NULL ids before and after over
    all rows.
    """
    pairs = df.where(F.col(src).isNotNull()).select(src, dst).distinct()
    pair_stats = pairs.withColumn("_sim", similarity(src, dst)).agg(
        F.count(F.lit(1)).alias("n_source"), F.min("_sim").alias("min_sim"), F.max("_sim").alias("max_sim"))
    targets = pairs.where(F.col(dst).isNotNull()).groupBy(dst).agg(F.count(F.lit(1)).alias("_k"))
    target_stats = targets.agg(F.count(F.lit(1)).alias("n_target"),
                               F.count_if(F.col("_k") > 1).alias("collisions"))
    missing = df.agg(F.count_if(F.col(src).isNull()).alias("missing_before"),
                     F.count_if(F.col(dst).isNull()).alias("missing_after"))
    one = F.lit(1)
    out = (pair_stats.withColumn("_one", one)
           .join(target_stats.withColumn("_one", one), "_one")
           .join(missing.withColumn("_one", one), "_one"))
    return out.select(F.col("n_source").cast("long"), F.col("n_target").cast("long"),
                      F.col("min_sim").cast("int"), F.col("max_sim").cast("int"),
                      F.col("collisions").cast("long"), F.col("missing_before").cast("long"),
                      F.col("missing_after").cast("long"))


def identifier_sets(links: DataFrame) -> DataFrame:
    """Per firm, sorted distinct tickers, 8-character CUSIPs, security numbers, filer numbers and names.

    Blank identifiers are skipped; a blank name counts as a value. Empty sets are empty arrays.
    """
    def s(c):
        return F.sort_array(F.collect_set(c))
    return links.groupBy("gvkey").agg(
        s(blank_to_null("tic")).alias("tickers"),
        s(cusip8(blank_to_null("cusip"))).alias("cusip8s"),
        s(id_to_string("lpermno")).alias("permnos"),
        s(blank_to_null("cik")).alias("ciks"),
        s("conm").alias("names"))


def distinct_identifiers(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-NULL, non-blank values of ``col``."""
    return df.where(F.col(col).isNotNull() & (F.trim(F.col(col)) != "")).select(col).distinct().orderBy(col)


def export_keys(df: DataFrame, col: str, path: str) -> DataFrame:
    """Writes the sorted distinct identifiers as text, one per line, and returns them.

    The global sort range-partitions the keys, so part files are written in parallel
    and their concatenation in name order is sorted.
    """
    keys = distinct_identifiers(df, col)
    keys.write.mode("overwrite").text(path)
    return keys


# ----------------------------------------------------------------------------------------
# Queries over a data folder.
# ----------------------------------------------------------------------------------------

def link_table_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Typed link table, stored as a stage; logs the 9- vs 8-character CUSIP size agreement."""
    raw = Tables(spark, root).firm_links
    fp = input_fingerprint(spark, [raw], {"stage": "links", "v": 1})
    typed = stored_stage(spark, "links", fp, lambda: prepare_links(raw))
    report = audit_crosswalk(typed, "cusip", "cusip8").first()
    log.info("cusip conversion: %s", report.asDict())
    return typed.select(*LINK_COLUMNS)


def firm_identifier_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per firm, every ticker, CUSIP, security number, filer number and name it was linked to."""
    return identifier_sets(Tables(spark, root).firm_links)


def crosswalk_audit(spark: SparkSession, root: str) -> DataFrame:
    """Checks the 8-character CUSIP conversion of the link table."""
    return audit_crosswalk(prepare_links(Tables(spark, root).firm_links), "cusip", "cusip8")


def export_link_cusips(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Sorted distinct non-blank CUSIPs of the link table, written as a text file for a lookup service."""
    from panelkit.session import scratch_path
    links = Tables(spark, root).firm_links
    fp = input_fingerprint(spark, [links], {"export": "cusip"})
    return export_keys(links, "cusip", path or scratch_path(spark, "exports", "link_cusips", fp))


def dependency_violations_query(spark: SparkSession, root: str) -> DataFrame:
    """Filer numbers mapped to more than one firm in the link table."""
    links = Tables(spark, root).firm_links
    return dependency_violations(links, "cik", "gvkey").select(
        "cik", F.col("n_values").cast("long"), "values")


def profile_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Per text column of the link table: counts and the 40 most frequent values."""
    return categorical_profile(Tables(spark, root).firm_links)


def archive_ingest(filings: DataFrame, links: DataFrame) -> DataFrame:
    """Filing index rows of mapped firms: one row per (accession, archive, firm), tagged with the archive.

    Copies of an accession within one archive count once; a filer number mapped to
    several firms repeats the row per firm.
    """
    cik_firms = links.where(F.col("cik").isNotNull()).select(zero_pad("cik").alias("cik10"), "gvkey").distinct()
    rows = filings.dropDuplicates(["adsh", "archive"]).withColumn("cik10", zero_pad(F.col("cik").cast("string")))
    out = rows.join(cik_firms, "cik10")
    year = F.when(F.col("fy").isNotNull(), F.concat_ws("_", "gvkey", F.col("fy").cast("string")))
    return out.select("adsh", "archive", "cik10", "gvkey", "form", "fy", year.alias("gvkey_year"))


def filing_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Filing index rows of firms in the link table, tagged with their archive; logs multi-firm filers."""
    t = Tables(spark, root)
    multi = dependency_violations(t.firm_links.withColumn("cik", zero_pad("cik")), "cik", "gvkey")
    log.warning("filer numbers mapped to several firms: %d", multi.count())
    return archive_ingest(t.sec_submissions, t.firm_links)


def padded_cik_map(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (cik10, gvkey) pairs of the link table."""
    links = Tables(spark, root).firm_links
    return links.where(F.col("cik").isNotNull()).select(zero_pad("cik").alias("cik10"), "gvkey").distinct()


# Reference SQL (DuckDB over the raw tables).

LINK_TABLE_PREPARE_SQL = """
SELECT gvkey, conm, tic, cusip, substr(cusip, 1, 8) AS cusip8, cik, linktype, linkprim,
       CAST(CAST(lpermno AS BIGINT) AS VARCHAR) AS lpermno, CAST(CAST(lpermco AS BIGINT) AS VARCHAR) AS lpermco,
       linkdt, linkenddt
FROM firm_links"""

FIRM_IDENTIFIER_SETS_SQL = """
SELECT gvkey,
  coalesce(list_sort(list_distinct(list(tic) FILTER (WHERE tic IS NOT NULL AND trim(tic) <> ''))), []) AS tickers,
  coalesce(list_sort(list_distinct(list(substr(cusip, 1, 8)) FILTER (WHERE cusip IS NOT NULL AND trim(cusip) <> ''))),
           []) AS cusip8s,
  coalesce(list_sort(list_distinct(list(CAST(CAST(lpermno AS BIGINT) AS VARCHAR)) FILTER (WHERE lpermno IS NOT NULL))),
           []) AS permnos,
  coalesce(list_sort(list_distinct(list(cik) FILTER (WHERE cik IS NOT NULL AND trim(cik) <> ''))), []) AS ciks,
  coalesce(list_sort(list_distinct(list(conm) FILTER (WHERE conm IS NOT NULL))), []) AS names
FROM firm_links GROUP BY gvkey"""

EXPORT_KEYS_SQL = """
SELECT DISTINCT cusip FROM firm_links WHERE cusip IS NOT NULL AND trim(cusip) <> ''"""

DEPENDENCY_VIOLATIONS_SQL = """
SELECT cik, count(DISTINCT gvkey) AS n_values, list_sort(list_distinct(list(gvkey))) AS "values"
FROM firm_links WHERE cik IS NOT NULL GROUP BY cik HAVING count(DISTINCT gvkey) > 1"""

CROSSWALK_AUDIT_SQL = """
WITH pairs AS (SELECT DISTINCT cusip, substr(cusip, 1, 8) AS c8 FROM firm_links WHERE cusip IS NOT NULL),
tgt AS (SELECT c8, count(*) AS k FROM pairs GROUP BY c8)
SELECT (SELECT count(*) FROM pairs) AS n_source,
       (SELECT count(*) FROM tgt) AS n_target,
       (SELECT CAST(min(round(200.0 * length(c8) / (length(cusip) + length(c8)))) AS INTEGER) FROM pairs) AS min_sim,
       (SELECT CAST(max(round(200.0 * length(c8) / (length(cusip) + length(c8)))) AS INTEGER) FROM pairs) AS max_sim,
       (SELECT count(*) FROM tgt WHERE k > 1) AS collisions,
       (SELECT count(*) FROM firm_links WHERE cusip IS NULL) AS missing_before,
       (SELECT count(*) FROM firm_links WHERE cusip IS NULL) AS missing_after"""

PROFILE_CATEGORICAL_SQL = """
WITH long AS (
  UNPIVOT (SELECT gvkey, conm, tic, cusip, cik, linktype, linkprim, liid FROM firm_links)
  ON gvkey, conm, tic, cusip, cik, linktype, linkprim, liid INTO NAME variable VALUE value
),
base AS (
  SELECT 'gvkey' AS variable UNION ALL SELECT 'conm' UNION ALL SELECT 'tic' UNION ALL SELECT 'cusip'
  UNION ALL SELECT 'cik' UNION ALL SELECT 'linktype' UNION ALL SELECT 'linkprim' UNION ALL SELECT 'liid'
),
cnt AS (SELECT variable, value, count(*) AS n FROM long GROUP BY variable, value),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY variable ORDER BY n DESC, value ASC) AS r FROM cnt
),
tops AS (SELECT variable, string_agg(value, '|' ORDER BY r) AS top FROM ranked WHERE r <= 40 GROUP BY variable),
stats AS (
  SELECT variable, count(DISTINCT value) AS "distinct", count(*) FILTER (WHERE trim(value) = '') AS blank
  FROM long GROUP BY variable
)
SELECT b.variable, (SELECT count(*) FROM firm_links) AS "rows", coalesce(s."distinct", 0) AS "distinct",
       (SELECT count(*) FROM firm_links) - coalesce((SELECT count(*) FROM long l WHERE l.variable = b.variable), 0)
         AS missing,
       coalesce(s.blank, 0) AS blank, coalesce(t.top, '') AS top
FROM base b LEFT JOIN stats s USING (variable) LEFT JOIN tops t USING (variable)"""

FILING_ARCHIVE_INGEST_SQL = """
WITH m AS (
  SELECT DISTINCT CASE WHEN length(cik) < 10 THEN lpad(cik, 10, '0') ELSE cik END AS cik10, gvkey
  FROM firm_links WHERE cik IS NOT NULL
),
s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY adsh, archive) AS rn FROM sec_submissions) WHERE rn = 1
)
SELECT s.adsh, s.archive, m.cik10, m.gvkey, s.form, s.fy,
       CASE WHEN s.fy IS NOT NULL THEN m.gvkey || '_' || CAST(s.fy AS VARCHAR) END AS gvkey_year
FROM s JOIN m ON (CASE WHEN length(CAST(s.cik AS VARCHAR)) < 10 THEN lpad(CAST(s.cik AS VARCHAR), 10, '0')
                  ELSE CAST(s.cik AS VARCHAR) END) = m.cik10"""
