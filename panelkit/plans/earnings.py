"""Analyst earnings actuals: cleaning, firm matching, entity resolution and next-year EPS.

Earnings rows name firms by an 8-character CUSIP and an exchange ticker. Each is looked
up in the link table (aggregated per identifier first, so each lookup has one row per
key and a hot identifier on the earnings side costs nothing extra on the lookup side).
Firm keys that share a candidate set are merged into entities by a distributed
connected-components pass.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import blank_to_null, combine_date_time, cusip8, first_non_empty
from panelkit.operators.audit import assert_unique, match_report
from panelkit.operators.clean import drop_ambiguous_keys, missing_keys
from panelkit.operators.graph import connected_components, star_edges
from panelkit.operators.panel import coalesce_latest
from panelkit.plans.fundamentals import FIRM_YEAR_PANEL_CTE, firm_year_panel
from panelkit.sources.tables import Tables

log = logging.getLogger(__name__)

ROW_ID = ("ticker", "pends", "actdats", "acttims", "value")


def cusip_lookup(links: DataFrame) -> DataFrame:
    """(cusip8, gvkeys): sorted distinct firms per 8-character CUSIP prefix of the link table."""
    pairs = links.where(blank_to_null("cusip").isNotNull()).select(cusip8("cusip").alias("cusip8"), "gvkey")
    return pairs.groupBy("cusip8").agg(F.sort_array(F.collect_set("gvkey")).alias("by_cusip"))


def ticker_lookup(links: DataFrame) -> DataFrame:
    """(tic, gvkeys): sorted distinct firms per non-blank ticker of the link table."""
    pairs = links.where(blank_to_null("tic").isNotNull()).select("tic", "gvkey")
    return pairs.groupBy("tic").agg(F.sort_array(F.collect_set("gvkey")).alias("by_ticker"))


def match_firms(eps: DataFrame, links: DataFrame) -> DataFrame:
    """Adds candidates (by CUSIP, else by ticker), their count n and the rule that matched."""
    by_cusip = cusip_lookup(links)
    by_ticker = ticker_lookup(links)
    out = (eps.join(by_cusip, blank_to_null(eps["cusip"]) == by_cusip["cusip8"], "left").drop("cusip8")
           .join(by_ticker, blank_to_null(F.col("oftic")) == by_ticker["tic"], "left").drop("tic"))
    cand = F.coalesce(first_non_empty("by_cusip", "by_ticker"), F.array().cast("array<string>"))
    rule = (F.when(F.size(F.coalesce("by_cusip", F.array())) > 0, F.lit("cusip"))
            .when(F.size(F.coalesce("by_ticker", F.array())) > 0, F.lit("ticker")))
    return out.withColumns({"candidates": cand, "n": F.size(cand).cast("int"), "rule": rule}).drop(
        "by_cusip", "by_ticker")


def annual_eps_rows(eps: DataFrame) -> DataFrame:
    """Valid annual EPS actuals with their calendar year and activation time."""
    rows = eps.where((F.col("pdicity") == "ANN") & (F.col("measure") == "EPS") & F.col("value").isNotNull()
                     & F.col("cname").isNotNull()
                     & (F.col("cusip").isNull() | (F.col("cusip") != "00000000")))
    return rows.withColumns({"year": F.year("pends").cast("int"),
                             "activation": combine_date_time("actdats", "acttims")})


def clean_earnings(eps: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One annual EPS row per (ticker, year) with its matching firms, and the CUSIPs dropped.

    CUSIPs used by several tickers are dropped first. Each column then takes its value
    from the latest-activation row where it is non-NULL (ties: the larger value).
    """
    rows = annual_eps_rows(eps)
    kept, dropped = drop_ambiguous_keys(rows, "cusip", "ticker")
    cols = ["cusip", "oftic", "cname", "value", "curr_act", "activation"]
    latest = kept.groupBy("ticker", "year").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(F.col("activation"), F.col(c)))).alias(c)
        for c in cols])
    by_cusip = cusip_lookup(links)
    out = latest.join(by_cusip, latest["cusip"] == by_cusip["cusip8"], "left").drop("cusip8")
    gvkeys = F.coalesce(F.col("by_cusip"), F.array().cast("array<string>"))
    out = out.withColumns({"gvkeys": gvkeys, "n_gvkeys": F.size(gvkeys).cast("int")}).drop("by_cusip")
    return out, dropped


def resolve(matched: DataFrame) -> DataFrame:
    """(gvkey, entity_id, size): firm keys sharing any candidate set form one entity."""
    sets = matched.where(F.size("candidates") > 0).select("candidates").distinct()
    nodes = sets.select(F.explode("candidates").alias("node")).distinct()
    comps = connected_components(nodes, star_edges(sets, "candidates"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("gvkey"), F.col("component").alias("entity_id"),
                                                 "size")


def earnings_entities(clean: DataFrame, entities: DataFrame) -> DataFrame:
    """Earnings rows with non-empty gvkeys and their entity: the smallest entity over their firms."""
    exploded = clean.where(F.col("n_gvkeys") > 0).select("ticker", "year", F.explode("gvkeys").alias("gvkey"))
    ent = (exploded.join(entities.select("gvkey", "entity_id"), "gvkey")
           .groupBy("ticker", "year").agg(F.min("entity_id").alias("entity_id")))
    return clean.join(ent, ["ticker", "year"])


def drop_conflicted(with_entity: DataFrame) -> DataFrame:
    """Drops every row of entities reached by a ticker that carries several entities."""
    conflicted = (with_entity.groupBy("ticker").agg(F.countDistinct("entity_id").alias("_k"))
                  .where(F.col("_k") > 1).select("ticker"))
    bad = with_entity.join(conflicted, "ticker", "left_semi").select("entity_id").distinct()
    return with_entity.join(bad, "entity_id", "left_anti")


def dedupe_majority(df: DataFrame, entity: str = "entity_id", time: str = "year", voter: str = "ticker") -> DataFrame:
    """In (entity, time) groups with several rows keep the rows of the entity's most frequent voters.

    Voter counts are taken over all the entity's rows; tied voters are all kept.
    """
    votes = df.groupBy(entity, voter).agg(F.count(F.lit(1)).alias("_votes"))
    top = (votes.withColumn("_max", F.max("_votes").over(Window.partitionBy(entity)))
           .where(F.col("_votes") == F.col("_max")).select(entity, voter, F.lit(True).alias("_top")))
    sizes = df.groupBy(entity, time).agg(F.count(F.lit(1)).alias("_n"))
    out = df.join(sizes, [entity, time]).join(top, [entity, voter], "left")
    return out.where((F.col("_n") == 1) | F.coalesce(F.col("_top"), F.lit(False))).drop("_n", "_top")


def attach_next(df: DataFrame, entity: str = "entity_id", time: str = "year", value: str = "value",
                out: str = "next_value") -> DataFrame:
    """Left-joins the same entity's rows of the next period; a row repeats once per match."""
    nxt = df.select(F.col(entity).alias("_e"), (F.col(time) - 1).alias("_t"), F.col(value).alias(out))
    joined = df.join(nxt, (df[entity] == nxt["_e"]) & (df[time] == nxt["_t"]), "left")
    return joined.drop("_e", "_t")


def cleaned_with_entities(t: Tables) -> tuple[DataFrame, DataFrame]:
    clean, _ = clean_earnings(t.eps_actuals, t.firm_links)
    entities = resolve(match_firms(t.eps_actuals, t.firm_links))
    return clean, entities


def majority_rows(t: Tables) -> DataFrame:
    clean, entities = cleaned_with_entities(t)
    kept = drop_conflicted(earnings_entities(clean, entities))
    return dedupe_majority(kept.select("ticker", "year", "entity_id", "value"))


# ----------------------------------------------------------------------------------------
# Queries over a data folder.
# ----------------------------------------------------------------------------------------

def earnings_clean(spark: SparkSession, root: str) -> DataFrame:
    """One valid annual EPS actual per analyst ticker and year, with the firms its CUSIP matches.

    Logs the CUSIPs dropped for several tickers and verifies (ticker, year) is unique.
    """
    t = Tables(spark, root)
    clean, dropped = clean_earnings(t.eps_actuals, t.firm_links)
    log.warning("CUSIPs dropped for several tickers: %d", dropped.count())
    assert_unique(clean, ["ticker", "year"])
    return clean.select("ticker", "year", "cusip", "oftic", "cname", "value", "curr_act", "activation", "gvkeys",
                        "n_gvkeys")


def match_keys(spark: SparkSession, root: str) -> DataFrame:
    """For each earnings row, the firms it matches by CUSIP, else by ticker, and the rule used."""
    t = Tables(spark, root)
    return match_firms(t.eps_actuals, t.firm_links).select(*ROW_ID, "candidates", "n", "rule")


def match_report_query(spark: SparkSession, root: str) -> DataFrame:
    """How cleaned earnings rows matched firms: rows per candidate count, and firms shared by sets."""
    t = Tables(spark, root)
    clean, _ = clean_earnings(t.eps_actuals, t.firm_links)
    return match_report(clean, "gvkeys", "n_gvkeys").select("kind", "value", F.col("n").cast("long"))


def resolve_entities(spark: SparkSession, root: str) -> DataFrame:
    """Firm keys occurring together in any candidate set share one entity id (connected components)."""
    t = Tables(spark, root)
    return resolve(match_firms(t.eps_actuals, t.firm_links))


def drop_conflicted_entities(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned earnings rows with an entity, minus all rows of entities reached by a multi-entity ticker."""
    clean, entities = cleaned_with_entities(Tables(spark, root))
    return drop_conflicted(earnings_entities(clean, entities)).select("ticker", "year", "entity_id", "value")


def dedupe_by_majority(spark: SparkSession, root: str) -> DataFrame:
    """Where an entity has several rows in a year, keep those of its most frequent tickers."""
    return majority_rows(Tables(spark, root)).select("ticker", "year", "entity_id", "value")


def join_next_period(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's next calendar year EPS attached to its earnings row."""
    return attach_next(majority_rows(Tables(spark, root))).select("ticker", "year", "entity_id", "value",
                                                                  "next_value")


def entity_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Each firm key with its entity and all the entity's distinct names."""
    t = Tables(spark, root)
    entities = resolve(match_firms(t.eps_actuals, t.firm_links))
    names = (entities.join(t.firm_links.select("gvkey", "conm"), "gvkey")
             .groupBy("entity_id").agg(F.sort_array(F.collect_set("conm")).alias("names")))
    out = entities.join(names, "entity_id", "left")
    return out.select("gvkey", "entity_id", F.coalesce("names", F.array().cast("array<string>")).alias("names"))


def missing_keys_query(spark: SparkSession, root: str) -> DataFrame:
    """Firm keys of the panel without an entity, and entity firm keys not in the panel."""
    t = Tables(spark, root)
    panel = firm_year_panel(t.annual_funda).select("gvkey")
    entities = resolve(match_firms(t.eps_actuals, t.firm_links)).select("gvkey")
    return missing_keys(panel, entities, "gvkey", labels=("panel_only", "entities_only"))


def entity_join(spark: SparkSession, root: str) -> DataFrame:
    """Firm-years left-joined to cleaned earnings (and the next year's) through their entity.

    The right side is the majority-ticker deduplicated earnings; a firm-year whose
    entity keeps several tickers in that year repeats once per ticker.
    """
    t = Tables(spark, root)
    panel = firm_year_panel(t.annual_funda).select("gvkey", "fyear", "epspx")
    clean, entities = cleaned_with_entities(t)
    right = attach_next(dedupe_majority(drop_conflicted(earnings_entities(clean, entities))
                                        .select("ticker", "year", "entity_id", "value")))
    keyed = panel.join(entities.select("gvkey", "entity_id"), "gvkey", "left")
    out = keyed.join(right, (keyed["entity_id"] == right["entity_id"]) & (keyed["fyear"] == right["year"]), "left")
    return out.select("gvkey", "fyear", keyed["entity_id"], "ticker", "epspx", F.col("value").alias("eps_actual"),
                      F.col("next_value").alias("eps_actual_next"))


def coalesce_latest_query(spark: SparkSession, root: str) -> DataFrame:
    """Per analyst ticker, period end, periodicity and measure, the latest non-NULL value of each column."""
    eps = Tables(spark, root).eps_actuals.withColumn("activation", combine_date_time("actdats", "acttims"))
    keys = ["ticker", "pends", "pdicity", "measure"]
    return coalesce_latest(eps, keys, "activation", ["value", "cusip", "oftic", "activation"]).select(
        *keys, "value", "cusip", "oftic", "activation")


# Reference SQL (DuckDB over the raw tables).

ACTIVATION_SQL = ("try_strptime(strftime(actdats, '%Y-%m-%d') || ' ' || coalesce(acttims, '00:00:00'), "
                  "'%Y-%m-%d %H:%M:%S')")

MATCH_CTE = """
bc AS (
  SELECT substr(cusip, 1, 8) AS c8, list_sort(list_distinct(list(gvkey))) AS g FROM firm_links
  WHERE cusip IS NOT NULL AND trim(cusip) <> '' GROUP BY 1
),
bt AS (
  SELECT tic, list_sort(list_distinct(list(gvkey))) AS g FROM firm_links
  WHERE tic IS NOT NULL AND trim(tic) <> '' GROUP BY 1
),
matched AS (
  SELECT e.*, CASE WHEN len(coalesce(bc.g, [])) > 0 THEN bc.g WHEN len(coalesce(bt.g, [])) > 0 THEN bt.g
                   ELSE []::VARCHAR[] END AS candidates,
         CASE WHEN len(coalesce(bc.g, [])) > 0 THEN 'cusip' WHEN len(coalesce(bt.g, [])) > 0 THEN 'ticker' END AS rule
  FROM eps_actuals e
  LEFT JOIN bc ON CASE WHEN trim(e.cusip) <> '' THEN e.cusip END = bc.c8
  LEFT JOIN bt ON CASE WHEN trim(e.oftic) <> '' THEN e.oftic END = bt.tic
)"""

MATCH_KEYS_SQL = "WITH" + MATCH_CTE + """
SELECT ticker, pends, actdats, acttims, value, candidates, CAST(len(candidates) AS INTEGER) AS n, rule FROM matched"""

EARNINGS_CLEAN_CTE = f"""
ann AS (
  SELECT *, CAST(year(pends) AS INTEGER) AS year, {ACTIVATION_SQL} AS activation FROM eps_actuals
  WHERE pdicity = 'ANN' AND measure = 'EPS' AND value IS NOT NULL AND cname IS NOT NULL
    AND (cusip IS NULL OR cusip <> '00000000')
),
amb AS (SELECT cusip FROM ann WHERE cusip IS NOT NULL GROUP BY cusip HAVING count(DISTINCT ticker) > 1),
kept AS (SELECT * FROM ann WHERE cusip IS NULL OR cusip NOT IN (SELECT cusip FROM amb)),
latest AS (
  SELECT ticker, year,
    arg_max(cusip, (activation, cusip)) FILTER (WHERE cusip IS NOT NULL) AS cusip,
    arg_max(oftic, (activation, oftic)) FILTER (WHERE oftic IS NOT NULL) AS oftic,
    arg_max(cname, (activation, cname)) FILTER (WHERE cname IS NOT NULL) AS cname,
    arg_max(value, (activation, value)) FILTER (WHERE value IS NOT NULL) AS value,
    arg_max(curr_act, (activation, curr_act)) FILTER (WHERE curr_act IS NOT NULL) AS curr_act,
    max(activation) AS activation
  FROM kept GROUP BY ticker, year
),
lc AS (
  SELECT substr(cusip, 1, 8) AS c8, list_sort(list_distinct(list(gvkey))) AS g FROM firm_links
  WHERE cusip IS NOT NULL AND trim(cusip) <> '' GROUP BY 1
),
clean AS (
  SELECT l.*, coalesce(lc.g, []::VARCHAR[]) AS gvkeys, CAST(len(coalesce(lc.g, [])) AS INTEGER) AS n_gvkeys
  FROM latest l LEFT JOIN lc ON l.cusip = lc.c8
)"""

EARNINGS_CLEAN_SQL = "WITH" + EARNINGS_CLEAN_CTE + """
SELECT ticker, year, cusip, oftic, cname, value, curr_act, activation, gvkeys, n_gvkeys FROM clean"""

MATCH_REPORT_SQL = "WITH" + EARNINGS_CLEAN_CTE + """,
sets AS (SELECT DISTINCT gvkeys FROM clean WHERE len(gvkeys) >= 2),
shared AS (SELECT g, count(*) AS n FROM (SELECT unnest(gvkeys) AS g FROM sets) GROUP BY g HAVING count(*) >= 2)
SELECT 'size' AS kind, CAST(n_gvkeys AS VARCHAR) AS value, count(*) AS n FROM clean GROUP BY n_gvkeys
UNION ALL SELECT 'shared_key', g, n FROM shared"""

# Components by repeated minimum-label passes until nothing changes (a recursive CTE).
RESOLVE_CTE = "WITH RECURSIVE" + MATCH_CTE + """,
sets AS (SELECT DISTINCT candidates FROM matched WHERE len(candidates) > 0),
nodes AS (SELECT DISTINCT unnest(candidates) AS node FROM sets),
edges AS (
  SELECT DISTINCT a, b FROM (
    SELECT list_min(candidates) AS a, unnest(candidates) AS b FROM sets
    UNION ALL SELECT unnest(candidates) AS a, list_min(candidates) AS b FROM sets
  ) WHERE a <> b
),
walk(node, reach) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT w.node, e.b FROM walk w JOIN edges e ON w.reach = e.a
),
comp AS (SELECT node, min(reach) AS entity_id FROM walk GROUP BY node),
ents AS (
  SELECT node AS gvkey, entity_id, count(*) OVER (PARTITION BY entity_id) AS size FROM comp
)"""

RESOLVE_ENTITIES_SQL = RESOLVE_CTE + "\nSELECT gvkey, entity_id, size FROM ents"

_CLEAN_WITH_ENTITIES = RESOLVE_CTE + "," + EARNINGS_CLEAN_CTE + """,
we AS (
  SELECT c.ticker, c.year, min(e.entity_id) AS entity_id
  FROM (SELECT ticker, year, unnest(gvkeys) AS gvkey FROM clean WHERE n_gvkeys > 0) c JOIN ents e USING (gvkey)
  GROUP BY c.ticker, c.year
),
withent AS (SELECT c.ticker, c.year, w.entity_id, c.value FROM clean c JOIN we w USING (ticker, year)),
conf AS (SELECT ticker FROM withent GROUP BY ticker HAVING count(DISTINCT entity_id) > 1),
bad AS (SELECT DISTINCT entity_id FROM withent WHERE ticker IN (SELECT ticker FROM conf)),
dc AS (SELECT * FROM withent WHERE entity_id NOT IN (SELECT entity_id FROM bad)),
votes AS (SELECT entity_id, ticker, count(*) AS v FROM dc GROUP BY 1, 2),
top AS (SELECT entity_id, ticker FROM votes QUALIFY v = max(v) OVER (PARTITION BY entity_id)),
sz AS (SELECT entity_id, year, count(*) AS n FROM dc GROUP BY 1, 2),
maj AS (
  SELECT dc.* FROM dc JOIN sz USING (entity_id, year)
  WHERE sz.n = 1 OR (dc.entity_id, dc.ticker) IN (SELECT (entity_id, ticker) FROM top)
)"""

DROP_CONFLICTED_ENTITIES_SQL = _CLEAN_WITH_ENTITIES + "\nSELECT ticker, year, entity_id, value FROM dc"

DEDUPE_BY_MAJORITY_SQL = _CLEAN_WITH_ENTITIES + "\nSELECT ticker, year, entity_id, value FROM maj"

JOIN_NEXT_PERIOD_SQL = _CLEAN_WITH_ENTITIES + """
SELECT a.ticker, a.year, a.entity_id, a.value, b.value AS next_value
FROM maj a LEFT JOIN maj b ON a.entity_id = b.entity_id AND b.year = a.year + 1"""

ENTITY_ALIASES_SQL = RESOLVE_CTE + """
SELECT e.gvkey, e.entity_id, coalesce(n.names, []::VARCHAR[]) AS names
FROM ents e LEFT JOIN (
  SELECT e2.entity_id, list_sort(list_distinct(list(l.conm) FILTER (WHERE l.conm IS NOT NULL))) AS names
  FROM ents e2 JOIN firm_links l USING (gvkey) GROUP BY e2.entity_id
) n USING (entity_id)"""

COALESCE_LATEST_SQL = f"""
WITH e AS (SELECT *, {ACTIVATION_SQL} AS activation FROM eps_actuals)
SELECT ticker, pends, pdicity, measure,
  arg_max(value, (activation, value)) FILTER (WHERE value IS NOT NULL) AS value,
  arg_max(cusip, (activation, cusip)) FILTER (WHERE cusip IS NOT NULL) AS cusip,
  arg_max(oftic, (activation, oftic)) FILTER (WHERE oftic IS NOT NULL) AS oftic,
  max(activation) AS activation
FROM e GROUP BY ticker, pends, pdicity, measure"""


def missing_keys_sql(panel_cte: str) -> str:
    return RESOLVE_CTE + "," + panel_cte + """
SELECT gvkey, 'panel_only' AS side FROM (SELECT DISTINCT gvkey FROM panel) WHERE gvkey NOT IN (SELECT gvkey FROM ents)
UNION ALL
SELECT gvkey, 'entities_only' FROM ents WHERE gvkey NOT IN (SELECT gvkey FROM panel)"""


MISSING_KEYS_SQL = missing_keys_sql(FIRM_YEAR_PANEL_CTE)
