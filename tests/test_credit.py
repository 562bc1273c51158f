"""Credit-quote queries: reference SQL where exact, bounds where approximate, brute force for the crosswalk."""

from __future__ import annotations

import random
import re

import pytest

from panelkit.functions.similarity import similarity_score
from panelkit.plans import credit
from panelkit.plans.fundamentals import FIRM_YEAR_PANEL_CTE
from tests.conftest import assert_same_rows, duck

CASES = {
    "cds_quote_filter": (credit.cds_quote_filter, credit.CDS_QUOTE_FILTER_SQL),
    "cds_ticker_overlap": (credit.cds_ticker_overlap, credit.CDS_TICKER_OVERLAP_SQL),
    "cds_key_audit": (credit.cds_key_audit, credit.CDS_KEY_AUDIT_SQL),
    "hot_ticker_spread_history": (credit.hot_ticker_spread_history, credit.HOT_TICKER_SPREAD_HISTORY_SQL),
    "spread_outlier_quotes": (credit.spread_outlier_quotes, credit.SPREAD_OUTLIER_QUOTES_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_credit_match_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    query, sql = CASES[name]
    assert_same_rows(query(spark, folder), duck(folder), sql)


def test_daily_medians_match_reference_sql(spark, root):
    quotes = spark.read.parquet(f"{root}/cds_quotes.parquet")
    assert_same_rows(credit.daily_medians(quotes), duck(root), credit.DAILY_SPREAD_SQL)


def test_approx_distinct_tickers_within_five_percent(spark, root):
    got = {r.year: r for r in credit.approx_distinct_tickers(spark, root).collect()}
    exact = dict((y, (n, q)) for y, n, q in duck(root).execute(
        "SELECT year(quote_date), count(DISTINCT ticker), count(*) FROM cds_quotes GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for y, (n, q) in exact.items():
        assert got[y].n_quotes == q
        assert abs(got[y].n_tickers - n) <= 0.05 * n


def _norm(s: str) -> str:
    return re.sub(r"\s+", " ", s.lower()).strip()


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_name_crosswalk_against_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duck(folder)
    names = [n for (n,) in con.execute("WITH" + FIRM_YEAR_PANEL_CTE +
                                       " SELECT DISTINCT conm FROM panel WHERE conm IS NOT NULL").fetchall()]
    left = con.execute("SELECT DISTINCT ticker, short_name FROM cds_quotes WHERE ticker IS NOT NULL").fetchall()
    got = {(r.ticker, r.short_name): r for r in credit.cds_name_crosswalk(spark, folder).collect()}
    assert set(got) == set(left)
    below = 0
    for (ticker, short), r in got.items():
        if short is None:
            continue
        exact = max(similarity_score(_norm(short), _norm(n)) for n in names)
        assert r.best_score <= exact
        assert similarity_score(_norm(short), _norm(r.best_name)) == r.best_score
        below += r.best_score < exact
    assert below <= 0.05 * len(got)


def test_best_matches_over_several_blocks_and_long_names(spark):
    rng = random.Random(3)
    # Made-up names of few letters; some are longer than a machine word has bits.
    left, right = ([("".join(rng.choices("abc é", k=rng.choice(sizes))),) for _ in range(60)] for sizes in ((0, 4, 20, 90), (3, 18, 64, 65, 130)))
    found = credit.best_matches(*(spark.createDataFrame([*names, (None,)], "name string") for names in (left, right)), left_size=25, right_size=20).collect()
    assert sorted(r.name for r in found) == sorted({a for a, in left})
    for r in found:
        score, name = min((-similarity_score(r.name, b), b) for b, in right)
        assert (r.best_score, r.best_name) == (-score, name)


def test_daily_medians_shuffle_quotes_once(spark):
    rows = [("2020-01-02", "A", "SNR", "USD", None, d, s) for d, s in (("X", 1.0), ("X", 4.0), ("Y", 2.0), (None, 3.0), ("Z", None))]
    quotes = spark.createDataFrame(rows, "quote_date string, ticker string, tier string, ccy string, doc_clause string, contributor string, spread_5y double")
    found = credit.daily_medians(quotes)
    assert [(r.n_quotes, r.spread_median, r.n_dealers) for r in found.collect()] == [(4, 2.5, 2)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 2
    assert "Join" not in found._jdf.queryExecution().sparkPlan().toString()
