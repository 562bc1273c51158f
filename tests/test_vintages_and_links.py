"""As-of values, spreads by fiscal year and links of pages."""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import urljoin

import pytest

from panelkit.functions.markup import absolute, file_name, navigation_links
from panelkit.operators.panel import best_before
from panelkit.plans import firm_spreads, histories, pages, vintages
from tests.conftest import assert_same_rows, duck

CASES = {"known_at_filing": (vintages.known_at_filing, vintages.KNOWN_AT_FILING_SQL),
         "firm_year_credit_spreads": (firm_spreads.firm_year_credit_spreads, firm_spreads.FIRM_YEAR_CREDIT_SPREADS_SQL),
         "eps_restatement_history": (histories.eps_restatement_history, histories.EPS_RESTATEMENT_HISTORY_SQL),
         "firm_monthly_returns": (histories.firm_monthly_returns, histories.FIRM_MONTHLY_RETURNS_SQL)}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    query, sql = CASES[name]
    assert_same_rows(query(spark, folder), duck(folder), sql)


def test_events_count_only_before_the_ask(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    events = spark.createDataFrame([("a", day(3), 5), ("a", day(40), 2), ("a", day(40), 9), ("a", day(41), None), ("b", day(0), 1)], "k string, t date, v int")
    asks = spark.createDataFrame([("a", day(n), n) for n in (0, 3, 4, 39, 40, 41, 400)] + [("c", day(9), -1)], "k string, t date, n int")
    found = {r.n: r.v for r in best_before(asks, events, "k", "t", ["v"]).collect()}
    assert found == {0: None, 3: None, 4: 5, 39: 5, 40: 5, 41: 9, 400: 9, -1: None}


@pytest.mark.parametrize("link, expected", [
    ("g:h", "g:h"), ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"), ("/g", "http://a/g"), ("//g", "http://g"),
    ("?y", "http://a/b/c/d;p?y"), ("g?y", "http://a/b/c/g?y"), ("#s", "http://a/b/c/d;p?q#s"), ("g#s", "http://a/b/c/g#s"), (";x", "http://a/b/c/;x"),
    ("", "http://a/b/c/d;p?q"), (".", "http://a/b/c/"), ("..", "http://a/b/"), ("../g", "http://a/b/g"), ("../..", "http://a/"), ("../../../g", "http://a/g"),
    ("/./g", "http://a/g"), ("/../g", "http://a/g"), ("g.", "http://a/b/c/g."), ("..g", "http://a/b/c/..g"), ("./g/.", "http://a/b/c/g/"),
    ("g/../h", "http://a/b/c/h"), ("g;x=1/../y", "http://a/b/c/y"), ("g?y/../x", "http://a/b/c/g?y/../x"), ("/für Äpfel", "http://a/für Äpfel")])
def test_addresses(link, expected):
    # The examples of RFC 3986, section 5.4.
    assert absolute(link, "http://a/b/c/d;p?q") == expected


def test_addresses_without_a_page():
    assert absolute("x/y", None) is None and absolute("HTTP://h/x?a/b", None) == "HTTP://h/x?a/b"
    assert absolute("x", "http://h") == "http://h/x" and absolute("//h/../x", "http://a") == "http://h/x"
    assert file_name("http://h/a/b.zip?x/y#z/w") == "b.zip" and file_name("http://h") == "" and file_name("http://h/a/") == ""


def test_navigation_lists():
    # Made-up markup with what real pages get wrong.
    page = """<!-- <nav><ul><li><a href=no>no</a></ul></nav> --><script>"<nav><li><a href=no>"</script><li><a href="out">x</a>
        <NAV><ul><li class=a><A name=x>none</A> <a HREF=" /a&amp;b " href=no> one <b>t&eacute;xt</b><!-- > not --> </a><a href=second>2</a>
        <li>no link<li><a href>empty</a></li><li><span>outer</span><ol><li><a href='in'>inner</a></li><li></li></ol></li></ul></nav>
        <nav><ul><li><a href=later>later</a></li></ul></nav>"""
    assert navigation_links(page) == [(0, "one téxt", "/a&b"), (2, "empty", ""), (3, "inner", "in"), (4, "inner", "in")]
    assert navigation_links(None) == navigation_links("") == navigation_links("<nav>" + "x" * 9000) == []


def test_links_of_stored_pages(spark, root, odd_root):
    for folder in (root, odd_root):
        expected = []
        for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
            for n, (href, text) in enumerate(re.findall(r'<li><a href="([^"]*)">([^<]*)</a>', (re.findall("<nav>(.*?)</nav>", r.html or "") or [""])[0])):
                link = urljoin(r.url, href) if r.url else None
                expected.append((r.page_id, n, text, link, None if link is None else link.rsplit("/", 1)[-1]))
        assert sorted(map(tuple, pages.page_link_list(spark, folder).collect()), key=repr) == sorted(expected, key=repr) and expected
