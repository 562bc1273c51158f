"""Links of stored web pages, from which files for download are found."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelkit.functions.markup import absolute, file_name, navigation_links
from panelkit.sources.tables import read_table

LINKS = "page_id long, position int, text string, link string, file_name string"


def page_links(pages: DataFrame) -> DataFrame:
    """One row for each item with a link in the navigation list of each page (page_id, url, html)."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, url, html in batch.itertuples(index=False):
                for position, text, href in navigation_links(html):
                    link = absolute(href, url)
                    rows.append((page_id, position, text, link, None if link is None else file_name(link)))
            yield pd.DataFrame(rows, columns=["page_id", "position", "text", "link", "file_name"])

    # Pages without a navigation list need no parsing.
    return pages.where("html ilike '%<nav%'").select("page_id", "url", "html").mapInPandas(find, LINKS)


def page_link_list(spark: SparkSession, root: str) -> DataFrame:
    """The links in each stored page's navigation list, with absolute address and file name."""
    return page_links(read_table(spark, root, "pages"))
