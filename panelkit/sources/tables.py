"""Reading the raw vendor tables.

Every table is one Parquet dataset ``{root}/{name}.parquet``. Reads are lazy, so column
pruning and filters of the calling plan reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the firm-year panel and the credit-quote study.
TABLE_NAMES = (
    "firm_links",
    "annual_funda",
    "eps_actuals",
    "monthly_stocks",
    "firm_ratios",
    "sec_submissions",
    "cds_quotes",
    "var_dictionary",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one raw table below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Attribute access to the raw tables of one data folder: ``Tables(spark, root).annual_funda``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
