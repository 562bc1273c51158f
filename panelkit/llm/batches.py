"""How many texts a Python worker holds at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Spark's own default of 10,000 long texts takes hundreds of megabytes in every worker, and 1,000 still 60 more than this.
MOST_ROWS = 250


def bound_batches(spark: SparkSession) -> None:
    """Keeps the session's Arrow batches at MOST_ROWS rows or fewer."""
    rows = int(spark.conf.get(ROWS_KEY))
    if not 0 < rows <= MOST_ROWS:
        spark.conf.set(ROWS_KEY, str(MOST_ROWS))
