"""Credit quotes as a stream of delivered files: exactly-once deduplication and daily medians.

Quotes arrive as files; a quote can arrive days after its quote date and can be
delivered again. Both jobs use ``foreachBatch`` with idempotent writes instead of
unbounded streaming state:

* The deduplicated quote table is partitioned by ``quote_date``. Each micro-batch keeps
  one row per ``quote_id`` and appends only the ids not already stored, checking just
  the stored partitions of the batch's quote dates. A batch
  replayed after a stop finds its rows stored and appends nothing.
* The daily statistics and the quotes behind them are partitioned by month, which keeps the
  number of folders small. Each micro-batch recomputes the statistics of the months it
  touched from the stored quotes and overwrites exactly those partitions, so late rows
  update their day and replays change nothing.

A table folder may hold no more than the leavings of a write that was stopped, so stored
quotes are always read with the schema of the batch.

Progress lives in the checkpoint folder; a restart resumes with the next unprocessed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.plans.credit import daily_medians
from panelkit.sources.stages import path_exists

QUOTE_COLUMNS = ("quote_id", "quote_date", "ticker", "short_name", "red_code", "tier", "ccy", "doc_clause",
                 "contributor", "spread_5y", "recovery", "source_file", "received_at")


def quote_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 50) -> DataFrame:
    """Delivered quote files (Parquet) under ``landing`` as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing))


def _append_new_quotes(batch: DataFrame, table: str, folder: str, touched: list) -> None:
    """Appends the batch's quotes whose id is not stored yet; ``folder`` is the partition column, ``touched`` its values in the batch."""
    fresh = batch.repartition("quote_id").dropDuplicates(["quote_id"])
    if path_exists(batch.sparkSession, table):
        known = _stored(batch, table).where(F.col(folder).isin(touched)).select("quote_id")
        fresh = fresh.join(known, "quote_id", "left_anti")
    # One writer per folder: each batch adds one file per folder it touches, not one
    # per task and folder, so the stored table's file count stays proportional to time.
    fresh.repartition(folder).write.mode("append").partitionBy(folder).parquet(table)


def _folders(batch: DataFrame, folder: str) -> list:
    """The days or months of a batch."""
    return [r[0] for r in batch.select(folder).distinct().collect()]


def _stored(batch: DataFrame, table: str) -> DataFrame:
    return batch.sparkSession.read.schema(batch.schema).parquet(table)


def run_quote_dedupe(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                     files_per_batch: int = 50) -> None:
    """Processes every delivered file not yet processed, then stops (``availableNow``)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _append_new_quotes(batch, table, "quote_date", _folders(batch, "quote_date"))

    query = (quote_stream(spark, landing, schema, files_per_batch).writeStream
             .foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_daily_spreads(spark: SparkSession, landing: str, schema: StructType, quotes_table: str, stats_table: str,
                      checkpoint: str, files_per_batch: int = 50) -> None:
    """Maintains per-day spread medians over the quote stream, late rows included."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("month", F.date_format("quote_date", "yyyy-MM"))
        months = _folders(batch, "month")
        _append_new_quotes(batch, quotes_table, "month", months)
        stats = daily_medians(_stored(batch, quotes_table).where(F.col("month").isin(months))).withColumn("month", F.date_format("quote_date", "yyyy-MM"))
        (stats.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(stats_table))

    query = (quote_stream(spark, landing, schema, files_per_batch).writeStream
             .foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stored_quotes(spark: SparkSession, table: str) -> DataFrame:
    """The deduplicated quotes written by :func:`run_quote_dedupe`."""
    return spark.read.parquet(table).select("quote_id", "quote_date", "ticker", "contributor", "spread_5y",
                                            F.col("received_at").cast("timestamp"))


def stored_daily_spreads(spark: SparkSession, table: str) -> DataFrame:
    """The daily statistics written by :func:`run_daily_spreads`."""
    return spark.read.parquet(table).select("quote_date", "ticker", "tier", "ccy", "doc_clause",
                                            F.col("n_quotes").cast("long"), "spread_median",
                                            F.col("n_dealers").cast("long"))
