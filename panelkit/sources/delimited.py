"""Loading tables from delimited text files, with broken records set aside.

Files have some lines before the data, such as a title and a header. Values may hold delimiters,
quotation marks and line breaks, so each file is parsed from its start by one task. A record
with another number of fields than the table is broken. It is kept as text with its file's name
and costs no other record.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.session import checkpoint_root, scratch_path

log = logging.getLogger(__name__)

# Quotation marks within a value are doubled. An empty value is null, a quoted empty one is a blank string.
FORMAT = {"quote": '"', "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What the reader gives for a quoted empty value, as it would take an empty one for null.
BLANK = "\x01blank\x01"


def parsed(spark: SparkSession, path: str, columns: list[str], preamble: int) -> DataFrame:
    """(columns, broken, file): the records below ``path`` as strings; ``broken`` has a broken record's text."""
    checkpoint_root(spark)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "_text"]])
    rows = spark.read.csv(path, schema=schema, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord="_text", emptyValue=BLANK, **FORMAT)
    rows = rows.withColumns({c: F.when(F.col(c) == BLANK, "").otherwise(F.col(c)) for c in columns})
    # The records of a file follow each other in one partition, and a checkpoint keeps their numbers.
    rows = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_n")).checkpoint()
    first = rows.groupBy("_file").agg(F.min("_n").alias("_first"))
    return rows.join(F.broadcast(first), "_file").where(F.col("_n") - F.col("_first") >= preamble).select(
        *columns, F.col("_text").alias("broken"), F.col("_file").alias("file"))


def load_delimited(spark: SparkSession, path: str, schema: T.StructType, preamble: int = 3) -> DataFrame:
    """The complete records of all files below ``path`` in the types of ``schema``, stored as a table.

    ``preamble`` counts the records before the data of each file, the header included. A value that
    doesn't fit its type breaks its record too. Broken records go to a table of their own; where both
    tables are goes to the log.
    """
    rows = parsed(spark, path, schema.fieldNames(), preamble)
    typed = F.struct(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    misfit = F.lit(False)
    for f in schema.fields:
        misfit = misfit | (F.col(f.name).isNotNull() & F.col("_typed")[f.name].isNull())
    text = F.coalesce("broken", F.when(misfit, F.to_csv(F.struct(*schema.fieldNames()), FORMAT)))
    rows = rows.withColumn("_typed", typed).select("_typed", text.alias("record"), "file").checkpoint()
    folder = scratch_path(spark, "delimited", uuid.uuid4().hex)
    rows.where("record is null").select("_typed.*").write.parquet(f"{folder}/loaded")
    rows.where("record is not null").select("record", "file").write.parquet(f"{folder}/broken")
    loaded, broken = (spark.read.parquet(f"{folder}/{name}") for name in ("loaded", "broken"))
    delivered, n_loaded, n_broken = rows.count(), loaded.count(), broken.count()
    if n_loaded + n_broken != delivered:
        raise ValueError(f"{delivered} records delivered, but {n_loaded} loaded and {n_broken} set aside")
    log.warning("%d records loaded, %d broken ones set aside: %s", n_loaded, n_broken, folder)
    return loaded
