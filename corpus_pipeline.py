"""Turns a table of documents into token ids for language-model training.

``run`` applies the stages of ``STAGES`` one after another. Each stage takes all that its
predecessor kept, writes its result as Parquet below the session's checkpoint folder, and
the next one reads it from there, so a lost executor never sends the work back to the start.

All stages but the last return the columns of ``documents`` (doc_id, text, lang, source,
n_chars); further columns pass through.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import language_id, mixing, sentencepiece_codec, simhash, suffix_dedup
from panelkit.llm.batches import bound_batches
from panelkit.session import scratch_path
from panelkit.sources.tables import read_table

# Repeated strings of this length are cut: a passage of over 50 words is longer in the languages of the corpus.
PASSAGE_BYTES = 250


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the language that the text is written in; documents without a single letter go."""
    bound_batches(spark)
    model = language_id.train(docs, "text", "lang")
    found = docs.withColumn("lang", language_id.identify(F.col("text"), model, spans=False)["lang"])
    return found.where(F.col("lang") != language_id.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that SimHash links (3 words, 3 bits)."""
    bound_batches(spark)
    # Repeated ids with different texts are different documents.
    key = F.struct("doc_id", F.xxhash64("text").alias("content"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), key="key", shingle=3, distance=3)
    kept = groups.select(F.col("component").alias("_key")).distinct()
    rows = docs.withColumn("_key", key).join(kept, "_key", "left_semi")
    return rows.dropDuplicates(["_key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings of ``PASSAGE_BYTES`` bytes that start in two places; documents with nothing left go."""
    bound_batches(spark)
    cut = suffix_dedup.remove_repeats(docs, length=PASSAGE_BYTES, as_text=True)
    left = cut.select("row", F.col("dedup.kept").alias("text")).where(F.length("text") > 0)
    own = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return left.select(*[own.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that rare languages get more than their share of tokens; every document stays."""
    bound_batches(spark)
    model = mixing.train(docs, "text", "lang")
    mixed = mixing.mix(docs, model, power=0.7, least=1.0)
    return mixed.select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit) of every document, and whether they decode to its text."""
    bound_batches(spark)
    model = sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = docs.withColumn("coded", sentencepiece_codec.round_trip(F.col("text"), model))
    return coded.select("doc_id", "lang", "source", (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.col("coded.ids").alias("ids"), (F.col("coded.decoded") == F.col("text")).alias("restored"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("language_mix", mix_languages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
