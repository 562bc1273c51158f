"""Jobs that run the corpus operators over whole tables and return compact digests.

Each job takes ``(spark, root)``, where ``root`` holds the tables as ``{name}.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import chat, language_id, lexical, mixing, nearest, quality, sentencepiece_codec, simhash, suffix_dedup, syncmers, toxicity, warc
from panelkit.llm.batches import bound_batches
from panelkit.session import scratch_path
from panelkit.sources.tables import read_table


def token_digests(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again: token count and digests of ids and decoded text.

    ``model_path`` is a SentencePiece BPE model; by default ``piece_bpe_32k.model`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    bound_batches(spark)
    model = sentencepiece_codec.read_model(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", sentencepiece_codec.round_trip(F.col("text"), model).alias("coded"))
    ids = F.col("coded.ids")
    return coded.select("doc_id", (F.length(ids) / 4).cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"))


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; every fourth fold is held out from training."""
    bound_batches(spark)
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out), "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.identify(F.col("text"), model, spans=False).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: 3-word shingles, at most 3 differing bits a link."""
    bound_batches(spark)
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that start in two places."""
    bound_batches(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cut = suffix_dedup.remove_repeats(docs, length=400).select("row.doc_id", "dedup.*")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return cut.select("doc_id", (F.length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; every fifth fold is held out from training."""
    bound_batches(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = toxicity.train(docs, read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each document should occur so that rare languages get more than their share of tokens.

    Languages are the domains here: they are what the texts themselves tell. ``shares`` has the
    document's share in each language, in the order of ``domains``.
    """
    bound_batches(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = mixing.train(docs, "text", "lang")
    mixed = mixing.mix(docs, model)
    return mixed.select("row.doc_id", "tokens", F.array(*map(F.lit, model.domains)).alias("domains"), "shares", "rate", "copies")


def archived_pages(spark: SparkSession, root: str, captured_at: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Writes every page to WARC archives and reads the merged index of the archives back."""
    path = scratch_path(spark, f"warc-{uuid.uuid4().hex}")
    warc.write(read_table(spark, root, "pages"), path, "page_id", "url", "html", captured_at)
    found = warc.capture_histories(warc.entries(spark, path))
    return found.select(F.expr("try_cast(id as long)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.expr("try_cast(refers_to as long)").alias("refers_to"), "url", "url_key", "captured_at", "intact")


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Syncmer fingerprints of every document and of its edited text, with their likeness."""
    found = syncmers.compare_with_edits(read_table(spark, root, "documents"))
    return found.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.encode("edited", "utf-8"), 256).alias("edited_sha256"),
                        syncmers.as_string(F.col("mark")).alias("fingerprint"),
                        syncmers.as_string(F.col("edited_mark")).alias("edited_fingerprint"), "near_edited", "near_next")


def chat_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Rendered transcripts of all logged conversations that no longer one continues."""
    return chat.transcripts(read_table(spark, root, "conversations"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth row of ``embeddings``."""
    vectors = read_table(spark, root, "embeddings")
    found = nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding", top=20)
    return found.withColumnRenamed("id", "vec_id")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each text of ``benchmark`` best."""
    bound_batches(spark)
    return lexical.ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), top=10)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; every fifth fold is held out from the texts known to be good."""
    bound_batches(spark)
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    good = read_table(spark, root, "labels").where(~held_out).groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    rated = quality.rate(read_table(spark, root, "documents"), good)
    return rated.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


BENCHMARK_MATCHES_SQL = r"""
WITH words AS (
  SELECT doc_id, translate(unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')),
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, totals GROUP BY term, docs),
asked AS (
  SELECT item_id, translate(unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM benchmark),
scored AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (100 - 75 + (75 * n * docs) // terms))))::BIGINT AS score
  FROM asked JOIN counts USING (term) JOIN lengths USING (doc_id) JOIN weights USING (term), totals
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""
