"""The jobs over whole tables, and the corpus pipeline, on a small folder of made-up tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from panelkit.llm import queries
from tests.llm.test_documents import made_up_text

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no vocabulary")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(12)
    passage, copied = made_up_text(rng, 90), made_up_text(rng, 60)
    texts = [None, "", " ", "12 34", "kurz ß 😀", copied, copied, copied + " Z", f"{made_up_text(rng, 20)} {passage}", f"{passage} {made_up_text(rng, 9)}"]
    texts += [made_up_text(rng, rng.randint(1, 120)) for _ in range(150)]
    docs = [(i, t, rng.choice(["xx", "yy", None]), "s", len(t or "")) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("tables"))
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, i % 5 and 1, int(i % 7 == 0)) for i in range(0, 160, 2)], "doc_id long, quality int, toxic int"),
              "pages": ([(i, f"http://h/{i % 9}", None if i == 3 else f"<p>{i // 4}</p>") for i in range(40)], "page_id long, url string, html string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def texts_of(spark, folder: str) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def held_out(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


@needs_model
def test_token_digests(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = {r.doc_id: r for r in queries.token_digests(spark, folder, MODEL).collect()}
    for i, text in texts_of(spark, folder).items():
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert rows[i].n_tokens == len(ids) and rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_languages_and_scores_have_their_folds(spark, folder):
    texts = texts_of(spark, folder)
    found = queries.document_languages(spark, folder)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == held_out(r.doc_id, 4, 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, texts[r.doc_id]))) and r.lang_pred in ("xx", "yy", "und")
    for job, limit in ((queries.toxicity_scores, 0.5), (queries.quality_scores, 0.3)):
        rows = job(spark, folder).collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts)
        assert all(r.held_out == held_out(r.doc_id, 5, 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= limit) for r in rows)


def test_repeated_passages(spark, folder):
    texts = {i: t.encode() for i, t in texts_of(spark, folder).items()}
    seen = Counter(t[k : k + 400] for t in texts.values() for k in range(len(t) - 399))
    rows = {r.doc_id: r for r in queries.repeated_passages(spark, folder).collect()}
    cut = 0
    for i, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert rows[i][1:] == (len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
        cut += spans
    assert cut >= 2


def test_simhash_fingerprints(spark, folder):
    rows = {r.doc_id: r for r in queries.simhash_components(spark, folder).collect()}
    for i, text in texts_of(spark, folder).items():
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(len(words) - 2, 1))] if words else []
        mark = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[i].fingerprint == f"{mark:016x}" and rows[i].component_id <= i
    assert rows[6].component_id == rows[5].component_id == 5


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = {r.page_id: r for r in queries.archived_pages(spark, folder).collect()}
    for i, payload in pages.items():
        first = max(k for k, v in pages.items() if v == payload)
        assert rows[i].payload_bytes == len(payload) and rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if first == i else ("revisit", first))


@needs_model
def test_pipeline(spark, folder, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(MODEL))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] == {i for i, t in texts_of(spark, folder).items() if any(map(str.isalpha, t))}
    assert 5 in kept[1] and 6 not in kept[1] and kept[3] == kept[2]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in tokens} == kept[3]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_bos=True, add_eos=True) for r in tokens)
    # Repeated ids and a table without rows.
    assert {r.text for r in corpus_pipeline.drop_near_duplicates(spark, before.selectExpr("1L AS doc_id", "text", "lang", "source", "n_chars"), folder).collect()}
    assert corpus_pipeline.identify_language(spark, before.where("false"), folder).count() == 0


def test_pipeline_cuts_repeated_passages_of_over_50_words(spark, tmp_path):
    # Words of three to six letters, made up for this test.
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 6))) for _ in range(n))
    passage, short = words(52), words(20)
    assert len(passage) < 400
    texts = [f"{words(40)}{i} {passage if i < 3 else short} {i}{words(40)}" for i in range(5)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).collect()}
    assert left == {i: text.replace(f" {passage} ", "") for i, text in enumerate(texts)}
