"""Tokens against the sentencepiece library, and languages on made-up text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import language_id, mixing, sentencepiece_codec


@pytest.fixture(scope="module")
def model() -> bytes:
    return sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def odd_texts() -> list[str | None]:
    """Random mixtures, made up for this test, of what encoders trip over."""
    rng = random.Random(1)
    parts = ["the", "thing", " ", "  ", "\n", "\t", "日本", "😀", "é", "▁", "x" * 90, "http://www.", "123", "\x00", "<s>", "!!!!"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    return [*texts, None, "", " ", "a" * 300_000, "word " * 150_000]


def test_ids_equal_the_library(model):
    codec = sentencepiece_codec.codec(model)
    texts = odd_texts()
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == codec.library.encode(text or "", add_bos=True, add_eos=True)


def test_round_trip_in_spark(spark, model):
    texts = [None, "", " a  b", "Größe\n😀", "Größe\n😀"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n long, text string, ids string")
    ids = sentencepiece_codec.encode(F.col("text"), model)
    rows = docs.select("n", "ids", ids.alias("coded")).select("n", sentencepiece_codec.decode(F.col("coded"), model).alias("back")).collect()
    assert {r.n: r.back for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    both = docs.select("n", sentencepiece_codec.round_trip(F.col("text"), model).alias("c")).select("n", "c.decoded").collect()
    assert {r.n: r.decoded for r in both} == {i: t or "" for i, t in enumerate(texts)}


ENGLISH = "the house was near the river and they would often walk there with the children in the evening"
GERMAN = "das haus stand nahe am fluss und sie gingen dort abends oft mit den kindern durch die wiesen"
GREEK = "το σπίτι ήταν κοντά στο ποτάμι και περπατούσαν συχνά εκεί"


def labelled(spark):
    rng = random.Random(2)
    rows = [(" ".join(rng.choices(t.split(), k=20)), lang) for t, lang in ((ENGLISH, "en"), (GERMAN, "de"), (GREEK, "el")) for _ in range(60)]
    return spark.createDataFrame([*rows, (None, "en"), ("the", None)], "text string, lang string")


def test_mixed_text_has_spans(spark):
    model = language_id.train(labelled(spark), "text", "lang")
    texts = [ENGLISH, f"{ENGLISH}. {GERMAN} {GERMAN}", GREEK, None, "", "123 ½ ?!", "Москва"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "lang long, text string")  # a clashing name
    rows = {r.lang: r.found for r in docs.select("lang", language_id.identify(F.col("text"), model).alias("found")).collect()}
    assert [rows[i].lang for i in range(6)] == ["en", "de", "el", "und", "und", "und"]
    assert rows[6].lang in model.languages and 0 < rows[6].score <= 1
    spans = rows[1].spans
    assert [s.lang for s in spans] == ["en", "de"] and spans[0].start == 0 and spans[-1].end == len(texts[1])
    assert abs(spans[1].start - len(ENGLISH) - 2) <= 12
    assert rows[3].spans == [] and rows[3].score == 0


def test_rare_languages_stay_in_the_models(spark):
    rows = [(f"{ENGLISH} {i}", "en") for i in range(20_000)] + [(GREEK, "el"), (GERMAN, "de")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert language_id.train(docs, "text", "lang", max_rows=50).languages == ["de", "el", "en"]
    assert mixing.train(docs, "text", "lang", max_rows=50).domains == ["de", "el", "en"]


def test_untrained_model_knows_nothing(spark):
    model = language_id.train(labelled(spark).where("false"), "text", "lang")
    assert spark.createDataFrame([(ENGLISH,)], "text string").select(
        language_id.identify(F.col("text"), model)["lang"]).first()[0] == "und"


def test_best_path_equals_plain_viterbi():
    rng = np.random.default_rng(3)
    scores, starts = -5 * rng.random((400, 3)), rng.random(400) < 0.05
    starts[0] = True
    total, back = scores[0].copy(), []
    for t in range(1, 400):
        switched = total.max() - (0.0 if starts[t] else 4.0)
        back.append(np.where(switched > total, total.argmax(), np.arange(3)))
        total = np.maximum(total, switched) + scores[t]
    path = [int(total.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    assert language_id.decode_path(scores, starts, 4.0).tolist() == path[::-1]
