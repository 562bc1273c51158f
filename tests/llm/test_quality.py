"""Quality scores from trusted good texts only, on made-up texts and on held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import quality, queries
from tests.llm.test_documents import made_up_text


def test_good_texts_are_told_from_unlabelled_ones(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, rng.randint(5, 200)) if i % 4 else " ".join(["WIN$$"] * rng.randint(5, 200)), i % 4 > 0) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score boolean")
    trusted = docs.where("score and doc_id % 3 = 0").select("doc_id", F.lit("x").alias("text"))
    scored = {r.doc_id: r.score for r in quality.rate(docs, trusted).collect()}
    assert len(scored) == len(rows)
    assert np.mean([(scored[i] >= 0.5) == good for i, _, good in rows]) > 0.98


def test_the_class_prior_is_found_without_bad_examples(spark):
    rng = np.random.default_rng(3)
    good = rng.random(40_000) < 0.7
    rows = [([1.0, float(x)], bool(t)) for x, t in zip(rng.normal(np.where(good, 2.0, -2.0)), good & (rng.random(40_000) < 0.2))]
    texts = spark.createDataFrame(rows, "measures array<double>, trusted boolean").cache()
    weights = quality.fit(texts, 0.5, 2)
    prior = quality.class_prior(texts, weights)
    assert prior == pytest.approx(0.7, abs=0.03)
    offset, slope = quality.fit(texts, prior, 2)
    values = np.array([x for (_, x), _ in rows])
    assert np.mean((offset + slope * values > 0) == good) > 0.97  # 0.98 at best
    assert quality.Sums(texts, np.array([offset, slope]), prior).on_bad >= 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (2, "word " * 900_000), (3, "\U0001f600")], "doc_id long, text string")
    for trusted in (docs.where("doc_id = 2"), docs, docs.where("false")):
        scores = [r.score for r in quality.rate(docs, trusted).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert scores == [0.5] * 5
    assert quality.rate(docs.where("false"), docs).count() == 0


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_held_out_quality(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = queries.quality_scores(spark, folder)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = found.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.95
