"""SimHash classes, syncmer fingerprints, toxicity and mixing on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import mixing, simhash, syncmers, toxicity


def made_up_text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def test_simhash_classes_equal_brute_force(spark):
    rng = random.Random(4)
    base = made_up_text(rng, 400)
    texts = [made_up_text(rng, rng.randint(0, 9)) for _ in range(80)] + [None, "", " \t", base, base, base + " tail", "ß ß"]
    for _ in range(60):  # a chain of small edits
        words = base.split()
        words[rng.randrange(len(words))] = "edit"
        base = " ".join(words)
        texts.append(base)
    docs = spark.createDataFrame([(1000 - i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    marks = [simhash.fingerprint_of(t, 3) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    for i in range(len(texts)):
        assert found[1000 - i].fingerprint & (1 << 64) - 1 == marks[i]
        assert found[1000 - i].component == min(1000 - j for j in range(len(texts)) if group[j] == group[i])
    assert marks[80] == 0 and len(set(group)) < len(texts) - 40


def test_simhash_of_no_rows_and_of_null_keys(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert [r.component for r in simhash.near_duplicates(docs).collect()] == [3, 3, 3]
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_syncmers_do_not_depend_on_what_surrounds_them(spark):
    rng = random.Random(5)
    passage, before, after = made_up_text(rng, 60), made_up_text(rng, 31), made_up_text(rng, 40)
    rows = spark.createDataFrame([(0, passage), (1, f"{before} {passage} {after}")], "n int, text string")
    alone, inside = ({(a.hash, a.position) for a in r.anchors} for r in syncmers.with_anchors(rows, "text").orderBy("n").collect())
    assert len(alone) > 10 and {(h, p + len(before) + 1) for h, p in alone} <= inside


def test_likeness_counts_anchors_at_a_common_offset(spark):
    rng = random.Random(8)
    a, b, c = (made_up_text(rng, 900) for _ in range(3))
    pairs = {"moved": (a, f"{c[:500]} {a}"), "swapped": (f"{a} {b}", f"{b} {a}"), "shared": (f"{a} {b}", f"{c} {a}"),
             "other": (a, b), "repeats": ("once more " * 300, "once more " * 300), "short": ("abc", "abc")}
    rows = spark.createDataFrame([(k, x, y) for k, (x, y) in pairs.items()], "name string, x string, y string")
    marked = syncmers.with_anchors(syncmers.with_anchors(rows, "x", "ax"), "y", "ay").select(
        "name", syncmers.fingerprint(F.col("ax")).alias("mx"), syncmers.fingerprint(F.col("ay")).alias("my"))
    near = {r.name: r.near for r in syncmers.with_likeness(marked, "mx", "my", "near").select(F.col("name"), "near").collect()}
    assert near["moved"] > 0.85 and near["repeats"] == near["short"] == 1 and near["other"] < 0.05
    assert 0.4 < near["swapped"] < 0.6 and 0.4 < near["shared"] < 0.6


def test_edited_texts_have_the_anchors_of_the_whole_text(spark):
    rng = random.Random(9)
    texts = [made_up_text(rng, n) for n in (0, 1, 3, 5, 8, 9, 12, 40, 300)] + ["größer 😀 " * 9]
    texts += ["".join(rng.choices("abcdefgh ", k=n)) for n in range(19, 36) for _ in range(12)]  # some of them have no anchor
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = syncmers.compare_with_edits(docs).select("doc_id", "text", "edited", "edited_mark", "near_edited")
    rows = syncmers.with_anchors(found, "edited").withColumn("plain", syncmers.fingerprint(F.col("anchors"))).collect()
    assert len(rows) == len(texts) and all(r.edited_mark == r.plain for r in rows)
    assert all(r.near_edited > 0 for r in rows if len(r.text) >= 48)


def test_edited_texts(spark):
    rng = random.Random(6)
    texts = [made_up_text(rng, 300), made_up_text(rng, 200), "", None, "kurz ß", made_up_text(rng, 6), "a b c d e f"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, edited string")
    rows = {r.doc_id: r for r in syncmers.compare_with_edits(docs).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        cut = len(text) // 4
        assert rows[i].edited == text[: len(text) - cut] + plain[(i + 1) % len(plain)][:cut]
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[0].near_edited > 0.5 > rows[0].near_next and rows[2].near_next == 1
    odd = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    assert syncmers.compare_with_edits(odd).count() == 4
    assert syncmers.compare_with_edits(odd.where("false")).count() == 0


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(7)
    # "zug..." stands for insults; no real ones are needed.
    rows = [(i, made_up_text(rng, 40) + (" zugzug zugazug" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 1), (None, "abc", 1)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    scored = docs.select("doc_id", "toxic", toxicity.score(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    late = [r for r in scored if r.doc_id is not None and 300 <= r.doc_id < 900]
    assert np.mean([(r.score >= 0.5) == r.toxic for r in late]) > 0.95
    blank = toxicity.train(docs, docs.where("false"))
    assert docs.select(toxicity.score(F.col("text"), blank).alias("s")).where("s between 0 and 1").count() == len(scored)


def test_mixing_meets_its_targets(spark):
    rng = random.Random(8)
    kinds = {"red": "abcd", "blue": "efgh"}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(rng.randint(20, 90))), k)
            for i, k in enumerate(["red"] * 150 + ["blue"] * 30)]
    docs = spark.createDataFrame([*rows, (900, None, "red"), (901, "", None)], "rate long, text string, domain string")
    model = mixing.train(docs, "text", "domain")
    mixed = mixing.mix(docs, model, power=0.0, least=0.0).cache()
    totals = mixed.select(*[F.sum(F.col("tokens") * F.col("rate") * F.col("shares")[d]) for d in range(2)]).first()
    assert totals[0] == pytest.approx(totals[1], rel=0.01)
    assert mixed.where("rate < 0").isEmpty() and mixed.where("row.rate >= 900 and rate != 1").isEmpty()
    kept = mixing.mix(docs, model, power=0.5, least=1.0)
    assert kept.where("copies < 1").isEmpty() and kept.count() == len(rows) + 2
    assert mixing.mix(docs.where("false"), model).count() == 0
