"""Toxicity scores on texts made up for the test: invented words, with a few
mild insults standing for toxic language."""

from __future__ import annotations

import random

import pytest

from orderrisk.llm.toxicity import ToxicityModel, fit_toxicity, labelled_sample, toxicity_scores

INSULTS = ["blockhead", "nitwit", "dimwit"]


def text(rng, toxic, n=None):
    words = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(n or rng.randint(5, 400))]
    for _ in range(toxic and 1 + len(words) // 60):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS).upper() + rng.choice([".", "", "!"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(text(rng, i % 4 == 0), int(i % 4 == 0) if i % 50 else 1 - int(i % 4 == 0)) for i in range(400)]
    rows += [(rows[0][0], rows[0][1])] * 200 + [(None, 0), ("", 1), ("unlabelled", None), ("odd label", 7)]
    return fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))


def test_held_out_accuracy_with_wrong_labels_and_copies(spark, model):
    rng = random.Random(4)
    rows = [(i, text(rng, i % 3 == 0), None) for i in range(300)]
    scores = {r.doc_id: r.score for r in toxicity_scores(
        spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 3 == 0) for i in scores) >= 297


def test_one_insult_counts_in_a_long_text(model):
    rng = random.Random(5)
    long_text = text(rng, False, 30_000)
    clean, toxic = (model.probability(model.evidence(t.encode())) for t in (long_text, long_text + " nitwit"))
    assert clean < 0.5 <= toxic


def test_empty_null_repeated_and_no_rows(spark, model):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, " ., "), (3, " ., ")], "doc_id long, text string")
    assert [r.score < 0.5 for r in toxicity_scores(rows, model).collect()] == [True] * 4
    assert toxicity_scores(rows.limit(0), model).collect() == []


def test_one_class_alone_makes_nothing_toxic(spark):
    model = fit_toxicity(spark.createDataFrame([("a b", 0), ("c", 0)], "text string, toxic int"))
    assert model == ToxicityModel() and model.probability(model.evidence(b"a b nitwit")) == 0


def test_harmless_words_that_are_toxic_only_together(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        words, toxic = text(rng, False, 40).split(), i % 4 == 0
        first, second = sorted(rng.sample(range(1, 40), 2))
        for phrase in ("cold", "fish"):
            words.insert(first if toxic or phrase == "cold" else second + 1, phrase)
        if toxic:
            words[first], words[first + 1] = "cold", "fish"
        rows.append((" ".join(words), int(toxic)))
    model = fit_toxicity(spark.createDataFrame(rows[:300], "text string, toxic int"))
    assert sum((model.probability(model.evidence(t.encode())) >= 0.5) == toxic for t, toxic in rows[300:]) >= 97


@pytest.mark.parametrize("wordless", [(0,), (1,), (0, 1)])
def test_classes_without_words_make_nothing_toxic(spark, wordless):
    rows = [("?!" if toxic in wordless else "a b", toxic) for toxic in (0, 1)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.probability(model.evidence(b"a b")) == 0


def test_sample_is_bounded_and_keeps_whole_texts(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('x', cast(id as int)) as text", "1 as toxic")
    labels = spark.range(4000).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    got = labelled_sample(docs, labels, "toxic", 400).collect()
    assert 300 < len(got) < 500 and all(len(r.text) == r.doc_id and r.toxic == r.doc_id % 2 for r in got)
    assert labelled_sample(docs, labels, "toxic", 9000).count() == 4000
