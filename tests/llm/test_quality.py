"""Quality scores on texts made up for the test: sentences against tables of signs."""

from __future__ import annotations

import random

from orderrisk.llm.quality import fit_quality, quality_scores, quality_statistics


def text(rng, good):
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 400))]
    if good:
        return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words)).capitalize()
    return rng.choice([" | ".join(words), " ".join(words).upper() + "!!", " ".join(w + "$$$" for w in words),
                       " ".join([words[0]] * len(words))])


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(8)
    rows = [(i, text(rng, i % 5 > 0), 0) for i in range(800)]
    rows += [(900, None, 0), (901, "", 0), (902, " \n ", 0), (903, "word " * 100_000, 0), (903, "x", 0), (904, "é", 0)]
    statistics = quality_statistics(spark.createDataFrame(rows, "doc_id long, text string, score int"))
    labels = spark.createDataFrame([(i, int(i % 5 > 0) if i % 40 else 1) for i in range(400)] + [(401, None), (402, 9)],
                                   "doc_id long, quality int")
    got = quality_scores(statistics, fit_quality(statistics, labels, threshold=0.7)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.7) == (r.doc_id % 5 > 0) for r in got if 400 <= r.doc_id < 800) >= 394


def test_without_both_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    statistics = quality_statistics(docs)
    one_class = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert fit_quality(statistics, one_class) is None and fit_quality(statistics, one_class.limit(0)) is None
    assert [r.score for r in quality_scores(statistics, None).collect()] == [0.5, 0.5]
    assert quality_scores(quality_statistics(docs.limit(0)), None).count() == 0
