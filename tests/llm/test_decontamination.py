"""Benchmark search against a comparison of all documents with all items, on words made up for the test."""

from __future__ import annotations

import random

import pytest

from orderrisk.llm.decontamination import ItemIndex, find_benchmark_items


def words(rng, n):
    return [f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(n)]


def shingles(tokens):
    return {tuple(tokens[i:i + 5]) for i in range(max(1, len(tokens) - 4))}


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    items = [(i, words(rng, rng.choice([2, 5, 9, 30, 60]))) for i in range(150)]
    docs = []
    for i in range(300):
        body = words(rng, rng.choice([0, 20, 300, 2000]))
        for _ in range(rng.choice([0, 1, 3])):
            part = list(rng.choice(items)[1])
            for _ in range(rng.choice([0, 0, 1, 2])):
                part[rng.randrange(len(part))] = "changed"
            at = rng.randrange(len(body) + 1)
            body[at:at] = part
        docs.append((i, body))
    return docs, items


@pytest.mark.parametrize("block_mb", [16, 0])
def test_finds_every_item_of_enough_overlap(spark, tables, block_mb, monkeypatch):
    docs, items = tables
    want = {(d, i) for d, body in docs for i, item in items if len(item) >= 5
            and len(shingles(item) & shingles(body)) >= 0.8 * len(shingles(item)) - 1e-9}
    corpus = spark.createDataFrame([(d, ", ".join(b).upper() + ".", 1) for d, b in docs],
                                   "doc_id long, text string, item_id int").repartition(3)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    if block_mb == 0:  # an index of several blocks, by a benchmark blown up with words of no document
        benchmark = benchmark.union(spark.range(500, 503).selectExpr("id", "repeat(concat('z', id, ' '), 250000)"))
    found = find_benchmark_items(corpus, benchmark, block_mb=block_mb or 1).collect()
    got = {(r.doc_id, r.item_id) for r in found if len(items[r.item_id][1]) >= 5}
    assert len(want) > 100 and got == want
    short = [r for r in found if len(items[r.item_id][1]) < 5]
    assert short and all(r.overlap == 1 for r in short)


def test_question_and_answer_parted_in_the_text(spark):
    benchmark = spark.createDataFrame([(1, "what colour is the sky on a clear summer day", "it is blue"),
                                       (2, None, None), (3, "", "")], "item_id long, question string, answer string")
    docs = spark.createDataFrame([
        (1, "Q: What colour is the sky on a clear summer day? A: It is blue."),
        (2, "what colour is the grass on a clear summer day it is green"), (3, None), (4, "")],
        "doc_id long, text string")
    got = find_benchmark_items(docs, benchmark, question_col="question", answer_col="answer").collect()
    assert [tuple(r) for r in got] == [(1, 1, 1.0, 1.0, 1.0)]


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f")], "item_id long, text string")
    assert find_benchmark_items(docs, items.limit(0)).count() == 0
    assert find_benchmark_items(docs.limit(0), items).count() == 0
    assert find_benchmark_items(docs.union(docs), items).count() == 4


def test_question_without_its_short_answer_is_found():
    items = [(i, " ".join(f"common{(i + k) % 40}" for k in range(20)), " ".join(f"rare{i}x{k}" for k in range(4)))
             for i in range(40)]
    index = ItemIndex(items, 0.8, 5)
    for i, (_, question, _) in enumerate(items):
        assert index.search(question)[i] == (16 / 17, 1.0, 0.0)
