"""Recurring lines are dropped and everything else stays, on lines made up for the test."""

from __future__ import annotations

import random

import pytest

from orderrisk.llm.line_templates import drop_recurring_lines

SCHEMA = "doc_id long, text string, at string"


def sentence(rng, n=None):
    return " ".join(f"w{rng.randrange(26)}{chr(97 + rng.randrange(26))}".replace("w", rng.choice("abcdefgh")).translate(
        str.maketrans("0123456789", "klmnopqrst")) for _ in range(n or rng.randint(5, 30)))


@pytest.fixture(scope="module")
def result(spark):
    rng = random.Random(6)
    passage = sentence(rng, 55)
    docs = {}
    for i in range(40):
        lines = [sentence(rng) for _ in range(rng.randint(4, 8))]
        kept = list(lines)
        if i % 4 == 0:
            lines.insert(rng.randrange(len(lines)), passage)
        if i % 5 == 0:
            lines.append(f"Page {i} of {i * 7}")
        if i % 3 == 0:
            lines.insert(0, f"Posted in the news section by {sentence(rng, 1)} for all readers today")
        docs[i] = "\n".join(lines), "\n".join(kept)
    copied = "\n".join(sentence(rng) for _ in range(8))
    for i in range(100, 120):  # copies have nothing of their own
        docs[i] = copied, copied
    docs[200] = passage, passage  # nothing else to keep
    docs[201], docs[202], docs[203] = ("", ""), (None, None), ("\n\n x \n", "\n\n x \n")
    rows = spark.createDataFrame([(i, t, "kept") for i, (t, _) in docs.items()], SCHEMA).repartition(4)
    return docs, {r.doc_id: r for r in drop_recurring_lines(rows, dropped_col="gone").collect()}


def test_only_recurring_lines_go(result):
    docs, got = result
    assert {i: r.text for i, r in got.items()} == {i: kept for i, (_, kept) in docs.items()}
    assert all(r.at == "kept" for r in got.values())
    assert got[0].gone == 3 and got[1].gone == 0


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(i, f"shared line here\nown words of text {'abcdefgh'[i] * 9} and so on it goes", "") for i in range(5)]
    rows += [rows[0], (None, rows[0][1], "")]
    got = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA), own_share=0.4, likeness=1.0).collect()
    assert len(got) == 7
    assert all((r.text.startswith("shared")) == (r.doc_id is None) for r in got)
    assert drop_recurring_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_passages_in_copied_short_and_few_documents(spark):
    rng = random.Random(8)
    copied, short, pair = (sentence(rng, 60) for _ in range(3))
    docs = {}
    for i in range(6):  # each text exists twice
        own = "\n".join(sentence(rng, 20) for _ in range(4))
        docs[i] = docs[i + 10] = f"{copied}\n{own}", own
    for i in range(20, 25):
        own = sentence(rng, 12)
        docs[i] = f"{own}\n{short}", own
    for i in range(30, 32):
        own = "\n".join(sentence(rng, 20) for _ in range(5))
        docs[i] = f"{own}\n{pair}", own
    edited = [sentence(rng, 30) for _ in range(8)]
    for i in range(40, 44):  # versions of one text
        text = "\n".join([*edited[:i - 40], edited[i - 40] + " added", *edited[i - 39:]])
        docs[i] = text, text
    rows = spark.createDataFrame([(i, t, "") for i, (t, _) in docs.items()], SCHEMA)
    got = {r.doc_id: r.text for r in drop_recurring_lines(rows).collect()}
    assert got == {i: kept for i, (_, kept) in docs.items()}


def test_many_templates_with_equal_beginnings(spark):
    rng = random.Random(9)
    frames = [[sentence(rng, 4), sentence(rng, 5)] for _ in range(30)]
    docs = {}
    for i in range(60):  # every template stands in two documents, with another name in each
        before, after = frames[i % 30]
        own = "\n".join(sentence(rng, 15) for _ in range(3))
        docs[i] = f"Read more about {before} {sentence(rng, 1)} {after}\n{own}", own
    rows = spark.createDataFrame([(i, t, "") for i, (t, _) in docs.items()], SCHEMA)
    got = {r.doc_id: r.text for r in drop_recurring_lines(rows).collect()}
    assert got == {i: kept for i, (_, kept) in docs.items()}


def test_lines_that_agree_in_too_few_words_stay(spark):
    """Made-up lines that share seven words of ten with each other, where eight are needed."""
    rng = random.Random(9)

    def word():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))

    shared = [word() for _ in range(7)]
    rows = [(i, "\n".join([" ".join([*shared, word(), word(), word()]), " ".join(word() for _ in range(30))]))
            for i in range(48)]
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == rows
