"""Removal of repeated byte strings against a search through all of them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderrisk.llm.repeated_passages import pack, remove_repeats, suffix_order, unpack


def without_repeats(rows, length):
    """(id, bytes, removed runs, kept) of each row, from a table of all strings."""
    texts = [(2**63 if key is None else key, (text or "").encode()) for key, text in rows]
    first = {}
    for key, text in texts:
        for i in range(len(text) - length + 1):
            first[text[i:i + length]] = min(key, first.get(text[i:i + length], key))
    for (key, _), (order, text) in zip(rows, texts):
        gone = [False] * (len(text) + 1)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < order:
                gone[i:i + length] = [True] * length
        spans, start = [], None
        for i, out in enumerate(gone):
            if out and start is None:
                start = i
            elif not out and start is not None:
                spans.append((start, i))
                start = None
        yield key, len(text), tuple(spans), bytes(b for b, out in zip(text, gone) if not out)


def made_up_rows():
    """Invented texts that share passages, repeat themselves or are odd."""
    rng = random.Random(3)

    def prose(n):
        return "".join(rng.choice("abcdeé \n") for _ in range(n))

    passage, copy = prose(130), prose(400)
    rows = [(i, prose(rng.randrange(200)) + passage[rng.randrange(60):rng.randrange(70, 130)] + prose(rng.randrange(90)))
            for i in range(100, 160)]
    rows += [(200 + i, copy) for i in range(5)] + [(90, copy[:200] + "x" + copy[201:])]
    rows += [(300, "a" * 700), (301, "b" + "a" * 49), (302, "a" * 50), (303, "ab" * 200), (304, "ba" * 60)]
    rows += [(1, None), (2, ""), (3, "short"), (None, copy), (None, prose(80)), (205, prose(80)), (205, prose(80))]
    return rows + [(205, rows[0][1]), (205, rows[0][1])]


@pytest.mark.parametrize("anchor_limit", [1000, 2])
def test_equals_search_through_all_strings(spark, anchor_limit):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, chunk int, id int")
    got = [(r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
           for r in remove_repeats(docs, anchor_limit=anchor_limit).collect()]
    assert sorted(got, key=repr) == sorted(without_repeats(rows, 50), key=repr)
    assert any(spans for _, _, spans, _ in got)


def test_a_text_of_several_pieces(spark):
    rng = random.Random(4)
    long = "".join(rng.choices("abcdefgh ", k=2_300_000))
    rows = [(1, long[1_048_500:1_048_700]), (2, long), (3, long[2_000_000:2_000_100])]
    got = {r.doc_id: [tuple(s) for s in r.removed]
           for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [(1_048_500, 1_048_700)], 3: [(0, 100)]}


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_runs_are_exchanged_in_less_space_than_their_text():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    text = " ".join(rng.choices(words, k=20_000)).encode()
    runs = np.frombuffer(b"".join(text[i:i + 67] for i in range(0, len(text), 18)), dtype=np.uint8)
    assert len(pack(runs)) < len(text) and unpack(pack(runs), np.uint8).tobytes() == runs.tobytes()
    anchors = np.array(sorted(rng.randrange(1 << 48) for _ in range(4000)))
    assert len(pack(np.diff(anchors, prepend=0))) < 5.5 * len(anchors)
    for numbers in (anchors, -anchors, anchors[:0]):
        assert unpack(pack(numbers)).tolist() == numbers.tolist()


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abcdefgh", bytes(range(256))])
def test_suffixes_are_in_order(letters):
    rng = random.Random(5)
    for n in (0, 1, 2, 50, 3000):
        text = bytes(rng.choices(letters, k=n)) + letters[:1] * (n // 9)
        order = suffix_order(np.frombuffer(text, dtype=np.uint8), 56).tolist()
        assert sorted(order) == list(range(len(text)))
        heads = [text[i:i + 56] for i in order]
        assert heads == sorted(heads)
