"""Ranked search against scores summed up for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderrisk.llm.ranked_search import best_documents, ranked_search


def all_scores(docs, items, k):
    """The ranking from the formula as it is written, document by document."""
    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counted = [(key, Counter(words(text))) for key, text in docs if words(text)]
    n_docs, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(words(text))
    for item, terms in asked.items():
        ranked = []
        for key, c in counted:
            m = 100 - 50 + (50 * sum(c.values()) * n_docs) // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score:
                ranked.append((-score, key is None, key or 0, key))
        yield from ((item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(ranked)[:k], 1))


@pytest.mark.parametrize("block_docs", [50_000, 40])
def test_equals_scores_of_all_documents(spark, block_docs):
    rng = random.Random(6)
    words = ["the", "The", "naïve", "ÉTÉ", "été", "x1", "don't", "a_b", "ß", *(f"w{i}" for i in range(60))]

    def text():
        return " ".join(words[min(int(rng.expovariate(0.1)), len(words) - 1)] for _ in range(rng.randrange(40)))

    docs = [(i, text()) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(70)] + [(2000, None), (2001, ""), (2002, "?! --"), (None, "w3 w4")]
    docs += [docs[9], docs[9], (3000, "w5 " * 5000)]
    items = [(i, text()) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, "unheard"), (3, "w59 w58"), (None, "w2")]
    items.append(items[0])
    got = ranked_search(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, id int"),
                        k=50, block_docs=block_docs).collect()
    want = list(all_scores(docs, items, 50))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_reading_stops_when_all_is_settled():
    """Past its first part the long list is never needed, and would fail if read."""
    class Guarded(np.ndarray):
        def __getitem__(self, key):
            assert not isinstance(key, slice) or (key.start or 0) < 2000
            return super().__getitem__(key)

    long = np.arange(100_000), np.repeat([5, 1], [300, 99_700])
    found = best_documents([(long[0].view(Guarded), long[1]), (np.arange(10), np.full(10, 1000))], 100_000, 5)
    assert found[0].tolist() == [0, 1, 2, 3, 4] and found[1].tolist() == [1005] * 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(docs.limit(0), items).collect() == []
    assert ranked_search(docs, items.limit(0)).collect() == []
