"""Search of training texts for benchmark items, by BM25 with block-max WAND.

The benchmark is the index: for each word the items that hold it, in blocks
with the highest weight in each. Every document is cut into overlapping
passages, long enough for any item to lie within one, and every passage is a
query. What an item weighs is measured against the least that a passage
holding enough of it must score, so 1 is the threshold for all items, and no
overlap that counts can fall below it. Retrieved items are then verified by
the word shingles of question and answer that the passage really holds.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.common import to_arrow

WORDS = re.compile(r"\w+")
K1, B = 1.2, 0.75
BLOCK = 16  # items in a block of a word's list
COMMON = 0.05  # words in more than this share of the items have no list of their own
END = 1 << 60


def _shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@dataclass
class Postings:
    """Items in ascending order and ``END``, with blocks of equal length but the last."""

    items: list[int]
    ends: list[int]  # last item of each block
    tops: list[float]  # highest weight in each block
    top: float

    @classmethod
    def of(cls, found: list[tuple[int, float]]) -> Postings:
        blocks = [found[i:i + BLOCK] for i in range(0, len(found), BLOCK)]
        tops = [max(w for _, w in b) for b in blocks]
        return cls([*(i for i, _ in found), END], [b[-1][0] for b in blocks], tops, max(tops))


class ItemIndex:
    """Benchmark items by word. ``items``: (item id, question, answer)."""

    def __init__(self, items: list[tuple], overlap: float, shingle_words: int):
        self.overlap, self.size = overlap, shingle_words
        parts = [(key, WORDS.findall((q or "").lower()), WORDS.findall((a or "").lower())) for key, q, a in items]
        parts = [p for p in parts if p[1] or p[2]]
        self.keys = [key for key, _, _ in parts]
        self.shingles = [(_shingles(q, shingle_words), _shingles(a, shingle_words)) for _, q, a in parts]
        texts = [q + a for _, q, a in parts]
        #: No item is longer; its words may be parted by what stands between question and answer.
        self.longest = max(map(len, texts), default=1)
        holding = Counter(w for t in texts for w in set(t))
        mean = sum(map(len, texts)) / max(len(texts), 1)
        self.number = {w: n for n, w in enumerate(sorted(holding, key=lambda w: (-holding[w], w)))}
        self.weights: list[dict[int, float]] = []
        lists: dict[int, list[tuple[int, float]]] = {}
        shared = []
        for i, text in enumerate(texts):
            weights = {}
            for word, n in Counter(text).items():
                idf = math.log(1 + (len(texts) - holding[word] + 0.5) / (holding[word] + 0.5))
                weights[word] = idf * n * (K1 + 1) / (n + K1 * (1 - B + B * len(text) / mean))
            # Each word that a passage lacks costs at least one shingle, until the
            # question or the answer has none left: then all its words may lack.
            missing = int((1 - overlap) * sum(map(len, self.shingles[i])) + 1e-9)
            held = [(weights, missing)]
            for part, other in ((0, 2), (1, 1)):  # shingles of one, words of the other
                if parts[i][other] and len(self.shingles[i][part]) <= missing:
                    held.append((set(parts[i][other]), missing - len(self.shingles[i][part])))
            least = min(sum(sorted(weights[w] for w in words)[:max(len(words) - lacking, 1)])
                        for words, lacking in held) * (1 - 1e-9)
            self.weights.append({self.number[w]: x / least for w, x in weights.items()})
            common = 0.0
            for word, weight in weights.items():
                if holding[word] > COMMON * len(texts):
                    common += weight / least
                else:
                    lists.setdefault(self.number[word], []).append((i, weight / least))
            shared.append((i, common))
        #: One list stands for all common words: each item with what they could add.
        self.common = Postings.of(shared) if shared else None
        self.postings = {n: Postings.of(found) for n, found in lists.items()}
        self.tops = np.zeros(len(self.number) + 1)  # the last for words of no item
        for n, found in self.postings.items():
            self.tops[n] = found.top

    def retrieve(self, terms: set[int]) -> list[int]:
        """All items that score at least 1 for a set of words."""
        lists = [self.common, *(self.postings[t] for t in terms if t in self.postings)]
        tops = [p.top for p in lists]
        now = [p.items[0] for p in lists]
        order = list(range(len(lists)))
        out = []
        while True:
            # The pivot is the first item that the lists up to it could lift to 1.
            order.sort(key=now.__getitem__)
            total, pivot = 0.0, END
            for n, k in enumerate(order, 1):
                total += tops[k]
                if total >= 1:
                    pivot = now[k]
                    break
            if pivot == END:
                return out
            while n < len(order) and now[order[n]] == pivot:
                n += 1
            # The blocks around the pivot bound it more closely, and with it all
            # items up to the first end of a block.
            bound, target = 0.0, now[order[n]] if n < len(order) else END
            near = order[:n]
            for k in near:
                ends = lists[k].ends
                if ends[-1] >= pivot:
                    block = bisect_left(ends, pivot)
                    bound += lists[k].tops[block]
                    if ends[block] < target:
                        target = ends[block] + 1
            if bound >= 1:
                weights = self.weights[pivot]
                if sum(weights[t] for t in terms & weights.keys()) >= 1:
                    out.append(pivot)
                target = pivot + 1
            for k in near:
                if now[k] < target:
                    items = lists[k].items
                    now[k] = items[bisect_left(items, target)]

    def search(self, text: str) -> dict[int, tuple[float, float | None, float | None]]:
        """Items found in a whole text: the shares of all their shingles, of
        the question's and of the answer's that one passage holds."""
        words = WORDS.findall(text.lower())
        if not words or not self.keys:
            return {}
        none, needed = len(self.number), 1 - self.common.top
        terms = np.fromiter(map(self.number.get, words, repeat(none)), np.int64, len(words))
        # A passage is two neighbouring blocks, each as long as an item can be.
        starts = np.arange(0, len(words), self.longest)
        sums = np.add.reduceat(self.tops[terms], starts)
        sums = sums + np.append(sums[1:], 0.0)
        best: dict[int, tuple] = {}
        for start in starts[sums >= needed]:
            stop = start + 2 * self.longest
            asked = set(terms[start:stop].tolist()) - {none}
            if self.tops[list(asked)].sum() < needed:
                continue
            passage = None
            for i in self.retrieve(asked):
                passage = passage or _shingles(words[start:stop], self.size)
                shares, held, all_ = [], 0, 0
                for part in self.shingles[i]:
                    got = len(part & passage) if part and len(next(iter(part))) == self.size \
                        else sum(_holds(words[start:stop], p) for p in part)
                    held, all_ = held + got, all_ + len(part)
                    shares.append(got / len(part) if part else None)
                if held >= self.overlap * all_ - 1e-9:
                    best[i] = max(best.get(i, (0.0,)), (held / all_, *shares), key=lambda x: x[0])
        return best


def _holds(words: list[str], short: tuple[str, ...]) -> bool:
    """Whether a sequence shorter than a shingle stands in the passage."""
    return any(tuple(words[i:i + len(short)]) == short for i in range(len(words) - len(short) + 1))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
                         overlap: float = 0.8, shingle_words: int = 5, block_mb: int = 16) -> DataFrame:
    """(id, item, overlap, question_overlap, answer_overlap) for every document
    and benchmark item of whose word shingles one passage holds at least the
    share ``overlap``. Case and punctuation don't count.

    The benchmark is indexed in blocks of about ``block_mb`` MB of text, each
    searched by all documents, so no larger index is ever sent out. Items and
    documents without words match nothing; an item shorter than a shingle
    matches as a whole. Repeated rows are found as often as they come.
    """
    item_type = dict(benchmark.dtypes)[item_col]
    spec = (f"{id_col} {dict(docs.dtypes)[id_col]}, {item_col} {item_type}, overlap double, "
            "question_overlap double, answer_overlap double")
    target = to_arrow(spec)
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_col), F.col(question_col), answer)
    size = benchmark.agg(F.sum(F.coalesce(F.octet_length(F.col(question_col)), F.lit(0))
                               + F.coalesce(F.octet_length(answer), F.lit(0)))).first()[0] or 0
    blocks = size // (block_mb << 20) + 1
    texts = docs.select(F.col(id_col), F.col(text_col))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(*items.columns[:2]), F.lit(blocks)) == block)
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex([tuple(r) for r in part.collect()], overlap, shingle_words))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(key, index.value.keys[i], *shares)
                        for key, text in zip(*(c.to_pylist() for c in batch.columns))
                        for i, shares in index.value.search(text or "").items()]
                columns = zip(*rows) if rows else [()] * len(target)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, target.types)], names=target.names)

        hits = texts.mapInArrow(run, spec)
        found = hits if found is None else found.union(hits)
    return found
