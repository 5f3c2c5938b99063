"""Toxicity scores from two class-conditional Kneser-Ney word models.

One model is learned from texts marked toxic, one from ordinary texts. Each
rates a word after the word before it, by the number of different words that
the pair followed in its class, less a discount. What the discount took goes to
the word alone, rated by the number of different words it followed, again less
a discount, and what that took to the same numbers over both classes together.
A rare expression lives on these shared numbers, which are equal in both models,
so it speaks for neither class; repeated copies of a text add no new neighbours,
so they don't speak louder than one. A text is compared over expressions of
``expression_words`` words: its evidence is the highest length-normalised
difference of the two log-likelihoods, so one insult counts as much in a long
text as in a short one.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderrisk.llm.common import best_cut, hold, map_texts

WORDS = re.compile(r"\w+")
CLASSES = ("toxic", "ordinary")
PARTS = 256  # that pairs of words are counted in
ALONE = ({}, 0.0)  # for a word before that tells nothing about the next


def words_of(text: bytes) -> list[str]:
    return WORDS.findall(text.decode("utf-8", "replace").lower())


@dataclass
class ToxicityModel:
    """Log-likelihood differences, toxic minus ordinary.

    ``words`` has those of the words that some class knows well, ``unseen``
    that of all others. ``after`` has, for a word before, those of the words that
    some class knows well after it, and what it adds to those of all others.
    ``cut`` and ``slope`` turn a text's evidence into a probability.
    """

    unseen: float = 0.0
    words: dict[str, float] = field(default_factory=dict)
    after: dict[str, tuple[dict[str, float], float]] = field(default_factory=dict)
    expression_words: int = 2
    cut: float = math.inf
    slope: float = 1.0

    def evidence(self, text: bytes) -> float:
        """The highest mean difference over any expression; 0 without words."""
        words = words_of(text)
        if not words:
            return 0.0
        known, unseen, after = self.words, self.unseen, self.after
        differences = []
        for before, word in zip(["", *words], words):
            pairs, others = after.get(before, ALONE)
            difference = pairs.get(word)
            differences.append(known.get(word, unseen) + others if difference is None else difference)
        n = min(self.expression_words, len(words))
        if n == 1:
            return max(differences)
        total = best = sum(differences[:n])
        for gone, new in zip(differences, differences[n:]):
            total += new - gone
            best = max(best, total)
        return best / n

    def probability(self, evidence: float) -> float:
        x = self.slope * (evidence - self.cut)
        return 1 / (1 + math.exp(-x)) if x > -700 else 0.0


def _pairs(sample: DataFrame) -> DataFrame:
    """(before, word, toxic, ordinary): how many different words each pair of
    words followed in either class. Two empty words stand before a text.

    Triples of words travel as sorted, compressed lists, since they are many more
    than their texts; all triples of a pair are in lists of the same part."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (set(), set())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text or b"")
                seen[toxic].update(zip(["", *words], words, ["", "", *words]))
            for toxic, triples in enumerate(seen):
                lists = defaultdict(list)
                for before, word, earlier in sorted(triples):
                    lists[zlib.crc32(f"{before} {word}".encode()) % PARTS].append(f"{before} {word} {earlier}")
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(lists, pa.int32()), "toxic": pa.array([bool(toxic)] * len(lists), pa.bool_()),
                    "triples": pa.array([zlib.compress("\n".join(t).encode()) for t in lists.values()], pa.binary())})

    def count(lists: pa.Table) -> pa.Table:
        seen = (set(), set())
        for toxic, triples in zip(lists["toxic"].to_pylist(), lists["triples"].to_pylist()):
            seen[toxic].update(zlib.decompress(triples).decode().split("\n"))
        ordinary, toxic = (Counter(triple.rpartition(" ")[0] for triple in triples) for triples in seen)
        pairs = list(ordinary | toxic)
        before, word = zip(*(pair.split(" ") for pair in pairs))
        return pa.table({"before": before, "word": word,
                         "toxic": [toxic[p] for p in pairs], "ordinary": [ordinary[p] for p in pairs]})

    return (sample.select("text", "toxic").mapInArrow(gather, "part int, toxic boolean, triples binary")
            .groupBy("part").applyInArrow(count, "before string, word string, toxic long, ordinary long"))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 discount: float = 3.0, pair_discount: float = 6.0,
                 expression_words: int = 2) -> ToxicityModel:
    """Learn both models from labelled texts (label 1: toxic, 0: ordinary).

    Rows with another label are left out. ``discount`` is what the models take
    off every word's count, ``pair_discount`` off every pair's, which chance moves
    more. Only words and pairs that exceed it in some class are collected, so the model stays small beside its texts; give a bounded sample of
    them. Unless both classes have words, the model calls nothing toxic.
    """
    sample = hold(labelled.where(F.col(label_col).isin(0, 1))
                  .select(F.col(text_col).cast("binary").alias("text"),
                          (F.col(label_col) == 1).alias("toxic")))
    pairs = hold(_pairs(sample))
    followed = hold(pairs.groupBy("word").agg(*(F.count_if(F.col(c) > 0).alias(c) for c in CLASSES)))

    def sums(off: float) -> list[Column]:
        return [*(F.sum(c).alias(c) for c in CLASSES),
                *(F.sum(F.least(F.col(c), F.lit(off))).alias(f"{c}_taken") for c in CLASSES)]

    low = followed.agg(F.count(F.lit(1)).alias("types"), *sums(discount)).first()
    if not (low["toxic"] and low["ordinary"]):
        return ToxicityModel()
    total = low["ordinary"] + low["toxic"] + low["types"] + 1

    def rated(counts: Row | dict[str, int], context: Row, off: float,
              lower: tuple[float, float]) -> tuple[float, float]:
        """The likelihood of a word in each class; a class without the context has the lower one."""
        return tuple((max(counts[c] - off, 0) + context[f"{c}_taken"] * below) / context[c]
                     if context[c] else below for c, below in zip(CLASSES, lower))

    def shared(n: int) -> tuple[float, float]:
        return ((n + 1) / total,) * 2

    nothing = dict.fromkeys(CLASSES, 0)

    def alone(counts: Row | dict[str, int]) -> tuple[float, float]:
        return rated(counts, low, discount, shared(counts["ordinary"] + counts["toxic"]))

    model = ToxicityModel(expression_words=expression_words)
    model.unseen = _difference(alone(nothing))
    model.words = {r["word"]: _difference(alone(r)) for r in followed.where(F.greatest(*CLASSES) > discount).toLocalIterator()}
    # After other words than these, both classes rate a word as if it stood alone.
    known = F.greatest(*CLASSES) > pair_discount
    contexts = {r["before"]: r for r in pairs.groupBy("before").agg(
        *sums(pair_discount), F.max(known).alias("known")).where("known").toLocalIterator()}
    model.after = {b: ({}, _difference(rated(nothing, r, pair_discount, (1.0, 1.0)))) for b, r in contexts.items()}
    counted = pairs.where(known).join(followed.select("word", F.struct(*CLASSES).alias("alone")), "word")
    for r in counted.toLocalIterator():
        likelihoods = rated(r, contexts[r["before"]], pair_discount, alone(r["alone"]))
        model.after[r["before"]][0][r["word"]] = _difference(likelihoods)

    # Copies of a text count once here as well.
    scored = sample.select(F.concat_ws(" ", F.col("toxic").cast("int"), F.xxhash64("text")).alias("id"), "text")
    seen = {r["id"]: r["evidence"] for r in _evidence(scored, "id", "text", model).toLocalIterator()}
    model.cut, model.slope = best_cut([(evidence, int(key[0])) for key, evidence in seen.items()])
    return model


def _difference(likelihoods: tuple[float, float]) -> float:
    return math.log(likelihoods[0] / likelihoods[1])


def _evidence(docs: DataFrame, id_col: str, text_col: str, model: ToxicityModel) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, id_col, text_col, "evidence double, score double",
                     lambda text: ((e := shared.value.evidence(text)), shared.value.probability(e)))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, evidence, score) for every row of ``docs``; ``score`` is from 0 to
    1, higher when the text is likelier toxic. Null and empty texts have no
    evidence (0) and are scored like texts of unknown words."""
    return _evidence(docs, id_col, text_col, model)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                    id_col: str = "doc_id") -> DataFrame:
    """(id, text, label) of about ``max_rows`` labelled documents, or of all if
    there are fewer. The choice depends on the ids' hashes alone."""
    marked = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label_col)
    share = min(1.0, max_rows / max(marked.count(), 1))
    chosen = marked.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    return docs.select(id_col, "text").join(chosen, id_col)
