"""Text quality by regularised quadratic discriminant analysis.

A text is described by a few statistics of its bytes and words, transformed
so that they are close to normally distributed. Each class has a mean and a
covariance, shrunk towards its diagonal, and a text's score follows from the
difference of its two Gaussian log-densities. The covariances are sums over
all labelled texts that each task adds up first; their Cholesky factors are
computed once and serve every text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.common import best_cut, hold, map_texts, squash, to_arrow

#: Classes of bytes: capital and small letters, digits, sentence marks, other ASCII signs, line ends.
_KINDS = np.full(256, 7)
for _kind, _members in enumerate((range(65, 91), range(97, 123), range(48, 58), b".,;:?'\"-()", b"!#$%&*+/<=>@[\\]^_`{|}~", b"\n", b" \t\r")):
    _KINDS[list(_members)] = _kind
FEATURES = 12


def text_statistics(text: bytes) -> list[float]:
    """The transformed statistics of one text; an empty one has only zeros."""
    if not text:
        return [0.0] * FEATURES
    capital, small, digits, marks, signs, lines, _, other = np.bincount(
        _KINDS[np.frombuffer(text, np.uint8)], minlength=8).tolist()
    words = text.split()
    counts = Counter(words)
    n, size = max(len(words), 1), len(text)
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    return [math.log1p(size), math.log(size / n), math.sqrt(capital / (capital + small + 1)),
            math.sqrt(digits / size), math.sqrt(marks / n), math.sqrt(signs / n), math.sqrt(lines / n),
            math.sqrt(other / size), math.log(len(counts) + 1) / math.log(n + 1),
            math.sqrt(max(counts.values(), default=0) / n), math.sqrt(repeated / n),
            math.sqrt(sum(map(len, counts)) / size)]


@dataclass
class QualityModel:
    """Means and inverted Cholesky factors of both classes (0, 1), and the cut
    and slope that turn a difference of log-densities into a probability."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray
    cut: float = 0.0
    slope: float = 1.0
    threshold: float = 0.5

    def differences(self, statistics: np.ndarray) -> np.ndarray:
        """Log-density of class 1 less that of class 0, on a scale that keeps
        its order but not its extremes."""
        density = [offset - 0.5 * (((statistics - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets)]
        return np.arcsinh(density[1] - density[0])

    def probability(self, difference: float) -> float:
        return squash(self.slope * (difference - self.cut) + math.log(self.threshold / (1 - self.threshold)))


def quality_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, statistics) of every document's whole text."""
    return map_texts(docs, id_col, text_col, "statistics array<double>", lambda text: (text_statistics(text),))


def fit_quality(statistics: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                shrinkage: float = 0.05, threshold: float = 0.5, calibration_rows: int = 20_000) -> QualityModel | None:
    """Learn from the statistics of all labelled documents (label 0 or 1).

    ``shrinkage`` is the weight of a covariance's diagonal. About
    ``calibration_rows`` documents decide which difference gets the score
    ``threshold``, the one above which a text counts as class 1. Returns None
    unless both classes have documents.
    """
    marked = hold(statistics.join(labels.where(F.col(label_col).isin(0, 1))
                                  .select(id_col, F.col(label_col).cast("int").alias("label")), id_col)
                  .select(F.xxhash64(id_col).alias("hash"), "statistics", "label"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, FEATURES + 1, FEATURES + 1))
        for batch in batches:
            rows = np.array(batch.column(0).to_pylist()).reshape(-1, FEATURES)
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            label = np.array(batch.column(1).to_pylist())
            for k in (0, 1):
                total[k] += rows[label == k].T @ rows[label == k]
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    # One small matrix of sums of products for each class, added up by entry.
    added = marked.select("statistics", "label").mapInArrow(sums, "at long, value double").groupBy("at").agg(
        F.sum("value").alias("value"))
    total = np.zeros(2 * (FEATURES + 1) ** 2)
    for r in added.collect():
        total[r["at"]] = r["value"]
    total = total.reshape(2, FEATURES + 1, FEATURES + 1)
    sizes = total[:, 0, 0]
    if not sizes.all():
        return None
    means, factors, offsets = total[:, 0, 1:] / sizes[:, None], [], []
    for k in (0, 1):
        covariance = total[k, 1:, 1:] / sizes[k] - np.outer(means[k], means[k])
        diagonal = np.diag(np.maximum(np.diag(covariance), 0) + 1e-4)
        lower = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + np.eye(FEATURES) * 1e-6)
        factors.append(np.linalg.inv(lower))
        offsets.append(math.log(sizes[k] / sizes.sum()) - np.log(np.diag(lower)).sum())
    model = QualityModel(means, np.array(factors), np.array(offsets), threshold=threshold)
    share = min(1.0, calibration_rows / sizes.sum())
    seen = marked.where(F.pmod("hash", F.lit(1_000_000)) < math.ceil(share * 1_000_000)).select("statistics", "label").toPandas()
    if len(seen):
        values = model.differences(np.array(seen["statistics"].tolist()))
        model.cut, model.slope = best_cut(list(zip(values.tolist(), seen["label"].tolist())))
    return model


def quality_scores(statistics: DataFrame, model: QualityModel | None, id_col: str = "doc_id") -> DataFrame:
    """(id, score) for every row of ``quality_statistics``: 0 to 1, higher when
    the text is likelier of class 1. Null and empty texts are scored like any
    other. Without a model all scores are 0.5."""
    if model is None:
        return statistics.select(id_col, F.lit(0.5).alias("score"))
    spec = f"{id_col} {dict(statistics.dtypes)[id_col]}, score double"
    target = to_arrow(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.differences(np.array(batch.column(1).to_pylist()).reshape(-1, FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(target.types[0]), pa.array(map(model.probability, values.tolist()), pa.float64())],
                names=target.names)

    return statistics.select(id_col, "statistics").mapInArrow(run, spec)
