"""Ranked lexical search by lists in order of impact (NRA).

Every document is counted once: its length and how often each query term occurs
in it. Blocks of these narrow rows are then indexed in the tasks that hold them.
A term's list runs from its highest impact on a document to its lowest, and is
only ever read in that order. What was read of a document is the lower bound of
its score; the impacts next in the lists that have not named it are added for
the upper bound. Reading goes on until the upper bounds of all other documents
are below the k-th lower bound, and both bounds of the best documents agree, so
that members, ties and scores are exact. The best of all blocks are merged.

Scores are integers; see ``impact`` for the formula, a variant of BM25.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderrisk.llm.common import hold, to_arrow

# ASCII letters and digits and everything beyond ASCII, in UTF-8.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FIRST_READ = 256


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in order, A-Z lower-cased."""
    return TERM.findall(text.lower())


def weight(n_docs: int, holding: int) -> int:
    """How much a term tells that ``holding`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def impact(times: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term of weight 1 adds to the score of documents of ``length``
    terms that hold it so many ``times``; ``n_terms`` is the length of all."""
    norm = 50 + (50 * length * n_docs) // n_terms
    return (1_000_000_000 * times) // (1000 * times + 20 * norm)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums over ``lists``, and the sums.

    A list holds document numbers below ``size``, in ascending order where
    impacts are equal, and their impacts, positive and descending. Equal sums go
    to the smaller number.
    """
    read = [0] * len(lists)
    low = np.zeros(size, dtype=np.int64)
    step = FIRST_READ
    while True:
        for i, (docs, impacts) in enumerate(lists):
            part = slice(read[i], read[i] + step)
            low[docs[part]] += impacts[part]
            read[i] = min(read[i] + step, len(docs))
        step *= 4
        following = [int(impacts[r]) if r < len(impacts) else 0 for r, (_, impacts) in zip(read, lists)]
        # Upper bounds: the next impact of every list that has not named the document.
        gap = np.full(size, sum(following), dtype=np.int64)
        for r, ahead, (docs, _) in zip(read, following, lists):
            if ahead:
                gap[docs[:r]] -= ahead
        bar = max(int(np.partition(low, size - k)[size - k]), 1) if size > k else 1
        possible = np.flatnonzero(low + gap >= bar)
        if not gap[possible].any():
            order = np.lexsort((possible, -low[possible]))[:k]
            return possible[order], low[possible][order]


def _index(lengths: np.ndarray, counts: list[tuple[list[int], list[int]]], weights: np.ndarray,
           totals: tuple[int, int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Each term's documents and impacts, by descending impact."""
    docs = np.repeat(np.arange(len(counts)), [len(c[0]) for c in counts])
    term, times = (np.fromiter((v for c in counts for v in c[side]), dtype=np.int64, count=len(docs)) for side in (0, 1))
    scores = weights[term] * impact(times, lengths[docs], *totals)
    order = np.lexsort((docs, -scores, term))
    order = order[scores[order] > 0]
    cuts = np.flatnonzero(np.diff(term[order])) + 1
    return {int(term[part[0]]): (docs[part], scores[part]) for part in np.split(order, cuts) if len(part)}


def _search_block(docs: DataFrame, items: list[tuple], id_col: str, text_col: str, spec: str, k: int,
                  block_docs: int) -> DataFrame:
    """(item number, id, score): the best of every block for the given items."""
    spark = docs.sparkSession
    wanted = [sorted({t for text in texts for t in terms((text or "").encode())}) for _, texts in items]
    vocabulary = {t: i for i, t in enumerate(sorted({t for row in wanted for t in row}))}
    sent = spark.sparkContext.broadcast(vocabulary)
    id_type = dict(docs.dtypes)[id_col]
    counted_spec = f"id {id_type}, length bigint, terms array<int>, times array<int>"
    counted_target = to_arrow(counted_spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            rows = []
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = terms(text or b"")
                if found:
                    held = [(known[t], n) for t, n in Counter(found).items() if t in known]
                    rows.append((key, len(found), [t for t, _ in held], [n for _, n in held]))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, counted_target.types)],
                                             names=counted_target.names)

    counted = hold(docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(count, counted_spec))
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, holding in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = weight(n_docs, holding)
    queries = spark.sparkContext.broadcast(([[vocabulary[t] for t in row] for row in wanted], weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, block_docs):
            ids, lengths, *held = (c.combine_chunks() for c in rows.columns)
            # Numbers follow the ids, so that equal scores do too.
            order = pa.compute.sort_indices(ids, null_placement="at_end")
            ids, lengths = ids.take(order), lengths.take(order).to_numpy()
            counts = list(zip(*(h.take(order).to_pylist() for h in held)))
            item_terms, term_weights = queries.value
            lists = _index(lengths, counts, term_weights, (n_docs, n_terms))
            for item, row in enumerate(item_terms):
                found = [lists[t] for t in row if t in lists]
                if found:
                    best, scores = best_documents(found, len(counts), k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(best), pa.int32()), ids.take(pa.array(best)), pa.array(scores)],
                        names=["item", "id", "score"])

    return counted.mapInArrow(search, spec)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of about ``size`` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= size:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", query_col: str = "text", block_mb: int = 16,
                  block_docs: int = 50_000) -> DataFrame:
    """(item, rank, id, score): for every item its ``k`` highest-scoring documents.

    All documents are ranked for all items; fewer are returned where fewer score
    above 0. Equal scores are ranked by ascending id, a null id last. An item
    counts each of its terms once, over all rows with its id. Texts without terms
    count for nothing. Repeated document rows are ranked each.

    Items are sent to the tasks in parts of about ``block_mb`` MB of text, each
    of which reads the documents once. ``block_docs`` rows are indexed together.
    """
    size = items.agg(F.sum(F.octet_length(F.col(query_col)))).first()[0] or 0
    parts = size // (block_mb << 20) + 1
    grouped = items.groupBy(F.col(item_col).alias("item")).agg(F.collect_set(query_col).alias("texts"))
    item_type = dict(items.dtypes)[item_col]
    spec = f"item int, id {dict(docs.dtypes)[id_col]}, score bigint"
    ranked = None
    for part in range(parts):
        rows = [tuple(r) for r in grouped.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect()]
        names = docs.sparkSession.createDataFrame([(i, r[0]) for i, r in enumerate(rows)],
                                                  f"item int, name {item_type}")
        best = _search_block(docs, rows, id_col, text_col, spec, k, block_docs)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
        top = (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
               .join(F.broadcast(names), "item")
               .select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
        ranked = top if ranked is None else ranked.unionByName(top)
    return ranked
