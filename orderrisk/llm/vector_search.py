"""Exact search for the highest inner products of integer vectors.

Vectors are dealt into blocks of bounded size, and every block of queries
meets every block of candidates. Within a pair of blocks the candidates'
components are postings, ordered by impact: components of the highest
quantised magnitude are processed first, for all queries at once. After each
segment the norms of what is left bound every score from both sides. Work
stops as soon as this proves who can still be among the best; those are then
scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _best_of(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int):
    """(query number, candidate number, score) of the ``k`` best candidates of
    each query. ``own[i]`` is the id of query ``i``, which is no candidate of its own."""
    k = min(k, len(ids))
    norms = np.linalg.norm(queries, axis=1)
    # Segments by descending power of two of the components' magnitude.
    level = np.frexp(np.abs(candidates))[1]
    partial = np.zeros((len(queries), len(ids)))
    rest = candidates.copy()
    same = own[:, None] == ids[None, :]
    for segment in range(int(level.max(initial=0)), 0, -1):
        posted = np.where(level == segment, candidates, 0.0)
        partial += queries @ posted.T
        rest -= posted
        left = norms[:, None] * np.linalg.norm(rest, axis=1)[None, :] * (1 + 1e-9)
        lower = np.where(same, -np.inf, partial - left)
        least = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k]
        possible = (partial + left >= least[:, None]) & ~same
        if possible.sum() <= 4 * k * len(queries):
            break
    else:
        if not level.any():
            possible = ~same
    at, found = np.nonzero(possible)
    scores = np.einsum("ij,ij->i", queries[at].astype(np.int64), candidates[found].astype(np.int64))
    order = np.lexsort((ids[found], -scores, at))
    at, found, scores = at[order], found[order], scores[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    return at[place < k], found[place < k], scores[place < k]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 64, id_col: str = "vec_id",
                       vector_col: str = "embedding", block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, id, score): for each row that fulfils ``is_query``, the
    ``k`` other rows with the highest inner products, ties to the smaller id.

    Each component x counts as floor(scale * x), which must stay below 2**26.
    Vectors that are null or hold a null or non-finite component take no part,
    and vectors of different lengths don't meet. Rows that repeat the id of a
    query are no candidates for it.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), is_query.alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    rows, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    stored, asked = rows // block_rows + 1, asking // block_rows + 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    candidates = usable.select("id", "vector", block(stored).alias("c"), every(asked).alias("q"))
    queries = usable.where("asks").select("id", "vector", block(asked).alias("q"), every(stored).alias("c"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.array([], np.int64),) * 3]
        sides = []
        for table in (left, right):
            lengths = np.array([len(v) for v in table["vector"].to_pylist()], int)
            sides.append((table["id"].to_numpy(), table["vector"].to_pylist(), lengths))
        (asked_ids, asked_vectors, a), (ids, stored_vectors, b) = sides
        for length in np.intersect1d(a, b):
            mine, theirs = np.nonzero(a == length)[0], np.nonzero(b == length)[0]
            matrix = np.array([stored_vectors[i] for i in theirs]).reshape(len(theirs), length)
            for start in range(0, len(mine), 256):
                part = mine[start:start + 256]
                at, found, scores = _best_of(np.array([asked_vectors[i] for i in part]).reshape(len(part), length),
                                             matrix, asked_ids[part], ids[theirs], k)
                out.append((asked_ids[part][at], ids[theirs][found], scores))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    best = (queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c"))
            .applyInArrow(meet, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
