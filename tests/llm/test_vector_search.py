"""Exact vector search against all inner products."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from orderrisk.llm.vector_search import top_inner_products


@pytest.mark.parametrize("block_rows", [4096, 37])
def test_equals_all_products(spark, block_rows):
    rng = random.Random(10)
    vectors = {i: [rng.gauss(0, rng.choice([0.01, 0.1, 2])) for _ in range(8)] for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 480)} | {500: [0.0] * 8, 520: [1.0] * 3, 521: [0.5] * 3, 540: []}
    odd = {600: None, 601: [1.0, None] * 4, 602: [math.nan] * 8, 620: [math.inf] * 8}
    rows = [(i, v, 0) for i, v in (vectors | odd).items()]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int"),
                             F.col("vec_id") % 20 == 0, k=20, block_rows=block_rows).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    want = set()
    for q, x in whole.items():
        if q % 20 == 0:
            found = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in whole.items()
                           if i != q and len(x) == len(y))
            want |= {(q, n, i, -s) for n, (s, i) in enumerate(found[:20], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_no_rows(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_inner_products(rows, F.col("vec_id") % 20 == 0, k=3).collect() == []
