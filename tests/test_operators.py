"""Reusable operators against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from orderrisk.operators import topk
from orderrisk.operators.versions import latest_rows

T = dt.datetime


def test_latest_rows_keeps_the_newest_version(spark):
    rows = [(1, "a", 1.0, T(2025, 1, 1)), (1, "b", None, T(2025, 1, 3)), (1, "c", 3.0, T(2025, 1, 2)),
            (2, None, 5.0, T(2025, 1, 1)), (2, None, 5.0, T(2025, 1, 1))]
    df = spark.createDataFrame(rows, "k long, s string, x double, ts timestamp_ntz")
    got = sorted(tuple(r) for r in latest_rows(df, "k", "ts").collect())
    assert got == [(1, "b", None, T(2025, 1, 3)), (2, None, 5.0, T(2025, 1, 1))]
    fixed = sorted(tuple(r) for r in latest_rows(df, "k", "ts", ["x"]).collect())
    assert fixed == [(1, None), (2, 5.0)]


def _files(path):
    """Data files and when they were written."""
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/data/*/*/*.parquet")}


def test_ties_at_the_highest_score_do_not_fill_the_merge(spark):
    start = T(2025, 1, 1)
    rows = [(i, 1.0, start + dt.timedelta(minutes=i // 2) if i else None) for i in range(5000)]
    df = spark.createDataFrame(rows, "order_id long, fraud_risk_score double, order_date timestamp_ntz")
    assert topk.candidates(df, 101, "fraud_risk_score", "order_date").count() == 102
    assert [r["order_id"] for r in topk.riskiest(df, 3).collect()] == [4998, 4999, 4996]
    assert topk.riskiest(df, 5000).collect()[-1]["order_id"] == 0


def test_exact_top_k_matches_a_full_sort(spark):
    rng = random.Random(5)
    rows = [(i, round(rng.choice([1.0, 1.0, 0.5, rng.random()]), 4),
             T(2025, 1, 1) + dt.timedelta(hours=rng.randint(0, 50))) for i in range(5000)]
    df = spark.createDataFrame(rows, "order_id long, fraud_risk_score double, order_date timestamp_ntz")
    want = sorted(rows, key=lambda r: (-r[1], -r[2].timestamp(), r[0]))
    for k in (10, 1500, 4999, 6000):
        got = [tuple(r) for r in topk.riskiest(df, k).collect()]
        assert got == want[:k]
    assert [tuple(r) for r in topk.riskiest(df.where(F.lit(False)), 2000).collect()] == []
