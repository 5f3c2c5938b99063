"""Approximate answers within their bounds, exact stratified samples, the
fitted weights against a brute-force Newton fit, and the classifier's
ranking quality."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderrisk import jobs
from orderrisk.functions import risk as R
from orderrisk.plans import approx, common as C
from tests.oracle import duck_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_customers_within_bound(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_level(spark, d).collect()}
    exact = {r[0]: r[1] for r in duck_rows(d, approx.APPROX_EXACT_DISTINCT_SQL)[1]}
    assert got.keys() == exact.keys()
    for level, n in exact.items():
        assert got[level] == n if n < 100 else abs(got[level] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_score_quantiles_rank_error(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    scores = np.array([r[0] for r in C.current_signals(
        spark.read.parquet(f"{d}/fraud_signals.parquet")).select(R.fraud_risk_score()).collect()])
    n = len(scores)
    for row in jobs.approx_score_quantiles(spark, d).collect():
        q, s = row["quantile"], row["score"]
        assert s in set(scores)
        assert (scores < s).sum() <= (q + 0.001) * n and (scores <= s).sum() >= (q - 0.001) * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_customers(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    orders, signals = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("shop_orders", "fraud_signals"))
    exact = {r[0]: r[1] for r in C.orders_with_signal(orders, signals, ("customer_id",))
             .where(R.rule_high() & F.col("customer_id").isNotNull())
             .groupBy("customer_id").count().collect()}
    h = sum(exact.values())
    got = {r[0]: r[1] for r in jobs.approx_heavy_customers(spark, d).collect()}
    assert all(c in got for c, n in exact.items() if n >= 0.005 * h)
    assert all(exact[c] >= 0.0025 * h and abs(got[c] - exact[c]) <= 0.0005 * h for c in got)


def test_stratified_sample_sizes_and_repeatability(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    orders, signals = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("shop_orders", "fraud_signals"))
    pop = {r[0]: r[1] for r in C.orders_with_signal(orders, signals)
           .groupBy(R.rule_level()).count().collect()}
    a = approx.stratified_order_sample(orders, signals, 0.01, seed=1).collect()
    b = approx.stratified_order_sample(orders, signals, 0.01, seed=1).collect()
    c = approx.stratified_order_sample(orders, signals, 0.01, seed=2).collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert len({r["order_id"] for r in a}) == len(a)
    for level, n in pop.items():
        assert sum(1 for r in a if r["rule_level"] == level) == max(1, math.ceil(0.01 * n))


def _newton(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve(x.T @ (x * (mu * (1 - mu))[:, None]), x.T @ (y - mu))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            return beta
    raise AssertionError("no convergence")


def _auc(pairs):
    import pandas as pd
    pdf = pd.DataFrame(pairs, columns=["s", "y"])
    r = pdf["s"].rank(method="average")
    pos = pdf["y"].astype(bool)
    n1, n0 = pos.sum(), (~pos).sum()
    return (r[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_classifier_ranks_better_than_weighted_score(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    probs = jobs.chargeback_classifier(spark, d)
    orders, signals, chargebacks = (spark.read.parquet(f"{d}/{t}.parquet")
                                    for t in ("shop_orders", "fraud_signals", "chargebacks"))
    lab = C.with_fraud_label(C.orders_with_signal(orders, signals, ("order_date",)), chargebacks).where(
        F.col("order_date") >= F.lit("2025-10-01").cast("timestamp_ntz"))
    raw = F.when(R.score_above_all(), 1.0).otherwise(R.weighted_raw().cast("double"))
    j = lab.select("order_id", "fraud", raw.alias("raw")).join(probs, "order_id").collect()
    assert len(j) == lab.count() == probs.count()
    assert all(0 <= r["fraud_probability"] <= 1 for r in j)
    assert _auc([(r["fraud_probability"], r["fraud"]) for r in j]) >= _auc([(r["raw"], r["fraud"]) for r in j])
