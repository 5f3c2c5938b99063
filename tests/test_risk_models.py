"""Both risk models on hand-worked rows and on the full grid of scores and
flags, checked against integer arithmetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from orderrisk.functions import risk as R

SCHEMA = "payment_risk_score double, high_value_flag long, device_change_flag long"

# (p, h, d, score, weighted level, rule level), worked by hand.
CASES = [
    (0.86, 1, 1, 1.0, "CRITICAL", "HIGH"),
    (0.75, 1, 0, 1.0, "CRITICAL", "HIGH"),
    (0.70, 0, 1, 0.85, "CRITICAL", "HIGH"),
    (0.84, 0, 0, 0.84, "HIGH", "HIGH"),
    (0.84996, 0, 0, 0.85, "HIGH", "HIGH"),
    (0.75, 0, 0, 0.75, "HIGH", "HIGH"),
    (0.69, 0, 0, 0.69, "HIGH", "MEDIUM"),
    (0.35, 1, 0, 0.6, "HIGH", "HIGH"),
    (0.39, 0, 1, 0.54, "MEDIUM", "HIGH"),
    (0.40, 0, 0, 0.4, "MEDIUM", "MEDIUM"),
    (0.35, 0, 0, 0.35, "MEDIUM", "LOW"),
    (0.09, 1, 0, 0.34, "LOW", "HIGH"),
    (0.03, 0, 0, 0.03, "LOW", "LOW"),
    (0.00, 2, 0, 0.5, "MEDIUM", "LOW"),
    (-0.10, 0, 0, -0.1, "LOW", "LOW"),
    (None, 1, 0, 0.25, "LOW", "HIGH"),
    (None, None, None, 0.0, "LOW", "LOW"),
    (float("nan"), 0, 0, 1.0, "CRITICAL", "HIGH"),
    (float("inf"), 0, 0, 1.0, "CRITICAL", "HIGH"),
    (0.12345, 0, 0, 0.1235, "LOW", "LOW"),
]


def _apply(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.select("*", R.fraud_risk_score().alias("score"), R.weighted_level().alias("wl"),
                     R.rule_level().alias("rl")).collect()


def test_hand_worked_cases(spark):
    out = _apply(spark, [c[:3] for c in CASES])
    for row, case in zip(out, CASES):
        assert (row["score"], row["wl"], row["rl"]) == case[3:], case


def _levels_by_integers(p100: int, h: int, d: int):
    raw = 100 * p100 + 2500 * h + 1500 * d          # in units of 0.0001
    score = 1.0 if raw > 10000 else raw / 10000
    wl = ("CRITICAL" if raw >= 8500 else "HIGH" if raw >= 6000
          else "MEDIUM" if raw >= 3500 else "LOW")
    rl = ("HIGH" if p100 >= 75 or d == 1 or h == 1 else
          "MEDIUM" if 40 <= p100 <= 75 else "LOW")
    return score, wl, rl


def test_full_grid_matches_integer_arithmetic(spark):
    grid = [(p / 100, h, d) for p in range(101) for h in (0, 1) for d in (0, 1)]
    out = _apply(spark, grid)
    for row, (p, h, d) in zip(out, grid):
        score, wl, rl = _levels_by_integers(round(p * 100), h, d)
        assert math.isclose(row["score"], score, abs_tol=0) and row["wl"] == wl and row["rl"] == rl


def test_rule_high_filter_reaches_parquet_scan(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/fraud_signals.parquet").where(R.rule_high())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan or "PushedFilters: [Or" in plan, plan


@pytest.mark.parametrize("reason,fraud", [("stolen_card", True), ("account_takeover", True),
                                          ("fraud_card_not_present", True), ("Stolen_Card", False),
                                          ("item_not_received", False), (None, False)])
def test_fraud_reason_codes(spark, reason, fraud):
    row = spark.createDataFrame([(reason,)], "reason_code string").select(
        R.is_fraud_reason().alias("f")).first()
    assert row["f"] is fraud


def test_money_rounds_half_up_exactly(spark):
    from orderrisk.functions import money as M
    df = spark.createDataFrame([(1.005,), (2.675,), (0.125,)], "x double")
    row = df.agg(M.money_sum("x").alias("s"), M.money_avg("x").alias("a")).first()
    assert row["s"] == 3.81 and row["a"] == 1.27
    assert spark.createDataFrame([(1, 16)], "a long, b long").select(
        M.percent(F.col("a"), F.col("b"), 1).alias("p")).first()["p"] == 6.3


def test_column_arguments_give_the_same_results(spark):
    """The models accept Column arguments as well as column names; both
    forms must agree on every case and on the grid."""
    rows = [c[:3] for c in CASES] + [(p / 100, h, d) for p in range(-5, 106) for h in (0, 1, 2, None)
                                     for d in (0, 1, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    cols = [F.col(c) for c in ("payment_risk_score", "high_value_flag", "device_change_flag")]
    out = df.select(
        R.fraud_risk_score().alias("s1"), R.fraud_risk_score(*cols).alias("s2"),
        R.weighted_level().alias("w1"), R.weighted_level(*cols).alias("w2"),
        R.rule_level().alias("r1"), R.rule_level(*cols).alias("r2"),
        R.rule_high_flag().alias("h1"), R.rule_high_flag(*cols).alias("h2"),
        R.weighted_at_least("0.60").alias("a1"), R.weighted_at_least("0.60", *cols).alias("a2"),
        R.weighted_raw().cast("string").alias("x1"), R.weighted_raw(*cols).cast("string").alias("x2"),
    ).collect()
    for r in out:
        assert (r["s1"] == r["s2"] or (r["s1"] != r["s1"] and r["s2"] != r["s2"]))
        assert (r["w1"], r["r1"], r["h1"], r["a1"], r["x1"]) == (r["w2"], r["r2"], r["h2"], r["a2"], r["x2"])
