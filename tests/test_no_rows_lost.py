"""Amounts, scores and stored rows that must not get lost, worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from orderrisk.functions import money, risk
from orderrisk.plans import batch, outcomes
from orderrisk.schema import LOAD_ORDER
from orderrisk.sources.store import stored_rows
from orderrisk.sources.tables import read_tables


def test_large_prices_count_and_impossible_ones_fail(spark):
    lines = spark.createDataFrame([(1, 2e10), (1, 5.0), (3, None), (1, math.nan), (1, math.inf)],
                                  "quantity long, unit_price double")
    assert lines.agg(money.money_sum(money.line_value())).first()[0] == 20000000005.0
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        spark.createDataFrame([(1, 1e25)], lines.schema).agg(money.money_sum(money.line_value())).collect()


def test_score_just_below_a_band_stays_below(spark):
    rows = spark.createDataFrame([(p, 0, 0) for p in (0.5999999999999999, 0.6, 0.8499999999999999, 0.85)],
                                 "payment_risk_score double, high_value_flag long, device_change_flag long")
    for level in (risk.weighted_level(), risk.weighted_level(F.col("payment_risk_score"), F.col("high_value_flag"),
                                                             F.col("device_change_flag"))):
        assert [r[0] for r in rows.select(level).collect()] == ["MEDIUM", "HIGH", "HIGH", "CRITICAL"]


def test_unreadable_file_is_no_absent_table(spark, tmp_path):
    path = str(tmp_path / "table")
    assert stored_rows(spark, path) is None
    spark.range(100).repartition(1).write.parquet(path)
    for part in glob.glob(f"{path}/part-*"):
        with open(part, "wb") as file:  # spoilt for the test
            file.write(b"not a table")
    with pytest.raises(Exception):
        stored_rows(spark, path).count()


def test_nightly_batch_keeps_restated_repeated_and_faulty_customers_orders(spark, data_root, tmp_path):
    tables = dict(read_tables(spark, os.path.join(data_root, "sf0.001"), *LOAD_ORDER))
    day = dt.datetime(2025, 3, 1)

    def rows(table, *values):
        return spark.createDataFrame([tuple(v) for v in values], tables[table].schema)

    tables["customers"] = rows("customers", (1, "Ann", None, "2024-02-30", "India", "Gold"),
                               (2, "Bo", "bo@example.com", "2024-01-01", "India", "Gold"))
    tables["shop_orders"] = rows(
        "shop_orders", (10, 1, day, 100.0, "Card", "COMPLETED", day),
        (11, 2, day, 100.0, "Card", "PENDING", day), (11, 2, day, 90.0, "Card", "COMPLETED", day + dt.timedelta(1)),
        (12, 2, day, 100.0, "Card", "COMPLETED", day), (12, 2, day, 100.0, "Card", "COMPLETED", day),
        (13, 99, day, 100.0, None, "COMPLETED", day))
    tables["order_items"] = rows("order_items", *((i, i, 1, 1, 5.0) for i in range(10, 14)))
    tables["fraud_signals"] = rows("fraud_signals", *((i, "India", "India", 0, 0, 0.9, day) for i in range(10, 14)))
    found = {r["output"]: r for r in batch.nightly_fraud_batch(spark, tables, str(tmp_path / "run")).collect()}
    report = spark.read.parquet(found["fraud_report"]["location"])
    assert sorted((r["order_id"], r["order_total"]) for r in report.collect()) == [
        (10, 100.0), (11, 90.0), (12, 100.0), (13, 100.0)]
    assert found["top_risk_report"]["row_count"] == 4
    high = spark.read.parquet(found["risk_distribution"]["location"]).collect()
    assert len(high) == 1 and high[0]["cnt"] == 4
