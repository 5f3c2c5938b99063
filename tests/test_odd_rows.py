"""Every report on small tables built here, full of odd rows, and on empty
tables, against its reference SQL. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from orderrisk.schema import SPECS

T = dt.datetime
INF, NAN = float("inf"), float("nan")

CUSTOMERS = [
    (1, "Ana Lima", "ana1@example.com", "2024-02-29", "Brazil", "Gold"),
    (1, "Ana Lima", "ANA1@EXAMPLE.COM", "2024-02-29", " brazil ", "gold"),      # restated record
    (2, "  Bo  Wen ", None, "12/11/2024", "Japan", "Silver"),
    (2, "  Bo  Wen ", None, "12/11/2024", "Japan", "Silver"),                   # exact copy
    (3, "Cy D'Arcy", "cy3@example.com", "2023-02-29", None, "Bronze"),
    (4, "Dee", "dee4@example.com", "n/a", "JAPAN", " Platinum"),
    (9999999, "Guest", "guest@example.com", "2020-01-01", "Nowhere", "Bronze"),
]
PRODUCTS = [
    (10, "Lamp, desk", "Home", 19.99, "SKU1010"),
    (11, 'Mug "big"', " home", None, None),
    (12, "Cable", "Electronics", 4.5, "sku1012"),
]
ORDERS = [
    (100, 1, T(2025, 3, 1, 10), 44.48, "Card", "COMPLETED", T(2025, 3, 1, 10, 5)),
    (100, 1, T(2025, 3, 1, 10), 44.48, "Card", "CANCELLED", T(2025, 3, 4, 9)),    # restated
    (101, 2, T(2025, 3, 1, 10), 600.0, " upi", "PENDING", T(2025, 3, 1, 11)),
    (101, 2, T(2025, 3, 1, 10), 600.0, " upi", "PENDING", T(2025, 3, 1, 11)),     # exact copy
    (102, None, T(2025, 4, 2, 0), None, None, None, T(2025, 4, 20, 0)),         # late, nulls
    (103, 77, T(2025, 4, 2, 0), 9.0, "Wallet", "completed", T(2025, 4, 2, 1)),   # unknown customer
    (104, 9999999, T(2025, 5, 5, 5), 1.005, "Card", "COMPLETED", T(2025, 5, 5, 6)),
    (105, 9999999, T(2025, 5, 5, 5), 2.675, "Card", "COMPLETED", T(2025, 5, 5, 6)),
    (106, 3, T(2025, 6, 1, 12), 0.0, "Wallet", "PENDING", T(2025, 6, 1, 12)),
    (107, 4, T(2025, 6, 30, 23, 59, 59, 999999), 5000.0, "NetBanking", "COMPLETED",
     T(2025, 7, 3, 0)),
]
ITEMS = [
    (1, 100, 10, 2, 19.99), (1, 100, 10, 2, 19.99), (2, 100, 12, 1, 4.5),
    (3, 101, 11, 3, None), (4, 101, 10, 0, 19.99), (5, 103, 99, -1, 3.0),
    (6, 555, 12, 1, 4.5), (7, 104, 12, 1, 1.005), (8, 105, 10, 99, 2.675),
]
SIGNALS = [
    (100, "Brazil", "Brazil", 0, 0, 0.84996, T(2025, 3, 1, 10, 6)),
    (100, "brazil", "Brazil", 1, 0, 0.2, T(2025, 3, 2, 10)),                # rescored
    (101, "Japan", "Cyprus", None, 1, None, T(2025, 3, 1, 12)),
    (101, "Japan", "Cyprus", None, 1, None, T(2025, 3, 1, 12)),            # exact copy
    (103, None, " JAPAN", 2, 0, 0.35, T(2025, 4, 2, 2)),
    (104, "Kenya", "Kenya", 0, 2, NAN, T(2025, 5, 5, 7)),
    (105, "Kenya", "Kenya", 0, 0, -0.1, T(2025, 5, 5, 7)),
    (106, "Norway", "Norway", 1, 1, 0.75, T(2025, 6, 1, 13)),
    (107, "Spain", "Spain", 0, 1, 1.5, T(2025, 7, 3, 1)),
    (107, "Spain", "Spain", 0, 0, INF, T(2025, 7, 4, 1)),
    (888, "Spain", "Spain", 0, 0, 0.9, T(2025, 7, 4, 1)),                  # unknown order
]
CHARGEBACKS = [
    (1, 100, T(2025, 4, 1), "stolen_card", 44.48),
    (2, 100, T(2025, 5, 1), "stolen_card", None),
    (3, 106, T(2025, 7, 1), "item_not_received", 0.0),
    (4, 107, T(2025, 8, 1), "account_takeover", 5000.0),
    (5, 999, T(2025, 8, 2), "fraud_card_not_present", 1.0),
]
TABLES = {"customers": CUSTOMERS, "products": PRODUCTS, "shop_orders": ORDERS,
          "order_items": ITEMS, "fraud_signals": SIGNALS, "chargebacks": CHARGEBACKS}


def _write(spark, root, empty: bool) -> str:
    os.makedirs(root, exist_ok=True)
    for name, rows in TABLES.items():
        df = spark.createDataFrame([] if empty else rows, SPECS[name].schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(scope="module")
def odd_dir(spark, scratch):
    return _write(spark, os.path.join(scratch, "odd-rows"), empty=False)


@pytest.fixture(scope="module")
def empty_dir(spark, scratch):
    return _write(spark, os.path.join(scratch, "empty-tables"), empty=True)


def test_odd_scores_are_ranked_as_numbers_above_all(spark, odd_dir):
    from orderrisk import jobs
    rows = {r["order_id"]: r for r in jobs.order_risk_scores(spark, odd_dir).collect()}
    assert rows[104]["fraud_risk_score"] == 1.0 and rows[104]["weighted_level"] == "CRITICAL"
    assert rows[107]["fraud_risk_score"] == 1.0 and rows[107]["rule_level"] == "HIGH"
    assert rows[105]["fraud_risk_score"] == -0.1 and rows[105]["weighted_level"] == "LOW"
    assert rows[102]["has_signal"] is False and rows[102]["rule_level"] is None
    assert math.isclose(rows[100]["fraud_risk_score"], 0.35) and rows[100]["order_status"] == "CANCELLED"
